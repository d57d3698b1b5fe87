"""Streaming jobs that incrementally update census tables from incoming rows and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from furrow.functions.descriptors import DOLLAR
from furrow.functions.numbers import format_compact_money
from furrow.operators.changes import rounded_change
from furrow.operators.filters import (
    drop_incomplete_rows,
    filter_by_allowed_values,
    is_marker,
    filter_by_value,
)
from furrow.operators.joins import filter_to_cohort
from furrow.plans.census.cleaning import (
    SUPPRESSION_MARKERS,
    NAME_KEY,
    attach_counties,
    build_county_lookup,
    filter_county_totals,
    parse_census_lines,
    drop_suppressed,
)
from furrow.plans.census.downloads import (
    parse_and_validate_lines,
    split_valid_and_quarantined,
)
from furrow.plans.facts.integration import FACT_KEY
from furrow.runtime import run_concurrently, materialize, materialize_with_aggregate
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.schemas import CENSUS_FIELDS
from furrow.sources.store import TableStore, open_store
from furrow.streaming.arrivals import catch_up, read_source_stream
from furrow.streaming.firsts import track_first_row_changes
from furrow.streaming.tables import StreamTable, build_latest_row_query

_READ_COLUMNS = [
    "line_no",
    "census_year",
    "geo_level",
    "state_name",
    "county_name",
    "ag_district",
    "commodity",
    "data_item",
    "domain_name",
    "value_text",
    "cv_text",
    "loaded_at",
]
_YEAR_COMMODITY = ["census_year", "commodity"]
_ROUTED_SCHEMA = (
    "line_no bigint, census_year int, state_key string, county_key string, ag_district string, "
    "commodity string, data_item string, subject string, unit string, amount double, "
    "value_text string, cv_text string, loaded_at timestamp, route string"
)
_COUNTED_SCHEMA = (
    "census_year int, state_fips string, county_key string, commodity string, "
    "line_no bigint, amount double"
)
_TOTALS_SCHEMA = (
    "census_year int, commodity string, county_count bigint, amount_count bigint, "
    "exact decimal(38, 6), remainder double, total double"
)
_SUMMED_TOTALS_SQL = """
    SELECT *, IF(amount_count > 0, double(exact) + remainder, NULL) AS total FROM (
        SELECT
            census_year, commodity, sum(county_count) AS county_count,
            sum(amount_count) AS amount_count, sum(exact) AS exact, sum(remainder) AS remainder
        FROM {rows} GROUP BY census_year, commodity)"""
_LEDGER_SCHEMA = (
    "file_name string, file_id bigint, received_at timestamp, deliveries bigint, "
    "ok_lines bigint, bad_lines bigint"
)
_CURRENT_LEDGER_SQL = """
    SELECT file_name, deliveries, latest.* FROM (
        SELECT
            file_name, sum(deliveries) AS deliveries,
            max(struct(received_at, file_id, ok_lines, bad_lines)) AS latest
        FROM {rows} GROUP BY file_name)"""
_CURRENT_LINES_SQL = (
    "SELECT * FROM {rows} LEFT SEMI JOIN {delivery_ledger} USING (file_id)"
)
_LANDING_SCHEMA = (
    f"file_id bigint, received_at timestamp, file_line int, {CENSUS_FIELDS}"
)
_QUARANTINE_SCHEMA = "file_id bigint, file_line int, line_text string, reason string"


def _read_census_stream(sources: SourceTables, store: TableStore) -> DataFrame:
    return parse_census_lines(
        read_source_stream(sources, "census_raw", store, _READ_COLUMNS)
    )


def stream_census_routing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming census rows and append each to exactly one route.

    ``census_routed`` is partitioned by batch and route: ``suppressed``, ``unmatched`` or ``kept``.
    Returns the row count and total amount per route and unit.
    """
    sources = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir)
    routed_table = StreamTable(store, "census_routed", _ROUTED_SCHEMA, split_by="route")
    county_lookup = build_county_lookup(sources.table("counties")).selectExpr(
        *NAME_KEY, "true AS listed"
    )
    county_lookup = materialize(county_lookup.distinct())
    route = (
        when(is_marker("value_text", SUPPRESSION_MARKERS), "suppressed")
        .when(col("listed"), "kept")
        .otherwise("unmatched")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_table.write(
            batch_df.join(county_lookup, NAME_KEY, "left").withColumn("route", route),
            batch_id,
        )

    catch_up(
        _read_census_stream(sources, store), store, routed_table.name, process_batch
    )
    grouped = routed_table.finish().groupBy("route", "unit")
    return grouped.agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    )


def stream_csv_landing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files, keeping the rows from the latest delivery of each file name.

    Returns the delivery ledger. It is written after the data and determines which rows are visible
    in ``delivered_lines``, so a file's rows are replaced atomically. Invalid lines are written to
    ``delivery_quarantine``.
    """
    sources = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir)
    ledger_table = StreamTable(
        store, "delivery_ledger", _LEDGER_SCHEMA, _CURRENT_LEDGER_SQL
    )
    landing_table = StreamTable(
        store, "delivered_lines", _LANDING_SCHEMA, _CURRENT_LINES_SQL
    )
    quarantine_table = StreamTable(store, "delivery_quarantine", _QUARANTINE_SCHEMA)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(parse_and_validate_lines(files_df))
        valid_df, quarantined_df = split_valid_and_quarantined(lines_df)
        run_concurrently(
            spark,
            lambda: landing_table.write(valid_df, batch_id),
            lambda: quarantine_table.write(quarantined_df, batch_id),
        )
        counts_df = lines_df.groupBy("file_id").agg(
            expr("count_if(status = 'ok') AS ok_lines"),
            expr("count_if(status != 'ok') AS bad_lines"),
        )
        deliveries_df = files_df.selectExpr(
            "file_name", "file_id", "received_at", "1L AS deliveries"
        )
        entries_df = deliveries_df.join(counts_df, "file_id", "left").fillna(
            0, ["ok_lines", "bad_lines"]
        )
        ledger_table.write(entries_df, batch_id)

    ledger_table.publish()
    catch_up(
        read_source_stream(sources, "census_files", store),
        store,
        ledger_table.name,
        process_batch,
    )
    landing_table.finish()
    quarantine_table.finish()
    return ledger_table.finish().drop("received_at")


def _compute_total_deltas(df: DataFrame, sign: int) -> DataFrame:
    """Return each row's delta to the running totals; ``sign=-1`` retracts the row.

    Amounts are summed as decimals, so retractions are exact and batch boundaries do not matter.
    Any part of an amount that the decimal type cannot represent is stored in ``remainder``.
    """
    decimal_expr = "nvl(try_cast(amount AS decimal(24, 6)), 0)"
    return df.selectExpr(
        *_YEAR_COMMODITY,
        f"{sign}L AS county_count",
        f"{sign} * bigint(amount IS NOT NULL) AS amount_count",
        f"{sign} * {decimal_expr} AS exact",
        f"{sign} * nvl(amount - double({decimal_expr}), 0) AS remainder",
    )


def stream_commodity_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running dollar totals per year and commodity from each county's first line.

    The state store tracks the first line per key, and ``counted_figures`` persists those lines.
    When an earlier line arrives late, the line it supersedes is looked up there and retracted from
    ``commodity_totals``. Batches without such late arrivals read no stored rows.
    """
    sources = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir)
    counted_table = StreamTable(
        store, "counted_figures", _COUNTED_SCHEMA, build_latest_row_query(FACT_KEY)
    )
    totals_table = StreamTable(
        store, "commodity_totals", _TOTALS_SCHEMA, _SUMMED_TOTALS_SQL
    )
    county_lookup = build_county_lookup(sources.table("counties")).select(
        *NAME_KEY, "state_fips"
    )
    county_lookup = materialize(county_lookup.distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, has_late_rows = materialize_with_aggregate(
            batch_df, bool_or("displaces")
        )
        deltas_df = _compute_total_deltas(updates_df, 1)
        if has_late_rows:
            late_df = updates_df.filter("displaces")
            superseded_df = filter_to_cohort(
                counted_table.before(batch_id), FACT_KEY, late_df
            )
            deltas_df = deltas_df.unionByName(_compute_total_deltas(superseded_df, -1))
        net_deltas_df = batch_df.sparkSession.sql(_SUMMED_TOTALS_SQL, rows=deltas_df)
        run_concurrently(
            spark,
            lambda: counted_table.write(updates_df, batch_id),
            lambda: totals_table.write(net_deltas_df, batch_id),
        )

    lines_df = drop_suppressed(_read_census_stream(sources, store))
    key_cols = [*NAME_KEY, *_YEAR_COMMODITY]
    dollars_df = drop_incomplete_rows(
        filter_by_value(lines_df, "unit", DOLLAR), key_cols
    )
    first_rows_df = track_first_row_changes(
        dollars_df.join(county_lookup, NAME_KEY), FACT_KEY, "line_no", "amount"
    )
    catch_up(first_rows_df, store, totals_table.name, process_batch)
    counted_table.finish()
    label = format_compact_money("total").alias("total_label")
    return totals_table.finish().select(
        *_YEAR_COMMODITY, "county_count", "total", label
    )


def stream_value_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Maintain the change in amount between the two census years per county and data item.

    The state store holds the latest amount for each year. A row is inserted into
    ``item_value_changes`` once both amounts are available, and updated whenever either is revised.
    """
    sources = SourceTables(spark, input_dir, scope)
    store = open_store(spark, output_dir)
    amount_cols = [f"amount_{year}" for year in scope.years]
    numeric_fields = ", ".join(
        f"{name} double" for name in [*amount_cols, "value_change"]
    )
    schema = f"fips bigint, data_item string, {numeric_fields}"
    changes_table = StreamTable(
        store,
        "item_value_changes",
        schema,
        build_latest_row_query(["fips", "data_item"]),
    )
    lines_df = filter_county_totals(_read_census_stream(sources, store))
    in_scope_df = filter_by_allowed_values(
        lines_df, {"census_year": scope.years, "unit": [DOLLAR]}
    )
    latest_amount_exprs = (
        expr(
            f"max_by(amount, IF(census_year = {year}, (loaded_at, line_no), NULL)) AS {name}"
        )
        for year, name in zip(scope.years, amount_cols)
    )
    valid_df = drop_incomplete_rows(in_scope_df, [*NAME_KEY, "amount"])
    amounts_df = valid_df.groupBy(*NAME_KEY, "data_item").agg(*latest_amount_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so that Spark consumes the entire batch, which commits the state.
        complete_df = materialize(drop_incomplete_rows(batch_df, amount_cols))
        enriched_df = attach_counties(complete_df, sources.table("counties"))
        changes_table.write(
            enriched_df.withColumn("value_change", rounded_change(*amount_cols)),
            batch_id,
        )

    catch_up(amounts_df, store, changes_table.name, process_batch)
    return changes_table.finish()
