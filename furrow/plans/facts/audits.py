"""Audit dropped, duplicated and mismatched rows between the extract and the change table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, expr, struct

from furrow.functions.descriptors import DOLLAR
from furrow.operators.changes import rounded_change
from furrow.operators.filters import is_marker
from furrow.operators.joins import join_on_keys
from furrow.operators.ordering import deduplicate_by_key
from furrow.operators.reshape import pivot_first
from furrow.plans.census.cleaning import (
    SUPPRESSION_MARKERS,
    NAME_KEY,
    build_county_lookup,
    parse_census_lines,
)
from furrow.plans.facts.changes import TARGET
from furrow.plans.facts.direct import load_facts
from furrow.plans.facts.integration import (
    COUNTY_COMMODITY_KEY,
    COUNTY_YEAR_KEY,
    FACT_KEY,
    NAME_YEAR_KEY,
    ROW_ORDER,
    select_dollar_rows,
    load_combined,
    load_demographics,
)
from furrow.plans.weather.panel import load_weather
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables

# SQL expressions for the number of rows per census line at each stage before the fact table.
_ROWS_PER_LINE_BY_STAGE = {
    "raw": "1",
    "unsuppressed": "int(kept)",
    "with_county": "int(kept) * counties",
    "with_indicators": "int(kept) * indicators",
    "with_weather": "int(kept) * weather",
    "dollar": "int(kept AND dollar) * weather",
}


def dollar_duplicates_audit(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """List each dollar row dropped by deduplication alongside the row that was retained.

    The reason is ``multiplied`` for a line duplicated by join fan-out, otherwise
    ``other_subject``, ``other_amount`` or ``repeat`` (same subject and amount).
    """
    dollar_rows = select_dollar_rows(
        load_combined(SourceTables(spark, input_dir, scope))
    )
    dollar_rows = materialize(
        dollar_rows.select(*ROW_ORDER, *FACT_KEY, "subject", "amount")
    )
    deduplicated = deduplicate_by_key(dollar_rows, FACT_KEY, ROW_ORDER).select(
        *FACT_KEY, struct(*ROW_ORDER, "subject", "amount").alias("kept")
    )
    return (
        join_on_keys(dollar_rows, deduplicated, FACT_KEY, null_safe=True)
        .filter(" OR ".join(f"{name} != kept.{name}" for name in ROW_ORDER))
        .selectExpr(
            *ROW_ORDER,
            "census_year",
            "commodity",
            "subject",
            "amount",
            "kept.line_no AS kept_line_no",
            "kept.amount AS kept_amount",
            """CASE
                WHEN line_no = kept.line_no THEN 'multiplied'
                WHEN NOT subject <=> kept.subject THEN 'other_subject'
                WHEN NOT amount <=> kept.amount THEN 'other_amount'
                ELSE 'repeat'
            END AS reason""",
        )
    )


def item_mismatch_audit(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Find county changes that compare different data items and so distort maps and models."""
    columns = [*COUNTY_COMMODITY_KEY, "census_year", "data_item", "amount"]
    facts = load_facts(SourceTables(spark, input_dir, scope), columns).dropna(
        subset=["commodity"]
    )
    item_columns, amount_columns = (
        [f"{name}_{year}" for year in scope.years] for name in ("item", "amount")
    )
    renamed = facts.withColumnRenamed("data_item", "item")
    return (
        pivot_first(
            renamed,
            COUNTY_COMMODITY_KEY,
            "census_year",
            scope.years,
            ["item", "amount"],
        )
        .filter(" != ".join(item_columns))
        .select(
            *COUNTY_COMMODITY_KEY,
            *item_columns,
            *amount_columns,
            rounded_change(*amount_columns).alias(TARGET),
        )
    )


def _load_line_groups(inputs: SourceTables) -> DataFrame:
    """Group census lines by their join and filter keys, with a count and the first line number."""
    lines = parse_census_lines(inputs.table("census_raw")).withColumns(
        {
            "kept": ~is_marker("value_text", SUPPRESSION_MARKERS),
            "dollar": col("unit") == DOLLAR,
        }
    )
    commodity = expr("IF(kept AND dollar, commodity, NULL) AS commodity")
    groups = lines.groupBy(*NAME_YEAR_KEY, "kept", "dollar", commodity)
    return materialize(
        groups.agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
    )


def _load_county_join_counts(inputs: SourceTables) -> DataFrame:
    """Load the county rows after the indicator joins, each with its ``weather`` match count."""
    demographics, weather = inputs.load_all(load_demographics, load_weather)
    weather_counts = weather.groupBy(*COUNTY_YEAR_KEY).agg(count("*").alias("weather"))
    join_counts = demographics.join(weather_counts, COUNTY_YEAR_KEY, "left")
    return materialize(join_counts.select(*NAME_YEAR_KEY, "state_fips", "weather"))


def _stage_counts_struct(name: str, row_count: str, line_count: str) -> Column:
    counts = f"nvl({row_count}, 0) AS row_count, nvl({line_count}, 0) AS line_count"
    return expr(f"struct('{name}' AS stage, {counts})")


def census_loss_audit(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Count the census lines dropped or duplicated at each stage from extract to fact table.

    The intermediate tables are not built. Lines with the same join and filter keys are aggregated
    in a single scan of the census, then weighted by the fan-out of each join.
    """
    inputs = SourceTables(spark, input_dir, scope)
    groups, join_counts = inputs.load_all(_load_line_groups, _load_county_join_counts)
    county_lookup = build_county_lookup(inputs.table("counties"))
    counts_by_name = county_lookup.groupBy(*NAME_KEY).agg(count("*").alias("counties"))
    counts_by_name_year = join_counts.groupBy(*NAME_YEAR_KEY).agg(
        count("*").alias("indicators"), F.sum("weather").alias("weather")
    )
    stage_counts = [
        _stage_counts_struct(
            name, f"sum(lines * {fanout})", f"sum(IF({fanout} > 0, lines, 0))"
        )
        for name, fanout in _ROWS_PER_LINE_BY_STAGE.items()
    ]
    fact_counts = (
        groups.filter("kept AND dollar")
        .join(join_counts.filter("weather > 0"), NAME_YEAR_KEY)
        .groupBy(*FACT_KEY)
        .agg(F.min("line_no").alias("line_no"))
        .agg(_stage_counts_struct("facts", "count(*)", "count(DISTINCT line_no)"))
    )
    return (
        groups.join(counts_by_name, NAME_KEY, "left")
        .join(counts_by_name_year, NAME_YEAR_KEY, "left")
        .agg(array(*stage_counts).alias("stages"))
        .withColumn("stages", array_append("stages", fact_counts.scalar()))
        .selectExpr("stages", "posexplode(stages) AS (index, counts)")
        .selectExpr(
            "index + 1 AS stage_no",
            "counts.*",
            "nvl(get(stages, index - 1).line_count - counts.line_count, 0) AS lines_lost",
        )
    )
