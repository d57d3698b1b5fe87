"""Import downloaded census CSV files and upsert their revisions into the extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)

from furrow.functions.text import sanitize_column_names, trim_to_null
from furrow.operators.columns import trim_string_columns
from furrow.operators.joins import join_on_keys
from furrow.operators.ordering import dedup_first, deduplicate_by_key
from furrow.operators.reshape import union_by_name
from furrow.plans.census.cleaning import NAME_KEY, normalized_name_keys
from furrow.runtime import run_concurrently, materialize
from furrow.sources.csv_text import unescape_field, parse_csv_lines, add_headers
from furrow.sources.inputs import SourceTables
from furrow.sources.schemas import CENSUS_HEADERS
from furrow.sources.store import TableStore, open_store

# Unique key of a cell (one published value). Only zip_code and domain_category are nullable.
CELL_KEY = ["census_year", *NAME_KEY, "zip_code", "data_item", "domain_category"]
CELLS_TABLE = "census_cells"

_REQUIRED_COLUMNS = ["census_year", *NAME_KEY, "data_item"]
REPORTED_FIELDS = [
    "census_year",
    "state_name",
    "county_name",
    "zip_code",
    "commodity",
    "data_item",
    "domain_category",
    "value_text",
    "cv_text",
]


def parse_header_layout(lowercase_headers: Column) -> Column:
    """Return a struct of the census fields' ``positions`` (-1 if missing) and header ``width``."""
    expected_headers = lit([header.lower() for header in CENSUS_HEADERS.values()])
    positions = transform(
        expected_headers,
        lambda name: array_position(lowercase_headers, name).cast("int") - 1,
    )
    return struct(
        positions.alias("positions"), array_size(lowercase_headers).alias("width")
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    with_headers = add_headers(files, "csv_text").withColumn(
        "folded", transform("headers", lower)
    )
    return with_headers.withColumn("layout", parse_header_layout(col("folded")))


def parse_and_validate_lines(files: DataFrame) -> DataFrame:
    """Parse each file into one row per data line, with a ``status`` and the 21 census fields.

    Fields are matched by header name, regardless of case or position. The status is ``bad_quotes``,
    ``field_count``, ``bad_year`` or ``ok``. Invalid lines have null fields and keep their raw text.
    """
    lines = parse_csv_lines(
        _with_header_layout(files), "file_id", "csv_text", ["received_at", "layout"]
    )
    ordered_fields = transform(
        "layout.positions", lambda position: unescape_field(get("fields", position))
    )
    year = col("texts")[list(CENSUS_HEADERS).index("census_year")]
    status = (
        when(isnull("fields"), "bad_quotes")
        .when(expr("NOT size(fields) <=> layout.width"), "field_count")
        .when(~year.rlike(r"^(?:[0-9]{4})?\z"), "bad_year")
        .otherwise("ok")
    )
    valid_fields = expr(
        "transform(texts, text -> IF(status = 'ok' AND text != '', text, NULL))"
    )
    return (
        lines.withColumn("texts", ordered_fields)
        .withColumn("status", status)
        .withColumn("texts", valid_fields)
        .selectExpr(
            "file_id",
            "received_at",
            "file_line",
            "status",
            "IF(status = 'ok', NULL, line_text) AS line_text",
            *(f"texts[{index}] AS {name}" for index, name in enumerate(CENSUS_HEADERS)),
        )
        .withColumn("census_year", col("census_year").cast("int"))
    )


def split_valid_and_quarantined(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines by status into ``(valid, quarantined)``."""
    valid = lines.filter("status = 'ok'").drop("status", "line_text")
    quarantined = lines.filter("status != 'ok'").selectExpr(
        "file_id", "file_line", "line_text", "status AS reason"
    )
    return valid, quarantined


def census_csv_import(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the downloaded CSV files into one typed table and return each line's status.

    Saves valid lines to ``census_imported``, and invalid lines to ``census_quarantine`` with their
    raw text and rejection reason.
    """
    lines = materialize(
        parse_and_validate_lines(SourceTables(spark, input_dir).table("census_files"))
    )
    valid, quarantined = split_valid_and_quarantined(lines)
    open_store(spark, output_dir).save_all(
        {"census_imported": valid, "census_quarantine": quarantined}
    )
    return lines.select("file_id", "file_line", "status", *REPORTED_FIELDS)


def csv_header_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sanitize the CSV header names and infer each column's type and max length from all rows."""
    files = add_headers(
        SourceTables(spark, input_dir).table("census_files"), "csv_text"
    )
    with_column_names = files.withColumn("names", sanitize_column_names(col("headers")))
    header_stats = (
        with_column_names.select(
            "file_id", posexplode("names").alias("index", "column_name")
        )
        .groupBy("column_name")
        .agg(
            count_distinct("file_id").alias("file_count"),
            expr("min(index) + 1 AS first_column_no"),
        )
    )
    text = col("text")
    value_stats = (
        parse_csv_lines(with_column_names, "file_id", "csv_text", ["names"])
        .filter("array_size(fields) = array_size(names)")
        .select(inline(arrays_zip("names", "fields")).alias("column_name", "field"))
        .select(
            "column_name", nullif(unescape_field(col("field")), lit("")).alias("text")
        )
        .groupBy("column_name")
        .agg(
            count(text).alias("filled_fields"),
            F.max(length(text)).alias("max_length"),
            bool_and(text.rlike(r"^-?[0-9]++\z")).alias("all_whole"),
            bool_and(text.rlike(r"^-?[0-9]++(?:\.[0-9]++)?\z")).alias("all_numbers"),
        )
    )
    return header_stats.join(value_stats, "column_name", "left").selectExpr(
        *header_stats.columns,
        "nvl(filled_fields, 0) AS filled_fields",
        "max_length",
        "CASE WHEN all_whole THEN 'integer' WHEN all_numbers THEN 'double' ELSE 'string' END"
        " AS inferred_type",
    )


def _cell_columns() -> dict[str, Column]:
    trimmed_columns = {
        name: trim_to_null(name)
        for name in ("zip_code", "data_item", "domain_category")
    }
    return {
        "census_year": col("census_year"),
        **normalized_name_keys(),
        **trimmed_columns,
    }


def _to_cell_versions(
    rows: DataFrame, is_downloaded: bool, order_by: Sequence[str]
) -> DataFrame:
    """Convert rows to versioned cells. Downloads override the extract; ``order_by`` breaks ties."""
    time, source, line = order_by
    version = f"{is_downloaded} AS downloaded, {time} AS time, {source} AS source, {line} AS line"
    return (
        trim_string_columns(rows, ["value_text"])
        .withColumns(_cell_columns())
        .dropna(subset=_REQUIRED_COLUMNS)
        .selectExpr(*CELL_KEY, "value_text", f"struct({version}) AS version")
        .withColumn("in_extract", lit(not is_downloaded))
    )


def load_extract_cells(census: DataFrame, store: TableStore) -> DataFrame:
    """Load the merge target for the extract identified by the store's tag.

    Returns the current table if it was built from this extract, and otherwise the extract's latest
    row per cell. Those rows initialize the table if it does not exist, but never overwrite an
    existing table before the merge.
    """
    if store.has(CELLS_TABLE):
        return store.load(CELLS_TABLE)
    versions = _to_cell_versions(census, False, ["loaded_at", "0L", "line_no"])
    cells, _ = dedup_first(versions, CELL_KEY, ["-version"], near=NAME_KEY)
    return (
        materialize(cells)
        if store.paths(CELLS_TABLE)
        else store.save(cells, CELLS_TABLE)
    )


def get_latest_downloaded_cells(files: DataFrame) -> DataFrame:
    """Materialize and return the latest version of each cell from the files' valid lines."""
    valid, _ = split_valid_and_quarantined(materialize(parse_and_validate_lines(files)))
    versions = _to_cell_versions(
        valid, True, ["received_at", "file_id", "bigint(file_line)"]
    )
    return materialize(deduplicate_by_key(versions, CELL_KEY, ["-version"]))


def merge_cells(
    updates: DataFrame, store: TableStore, cells: DataFrame | None = None
) -> DataFrame:
    """Upsert :func:`get_latest_downloaded_cells` rows into ``cells`` (default: the current table).

    Each cell stores its version, so merges are idempotent and order-independent. If the updates
    are small enough to broadcast, the table is rewritten without being shuffled. If only their
    county list is small enough, just those counties' cells are shuffled.
    """
    cells = store.load(CELLS_TABLE) if cells is None else cells
    county_hash = F.hash(*NAME_KEY)
    updated_counties = materialize(
        updates.select(county_hash.alias("county")).distinct()
    )
    candidates = cells.join(updated_counties, county_hash == col("county"), "left_semi")
    other_county_cells = cells.join(
        updated_counties, county_hash == col("county"), "left_anti"
    )
    matched = join_on_keys(candidates, updates, CELL_KEY, "left_semi", null_safe=True)
    unmatched = join_on_keys(candidates, updates, CELL_KEY, "left_anti", null_safe=True)
    versions_by_key = union_by_name([matched, updates]).groupBy(*CELL_KEY)
    upserted = versions_by_key.agg(
        max_by("value_text", "version").alias("value_text"),
        F.max("version").alias("version"),
        bool_or("in_extract").alias("in_extract"),
    )
    return store.save(
        union_by_name([other_county_cells, unmatched, upserted]), CELLS_TABLE
    )


def census_revision_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the extract's current cells as ``census_cells`` and upsert later downloads into it.

    Reruns merge into the existing table, so readers never lose a previously merged cell. Returns
    each cell's value and whether it was ``kept``, ``inserted`` or ``updated``.
    """
    inputs = SourceTables(spark, input_dir)
    store = open_store(spark, output_dir, tag=inputs.fingerprint(["census_raw"]))
    updates, cells = run_concurrently(
        spark,
        lambda: get_latest_downloaded_cells(inputs.table("census_files")),
        lambda: load_extract_cells(inputs.table("census_raw"), store),
    )
    return merge_cells(updates, store, cells).selectExpr(
        *CELL_KEY,
        "value_text",
        "CASE WHEN NOT version.downloaded THEN 'kept' WHEN in_extract THEN 'updated'"
        " ELSE 'inserted' END AS outcome",
    )
