"""Import a single large CSV file of concatenated census downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    expr,
    get,
    lit,
    lower,
    replace,
    size,
    transform,
    trim,
    when,
)

from furrow.functions.text import trim_to_null
from furrow.operators.columns import with_column_computed_once
from furrow.operators.scans import carry_forward
from furrow.plans.census.downloads import REPORTED_FIELDS, parse_header_layout
from furrow.runtime import materialize
from furrow.sources.csv_dialect import CsvDialect
from furrow.sources.csv_records import CsvRecords, fields_of
from furrow.sources.schemas import CENSUS_HEADERS
from furrow.sources.store import open_store

# Records of about this size or larger are validated in parts. Does not affect the report.
LARGE_FILE_BYTES = 1 << 22

# A record containing this field (case-insensitive) is a header.
_HEADER_MARKER = CENSUS_HEADERS["data_item"].lower()
# The year is not validated here, so it stays a string.
_COLUMNS = ["year_text" if name == "census_year" else name for name in CENSUS_HEADERS]


def _normalize_field_names(fields: Column) -> Column:
    return transform(fields, lambda name: lower(trim(name)))


def _with_header_layouts(records: DataFrame, fields: Column) -> DataFrame:
    """Parse each header into ``own_layout`` and forward-fill it to later records as ``layout``."""
    may_be_header = lower(replace("text", lit('"'))).contains(_HEADER_MARKER)
    field_names = when(may_be_header, _normalize_field_names(fields))
    layout = when(
        array_contains("names", _HEADER_MARKER), parse_header_layout(col("names"))
    )
    names_df = with_column_computed_once(
        records.select("record_no", "text"), "names", field_names
    )
    layouts_df = names_df.select("record_no", "text", layout.alias("own_layout"))
    return carry_forward(layouts_df, "own_layout", "record_no", "layout")


def _add_record_status(records: DataFrame, fields: Column) -> DataFrame:
    text = col("text")
    status = """CASE WHEN own_layout IS NOT NULL THEN 'header'
        WHEN size(fields) = layout.width THEN 'ok' ELSE 'bad' END"""
    positions = (col("layout.positions")[index] for index in range(len(_COLUMNS)))
    values = (
        when(col("status") == "ok", trim_to_null(get("fields", position)))
        for position in positions
    )
    return (
        with_column_computed_once(
            _with_header_layouts(records, fields), "fields", fields
        )
        .withColumn("status", expr(status))
        .select(
            "record_no",
            "status",
            size("fields").alias("field_count"),
            when(col("status") == "bad", text).alias("raw_text"),
            *(value.alias(name) for name, value in zip(_COLUMNS, values)),
        )
    )


def parse_and_validate_records(
    source: CsvRecords, long_record_bytes: int = LARGE_FILE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Parse and validate CSV records, returning all records and the raw text of the bad ones.

    Each record has a ``status``, a ``field_count`` and 21 census fields, which are populated only
    for ``ok`` records. The status is ``header`` for headers, ``ok`` if the field count matches the
    most recent header, and ``bad`` otherwise.

    An unclosed quote can turn the rest of the file into one record, so a long record's fields are
    counted per part and it is reassembled only if it is not bad. A bad record's ``raw_text`` is
    returned as one row, or as one row per ``part_no`` if the record is long.
    """

    def materialize_and_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        records = materialize(records)
        raw_texts = records.selectExpr("record_no", "raw_text", "1L AS part_no")
        return records.drop("raw_text"), raw_texts.dropna()

    long_records = source.long_records(long_record_bytes)
    fields = fields_of(col("text"), source.delimiter)
    if long_records.isEmpty():
        return materialize_and_split(_add_record_status(source.records(), fields))

    parts = source.parts(materialize(long_records))
    field_counts = parts.groupBy("record_no").agg(
        F.sum(size("fields")).cast("int").alias("field_count"),
        bool_or(
            array_contains(_normalize_field_names(col("fields")), _HEADER_MARKER)
        ).alias("is_header"),
    )
    field_counts = materialize(field_counts.filter("NOT is_header"))
    placeholders = field_counts.selectExpr("record_no", "string(NULL) AS text")
    layouts_df = _with_header_layouts(
        source.records(field_counts).select(*placeholders.columns).union(placeholders),
        fields,
    )
    mismatched_df = layouts_df.join(field_counts, "record_no").filter(
        "NOT field_count <=> layout.width"
    )
    bad_long_records = materialize(
        mismatched_df.selectExpr("record_no", "'bad' AS status", "field_count")
    )
    remaining_records = _add_record_status(source.records(bad_long_records), fields)
    records, raw_texts = materialize_and_split(
        remaining_records.unionByName(bad_long_records, allowMissingColumns=True)
    )
    bad_parts = parts.join(bad_long_records, "record_no", "left_semi").select(
        "record_no", "text", "part_no"
    )
    return records, raw_texts.union(bad_parts)


def import_bulk_csv(
    spark: SparkSession,
    download: str,
    output_dir: str | None = None,
    *,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Import a large, possibly malformed CSV file in parallel and report each record's status.

    Records are numbered in file order. They may span lines and contain stray quotes, and a new
    header may change the columns at any point. ``bulk_imported`` and ``bulk_quarantine``, which
    holds the number and raw text of each bad record, are replaced atomically. A bad record of
    several megabytes is quarantined in numbered parts.
    """
    records, quarantine = parse_and_validate_records(
        CsvRecords.read(spark, download, dialect)
    )
    open_store(spark, output_dir).save_all(
        {
            "bulk_imported": records.filter("status = 'ok'").select(
                "record_no", *_COLUMNS
            ),
            "bulk_quarantine": quarantine,
        }
    )
    return records.select(
        "record_no", "status", "field_count", "year_text", *REPORTED_FIELDS[1:]
    )
