"""Parse and normalize the census extract's values, items and county names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim, when

from furrow.functions.descriptors import parse_descriptor, extract_subject, extract_unit
from furrow.functions.numbers import parse_number
from furrow.functions.text import normalize_key, trim_to_null
from furrow.operators.columns import select_columns
from furrow.operators.filters import (
    filter_by_allowed_values,
    is_marker,
    split_by_markers,
)
from furrow.operators.joins import join_on_keys
from furrow.operators.labels import apply_with_encoded_labels
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store

# Markers published in place of a value that is withheld or nearly zero.
WITHHELD = "(D)"
NEAR_ZERO = "(Z)"
SUPPRESSION_MARKERS = (WITHHELD, NEAR_ZERO)

# The census has no county code, so the normalized state and county names are the join key.
NAME_KEY = ["state_key", "county_key"]

CLEAN_COLUMNS = [
    "line_no",
    "fips",
    "census_year",
    "state_fips",
    "county_name",
    "ag_district",
    "commodity",
    "data_item",
    "subject",
    "unit",
    "amount",
    "cv_text",
    "sqmi",
    "latitude",
    "longitude",
]

_ITEM_COLUMNS = ["commodity", "data_item"]


def normalized_name_keys() -> dict[str, Column]:
    """Return the normalized state and county join keys, for use with ``withColumns``."""
    return {
        "state_key": normalize_key("state_name"),
        "county_key": normalize_key("county_name"),
    }


def value_status(amount: Column) -> Column:
    """Classify ``value_text`` as ``suppressed``, ``number``, ``unreadable`` or ``blank``."""
    return (
        when(is_marker("value_text", SUPPRESSION_MARKERS), "suppressed")
        .when(amount.isNotNull(), "number")
        .when(trim("value_text") != "", "unreadable")
        .otherwise("blank")
    )


def drop_suppressed(census: DataFrame) -> DataFrame:
    """Drop rows whose value is a suppression marker."""
    return split_by_markers(census, "value_text", SUPPRESSION_MARKERS)[0]


def filter_county_totals(census: DataFrame) -> DataFrame:
    """Keep county-level totals, excluding postal areas and breakdowns by farm type."""
    return filter_by_allowed_values(
        census, {"geo_level": ["COUNTY"], "domain_name": ["TOTAL"]}
    )


def _parse_item_columns() -> dict[str, Column]:
    parsed_cols = {
        "subject": extract_subject("data_item"),
        "unit": extract_unit("data_item"),
    }
    return parsed_cols | {name: trim_to_null(name) for name in _ITEM_COLUMNS}


def _normalize_census_rows(census: DataFrame, **extra_cols: Column) -> DataFrame:
    trimmed_cols = {name: trim_to_null(name) for name in ("ag_district", "cv_text")}
    parsed_cols = extra_cols | {"amount": parse_number("value_text")}
    return census.withColumns(normalized_name_keys() | parsed_cols | trimmed_cols).drop(
        "state_name", "county_name"
    )


def parse_census_lines(census: DataFrame) -> DataFrame:
    """Replace state and county names with join keys, trim text, and parse subject, unit and amount."""
    return _normalize_census_rows(census, **_parse_item_columns())


def build_county_lookup(counties: DataFrame) -> DataFrame:
    """Build a lookup table of county attributes, keyed by normalized state and county name."""
    return counties.withColumns(normalized_name_keys()).selectExpr(
        *NAME_KEY,
        "fips",
        "state_fips",
        "trim(county_name) AS county_name",
        "sqmi",
        "centroid_y AS latitude",
        "centroid_x AS longitude",
    )


def attach_counties(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Join county attributes on :data:`NAME_KEY`.

    Unmatched rows are dropped, and an ambiguous name produces one row per matching county.
    """
    return join_on_keys(lines, build_county_lookup(counties), NAME_KEY)


def build_cleaning_tables(
    census: DataFrame, counties: DataFrame
) -> dict[str, DataFrame]:
    """Return the cleaned census and its suppressed rows, keyed by table name."""
    unsuppressed_df, suppressed_df = split_by_markers(
        census, "value_text", SUPPRESSION_MARKERS
    )
    join_counties = partial(attach_counties, counties=counties)
    joined_df = apply_with_encoded_labels(
        _normalize_census_rows(unsuppressed_df), _ITEM_COLUMNS, join_counties
    )
    clean_df = select_columns(
        joined_df.withColumns(_parse_item_columns()), CLEAN_COLUMNS
    )
    return {"census_clean": clean_df, "census_suppressed": suppressed_df}


def census_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Parse the extract's values and items, split out suppressed rows and join county attributes.

    Saves ``census_clean`` and ``census_suppressed``. Unparseable values get a null amount.
    """
    inputs = SourceTables(spark, input_dir, scope)
    tables = build_cleaning_tables(inputs.table("census_raw"), inputs.table("counties"))
    return open_store(spark, output_dir).save_all(tables)["census_clean"]


def census_value_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each line's value as a number, flagging suppressed, blank and unparseable values."""
    census = SourceTables(spark, input_dir).table("census_raw")
    return census.withColumn("amount", parse_number("value_text")).select(
        "line_no", value_status(col("amount")).alias("status"), "amount"
    )


def data_item_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each distinct item description into subject, measure, qualifier and unit."""
    census = (
        SourceTables(spark, input_dir).table("census_raw").dropna(subset=["data_item"])
    )
    descriptor_cols = parse_descriptor("data_item")
    items = census.groupBy("data_item").agg(count("*").alias("row_count"))
    return items.withColumns(descriptor_cols).select(
        "data_item", *descriptor_cols, "row_count"
    )
