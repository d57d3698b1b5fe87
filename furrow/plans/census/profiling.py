"""Profile the raw extract: frequencies, suppression, value ranges and misspelled counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, element_at, lit
from pyspark.sql.types import StringType

from furrow.operators.columns import get_columns_of_type, select_columns
from furrow.operators.filters import drop_incomplete_rows, is_marker
from furrow.operators.joins import find_missing_entities
from furrow.operators.ordering import deduplicate_by_key
from furrow.operators.profiles import unpivot_non_empty_values, frequency_tables
from furrow.operators.sketches import frequent_values, sketch_distinct, approx_quantiles
from furrow.operators.spelling import fuzzy_match_names
from furrow.plans.census.cleaning import (
    NAME_KEY,
    NEAR_ZERO,
    WITHHELD,
    build_county_lookup,
    parse_census_lines,
    drop_suppressed,
    value_status,
)
from furrow.runtime import materialize
from furrow.sources.inputs import SourceTables

PERCENTILES = [5, 25, 50, 75, 95]


def census_frequency_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count frequencies in unsuppressed rows for the year and string columns except ``value_text``."""
    census = drop_suppressed(SourceTables(spark, input_dir).table("census_raw"))
    census = select_columns(census, drop=["value_text"])
    return frequency_tables(
        census, ["census_year", *get_columns_of_type(census, StringType)]
    )


def suppression_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count withheld, near-zero and unusable values per year, state and commodity."""
    lines = parse_census_lines(SourceTables(spark, input_dir).table("census_raw"))
    is_unusable = value_status(col("amount")).isin("blank", "unreadable")
    return (
        lines.groupBy("census_year", "state_key", "commodity")
        .agg(
            count("*").alias("row_count"),
            count_if(is_marker("value_text", [WITHHELD])).alias("withheld_count"),
            count_if(is_marker("value_text", [NEAR_ZERO])).alias("near_zero_count"),
            count_if(is_unusable).alias("unusable_count"),
        )
        .selectExpr(
            "*",
            "100 * (withheld_count + near_zero_count) / row_count AS suppressed_pct",
        )
    )


def county_name_repair(
    spark: SparkSession, input_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """List unmatched census county names with their closest fuzzy match in the same state.

    Candidates are ranked by edit distance, then lowest FIPS code; ``tied_candidates`` is the
    number of counties at the minimum distance.
    """
    inputs = SourceTables(spark, input_dir)
    county_lookup = (
        build_county_lookup(inputs.table("counties"))
        .groupBy(*NAME_KEY)
        .agg(F.min("fips").alias("fips"), count("*").alias("namesakes"))
    )
    # Materialize the counts, or Spark pushes the join below the aggregation, onto every census row.
    name_counts = materialize(
        parse_census_lines(inputs.table("census_raw")).groupBy(*NAME_KEY).count()
    )
    unmatched = materialize(
        find_missing_entities(
            drop_incomplete_rows(name_counts, NAME_KEY), county_lookup, NAME_KEY
        )
    )
    candidates = (
        fuzzy_match_names(
            unmatched, county_lookup, "county_key", ["state_key"], max_edits
        )
        .join(
            county_lookup.withColumnRenamed("county_key", "known_name"),
            ["state_key", "known_name"],
        )
        .groupBy(*NAME_KEY, "edits")
        .agg(F.min("fips").alias("suggested_fips"), F.sum("namesakes").alias("ties"))
    )
    return unmatched.join(
        deduplicate_by_key(candidates, NAME_KEY, ["edits"]), NAME_KEY, "left"
    ).selectExpr(
        *NAME_KEY,
        "count AS row_count",
        "suggested_fips",
        "edits",
        "nvl(ties, 0) AS tied_candidates",
    )


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute five approximate percentiles of the amount per year, commodity and unit."""
    group_keys = ["census_year", "commodity", "unit"]
    lines = parse_census_lines(SourceTables(spark, input_dir).table("census_raw"))
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = approx_quantiles(
        drop_incomplete_rows(lines, group_keys),
        "amount",
        probabilities,
        group_keys,
        2e-4,
    )
    pct = element_at(lit(PERCENTILES), col("quantile_no")).alias("pct")
    return quantiles.select(*group_keys, pct, "n", "estimate")


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct county, item and cell counts per year, by state and overall."""
    lines = parse_census_lines(SourceTables(spark, input_dir).table("census_raw"))
    distinct_keys = {
        "county_estimate": NAME_KEY,
        "item_estimate": ["data_item"],
        "cell_estimate": [*NAME_KEY, "data_item"],
    }
    complete_lines = drop_incomplete_rows(lines, ["census_year", "state_key"])
    return sketch_distinct(
        complete_lines, distinct_keys, ["census_year"], rollup="state_key"
    )


def approx_frequent_values(
    spark: SparkSession, input_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find frequent values, items and county names without building full frequency tables."""
    census = SourceTables(spark, input_dir).table("census_raw")
    entries = unpivot_non_empty_values(
        census, ["value_text", "data_item", "county_name"]
    )
    return frequent_values(entries, "entry", ["column_name"], share)
