"""County-level analyses of individual data items that need no demographic or weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.functions.descriptors import DOLLAR
from furrow.operators.changes import pair_periods, rounded_change
from furrow.operators.filters import (
    drop_incomplete_rows,
    split_by_markers,
    filter_by_value,
)
from furrow.operators.fixed_effects import estimate_two_way_fixed_effects
from furrow.operators.ordering import deduplicate_by_key
from furrow.operators.summaries import concat_distinct_values
from furrow.plans.census.cleaning import (
    NAME_KEY,
    NEAR_ZERO,
    attach_counties,
    filter_county_totals,
    parse_census_lines,
    drop_suppressed,
)
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables

# Number of years between consecutive censuses.
CENSUS_INTERVAL_YEARS = 5


def _deduplicate_items(lines: DataFrame) -> DataFrame:
    """Keep the first line for each county name, item and year."""
    complete_lines = drop_incomplete_rows(lines, ["census_year", "data_item"])
    return deduplicate_by_key(
        complete_lines, [*NAME_KEY, "data_item", "census_year"], ["line_no"]
    )


def county_commodity_lists(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """List the commodities that each county reports in each year, sorted and joined by ``|``."""
    inputs = SourceTables(spark, input_dir, scope)
    lines = parse_census_lines(drop_suppressed(inputs.table("census_raw")))
    complete_lines = drop_incomplete_rows(lines, ["census_year", "commodity"])
    commodity_lists = concat_distinct_values(
        complete_lines, "commodity", "|", [*NAME_KEY, "census_year"]
    )
    return attach_counties(commodity_lists, inputs.table("counties")).selectExpr(
        "fips", "census_year", "listing AS commodities", "list_size AS commodity_count"
    )


def item_interval_changes(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compute the change per county and item between consecutive censuses, for all units."""
    inputs = SourceTables(spark, input_dir, scope)
    census = filter_by_value(
        filter_county_totals(inputs.table("census_raw")), "program_name", "CENSUS"
    )
    items = _deduplicate_items(parse_census_lines(drop_suppressed(census)))
    item_key = [*NAME_KEY, "data_item"]
    pairs = pair_periods(
        items, item_key, "census_year", CENSUS_INTERVAL_YEARS, ["amount"]
    )
    return attach_counties(pairs, inputs.table("counties")).select(
        "fips",
        "data_item",
        col("census_year").alias("base_year"),
        "unit",
        col("amount").alias("base_amount"),
        col("later.amount").alias("next_amount"),
        rounded_change("amount", "later.amount").alias("value_change"),
    )


def withheld_amount_estimates(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Impute withheld and unparseable dollar amounts to estimate how much totals are understated.

    Each year's positive amounts are modelled as a county effect times an item effect. A missing
    amount gets no estimate unless its county and item are connected through such observations.
    """
    inputs = SourceTables(spark, input_dir, scope)
    census, _ = split_by_markers(
        filter_county_totals(inputs.table("census_raw")), "value_text", [NEAR_ZERO]
    )
    items = _deduplicate_items(
        filter_by_value(parse_census_lines(census), "unit", DOLLAR)
    )
    positive_or_missing = items.filter("amount IS NULL OR amount > 0")
    cells = attach_counties(positive_or_missing, inputs.table("counties"))
    log_amounts = cells.selectExpr(
        "census_year", "fips", "data_item", "ln(amount) AS log_amount"
    )
    return estimate_two_way_fixed_effects(
        log_amounts, "fips", "data_item", "log_amount", ["census_year"]
    ).selectExpr(
        "census_year",
        "fips",
        "data_item",
        "known_cells AS county_rows",
        "exp(estimate) AS estimate",
    )
