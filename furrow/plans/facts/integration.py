"""Join the census to demographics and weather, and deduplicate to one dollar amount per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from furrow.errors import DataCheckError
from furrow.functions.descriptors import DOLLAR
from furrow.functions.numbers import safe_ratio
from furrow.functions.text import normalize_key
from furrow.operators.columns import select_columns
from furrow.operators.filters import filter_by_allowed_values, filter_by_value
from furrow.operators.joins import join_indicators, join_on_keys
from furrow.operators.ordering import dedup_first
from furrow.operators.reshape import cross_join_periods, union_with_source
from furrow.plans.census.cleaning import (
    NAME_KEY,
    build_county_lookup,
    parse_census_lines,
    drop_suppressed,
)
from furrow.plans.lookups.indicators import load_indicators
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.panel import load_weather, save_weather_panel
from furrow.runtime import run_concurrently, materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables, Loader
from furrow.sources.schemas import INDICATORS
from furrow.sources.store import TableStore, open_store, publish_transaction

COUNTY_YEAR_KEY = ["fips", "census_year"]
COUNTY_COMMODITY_KEY = ["fips", "commodity"]
NAME_YEAR_KEY = [*NAME_KEY, "census_year"]
STATE_COUNTY_KEY = ["state_fips", "county_key"]
AREA_KEY = ["state_code", "county_key"]
# Unique key of a combined row, and the sort order that decides which duplicate becomes the fact.
ROW_ORDER = ["line_no", "fips", "population_line", "unemployment_line"]
# The key excludes data_item: a commodity's first dollar item represents all of its items.
FACT_KEY = ["census_year", "state_fips", "county_key", "commodity"]

COMBINED_COLUMNS = [
    *ROW_ORDER,
    "census_year",
    "state_fips",
    "county_name",
    "ag_district",
    "commodity",
    "subject",
    "unit",
    "amount",
    "cv_text",
    "sqmi",
    "latitude",
    "longitude",
    "population",
    "unemployment",
    *WEATHER_COLUMNS,
]
FACT_TYPES = {
    "census_year": "int",
    "fips": "bigint",
    "commodity": "string",
    "line_no": "bigint",
    **dict.fromkeys(
        ["state_fips", "county_name", "ag_district", "subject", "cv_text"], "string"
    ),
    **dict.fromkeys(
        ["amount", "latitude", "longitude", "unemployment", "pop_density"], "double"
    ),
    **dict.fromkeys(WEATHER_COLUMNS, "double"),
}
FACT_COLUMNS = list(FACT_TYPES)


def with_state_code(counties: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add the two-letter state code used by the indicator files."""
    return counties.join(state_codes.select("state_fips", "state_code"), "state_fips")


def join_county_demographics(
    counties: DataFrame, state_codes: DataFrame, panel: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Join counties to the indicator panel on state, county name and year.

    A county must have a match for every indicator, and duplicate names produce one row per match.
    Joining at county level first means that the much larger census needs only a single join.
    """
    lines = panel.withColumn("county_key", normalize_key("county_name"))
    indicators = [
        filter_by_value(lines, "indicator", name).selectExpr(
            *AREA_KEY, "census_year", f"line_no AS {name}_line", f"estimate AS {name}"
        )
        for name in INDICATORS
    ]
    county_lookup = with_state_code(build_county_lookup(counties), state_codes)
    county_years = cross_join_periods(county_lookup, "census_year", years)
    return join_indicators(county_years, indicators, AREA_KEY, "census_year")


def enrich_census_lines(
    lines: DataFrame,
    demographics: DataFrame,
    weather: DataFrame,
    keys: Sequence[str] = NAME_YEAR_KEY,
) -> DataFrame:
    """Enrich census lines with the demographics and weather for their county and year.

    The county side is materialized first, so the census is shuffled only if that side is too large
    to broadcast.
    """
    return join_on_keys(
        lines, materialize(join_on_keys(demographics, weather, COUNTY_YEAR_KEY)), keys
    )


def select_dollar_rows(combined: DataFrame) -> DataFrame:
    """Filter combined rows to dollar amounts and add ``county_key`` and ``pop_density``."""
    return filter_by_value(combined, "unit", DOLLAR).withColumns(
        {
            "county_key": lower("county_name"),
            "pop_density": safe_ratio("population", "sqmi"),
        }
    )


def load_census_lines(inputs: SourceTables) -> DataFrame:
    """Load and parse the unsuppressed census lines for the two census years."""
    census = filter_by_allowed_values(
        inputs.table("census_raw"), {"census_year": inputs.scope.years}
    )
    return parse_census_lines(drop_suppressed(census))


def load_demographics(inputs: SourceTables) -> DataFrame:
    """Build demographics from the source tables with :func:`join_county_demographics`."""
    panel = union_with_source(load_indicators(inputs), "indicator")
    counties = inputs.table("counties")
    state_codes = inputs.table("state_codes")
    return join_county_demographics(counties, state_codes, panel, inputs.scope.years)


def load_combined(inputs: SourceTables, weather: Loader = load_weather) -> DataFrame:
    """Load both years' unsuppressed census lines, enriched with county demographics and weather."""
    return enrich_census_lines(
        *inputs.load_all(load_census_lines, load_demographics, weather)
    )


def save_facts(combined: DataFrame, store: TableStore) -> DataFrame:
    """Save the facts and duplicate dollar rows in one transaction if their row counts reconcile.

    Input, fact and duplicate rows are counted on write, so the check needs no extra scan. Facts are
    bucketed so that the two years of a county and commodity can be joined without a shuffle. Rows
    stay clustered by county throughout, so the repeated county measures compress well.
    """
    temp_store = replace(open_store(store.spark, None), counts_rows=True)
    dollar_rows = temp_store.save(
        select_columns(filter_by_value(combined, "unit", DOLLAR), COMBINED_COLUMNS),
        "all",
    )
    deduplicated, duplicates = dedup_first(
        select_dollar_rows(dollar_rows), FACT_KEY, ROW_ORDER, STATE_COUNTY_KEY
    )
    deduplicated, duplicates = select_columns(
        deduplicated, FACT_COLUMNS
    ), select_columns(duplicates, COMBINED_COLUMNS)
    with replace(store, counts_rows=True).transaction() as staged:
        facts, _ = run_concurrently(
            store.spark,
            lambda: staged.save_bucketed(deduplicated, "dollar_facts", ["fips"]),
            lambda: staged.save(duplicates, "dollar_duplicates"),
        )
        written_counts = [
            staged.notes_of(name)["rows"]
            for name in ("dollar_facts", "dollar_duplicates")
        ]
        if sum(written_counts) != (expected := temp_store.notes_of("all")["rows"]):
            raise DataCheckError(
                f"the kept and displaced rows are {written_counts}, of {expected} in all"
            )
    return facts


def census_combined(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Enrich every cleaned census row with its county's population, unemployment and weather.

    Saves ``census_combined`` in the same transaction as ``weather_panel``, whose CSV supplies the
    weather columns.
    """
    inputs = SourceTables(spark, input_dir, scope)
    with publish_transaction(spark, output_dir) as store:
        combined = load_combined(
            inputs, weather=partial(save_weather_panel, store=store)
        )
        return store.save(select_columns(combined, COMBINED_COLUMNS), "census_combined")


def dollar_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Build the fact table: one dollar amount per year, county and commodity.

    Saves ``dollar_facts``, and the remaining dollar rows as ``dollar_duplicates``.
    """
    return save_facts(
        load_combined(SourceTables(spark, input_dir, scope)),
        open_store(spark, output_dir),
    )
