"""Build facts directly from the sources, for jobs that need neither combined rows nor duplicates.

The first combined row for a fact key is its first census line joined to its county's first
indicator lines. The census and county tables can therefore be reduced independently, in parallel,
before the join. The census is scanned once and pre-aggregated before its only shuffle, which also
mitigates county skew, and the join between the two materialized sides has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.descriptors import DOLLAR
from furrow.functions.numbers import safe_ratio
from furrow.functions.text import normalize_key
from furrow.operators.columns import select_columns
from furrow.operators.filters import filter_by_value
from furrow.operators.ordering import deduplicate_by_key, deduplicate_by_min
from furrow.operators.reshape import pivot_first, union_with_source
from furrow.plans.census.cleaning import NAME_KEY, build_county_lookup
from furrow.plans.facts.integration import (
    AREA_KEY,
    COUNTY_YEAR_KEY,
    FACT_KEY,
    NAME_YEAR_KEY,
    ROW_ORDER,
    select_dollar_rows,
    load_combined,
    load_census_lines,
    with_state_code,
)
from furrow.plans.lookups.indicators import load_indicators
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.panel import load_weather
from furrow.runtime import materialize
from furrow.sources.inputs import SourceTables, Loader
from furrow.sources.schemas import INDICATORS

# The county comes first because Spark sorts fastest when the leading key has high cardinality.
NAME_COMMODITY_KEY = ["county_key", "state_key", "commodity"]

Reduction = Callable[[DataFrame], DataFrame]


def load_deduplicated_demographics(inputs: SourceTables) -> DataFrame:
    """Load demographics per county name and year, using the lowest FIPS and first indicator lines."""
    panel = union_with_source(load_indicators(inputs), "indicator")
    lines = panel.withColumn("county_key", normalize_key("county_name"))
    group_keys = [*AREA_KEY, "census_year"]
    estimates = pivot_first(
        lines, group_keys, "indicator", list(INDICATORS), ["estimate"], "line_no"
    )
    county_lookup = build_county_lookup(inputs.table("counties"))
    unique_counties = deduplicate_by_min(
        county_lookup, [*NAME_KEY, "state_fips"], "fips"
    )
    return (
        with_state_code(unique_counties, inputs.table("state_codes"))
        .join(estimates.toDF(*group_keys, *INDICATORS), AREA_KEY)
        .withColumn("pop_density", safe_ratio("population", "sqmi"))
    )


def _materialize_demographics(inputs: SourceTables) -> DataFrame:
    return materialize(load_deduplicated_demographics(inputs))


def _states_have_one_name(inputs: SourceTables) -> bool:
    by_state = build_county_lookup(inputs.table("counties")).groupBy("state_fips")
    name_checks = by_state.agg(expr("min(state_key) < max(state_key) AS several"))
    return name_checks.filter("several").isEmpty()


def join_reduced_sides(
    inputs: SourceTables,
    columns: Sequence[str],
    keys: Sequence[str],
    reduce_lines: Reduction,
    reduce_conditions: Reduction,
    weather: Loader | None,
) -> DataFrame | None:
    """Reduce and materialize the dollar lines and the yearly county measures, then join them.

    Only the requested ``columns`` are computed. Joining a full weather panel neither drops nor
    duplicates a county, so it can be skipped. Returns ``None`` if the panel is filtered to a cohort,
    or if the county lookup has multiple spellings of a state, because lines with different names
    then map to the same fact key.
    """
    if inputs.scope.weather_cohort or not _states_have_one_name(inputs):
        return None

    def prune_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            select_columns(df, [c for c in df.columns if c in {*keys, *columns}])
        )

    def load_census_side(inputs: SourceTables) -> DataFrame:
        return prune_and_materialize(
            reduce_lines(filter_by_value(load_census_lines(inputs), "unit", DOLLAR))
        )

    def load_county_side(inputs: SourceTables) -> DataFrame:
        if weather is None:
            return prune_and_materialize(
                reduce_conditions(load_deduplicated_demographics(inputs))
            )
        demographics, panel = inputs.load_all(_materialize_demographics, weather)
        return prune_and_materialize(
            reduce_conditions(demographics.join(panel, COUNTY_YEAR_KEY))
        )

    lines, county_measures = inputs.load_all(load_census_side, load_county_side)
    return select_columns(lines.join(county_measures, list(keys)), columns)


def load_facts_from_combined(inputs: SourceTables) -> DataFrame:
    """Build the facts by deduplicating all combined rows, which is correct for any county lookup."""
    return materialize(
        deduplicate_by_key(
            select_dollar_rows(load_combined(inputs)), FACT_KEY, ROW_ORDER
        )
    )


def load_facts(inputs: SourceTables, columns: Sequence[str]) -> DataFrame:
    """Load selected columns of the fact table, which may include each fact's ``data_item``."""
    saved = inputs.saved("dollar_facts")
    if saved is not None and set(columns) <= set(saved.columns):
        return select_columns(saved, columns)
    facts = join_reduced_sides(
        inputs,
        columns,
        NAME_YEAR_KEY,
        reduce_lines=lambda lines: deduplicate_by_min(
            lines, [*NAME_COMMODITY_KEY, "census_year"], "line_no"
        ),
        reduce_conditions=lambda county_measures: county_measures,
        weather=load_weather if set(columns) & set(WEATHER_COLUMNS) else None,
    )
    return (
        select_columns(load_facts_from_combined(inputs), columns)
        if facts is None
        else facts
    )
