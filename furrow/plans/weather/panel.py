"""Build the weather panel: one row per county and census year, with missing values imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from furrow.functions.numbers import round_measure
from furrow.operators.columns import null_count
from furrow.operators.filters import select_periods_with_fallback, filter_by_value
from furrow.operators.joins import filter_to_cohort
from furrow.operators.medians import impute_median
from furrow.operators.ordering import sort_rows
from furrow.operators.profiles import require_unique
from furrow.operators.reshape import pad_panel
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.responses import (
    parse_census_year_records,
    compute_station_means,
)
from furrow.runtime import run_concurrently, materialize, materialize_with_count
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.payloads import split_keys_by_outcome, get_latest_valid_responses
from furrow.sources.store import TableStore, publish_transaction


def _select_census_year_means(responses: DataFrame, scope: Scope) -> DataFrame:
    means = compute_station_means(responses)
    if not scope.weather_fallback:
        return means
    selected = select_periods_with_fallback(
        means, ["fips"], "census_year", scope.years, scope.fallback_years
    )
    is_base_fallback = col("census_year") == scope.fallback_years[0]
    mapped_year = when(is_base_fallback, scope.base_year).otherwise(scope.current_year)
    census_year = when(col("is_fallback"), mapped_year).otherwise(col("census_year"))
    return selected.withColumn("census_year", census_year).drop("is_fallback")


def _select_study_counties(
    counties: DataFrame, means: DataFrame, scope: Scope
) -> DataFrame:
    county_keys = counties.select("fips")
    cohort = filter_by_value(means, "census_year", scope.base_year)
    return (
        filter_to_cohort(county_keys, ["fips"], cohort)
        if scope.weather_cohort
        else county_keys
    )


def build_observed_panel(
    responses: DataFrame, counties: DataFrame, scope: Scope
) -> DataFrame:
    """Return unrounded means for every county and census year in scope, null where unobserved."""
    means = _select_census_year_means(responses, scope)
    return pad_panel(
        means,
        _select_study_counties(counties, means, scope),
        ["fips"],
        "census_year",
        scope.years,
    )


def impute_weather_panel(
    observed: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with each measure's median over both years, overall or per group, then round."""
    panel, row_count = materialize_with_count(
        observed.withColumn("filled_cells", null_count(WEATHER_COLUMNS))
    )
    imputed = impute_median(panel, WEATHER_COLUMNS, group_by, group_bound=row_count)
    return imputed.withColumns({name: round_measure(name) for name in WEATHER_COLUMNS})


def _load_parsed_responses(inputs: SourceTables) -> DataFrame:
    scope = inputs.scope
    responses = inputs.table("weather_responses", spread_out=True)
    years = scope.years + (scope.fallback_years if scope.weather_fallback else [])
    return parse_census_year_records(responses, years).select(
        "fips", "response_id", "results", "failure"
    )


def load_observed_weather(inputs: SourceTables) -> DataFrame:
    """Load each county's latest valid response and apply :func:`build_observed_panel`."""
    responses = get_latest_valid_responses(
        _load_parsed_responses(inputs), "fips", "response_id"
    )
    return build_observed_panel(responses, inputs.table("counties"), inputs.scope)


def load_weather(inputs: SourceTables) -> DataFrame:
    """Load observed weather from the source tables and apply :func:`impute_weather_panel`."""
    return impute_weather_panel(load_observed_weather(inputs))


def save_weather_panel(inputs: SourceTables, store: TableStore) -> DataFrame:
    """Save the counties with no valid response, then validate and save the panel.

    The panel must have exactly one row per county and census year.
    """
    scope = inputs.scope
    counties = inputs.table("counties")
    parsed = materialize(_load_parsed_responses(inputs))
    responses, failures = split_keys_by_outcome(counties, parsed, "fips", "response_id")
    panel, county_count, _ = run_concurrently(
        inputs.spark,
        lambda: impute_weather_panel(build_observed_panel(responses, counties, scope)),
        _select_study_counties(
            counties, _select_census_year_means(responses, scope), scope
        ).count,
        lambda: store.save(failures, "weather_failures"),
    )
    require_unique(
        panel, ["fips", "census_year"], expected=county_count * len(scope.years)
    )
    return store.save_csv(sort_rows(panel, ["census_year", "fips"]), "weather_panel")


def weather_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Build a complete, median-imputed panel by county and census year from the saved responses.

    Saves ``weather_panel`` as CSV, sorted by year and county, and ``weather_failures``.
    """
    with publish_transaction(spark, output_dir) as store:
        return save_weather_panel(SourceTables(spark, input_dir, scope), store)
