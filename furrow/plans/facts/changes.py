"""Compare each county's facts between the two census years."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from furrow.operators.changes import period_change
from furrow.operators.columns import select_columns
from furrow.operators.ordering import top_k_per_group
from furrow.operators.reshape import suffix_measures
from furrow.plans.census.cleaning import NAME_KEY
from furrow.plans.facts.direct import (
    NAME_COMMODITY_KEY,
    join_reduced_sides,
    load_facts_from_combined,
    load_facts,
)
from furrow.plans.facts.integration import COUNTY_COMMODITY_KEY, FACT_TYPES
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.panel import load_weather
from furrow.runtime import run_concurrently
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables, Loader
from furrow.sources.store import TableStore, open_store, publish_transaction

TARGET = "value_change"
# Candidate explanatory variables for the value change. List order is the tie-breaker.
FACTOR_MEASURES = [
    "unemployment",
    "pop_density",
    "cldd",
    "htdd",
    "prcp",
    "tavg",
    "tmin",
    "tmax",
]
FACTORS = [f"{measure}_change" for measure in FACTOR_MEASURES]
CHANGES = [TARGET, *FACTORS]

_VALUE_CHANGE_NAMES = {"amount": TARGET}
_FACTOR_CHANGE_NAMES = dict(zip(FACTOR_MEASURES, FACTORS))
_PASSTHROUGH_COLUMNS = [
    "state_fips",
    "ag_district",
    "county_name",
    "latitude",
    "longitude",
    "subject",
]

CHANGE_COLUMNS = [*COUNTY_COMMODITY_KEY, *_PASSTHROUGH_COLUMNS, *CHANGES]
CHANGE_TYPES = {name: FACT_TYPES.get(name, "double") for name in CHANGE_COLUMNS}
# Columns used by the statistics and models.
ANALYSIS_COLUMNS = ["commodity", "fips", "state_fips", *CHANGES]


def build_change_table(facts: DataFrame, scope: Scope) -> DataFrame:
    """Compute the nine percentage changes for each county and commodity in both censuses."""
    commodity_facts = facts.dropna(subset=["commodity"])
    measures = _VALUE_CHANGE_NAMES | _FACTOR_CHANGE_NAMES
    return period_change(
        commodity_facts,
        COUNTY_COMMODITY_KEY,
        "census_year",
        *scope.years,
        measures,
        _PASSTHROUGH_COLUMNS,
    )


def load_changes(
    inputs: SourceTables,
    columns: Sequence[str] = ANALYSIS_COLUMNS,
    commodity: str | None = None,
    weather: Loader = load_weather,
) -> DataFrame:
    """Load selected columns of the :func:`build_change_table` result, for one or all commodities.

    Reads the scope's saved study if available, and otherwise computes from the sources. In that
    case, factor changes are computed once per county rather than per commodity, and the result is
    a join of two materialized tables. Either way, it is cheap to read repeatedly.
    """
    period_args = ("census_year", *inputs.scope.years)
    commodity_filter = (
        isnotnull("commodity") if commodity is None else col("commodity") == commodity
    )
    saved = inputs.saved("county_changes") if weather is load_weather else None
    if saved is not None:
        return select_columns(saved.filter(commodity_filter), columns)
    factors = {
        measure: name
        for measure, name in _FACTOR_CHANGE_NAMES.items()
        if name in columns
    }

    def compute_value_changes(lines: DataFrame) -> DataFrame:
        filtered = lines.filter(commodity_filter)
        passthrough = ["ag_district", "subject"]
        return period_change(
            filtered,
            NAME_COMMODITY_KEY,
            *period_args,
            _VALUE_CHANGE_NAMES,
            passthrough,
            "line_no",
        )

    def compute_factor_changes(county_measures: DataFrame) -> DataFrame:
        county_columns = [
            *NAME_KEY,
            "fips",
            "state_fips",
            "county_name",
            "latitude",
            "longitude",
        ]
        return period_change(county_measures, county_columns, *period_args, factors)

    weather_loader = weather if factors.keys() & set(WEATHER_COLUMNS) else None
    changes = join_reduced_sides(
        inputs,
        columns,
        NAME_KEY,
        compute_value_changes,
        compute_factor_changes,
        weather_loader,
    )
    if changes is None:
        changes = build_change_table(
            load_facts_from_combined(inputs).filter(commodity_filter), inputs.scope
        )
    return select_columns(changes, columns)


def county_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Compute the changes in value, demographics and weather per county and commodity.

    Changes are percentages in steps of 0.2. Saves ``county_changes`` for the maps and models.
    """
    changes = load_changes(SourceTables(spark, input_dir, scope), CHANGE_COLUMNS)
    return open_store(spark, output_dir).save(changes, "county_changes")


def facts_year_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Join the two censuses into a wide table, suffixing each of the nine measures with its year.

    Saves each year's facts as ``facts_<year>``, bucketed so that the join needs no shuffle.
    """
    measures = ["amount", "unemployment", "pop_density", *WEATHER_COLUMNS]
    inputs = SourceTables(spark, input_dir, scope)
    facts = load_facts(inputs, [*COUNTY_COMMODITY_KEY, "census_year", *measures])
    facts = facts.dropna(subset=["commodity"])

    def save_year_facts(store: TableStore, year: int) -> DataFrame:
        year_facts = suffix_measures(facts, measures, "census_year", year)
        saved = store.save_bucketed(year_facts, f"facts_{year}", COUNTY_COMMODITY_KEY)
        return saved.withColumn(f"in_{year}", lit(True))

    with publish_transaction(spark, output_dir) as store:
        base, current = run_concurrently(
            spark, *(partial(save_year_facts, store, y) for y in scope.years)
        )
    return base.join(current, COUNTY_COMMODITY_KEY, "full").selectExpr(
        *COUNTY_COMMODITY_KEY,
        *(f"in_{year} IS NOT NULL AS in_{year}" for year in scope.years),
        *(f"{measure}_{year}" for year in scope.years for measure in measures),
    )


def top_county_movers(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope(), count: int = 10
) -> DataFrame:
    """Return the counties with the largest value increases and decreases for each commodity."""
    output_columns = ["fips", "state_fips", "county_name", TARGET]
    changes = (
        load_changes(
            SourceTables(spark, input_dir, scope), ["commodity", *output_columns]
        )
        .filter(f"{TARGET} != 0")
        .selectExpr("*", f"IF({TARGET} > 0, 'rise', 'fall') AS direction")
    )
    top_changes = top_k_per_group(
        changes, count, [F.abs(TARGET).desc(), "fips"], ["commodity", "direction"]
    )
    return top_changes.select("commodity", "direction", "rank_no", *output_columns)
