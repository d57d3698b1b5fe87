"""Restate the weather joined to the census as retried responses and station readings arrive.

The census is published once and is by far the larger table, while the weather changes often. The
census is therefore bucketed by county and year once, so each restatement shuffles only the weather.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from furrow.operators.columns import null_count
from furrow.plans.census.cleaning import attach_counties
from furrow.plans.facts.integration import COUNTY_YEAR_KEY, load_census_lines
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.panel import impute_weather_panel, load_observed_weather
from furrow.plans.weather.stations import compute_county_year_means
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.salted import SaltedTable
from furrow.sources.store import open_store

_CENSUS_SOURCES = ["census_raw", "counties", "state_codes"]
_LINE_COLUMNS = [
    "line_no",
    *COUNTY_YEAR_KEY,
    "state_fips",
    "commodity",
    "data_item",
    "unit",
    "amount",
]


def merge_weather_sources(observed: DataFrame, readings: DataFrame) -> DataFrame:
    """Build a complete panel from response means, falling back to station means, then the median.

    ``station_cells`` counts each row's station values and ``filled_cells`` its imputed medians.
    """
    station_means = compute_county_year_means(readings).select(
        "fips",
        col("obs_year").alias("census_year"),
        struct(*WEATHER_COLUMNS).alias("stations"),
    )
    joined = observed.join(station_means, COUNTY_YEAR_KEY, "left").withColumn(
        "gaps", null_count(WEATHER_COLUMNS)
    )
    merged = joined.withColumns(
        {name: coalesce(name, f"stations.{name}") for name in WEATHER_COLUMNS}
    )
    station_cells = (col("gaps") - null_count(WEATHER_COLUMNS)).alias("station_cells")
    return impute_weather_panel(
        merged.select(*COUNTY_YEAR_KEY, *WEATHER_COLUMNS, station_cells)
    )


def _load_merged_weather(inputs: SourceTables) -> DataFrame:
    return merge_weather_sources(
        load_observed_weather(inputs), inputs.table("station_readings")
    )


def _ensure_bucketed_census(census: SaltedTable, inputs: SourceTables) -> None:
    if not census.store.has(census.name):
        census_df = attach_counties(load_census_lines(inputs), inputs.table("counties"))
        census.save(census_df.select(*_LINE_COLUMNS), COUNTY_YEAR_KEY, salt=["line_no"])


def census_weather_restatement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Join both years' cleaned census rows to the latest county weather from both feeds.

    Saves ``census_by_county`` and ``restated_weather``, and returns their shuffle-free join. If the
    census extract and counties are unchanged, a rerun writes only the weather.
    """
    inputs = SourceTables(spark, input_dir, scope)
    store = open_store(spark, output_dir, inputs.fingerprint(_CENSUS_SOURCES))
    with store.transaction() as staging_store:
        census = SaltedTable(staging_store, "census_by_county")
        weather, _ = inputs.load_all(
            _load_merged_weather, partial(_ensure_bucketed_census, census)
        )
        census.save_partner(weather, "restated_weather")
    return census.join("restated_weather").select(
        *_LINE_COLUMNS, *WEATHER_COLUMNS, "station_cells", "filled_cells"
    )
