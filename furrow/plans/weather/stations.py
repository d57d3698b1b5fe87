"""Jobs for the secondary weather source, a feed of yearly readings per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from furrow.functions.text import extract_year
from furrow.operators.columns import null_count
from furrow.operators.filters import (
    drop_incomplete_rows,
    filter_by_allowed_values,
    select_periods_with_fallback,
    filter_by_value,
)
from furrow.operators.joins import filter_to_cohort, find_missing_entities
from furrow.operators.medians import impute_median
from furrow.operators.ordering import window_by
from furrow.operators.reshape import pad_panel, pivot_mean, union_with_source
from furrow.plans.weather.measures import DATATYPES, WEATHER_COLUMNS, unpivot_measures
from furrow.plans.weather.panel import load_observed_weather
from furrow.plans.weather.responses import weather_records
from furrow.runtime import materialize, materialize_with_count
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store


def compute_county_year_means(readings: DataFrame) -> DataFrame:
    """Compute each measure's unweighted mean per county and year, with reading and station counts."""
    with_year = readings.withColumn("obs_year", extract_year("obs_date"))
    valid_readings = drop_incomplete_rows(
        filter_by_allowed_values(with_year, {"datatype": DATATYPES}),
        ["fips", "obs_year", "reading"],
    )
    counts = [
        count("*").alias("reading_count"),
        count_distinct("station").alias("station_count"),
    ]
    return pivot_mean(
        valid_readings, ["fips", "obs_year"], "datatype", "reading", DATATYPES, counts
    )


def _load_means(inputs: SourceTables) -> DataFrame:
    return compute_county_year_means(inputs.table("station_readings")).select(
        "fips", "obs_year", *WEATHER_COLUMNS
    )


def _build_yearly_panel(means: DataFrame, inputs: SourceTables) -> DataFrame:
    counties = inputs.table("counties").select("fips", "state_fips")
    return pad_panel(means, counties, ["fips"], "obs_year", inputs.scope.span)


def station_weather_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the station feed per county and year, with one column per weather measure."""
    return compute_county_year_means(
        SourceTables(spark, input_dir).table("station_readings")
    )


def weather_fallback_years(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Select each county's census-year weather, falling back to adjacent years if both are missing.

    The fallback years are the year after the first census and the year before the second.
    """
    fallback_years = scope.fallback_years
    means = _load_means(SourceTables(spark, input_dir, scope))
    selected = select_periods_with_fallback(
        means, ["fips"], "obs_year", scope.years, fallback_years
    )
    base_obs_year = when(col("is_fallback"), fallback_years[0]).otherwise(
        scope.base_year
    )
    mapped_year = when(col("obs_year") == base_obs_year, scope.base_year)
    census_year = mapped_year.otherwise(scope.current_year).alias("census_year")
    return selected.select(
        "fips", census_year, "obs_year", "is_fallback", *WEATHER_COLUMNS
    )


def weather_base_cohort(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Restrict the census-year weather to the counties that were observed in the base year."""
    means = filter_by_allowed_values(
        _load_means(SourceTables(spark, input_dir, scope)), {"obs_year": scope.years}
    )
    means = materialize(means)
    cohort = filter_to_cohort(
        means, ["fips"], filter_by_value(means, "obs_year", scope.base_year)
    )
    in_both_years = count("*").over(window_by(["fips"])) == len(scope.years)
    return cohort.select(
        "fips", "obs_year", in_both_years.alias("in_both_years"), *WEATHER_COLUMNS
    )


def weather_coverage_gaps(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Find county-years with any missing measures, from the base year through the current year."""
    inputs = SourceTables(spark, input_dir, scope)
    means = materialize(_load_means(inputs))
    unobserved = find_missing_entities(inputs.table("counties"), means, ["fips"])
    missing_codes = [when(isnull(name), code) for code, name in DATATYPES.items()]
    return (
        _build_yearly_panel(means, inputs)
        .filter(null_count(WEATHER_COLUMNS) > 0)
        .join(unobserved.selectExpr("fips", "true AS unobserved"), "fips", "left")
        .select(
            "fips",
            "obs_year",
            "state_fips",
            null_count(WEATHER_COLUMNS).alias("missing_count"),
            concat_ws(" ", *missing_codes).alias("missing_measures"),
            isnotnull("unobserved").alias("never_observed"),
        )
    )


def weather_state_median_fill(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Build a yearly county panel, imputing nulls with the exact median per state and year."""
    inputs = SourceTables(spark, input_dir, scope)
    panel = _build_yearly_panel(_load_means(inputs), inputs).withColumn(
        "gaps", null_count(WEATHER_COLUMNS)
    )
    panel, row_count = materialize_with_count(panel)
    county_count = row_count // len(scope.span)
    imputed = impute_median(
        panel, WEATHER_COLUMNS, ["state_fips", "obs_year"], group_bound=county_count
    )
    filled_cells = (col("gaps") - null_count(WEATHER_COLUMNS)).alias("filled_cells")
    return imputed.select(
        "fips", "obs_year", "state_fips", *WEATHER_COLUMNS, filled_cells
    )


def approx_weather_medians(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Estimate each measure's median over both census years in one pass with bounded-size sketches."""
    means = filter_by_allowed_values(
        _load_means(SourceTables(spark, input_dir, scope)), {"obs_year": scope.years}
    )
    summaries = [
        struct(
            lit(code).alias("datatype"),
            count(name).alias("n"),
            count_if(isnull(name)).alias("missing_count"),
            percentile_approx(name, 0.5, 10_000).alias("median_estimate"),
        )
        for code, name in DATATYPES.items()
    ]
    return means.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def weather_feeds_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both weather sources and save them as ``weather_archive``, partitioned by year."""
    readings = SourceTables(spark, input_dir).table("station_readings")
    feeds = {
        "response": weather_records(spark, input_dir),
        "station": readings.withColumn("obs_year", extract_year("obs_date")),
    }
    archive = union_with_source(feeds, "feed").select(
        "feed",
        "fips",
        "obs_year",
        "datatype",
        "station",
        "reading",
        "response_id",
        "sent_at",
    )
    store = open_store(spark, output_dir)
    return store.split_by_value(archive, "obs_year", "weather_archive", few_values=True)


def weather_feed_agreement(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Evaluate whether the station feed could impute missing panel values better than the median.

    Per census year and measure, ``bias`` and ``rmse`` compare the feed with the responses over the
    ``shared`` counties, and ``spread`` is the RMSE of the best constant predictor for those counties.
    ``gaps`` counts the panel's missing values, and ``fillable`` counts those the feed has a mean for.
    """
    inputs = SourceTables(spark, input_dir, scope)
    station_means = _load_means(inputs).withColumnRenamed("obs_year", "census_year")
    joined = unpivot_measures(load_observed_weather(inputs), "response").join(
        unpivot_measures(station_means, "station"),
        ["fips", "census_year", "datatype"],
        "left",
    )
    metrics = [
        "count(station - response) AS shared",
        "avg(station - response) AS bias",
        "sqrt(avg(pow(station - response, 2))) AS rmse",
        "stddev_pop(nvl2(station, response, NULL)) AS spread",
        "count_if(response IS NULL) AS gaps",
        "count_if(response IS NULL AND station IS NOT NULL) AS fillable",
    ]
    return joined.groupBy("census_year", "datatype").agg(*map(expr, metrics))
