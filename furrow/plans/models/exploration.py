"""Exploratory analysis of changes per commodity: summary statistics, plots and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, expr

from furrow.operators import correlation
from furrow.operators.correlation import (
    correlation_matrix,
    describe_columns,
    pairwise_correlations,
    build_scatter_pairs,
)
from furrow.operators.reshape import pivot_first
from furrow.operators.sampling import bootstrap_correlations, sample_per_group
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET, load_changes
from furrow.plans.weather.measures import WEATHER_COLUMNS
from furrow.plans.weather.panel import impute_weather_panel, load_observed_weather
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables

COMMODITY_KEY = ["commodity"]


def change_summary_stats(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compute summary statistics for the nine percentage changes per commodity."""
    return describe_columns(
        load_changes(SourceTables(spark, input_dir, scope)), CHANGES, COMMODITY_KEY
    )


def build_scatter_points(changes: DataFrame) -> DataFrame:
    """Build county-level scatter plot points of value change against each factor."""
    points = build_scatter_pairs(changes, TARGET, FACTORS, ["commodity", "fips"])
    return points.select("commodity", "factor", "fips", "x", "y")


def change_scatter_points(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return the points for every scatter plot of value change against a factor."""
    return build_scatter_points(load_changes(SourceTables(spark, input_dir, scope)))


def scatter_point_sample(
    spark: SparkSession,
    input_dir: str,
    *,
    scope: Scope = Scope(),
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of counties per commodity, small enough to plot."""
    changes = load_changes(SourceTables(spark, input_dir, scope)).dropna(
        subset=[TARGET]
    )
    sample = sample_per_group(changes, size, ["fips"], COMMODITY_KEY, seed)
    return sample.select("commodity", "fips", "n", "weight", *CHANGES)


def change_correlations(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compute each commodity's correlation matrix of the nine changes, with pair counts and p-values."""
    return correlation_matrix(
        load_changes(SourceTables(spark, input_dir, scope)), CHANGES, COMMODITY_KEY
    )


def top_correlates(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope(), count: int = 3
) -> DataFrame:
    """Return each change's strongest correlations per commodity to identify collinear factors."""
    matrix = change_correlations(spark, input_dir, scope=scope)
    return correlation.top_correlates(matrix, count, COMMODITY_KEY)


def correlation_bootstrap(
    spark: SparkSession,
    input_dir: str,
    *,
    scope: Scope = Scope(),
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each factor's correlation with value change.

    Value changes of thousands of percent make parametric p-values unreliable, so counties are
    resampled per commodity instead. ``excludes_zero`` flags intervals entirely above or below zero.
    No interval is computed for fewer than ten counties.
    """
    changes = load_changes(SourceTables(spark, input_dir, scope))
    intervals = bootstrap_correlations(
        changes, TARGET, FACTORS, ["fips"], COMMODITY_KEY, replicates, seed=seed
    )
    return intervals.selectExpr("*", "ci_low > 0 OR ci_high < 0 AS excludes_zero")


def missing_change_patterns(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Summarize the missing-value patterns that reduce each commodity's complete cases.

    A pattern has an ``X`` for each non-null change and a ``.`` for each null.
    """
    pattern = concat(*(expr(f"nvl2({name}, 'X', '.')") for name in CHANGES))
    commodity_row_count = F.sum("county_count").over(Window.partitionBy("commodity"))
    return (
        load_changes(SourceTables(spark, input_dir, scope))
        .groupBy("commodity", pattern.alias("missing_pattern"))
        .agg(F.count("*").alias("county_count"), avg(TARGET).alias("mean_value_change"))
        .select(
            "commodity",
            "missing_pattern",
            (col("missing_pattern") == "X" * len(CHANGES)).alias("is_complete"),
            "county_count",
            (100 * col("county_count") / commodity_row_count).alias("pct"),
            "mean_value_change",
        )
    )


def imputation_sensitivity(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compare each commodity's weather correlations with and without median-imputed values."""
    inputs = SourceTables(spark, input_dir, scope)
    observed = materialize(load_observed_weather(inputs))
    observed_flags = observed.groupBy("fips").agg(
        *(expr(f"bool_and({name} IS NOT NULL) AS {name}") for name in WEATHER_COLUMNS)
    )
    changes = load_changes(inputs, weather=lambda _: impute_weather_panel(observed))
    masked_changes = changes.join(observed_flags, "fips").selectExpr(
        "*", *(f"IF({name}, {TARGET}, NULL) AS with_{name}" for name in WEATHER_COLUMNS)
    )
    pairs = [
        (target, f"{name}_change")
        for name in WEATHER_COLUMNS
        for target in (TARGET, f"with_{name}")
    ]
    basis_expr = f"IF(var_x = '{TARGET}', 'all', 'measured') AS basis"
    corr_df = pairwise_correlations(masked_changes, pairs, COMMODITY_KEY).selectExpr(
        "*", "var_y AS factor", basis_expr
    )
    return pivot_first(
        corr_df, ["commodity", "factor"], "basis", ["all", "measured"], ["n", "r"]
    )
