"""Multivariate models that use all eight factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrow.operators.filters import drop_incomplete_rows
from furrow.operators.logistic import fit_logistic, probability
from furrow.operators.multivariate import forward_selection, principal_components
from furrow.operators.regression import coefficient_table, fit_linear
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET, load_changes
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store

# Minimum number of complete rows required to fit an all-factor model for a commodity.
MIN_ROWS = 20


def all_factor_regression(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Regress each commodity's value change on all factors and report variance inflation (VIF).

    Commodities with too few rows, a constant change or a VIF above one million are excluded.
    """
    changes = load_changes(SourceTables(spark, input_dir, scope))
    models = fit_linear(changes, TARGET, FACTORS, ["commodity"], max_inflation=1e6)
    eligible_models = models.filter(col("rows_used") >= MIN_ROWS)
    return coefficient_table(
        eligible_models, ["commodity", "rows_used", "r_squared"]
    ).selectExpr(
        "commodity", "term", "rows_used AS n", "estimate", "inflation", "r_squared"
    )


def forward_factor_selection(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Run forward feature selection per commodity to avoid selecting collinear factors together."""
    changes = load_changes(SourceTables(spark, input_dir, scope))
    return forward_selection(changes, TARGET, FACTORS, ["commodity"], MIN_ROWS)


def factor_principal_components(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compute principal components of the eight correlated factors, using one row per county."""
    county_factors = (
        load_changes(SourceTables(spark, input_dir, scope))
        .select("fips", *FACTORS)
        .distinct()
    )
    return principal_components(county_factors, FACTORS, min_rows=10)


def growth_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression per commodity to predict county value growth from the eight factors.

    Saves each commodity's weights, means and standard deviations as ``growth_models``.
    """
    changes = drop_incomplete_rows(
        load_changes(SourceTables(spark, input_dir, scope)), CHANGES
    )
    training_df = materialize(
        changes.selectExpr("commodity", "fips", f"{TARGET} > 0 AS grew", *FACTORS)
    )
    models = fit_logistic(
        training_df, "grew", FACTORS, ["commodity"], penalty, MIN_ROWS
    )
    models_with_factors = models.withColumn("factors", lit(FACTORS))
    saved_models = open_store(spark, output_dir).save(
        models_with_factors, "growth_models"
    )
    return training_df.join(saved_models, "commodity").select(
        "commodity", "fips", "grew", probability(FACTORS).alias("probability")
    )
