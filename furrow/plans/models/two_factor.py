"""Per-commodity regression of value change on its two most correlated factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from furrow.operators import regression
from furrow.operators.columns import get_value_by_column_name
from furrow.operators.correlation import (
    correlation_matrix,
    pairwise_correlations,
    select_predictors,
)
from furrow.operators.filters import drop_incomplete_rows
from furrow.operators.joins import filter_to_cohort
from furrow.operators.regression import fit_linear, filter_fitted_models, predict_linear
from furrow.operators.robust import fit_huber, median_absolute_deviation
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET, load_changes
from furrow.runtime import materialize, materialize_with_aggregate
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore, open_store, publish_transaction

COMMODITY_KEY = ["commodity"]
PREDICTORS = ["predictor_1", "predictor_2"]
# Columns holding the values of the two predictors selected for each row's commodity.
PREDICTOR_VALUES = ["x_1", "x_2"]
MODEL_TABLE = "commodity_models"

_SELECTION_COLUMNS = [*PREDICTORS, "r_1", "r_2"]
_SLOPE_EXPRS = ["slopes[0] AS slope_1", "slopes[1] AS slope_2"]


def with_predictors(
    changes: DataFrame,
    selected_predictors: DataFrame,
    by: Sequence[str] = COMMODITY_KEY,
) -> DataFrame:
    """Join each change row to its group's selected predictors and add their values as columns."""
    value_columns = {
        value_col: get_value_by_column_name(name_col, FACTORS)
        for value_col, name_col in zip(PREDICTOR_VALUES, PREDICTORS)
    }
    return changes.join(selected_predictors, list(by)).withColumns(value_columns)


def choose_predictors(
    changes: DataFrame,
    correlations: DataFrame | None = None,
    by: Sequence[str] = COMMODITY_KEY,
) -> DataFrame:
    """Select and materialize the two factors most correlated with each group's value change."""
    if correlations is None:
        correlations = pairwise_correlations(
            changes, [(TARGET, factor) for factor in FACTORS], by
        )
    return materialize(
        select_predictors(correlations, TARGET, FACTORS, len(PREDICTORS), by)
    )


def build_training_rows(
    changes: DataFrame,
    correlations: DataFrame | None = None,
    by: Sequence[str] = COMMODITY_KEY,
) -> DataFrame:
    """Return the change rows joined to their group's predictors from :func:`choose_predictors`."""
    return with_predictors(changes, choose_predictors(changes, correlations, by), by)


def fit_models(
    training_rows: DataFrame, by: Sequence[str] = COMMODITY_KEY
) -> DataFrame:
    """Fit one linear model per group on the output of :func:`build_training_rows`."""
    models = fit_linear(
        training_rows, TARGET, PREDICTOR_VALUES, [*by, *_SELECTION_COLUMNS]
    )
    return models.withColumn("terms", array(*PREDICTORS))


def coefficients(models: DataFrame, by: Sequence[str] = COMMODITY_KEY) -> DataFrame:
    """Return the predictor names and coefficients of the successfully fitted models."""
    return filter_fitted_models(models).select(
        *by, *PREDICTORS, "rows_used", "intercept", "slopes"
    )


def build_model_report(
    models: DataFrame, by: Sequence[str] = COMMODITY_KEY
) -> DataFrame:
    """Return one row per model, fitted or not, with its predictors, coefficients and R-squared."""
    return models.selectExpr(
        *by,
        "status",
        *_SELECTION_COLUMNS,
        "rows_read",
        "rows_used",
        "intercept",
        *_SLOPE_EXPRS,
        "r_squared",
    )


def build_prediction_grid(models: DataFrame, steps: int = 20) -> DataFrame:
    """Return each commodity model's predictions on a grid over its two predictors."""
    return regression.response_surface(
        models, steps, [*COMMODITY_KEY, *PREDICTORS]
    ).select(
        "commodity", "step_1", "step_2", *PREDICTORS, *PREDICTOR_VALUES, "predicted"
    )


def save_models(models: DataFrame, store: TableStore) -> DataFrame:
    """Save the predictor names and coefficients of all fitted models as one table."""
    return store.save(coefficients(models), MODEL_TABLE)


def score_changes(changes: DataFrame, store: TableStore) -> DataFrame:
    """Predict the value change of every row whose commodity has a saved model."""
    scoring_rows = with_predictors(changes, store.load(MODEL_TABLE))
    return scoring_rows.withColumn(
        "predicted", predict_linear(PREDICTOR_VALUES)
    ).selectExpr(
        "commodity", "fips", TARGET, "predicted", f"{TARGET} - predicted AS residual"
    )


def save_model_report(changes: DataFrame, store: TableStore) -> DataFrame:
    """Save the correlation matrices, models and then the report, from materialized changes."""
    correlations = store.save(
        correlation_matrix(changes, CHANGES, COMMODITY_KEY), "change_correlations"
    )
    models = materialize(fit_models(build_training_rows(changes, correlations)))
    save_models(models, store)
    return store.save(build_model_report(models), "commodity_driver_report")


def _load_models(spark: SparkSession, input_dir: str, scope: Scope) -> DataFrame:
    return fit_models(
        build_training_rows(load_changes(SourceTables(spark, input_dir, scope)))
    )


def commodity_driver_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Find each commodity's two most correlated factors, and regress its value change on them.

    A commodity that cannot be fitted is reported as ``too_few`` or ``degenerate``. Saves the
    report, ``change_correlations`` and ``commodity_models``.
    """
    changes = load_changes(SourceTables(spark, input_dir, scope))
    with publish_transaction(spark, output_dir) as store:
        return save_model_report(changes, store)


def regression_coefficients(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return the estimate, standard error, t-statistic and p-value per commodity and model term."""
    models = _load_models(spark, input_dir, scope)
    return regression.coefficient_table(models, COMMODITY_KEY).drop("inflation")


def regression_anova(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return the ANOVA and goodness-of-fit statistics for each commodity's model."""
    return regression.fit_summary(_load_models(spark, input_dir, scope), COMMODITY_KEY)


def regression_term_effects(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Return sequential and partial sums of squares, F-statistics and p-values per predictor."""
    return regression.compute_term_anova(
        _load_models(spark, input_dir, scope), COMMODITY_KEY
    )


def response_surface(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope(), steps: int = 20
) -> DataFrame:
    """Predict value change on a grid over each commodity's two predictors, for contour plots."""
    return build_prediction_grid(_load_models(spark, input_dir, scope), steps)


def model_store_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Save the models as ``commodity_models``, and score all counties from that table."""
    changes = load_changes(SourceTables(spark, input_dir, scope))
    store = open_store(spark, output_dir)
    save_models(fit_models(build_training_rows(changes)), store)
    return score_changes(changes, store)


def state_holdout_validation(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Run leave-one-state-out cross-validation for each commodity's model.

    A model generalizes if its ``rmse`` is below ``baseline_rmse``, the error of predicting the mean.
    """
    training_rows = build_training_rows(
        load_changes(SourceTables(spark, input_dir, scope))
    )
    cv_metrics = regression.cross_validate(
        training_rows, TARGET, PREDICTOR_VALUES, "state_fips", COMMODITY_KEY
    )
    return filter_to_cohort(
        cv_metrics, COMMODITY_KEY, filter_fitted_models(fit_models(training_rows))
    )


def robust_change_regression(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Refit each model with Huber loss so that outliers of thousands of percent do not dominate.

    The loss becomes linear at twice the median absolute deviation of the value changes, or at 0.2
    if that is larger.
    """
    training_rows = build_training_rows(
        load_changes(SourceTables(spark, input_dir, scope))
    )
    models, max_group_size = materialize_with_aggregate(
        coefficients(fit_models(training_rows)), expr("nvl(max(rows_used), 0)")
    )
    model_columns = [TARGET, *PREDICTOR_VALUES]
    complete_rows = filter_to_cohort(
        drop_incomplete_rows(training_rows, model_columns), COMMODITY_KEY, models
    )
    complete_rows = materialize(complete_rows.select(*COMMODITY_KEY, *model_columns))
    initial_params = (
        median_absolute_deviation(
            complete_rows, TARGET, COMMODITY_KEY, group_bound=max_group_size
        )
        .join(models, COMMODITY_KEY)
        .selectExpr(
            *COMMODITY_KEY,
            "greatest(2 * median_deviation, 0.2D) AS delta",
            "array(array(median, 0D, 0D), array_prepend(slopes, intercept)) AS trials",
        )
    )
    return (
        fit_huber(
            complete_rows, TARGET, PREDICTOR_VALUES, initial_params, COMMODITY_KEY
        )
        .join(models.drop("intercept", "slopes"), COMMODITY_KEY)
        .selectExpr(
            "commodity",
            *PREDICTORS,
            "rows_used",
            "delta",
            "mean_loss",
            "intercept",
            *_SLOPE_EXPRS,
        )
    )


def state_demographic_models(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Regress value change on unemployment and density change, per state and commodity."""
    changes = load_changes(SourceTables(spark, input_dir, scope))
    predictors = ["unemployment_change", "pop_density_change"]
    return fit_linear(
        changes, TARGET, predictors, ["state_fips", "commodity"]
    ).selectExpr(
        "state_fips",
        "commodity",
        "status",
        "rows_read",
        "rows_used",
        "intercept",
        "slopes[0] AS unemployment_slope",
        "slopes[1] AS pop_density_slope",
        "r_squared",
    )
