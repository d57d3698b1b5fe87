"""Outlier-robust regression, fitted for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from furrow.functions.matrices import dot_sql, solve_sql, symmetric_sql, vector_sql
from furrow.operators.medians import exact_medians
from furrow.runtime import iterate_until_done, materialize

# Scale factors for the outliers' part of the reweighted least-squares Hessian, one per trial step.
# A scale of 1 always lowers the loss; near 0 gives the Newton step, which is exact near the minimum.
_OUTLIER_WEIGHT_SCALES = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-6)
_TOLERANCE = 1e-10
# An iteration has stalled if its loss is at least this fraction of the previous loss.
_STALL_LOSS_RATIO = 1 - 1e-13


def median_absolute_deviation(
    df: DataFrame, col: str, by: Sequence[str], group_bound: int | None = None
) -> DataFrame:
    """Compute each group's exact ``median`` and median absolute deviation, ``median_deviation``."""
    medians = materialize(exact_medians(df, [col], by, group_bound).toDF(*by, "median"))
    deviation = F.abs(F.col(col) - F.col("median"))
    deviations = df.join(medians, list(by)).withColumn("median_deviation", deviation)
    return exact_medians(deviations, ["median_deviation"], [*by, "median"], group_bound)


def fit_huber(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    initial_params: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Fit each group's ``intercept`` and ``slopes`` to minimize mean Huber loss, ``mean_loss``.

    Input rows must have no missing values. ``initial_params`` provides each group's ``delta``, the
    residual at which the loss becomes linear, and its initial ``trials``: an array of coefficient
    arrays, intercept first.

    Each iteration evaluates all trials in one aggregation, keeps the best and derives the next
    trials from it. Evaluating several steps at once avoids the extra scans of a line search.
    """
    terms = ["1D", *predictors]
    coefficients = [f"b_{index}" for index in range(len(terms))]
    coefficient_exprs = [
        f"b[{index}] AS {name}" for index, name in enumerate(coefficients)
    ]
    residual = f"{target} - ({' + '.join(map('{} * {}'.format, coefficients, terms))})"

    def hessian_sql(weight: str) -> str:
        return symmetric_sql(
            len(terms), lambda i, j: f"sum({weight} * {terms[i]} * {terms[j]})"
        )

    trial_stats = expr(
        f"""struct(
            count(*) AS n,
            sum(pull * (e - pull / 2)) AS loss,
            {vector_sql(coefficients)} AS point,
            {vector_sql(f"sum(pull * {term})" for term in terms)} AS descent,
            {hessian_sql("double(abs(e) <= delta)")} AS inliers,
            {hessian_sql("IF(abs(e) <= delta, 0D, delta / abs(e))")} AS outliers) AS trial"""
    )
    blended_hessian = """zip_with(best.inliers, best.outliers,
        (near, far) -> zip_with(near, far, (a, b) -> a + share * b))"""
    scales = vector_sql(f"{scale}D" for scale in _OUTLIER_WEIGHT_SCALES)
    steps = (
        f"transform({scales}, share -> {solve_sql(blended_hessian, 'best.descent')})"
    )
    valid_steps = "filter(steps, step -> forall(step, move -> move IS NOT NULL))"
    predicted_decrease = dot_sql("element_at(steps, -1)", "best.descent")

    def run_iteration(state: DataFrame) -> DataFrame:
        trials = state.selectExpr(
            *by, "delta", "loss", "explode(trials) AS b"
        ).selectExpr(*by, "delta", "loss AS last_loss", *coefficient_exprs)
        return (
            df.join(trials, list(by))
            .selectExpr(
                "*", f"{residual} AS e", "greatest(-delta, least(delta, e)) AS pull"
            )
            .groupBy(*trials.columns)
            .agg(trial_stats)
            .groupBy(*by, "delta", "last_loss")
            .agg(expr("min_by(trial, trial.loss / trial.n) AS best"))
            .selectExpr("*", f"{steps} AS steps")
            .selectExpr(
                *by,
                "delta",
                "best.point",
                "best.loss / best.n AS loss",
                f"transform({valid_steps}, step -> zip_with(best.point, step, (b, s) -> b + s))"
                " AS trials",
                f"(abs({predicted_decrease}) <= {_TOLERANCE} * best.loss"
                f" OR loss >= {_STALL_LOSS_RATIO}D * last_loss OR size(trials) = 0) IS true AS done",
            )
        )

    initial_state = materialize(
        initial_params.selectExpr(*by, "delta", "trials", "double(NULL) AS loss")
    )
    return iterate_until_done(initial_state, run_iteration).selectExpr(
        *by,
        "delta",
        "loss AS mean_loss",
        "point[0] AS intercept",
        f"slice(point, 2, {len(predictors)}) AS slopes",
    )
