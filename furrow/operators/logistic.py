"""L2-regularised logistic regression on standardised features, fitted for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from furrow.functions.matrices import solve_sql, symmetric_sql, vector_sql
from furrow.runtime import iterate_until_done, materialize

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-8.
_STEP_TOLERANCE = 1e-4


def _standardised_terms_sql(features: Sequence[str]) -> list[str]:
    """Build SQL for the intercept term and each feature's z-score (0 for a constant feature)."""
    scaled = (
        f"try_divide({name} - means[{i}], std_devs[{i}])"
        for i, name in enumerate(features)
    )
    return ["1D", *(f"coalesce({value}, 0D)" for value in scaled)]


def _log_odds_sql(terms: Sequence[str]) -> str:
    return " + ".join(f"weights[{index}] * {term}" for index, term in enumerate(terms))


def probability(features: Sequence[str]) -> Column:
    """Return the predicted probability of a true label for rows joined to their group's model."""
    return expr(f"1 / (1 + exp(-({_log_odds_sql(_standardised_terms_sql(features))})))")


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    by: Sequence[str],
    penalty: float,
    min_rows: int = 2,
) -> DataFrame:
    """Fit a model per group, returning feature ``means`` and ``std_devs`` and the ``weights``.

    The weights, intercept first, minimise the mean log loss plus ``penalty`` times the sum of
    squared non-intercept weights. Input rows must have no missing values. Groups with fewer than
    ``min_rows`` rows or only one class are skipped. Each Newton step takes one aggregation and is
    halved if it increases the loss. Each group runs to convergence, with no iteration limit.
    """
    terms = [f"z_{index}" for index in range(len(features) + 1)]
    term_exprs = [
        f"{value} AS {term}"
        for value, term in zip(_standardised_terms_sql(features), terms)
    ]
    information_matrix = symmetric_sql(
        len(terms), lambda i, j: f"sum(spread * z_{i} * z_{j})"
    )
    agg_exprs = [
        expr("count(*) AS n"),
        expr("sum(greatest(odds, 0) + log1p(exp(-abs(odds))) - y * odds) AS log_loss"),
        expr(f"{vector_sql(f'sum((y - p) * {term})' for term in terms)} AS score"),
        expr(f"{information_matrix} AS information"),
    ]
    ridge = f"IF(i > 0, {2 * penalty}D * n, 0D)"
    newton_step = solve_sql("curvature", "descent")
    squared_norm = (
        "aggregate(slice(weights, 2, size(weights)), 0D, (total, w) -> total + w * w)"
    )
    min_step = f"IF(overshot, {_STEP_TOLERANCE**2}, {_STEP_TOLERANCE})"
    not_converged = f"exists(step, s -> nanvl(abs(s), 0) >= {min_step})"

    def update_weights(state: DataFrame) -> DataFrame:
        return (
            df.join(state, list(by))
            .selectExpr(*by, "weights", f"double({label}) AS y", *term_exprs)
            .selectExpr(
                "*",
                f"{_log_odds_sql(terms)} AS odds",
                "1 / (1 + exp(-odds)) AS p",
                "p * (1 - p) AS spread",
            )
            .groupBy(*by)
            .agg(*agg_exprs)
            .join(state, list(by))
            .selectExpr(
                "*",
                f"log_loss / n + {penalty}D * {squared_norm} AS new_loss",
                "new_loss > loss + 1e-12 AS overshot",
                f"transform(score, (s, i) -> s - {ridge} * weights[i]) AS descent",
                "transform(information, (line, i) -> transform(line, (entry, j) ->"
                f" entry + IF(i = j, {ridge}, 0D))) AS curvature",
            )
            .withColumn(
                "step",
                expr(f"IF(overshot, transform(step, s -> s / 2), {newton_step})"),
            )
            .selectExpr(
                *by,
                "means",
                "std_devs",
                "step",
                "least(loss, new_loss) AS loss",
                "zip_with(weights, step, (w, s) -> IF(overshot, w - s, w + s)) AS weights",
                f"{not_converged} IS NOT true AS done",
            )
        )

    std_devs = (
        f"stddev_samp({name}) * int(min({name}) < max({name}))" for name in features
    )
    initial_state = (
        df.groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({label}) AS hits"),
            expr(vector_sql(f"avg({name})" for name in features)).alias("means"),
            expr(vector_sql(std_devs)).alias("std_devs"),
        )
        .filter(f"n >= {min_rows} AND hits > 0 AND hits < n")
        .selectExpr(
            *by,
            "means",
            "std_devs",
            "double('inf') AS loss",
            f"array_prepend(array_repeat(0D, {len(features)}), ln(hits) - ln(n - hits)) AS weights",
            f"array_repeat(0D, {len(terms)}) AS step",
        )
    )
    models = iterate_until_done(materialize(initial_state), update_weights)
    return models.select(*by, "means", "std_devs", "weights")
