"""Grouped ordinary least squares (OLS) regression with an intercept.

A standard aggregation reduces the rows to means and cross products, so the work for a group of any
size is distributed across tasks. All later steps operate on one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lit, size, when

from furrow.functions.distributions import f_probability, t_probability
from furrow.functions.matrices import dot_sql, sweep_sql, symmetric_sql
from furrow.operators.columns import with_column_computed_once
from furrow.operators.correlation import PERFECT_FIT_THRESHOLD, explode_column_pairs

# Predictors with a variance inflation factor (VIF) above this are treated as collinear.
MAX_VIF = 1e9


def compute_moments(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group over the rows with no nulls in ``cols``.

    ``rows_read`` counts all rows and ``rows_used`` counts the complete ones. ``means``, ``lows``
    and ``highs`` are arrays in column order, and ``products`` is the matrix of centred sums of
    squares and cross products.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in cols)
    values = [f"IF({is_complete}, {name}, NULL)" for name in cols]
    index_pairs = list(combinations_with_replacement(range(len(cols)), 2))
    stats_sql = (
        "avg(x) AS means, min(x) AS lows, max(x) AS highs, regr_sxy(x, y) AS product"
    )
    products = symmetric_sql(
        len(cols), lambda i, j: f"pairs[{index_pairs.index((i, j))}].product"
    )
    return (
        explode_column_pairs(df, values, index_pairs, by)
        .groupBy(*by, "i", "j")
        .agg(
            *map(
                expr,
                ["count(*) AS read", "count(x) AS used", f"({stats_sql}) AS figures"],
            )
        )
        .groupBy(*by)
        .agg(
            expr("nvl(max(read), 0) AS rows_read"),
            expr("nvl(max(used), 0) AS rows_used"),
            expr(
                "IF(count(*) > 0, sort_array(collect_list((i, j, figures))), NULL) AS listed"
            ),
        )
        .selectExpr(
            "*",
            "listed.figures AS pairs",
            "filter(listed, p -> p.i = p.j).figures AS own",
        )
        .selectExpr(
            *by,
            "rows_read",
            "rows_used",
            "own.means",
            "own.lows",
            "own.highs",
            f"{products} AS products",
        )
    )


def all_columns_vary() -> Column:
    """Return whether every column summarized by :func:`compute_moments` is non-constant."""
    return expr(
        "forall(zip_with(lows, highs, (low, high) -> low < high), varies -> varies)"
    )


def fit_from_moments(
    moments: DataFrame, k: int, max_inflation: float = MAX_VIF
) -> DataFrame:
    """Regress the last variable of a moments table on the preceding ``k`` variables."""
    indices = f"sequence(0, {k - 1})"
    not_collinear = expr(
        f"forall(inflations, v -> v BETWEEN 0.5D AND {max_inflation}D)"
    )
    status = (
        when(col("rows_used") < k + 2, "too_few")
        .when(all_columns_vary() & not_collinear, "ok")
        .otherwise("degenerate")
    )
    return (
        with_column_computed_once(
            moments, "swept", expr(sweep_sql("products", indices))
        )
        .selectExpr(
            "*",
            f"transform({indices}, j -> swept[j][j] * products[j][j]) AS inflations",
        )
        .withColumn("status", status)
        .selectExpr(
            "*",
            f"IF(status = 'ok', transform({indices}, j -> swept[j][{k}]), NULL) AS slopes",
            f"means[{k}] - {dot_sql('slopes', f'slice(means, 1, {k})')} AS intercept",
            f"products[{k}][{k}] AS ss_total",
            f"IF(status = 'ok', 1 - greatest(swept[{k}][{k}], 0) / ss_total, NULL) AS r_squared",
            f"IF(r_squared > {PERFECT_FIT_THRESHOLD}D, 0D, swept[{k}][{k}]) AS ss_error",
            f"rows_used - {k + 1} AS df_error",
        )
    )


def fit_linear(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str] = (),
    max_inflation: float = MAX_VIF,
) -> DataFrame:
    """Fit an OLS model on each group's complete rows, for use by this module's other functions.

    Each model has the :func:`compute_moments` columns, the ``terms`` with their ``slopes`` and
    ``inflations``, the ``intercept`` and ``r_squared``. Its ``status`` is ``too_few`` if there are
    no residual degrees of freedom, ``degenerate`` if a variable is constant or the predictors are
    collinear, and ``ok`` otherwise. Only ``ok`` models have estimates.
    """
    moments = compute_moments(df, [*predictors, target], by).withColumn(
        "terms", lit(list(predictors))
    )
    return fit_from_moments(moments, len(predictors), max_inflation)


def filter_fitted_models(models: DataFrame) -> DataFrame:
    """Return the successfully fitted models."""
    return models.filter("status = 'ok'")


def predict_linear(predictors: Sequence[str]) -> Column:
    """Apply a model's ``intercept`` and ``slopes`` to the predictor columns."""
    terms = (f"slopes[{index}] * {name}" for index, name in enumerate(predictors))
    return expr(" + ".join(["intercept", *terms]))


def coefficient_table(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each term's estimate, standard error, t, p-value and VIF. Term 0 is the intercept."""
    indices = "sequence(0, size(terms) - 1)"
    x_means = "slice(means, 1, size(terms))"
    weighted_means = f"transform({indices}, i -> {dot_sql('slice(swept[i], 1, size(terms))', x_means)})"
    terms_sql = f"""
        inline(array_prepend(
            transform({indices}, j -> named_struct(
                'term_no', j + 1, 'term', terms[j], 'estimate', slopes[j],
                'inflation', inflations[j], 'leverage', swept[j][j])),
            named_struct(
                'term_no', 0, 'term', 'intercept', 'estimate', intercept,
                'inflation', double(NULL), 'leverage', 1 / rows_used + {dot_sql(weighted_means, x_means)})
        ))"""
    return (
        filter_fitted_models(models)
        .selectExpr(*by, "ss_error", "df_error", terms_sql)
        .selectExpr(
            "*",
            "sqrt(leverage * ss_error / df_error) AS std_error",
            "try_divide(estimate, std_error) AS t_value",
        )
        .withColumn("p_value", t_probability(col("t_value"), col("df_error")))
        .select(
            *by,
            "term_no",
            "term",
            "estimate",
            "std_error",
            "t_value",
            "p_value",
            "inflation",
        )
    )


def fit_summary(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each model's ANOVA and fit statistics. F and p are null for a perfect fit."""
    fit_stats = filter_fitted_models(models).selectExpr(
        "*",
        "ss_total - ss_error AS ss_model",
        "try_divide(ss_model / size(terms), ss_error / df_error) AS f_value",
        "sqrt(ss_error / df_error) AS root_mse",
        "element_at(means, -1) AS target_mean",
        "IF(abs(target_mean) > 1e-9, 100 * root_mse / target_mean, NULL) AS coeff_var",
    )
    p_value = f_probability(col("f_value"), size("terms"), col("df_error"))
    return fit_stats.select(
        *by,
        "rows_read",
        "rows_used",
        "df_error",
        "ss_model",
        "ss_error",
        "ss_total",
        "f_value",
        p_value.alias("p_value"),
        "r_squared",
        "root_mse",
        "coeff_var",
        "target_mean",
    )


def compute_term_anova(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each term's Type I and Type III sums of squares, with F statistics and p-values.

    ``ss_type`` 1 adjusts for the preceding terms, and ``ss_type`` 3 adjusts for all other terms.
    """
    covariate_indices = (
        "filter(sequence(0, size(terms) - 1), i -> i < j OR (ss_type = 3 AND i > j))"
    )
    return (
        filter_fitted_models(models)
        .selectExpr("*", "posexplode(terms) AS (j, term)")
        .selectExpr("*", "explode(array(1, 3)) AS ss_type")
        .selectExpr(
            "*",
            f"{sweep_sql('products', covariate_indices)}[j] AS partial",
            "pow(partial[size(terms)], 2) / partial[j] AS sum_squares",
            "try_divide(sum_squares, ss_error / df_error) AS f_value",
        )
        .withColumn("p_value", f_probability(col("f_value"), 1, col("df_error")))
        .select(*by, "term", "ss_type", "sum_squares", "f_value", "p_value")
    )


def response_surface(
    models: DataFrame, steps: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each two-predictor model on a grid spanning the range of its training data."""
    grid = filter_fitted_models(models)
    for axis in (1, 2):
        low = f"lows[{axis - 1}]"
        high = f"highs[{axis - 1}]"
        grid = grid.selectExpr(
            "*", f"explode(sequence(0, {steps})) AS step_{axis}"
        ).selectExpr(
            "*", f"{low} + ({high} - {low}) * step_{axis} / {steps} AS x_{axis}"
        )
    predicted = predict_linear(["x_1", "x_2"]).alias("predicted")
    return grid.select(*by, "step_1", "step_2", "x_1", "x_2", predicted)


def cross_validate(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    fold_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Hold out each fold in turn and return its ``rmse`` and ``baseline_rmse``.

    The baseline predicts the training mean. The input is scanned once: each fit pools the moments
    of the training folds, and test errors are derived from the held-out fold's moments. Intended
    for a bounded number of folds, such as states, because a group's fold summaries are collected
    in a single task.
    """
    k = len(predictors)
    indices = f"sequence(0, {k})"

    def training_sum_sql(term: str) -> str:
        return f"aggregate(others, 0D, (pooled, o) -> pooled + {term})"

    folds = (
        compute_moments(df, [*predictors, target], [*by, fold_col])
        .filter("rows_used > 0")
        .selectExpr(
            *by,
            fold_col,
            f"struct({fold_col}, rows_used, means, lows, highs, products) AS test",
        )
        .withColumn("others", collect_list("test").over(Window.partitionBy(*by)))
        .withColumn(
            "others", expr(f"filter(others, o -> NOT o.{fold_col} <=> {fold_col})")
        )
    )
    recentred = "o.products[i][j] + o.rows_used * (o.means[i] - means[i]) * (o.means[j] - means[j])"
    training_moments = folds.selectExpr(
        *by,
        fold_col,
        "test",
        f"bigint({training_sum_sql('o.rows_used')}) AS rows_used",
        f"transform({indices}, i -> {training_sum_sql('o.means[i] * o.rows_used / rows_used')}) AS means",
        f"transform({indices}, i -> array_min(transform(others, o -> o.lows[i]))) AS lows",
        f"transform({indices}, i -> array_max(transform(others, o -> o.highs[i]))) AS highs",
        f"transform({indices}, i -> transform({indices}, j -> {training_sum_sql(recentred)})) AS products",
    )
    # Residuals are linear in the variables, so their mean and variance follow from the moments.
    centred_ss = dot_sql(
        "weights", f"transform(test.products, line -> {dot_sql('line', 'weights')})"
    )
    bias = f"intercept + {dot_sql('weights', 'test.means')}"
    baseline_mse = (
        f"test.products[{k}][{k}] / test_rows + pow(test.means[{k}] - means[{k}], 2)"
    )
    return (
        fit_from_moments(training_moments, k)
        .selectExpr(
            "*", "array_append(slopes, -1D) AS weights", "test.rows_used AS test_rows"
        )
        .selectExpr(
            *by,
            fold_col,
            "rows_used AS train_rows",
            "test_rows",
            f"sqrt(greatest({centred_ss}, 0) / test_rows + pow({bias}, 2)) AS rmse",
            f"IF(status = 'ok', sqrt({baseline_mse}), NULL) AS baseline_rmse",
        )
    )
