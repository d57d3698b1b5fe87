"""Descriptive statistics and Pearson correlations, computed for all groups in one aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from furrow.functions.distributions import t_probability
from furrow.functions.matrices import vector_sql
from furrow.operators.filters import drop_incomplete_rows, filter_by_allowed_values
from furrow.operators.ordering import top_k_per_group

# A squared correlation above this counts as a perfect fit.
PERFECT_FIT_THRESHOLD = 1 - 1e-12


def _abs_correlation() -> Column:
    """Return ``abs(r)`` rounded to nine decimals so floating-point noise does not break ties."""
    return F.round(F.abs("r"), 9)


def describe_columns(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, sum, min and max over each column's non-null values."""
    agg_exprs = [
        "count(value) AS n",
        "avg(value) AS mean",
        "stddev_samp(value) * int(min(value) < max(value)) AS std_dev",
        "sum(value) AS total",
        "min(value) AS minimum",
        "max(value) AS maximum",
    ]
    unpivoted = df.unpivot(list(by), list(cols), "variable", "value")
    return unpivoted.groupBy(*by, "variable").agg(*map(expr, agg_exprs))


def build_scatter_pairs(
    df: DataFrame, target: str, predictors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return complete (predictor, target) pairs as ``x, y``, with the predictor name in ``factor``."""
    points = df.unpivot([*by, col(target).alias("y")], list(predictors), "factor", "x")
    return drop_incomplete_rows(points, ["x", "y"]).select(*by, "factor", "x", "y")


def explode_column_pairs(
    df: DataFrame,
    cols: Sequence[str],
    index_pairs: Iterable[tuple[int, int]],
    by: Sequence[str],
) -> DataFrame:
    """Explode each row into ``x`` and ``y`` values for each index pair ``(i, j)`` into ``cols``.

    Both are null if either is. Aggregating in long format keeps the generated code small for any
    number of columns; one aggregate per pair quickly exceeds Spark codegen and JVM compiler limits.
    """
    pairs_sql = vector_sql(f"struct({i} AS i, {j} AS j)" for i, j in index_pairs)
    xy_exprs = [
        "nvl2(cells[j], cells[i], NULL) AS x",
        "nvl2(cells[i], cells[j], NULL) AS y",
    ]
    return (
        df.selectExpr(*by, f"{vector_sql(f'double({name})' for name in cols)} AS cells")
        .selectExpr("*", f"inline({pairs_sql})")
        .selectExpr(*by, "i", "j", *xy_exprs)
    )


def pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and Pearson's ``r`` for each column pair over pairwise-complete rows.

    ``r`` is null if either column is constant over those rows. This is checked with min and max,
    because merging partial variances of identical values may not give exactly zero.
    """
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    points = explode_column_pairs(
        df, cols, [(cols.index(x), cols.index(y)) for x, y in pairs], by
    )
    r_sql = "try_divide(regr_sxy(y, x), sqrt(var_pop(x) * var_pop(y)) * count(x))"
    return (
        points.groupBy(*by, "i", "j")
        .agg(
            expr("count(x) AS n"),
            expr(f"IF(min(x) < max(x) AND min(y) < max(y), {r_sql}, NULL) AS r"),
        )
        .select(
            *by,
            get(lit(cols), "i").alias("var_x"),
            get(lit(cols), "j").alias("var_y"),
            "n",
            expr("IF(abs(r) > 1, signum(r), r) AS r"),
        )
    )


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``r`` and the two-sided ``p_value`` for every ordered pair of columns.

    Only the upper triangle is computed, then mirrored.
    """
    upper_triangle = pairwise_correlations(
        df, list(combinations_with_replacement(cols, 2)), by
    )
    t_value = expr("r * sqrt(try_divide(n - 2, 1 - r * r))")
    p_value = (
        when(expr("n < 3 OR var_x = var_y"), None)
        .when(expr("r * r") > PERFECT_FIT_THRESHOLD, 0.0)
        .otherwise(t_probability(t_value, expr("n - 2")))
    )
    mirror_sql = "explode(array_distinct(array(array(var_x, var_y), array(var_y, var_x)))) AS pair"
    return (
        upper_triangle.withColumn("p_value", p_value)
        .selectExpr("*", mirror_sql)
        .selectExpr(*by, "pair[0] AS var_x", "pair[1] AS var_y", "n", "r", "p_value")
    )


def top_correlates(corr_df: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Return each variable's ``k`` strongest correlations, including its self-correlation."""
    ranked = top_k_per_group(
        corr_df.dropna(subset=["r"]),
        k,
        [_abs_correlation().desc(), "var_y"],
        [*by, "var_x"],
    )
    return ranked.select(*by, "var_x", "rank_no", "var_y", "n", "r")


def select_predictors(
    corr_df: DataFrame,
    target: str,
    candidates: Sequence[str],
    k: int = 2,
    by: Sequence[str] = (),
    method: str = "strength",
) -> DataFrame:
    """Return one row per group with ``predictor_1`` to ``predictor_k`` and ``r_1`` to ``r_k``.

    The ``strength`` method ranks by absolute correlation with the target, breaks ties by candidate
    order, and pads with nulls if too few correlations are defined. The ``position`` method selects
    the first ``k`` candidates regardless of correlation.
    """
    if method not in ("strength", "position"):
        raise ValueError(f"unknown method {method!r}")
    sort_key = -_abs_correlation() if method == "strength" else lit(0.0)
    position = array_position(lit(list(candidates)), col("var_y"))
    entry = when(sort_key.isNotNull(), struct(sort_key, position, "var_y", "r"))
    return (
        filter_by_allowed_values(corr_df, {"var_x": [target], "var_y": candidates})
        .groupBy(*by)
        .agg(sort_array(collect_list(entry)).alias("ranking"))
        .selectExpr(
            *by,
            *(f"get(ranking, {i}).var_y AS predictor_{i + 1}" for i in range(k)),
            *(f"get(ranking, {i}).r AS r_{i + 1}" for i in range(k)),
        )
    )
