"""Correlations and regressions from per-partition summaries, without rescanning the rows.

A model uses only rows that are complete in its columns, and those columns may be chosen after the
partitions are pooled. Each partition is therefore summarised once per null pattern. The complete
rows for any set of columns are then exactly those whose pattern has all of them present.

Summaries hold centred cross products and are pooled about their common mean (Chan, Golub and
LeVeque, 1979). Summaries are never subtracted, so replacing a partition that contained an outlier
leaves no residual rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from furrow.functions.matrices import symmetric_sql, vector_sql
from furrow.operators.regression import (
    all_columns_vary,
    fit_from_moments,
    compute_moments,
)


def summarize(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Run :func:`compute_moments` per group and null pattern.

    ``present`` lists the column names in order, with null for each missing column. Every task emits
    a summary for each group it sees, so the input is coalesced to one task per core, regardless of
    the number of files.
    """
    pattern = concat(*(when(isnull(name), "-").otherwise("x") for name in cols))
    filled_cols = (
        coalesce(col(name).cast("double"), lit(0.0)).alias(name) for name in cols
    )
    with_pattern = df.select(*by, pattern.alias("present"), *filled_cols)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    summaries = compute_moments(
        with_pattern.coalesce(num_cores), cols, [*by, "present"]
    ).drop("rows_used")
    names = (
        when(substring("present", n, 1) == "x", name) for n, name in enumerate(cols, 1)
    )
    return summaries.withColumn("present", array(*names))


def _pool_moments(summaries: DataFrame, num_cols: int) -> DataFrame:
    """Pool the moments of the complete rows for each ``group`` and list of ``wanted`` columns."""
    indices = range(num_cols)
    indexed = summaries.selectExpr(
        "*",
        "transform(wanted, name -> int(array_position(present, name)) - 1) AS found",
        "IF(forall(found, place -> place >= 0), found, NULL) AS places",
    )

    def subset_sql(array_col: str) -> str:
        return f"transform(places, place -> {array_col}[place])"

    def cross_product_sql(i: int, j: int) -> str:
        mean_deltas = (f"(means[{index}] - centre[{index}])" for index in (i, j))
        return f"sum(products[{i}][{j}] + rows_read * {' * '.join(mean_deltas)})"

    group_keys = ["group", "wanted"]
    partial_moments = indexed.selectExpr(
        *group_keys,
        "places",
        "rows_read",
        *(f"{subset_sql(name)} AS {name}" for name in ("means", "lows", "highs")),
        f"transform({subset_sql('products')}, entries -> {subset_sql('entries')}) AS products",
    )
    rows_used = "sum(IF(places IS NULL, 0, rows_read))"
    means_sql = vector_sql(
        f"try_divide(sum(rows_read * means[{i}]), {rows_used})" for i in indices
    )
    pooled_means = partial_moments.groupBy(*group_keys).agg(
        expr(f"{means_sql} AS centre")
    )
    agg_exprs = [
        "sum(rows_read) AS rows_read",
        f"{rows_used} AS rows_used",
        f"{vector_sql(f'max(centre[{i}])' for i in indices)} AS means",
        f"{vector_sql(f'min(lows[{i}])' for i in indices)} AS lows",
        f"{vector_sql(f'max(highs[{i}])' for i in indices)} AS highs",
        f"{symmetric_sql(num_cols, cross_product_sql)} AS products",
    ]
    return (
        partial_moments.join(pooled_means, group_keys)
        .groupBy(*group_keys)
        .agg(*map(expr, agg_exprs))
    )


@dataclass(frozen=True)
class MomentPool:
    """Materialised ``summaries`` from :func:`summarize`, pooled on the ``by`` keys.

    A null key is treated as a regular group.
    """

    summaries: DataFrame
    by: Sequence[str]

    def _grouped(self) -> DataFrame:
        summary_cols = ["present", "rows_read", "means", "lows", "highs", "products"]
        return self.summaries.select(struct(*self.by).alias("group"), *summary_cols)

    def correlations(self, pairs: Sequence[tuple[str, str]]) -> DataFrame:
        """Compute :func:`furrow.operators.correlation.pairwise_correlations` from the summaries."""
        pair_summaries = self._grouped().withColumn(
            "wanted", explode(lit(list(map(list, pairs))))
        )
        r = expr("try_divide(products[0][1], sqrt(products[0][0] * products[1][1]))")
        return (
            _pool_moments(pair_summaries, 2)
            .withColumn("r", when(all_columns_vary(), r))
            .selectExpr(
                "group.*",
                "wanted[0] AS var_x",
                "wanted[1] AS var_y",
                "rows_used AS n",
                "IF(abs(r) > 1, signum(r), r) AS r",
            )
        )

    def fit(
        self, target: str, model_specs: DataFrame, predictors: Sequence[str]
    ) -> DataFrame:
        """Compute :func:`furrow.operators.regression.fit_linear` from the summaries.

        ``model_specs`` has one row per group, whose ``predictors`` columns name its model's terms.
        A null or unknown name leaves the model with no usable rows.
        """
        model_cols = array(*predictors, lit(target))
        group_specs = model_specs.select(
            struct(*self.by).alias("group"), model_cols.alias("wanted")
        )
        pooled = _pool_moments(
            self._grouped().join(group_specs, "group"), len(predictors) + 1
        )
        with_terms = pooled.select(
            "group.*", "*", F.slice("wanted", 1, len(predictors)).alias("terms")
        )
        return fit_from_moments(with_terms.drop("group", "wanted"), len(predictors))
