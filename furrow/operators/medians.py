"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, median, struct

from furrow.functions.numbers import finite_or_null
from furrow.operators.joins import join_on_keys
from furrow.operators.reshape import pivot_mean
from furrow.runtime import iterate_until_done, materialize

# Maximum group size for the built-in median, which holds all of a group's values in one task.
IN_TASK_VALUES = 250_000

# Each pass narrows the range by this factor, so the search terminates for any number of values.
_HISTOGRAM_BUCKETS = 4096


def _narrow_median_brackets(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """Narrow each group's range to the buckets that contain its middle one or two values.

    The search is done when one value is left, or when the median falls between two buckets. It
    then lies between the maximum of the lower bucket and the minimum of the upper one.
    """
    bucket = expr(
        f"floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {_HISTOGRAM_BUCKETS})"
    )
    histogram = (
        values.join(brackets, "key")
        .filter("value BETWEEN low AND high")
        .groupBy("key", "n", "below", bucket.alias("bucket"))
        .agg(
            *map(
                expr,
                ["count(*) AS size", "min(value) AS least", "max(value) AS greatest"],
            )
        )
    )
    cumulative_count = col("below") + F.sum("size").over(
        Window.partitionBy("key").orderBy("bucket")
    )
    return (
        histogram.withColumn("through", cumulative_count)
        .filter("2 * through >= n AND 2 * (through - size) <= n")
        .groupBy("key", "n")
        .agg(
            expr("min(through - size) AS below"),
            expr("least(min(greatest), max(least)) AS low"),
            expr("greatest(min(greatest), max(least)) AS high"),
            expr("count(*) > 1 OR min(least) / 2 = max(greatest) / 2 AS done"),
        )
    )


def _medians_by_histogram(
    df: DataFrame, cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute medians in a few histogram passes that shuffle only bucket counts."""
    unpivoted = df.unpivot(list(by), list(cols), "_column", "value").dropna(
        subset=["value"]
    )
    values = materialize(unpivoted.select(struct(*by, "_column").alias("key"), "value"))
    brackets = values.groupBy("key").agg(
        *map(
            expr,
            ["count(*) AS n", "0L AS below", "min(value) AS low", "max(value) AS high"],
        )
    )
    converged = iterate_until_done(
        materialize(brackets), lambda pending: _narrow_median_brackets(values, pending)
    )
    medians = converged.selectExpr("key.*", "low / 2 + high / 2 AS _median")
    return pivot_mean(medians, by, "_column", "_median", {name: name for name in cols})


def exact_medians(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    group_bound: int | None = None,
) -> DataFrame:
    """Compute the exact median of each column's finite values per group.

    ``group_bound`` is an upper bound on rows per group; if omitted, the input is counted. An even
    number of values gives the mean of the middle two. Groups with no values are dropped.
    """
    finite_df = df.select(
        *by, *(finite_or_null(col(name).cast("double")).alias(name) for name in cols)
    )
    if (df.count() if group_bound is None else group_bound) <= IN_TASK_VALUES:
        medians = finite_df.groupBy(*by).agg(
            *(median(name).alias(name) for name in cols)
        )
    else:
        medians = _medians_by_histogram(finite_df, cols, by)
    return medians.dropna(how="all", subset=list(cols))


def impute_median(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    group_bound: int | None = None,
) -> DataFrame:
    """Fill the nulls of each column with its exact median, per group or over all rows.

    ``df`` is read more than once, so it should be materialised.
    """
    medians = exact_medians(df, cols, by, group_bound).select(
        *by, struct(*cols).alias("_median")
    )
    if by:
        with_medians = join_on_keys(df, medians, by, "left", null_safe=True)
    else:
        with_medians = df.withColumn("_median", medians.scalar())
    imputed_cols = {name: coalesce(name, f"_median.{name}") for name in cols}
    return with_medians.withColumns(imputed_cols).drop("_median")
