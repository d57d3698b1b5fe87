"""Approximate summaries. Each task keeps a sketch of bounded size, and only sketches are merged."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from furrow.operators.columns import null_count
from furrow.operators.reshape import union_by_name


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles, returning one row per group and probability.

    Each row has a 1-based ``quantile_no``, the exact count ``n`` and an ``estimate``. The estimate
    is one of the group's values, within about ``rank_error * n`` ranks of the exact quantile.
    """
    estimates = percentile_approx(
        value_col, list(probabilities), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(*by)
        .agg(count(value_col).alias("n"), estimates.alias("estimates"))
        .select(*by, "n", posexplode("estimates").alias("position", "estimate"))
        .selectExpr(*by, "position + 1 AS quantile_no", "n", "estimate")
    )


def sketch_distinct(
    df: DataFrame,
    distinct_cols: Mapping[str, Sequence[str]],
    by: Sequence[str],
    rollup: str,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct counts with HyperLogLog per group and ``rollup`` value, plus group totals.

    ``distinct_cols`` maps each output name to the columns to count; combinations containing a null
    are ignored. The standard error is about ``1.04 / 2 ** (precision / 2)``. Group totals have a
    null ``rollup`` and are computed by merging the subgroup sketches instead of rescanning rows.
    """

    def build_sketch(cols: Sequence[str]):
        return hll_sketch_agg(when(null_count(cols) == 0, xxhash64(*cols)), precision)

    subgroup_sketches = df.groupBy(*by, rollup).agg(
        count("*").alias("row_count"),
        *(build_sketch(cols).alias(name) for name, cols in distinct_cols.items()),
    )
    group_sketches = subgroup_sketches.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in distinct_cols),
    )
    estimates = {name: hll_sketch_estimate(name) for name in distinct_cols}
    return union_by_name([subgroup_sketches, group_sketches]).withColumns(estimates)


def frequent_values(
    df: DataFrame, value_col: str, by: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a group, with a ``frequency_estimate``.

    All such values are returned, and none below half of ``min_share``. The sketch is sized to keep
    its error under a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    top_k = expr(
        f"approx_top_k({value_col}, {math.ceil(2 / min_share)}, {math.ceil(16 / min_share)})"
    )
    return (
        df.dropna(subset=[value_col])
        .groupBy(*by)
        .agg(count("*").alias("n"), top_k.alias("leaders"))
        .select(*by, "n", inline("leaders").alias(value_col, "frequency_estimate"))
        .filter(col("frequency_estimate") >= col("n") * threshold)
        .select(*by, value_col, "n", "frequency_estimate")
    )
