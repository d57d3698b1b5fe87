"""A mergeable quantile sketch stored as a regular DataFrame.

Values are counted in logarithmically spaced buckets, as in DDSketch (Masson, Rim and Lee, 2019).
Merging sums the counts, so it is lossless and deterministic regardless of partitioning or
recomputation. Values up to a billion need at most about 1,500 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

# Quantiles are overestimated by at most this factor. Values below the minimum are clamped to it.
BUCKET_GROWTH_FACTOR = 1.02
MIN_BUCKET_VALUE = 1e-4


def build_sketches(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build a sketch of a non-negative column per group, with a row count ``n`` per ``bucket``."""
    bucket = ceil(
        log(greatest(value_col, lit(MIN_BUCKET_VALUE))) / math.log(BUCKET_GROWTH_FACTOR)
    )
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer groups or multiple batches into one sketch per group."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and a quantile column per named rank in [0, 1]."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    quantiles = (
        F.pow(
            BUCKET_GROWTH_FACTOR, F.min(when(col("reached") >= rank, col("bucket")))
        ).alias(name)
        for name, rank in ranks.items()
    )
    cumulative_df = sketches_df.withColumn("reached", cdf)
    return cumulative_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantiles)
