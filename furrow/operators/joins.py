"""Equi-joins for panel data.

No join here forces a broadcast of an unbounded input. Spark automatically broadcasts a side that it
finds to be small, and otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from furrow.functions.text import normalize_key
from furrow.runtime import get_shuffle_partitions


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys`` (inner, left, semi or anti), keeping the left copy of duplicate columns.

    Null keys match each other only if ``null_safe`` is true.
    """
    right = right.drop(*(set(left.columns) & set(right.columns) - set(keys)))
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (equal_null(*pair) for pair in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    count_col: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join rows to their group, salting skewed keys to spread them across tasks.

    ``groups`` must be materialized with one row per key and that key's row count in ``count_col``.
    Each key gets salt buckets in proportion to its row count, and rows are assigned to buckets by
    hashing ``salt``. Only keys with multiple buckets are broadcast, so the broadcast size is
    bounded by the target bucket count.
    """
    target_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucket_size = (groups.agg(F.sum(count_col)).first()[0] or 0) // target_buckets + 1
    with_bucket_counts = groups.withColumn(
        "_slices", greatest(ceil(col(count_col) / bucket_size), lit(1))
    )
    skewed_keys = (
        with_bucket_counts.filter("_slices > 1")
        .groupBy(xxhash64(key).alias("_large"))
        .agg(F.min("_slices").alias("_slices"))
    )
    salted = (
        df.join(broadcast(skewed_keys), xxhash64(key) == col("_large"), "left")
        .withColumn("_slice", pmod(xxhash64(salt), coalesce("_slices", lit(1))))
        .drop("_large", "_slices")
    )
    replicated = with_bucket_counts.withColumn(
        "_slice", expr("explode(sequence(0L, _slices - 1))")
    )
    return salted.join(replicated.drop("_slices"), [key, "_slice"], how).drop("_slice")


def join_ignore_case(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join on string column pairs, ignoring case and surrounding spaces. Blank keys never match."""
    keys = {f"_name_{index}": pair for index, pair in enumerate(key_pairs)}
    left = left.withColumns(
        {key: normalize_key(name) for key, (name, _) in keys.items()}
    )
    right = right.withColumns(
        {key: normalize_key(name) for key, (_, name) in keys.items()}
    )
    return join_on_keys(left, right, list(keys), how).drop(*keys)


def join_indicators(
    fact_df: DataFrame,
    indicators: Sequence[DataFrame],
    entity_keys: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Inner join each indicator table to the fact table on entity and period.

    Periods are cast to the fact table's type, since those derived from column names may be strings.
    """
    cast_period = col(period_col).try_cast(fact_df.schema[period_col].dataType)
    for indicator in indicators:
        fact_df = join_on_keys(
            fact_df,
            indicator.withColumn(period_col, cast_period),
            [*entity_keys, period_col],
        )
    return fact_df


def filter_to_cohort(
    df: DataFrame, keys: Sequence[str], cohort: DataFrame
) -> DataFrame:
    """Return rows whose keys appear in ``cohort``. Duplicate cohort keys do not duplicate rows."""
    return df.join(cohort.select(*keys), list(keys), "left_semi")


def find_missing_entities(
    expected: DataFrame, observed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``expected`` whose keys do not appear in ``observed``."""
    return expected.join(observed.select(*keys).distinct(), list(keys), "left_anti")


def full_outer_join_many_to_one(
    many_df: DataFrame, one_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-one join that keeps unmatched rows from both sides.

    Implemented as a left join unioned with the unmatched right rows, because Spark can neither
    broadcast a full outer join nor split its skewed partitions.
    """
    unmatched = find_missing_entities(one_df, many_df, keys)
    return join_on_keys(many_df, one_df, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
