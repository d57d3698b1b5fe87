"""Co-locate related rows with a single salted shuffle that both a join and a window can reuse.

Rows with the same values in the ``near`` columns form a slice. They tend to share most other values
too, so co-locating them greatly improves shuffle and file compression. Hot (skewed) groups are
salted into several slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    nvl,
    pmod,
    shiftleft,
    xxhash64,
)

from furrow.operators.joins import join_on_keys

# Upper 32 bits: the group hash. Lower 32 bits: a 1-based slice number for hot groups, otherwise 0.
SLICE_COLUMN = "_slice"
# Groups with more rows than this are treated as hot. Does not affect results.
SLICE_ROWS = 50_000


def _assign_slices(
    df: DataFrame, sizing_df: DataFrame, near: Sequence[str], number: Column
) -> DataFrame:
    """Add :data:`SLICE_COLUMN`, detecting hot groups from the row counts in ``sizing_df``.

    Only hot groups are broadcast, and there is at most one per :data:`SLICE_ROWS` rows.
    """
    group_hash = F.hash(*near).cast("long")
    slice_count = ceil(count("*") / SLICE_ROWS).alias("_slices")
    hot_groups = (
        sizing_df.groupBy(group_hash.alias("_hot"))
        .agg(slice_count)
        .filter("_slices > 1")
    )
    salted_df = df.join(
        broadcast(hot_groups), group_hash == col("_hot"), "left"
    ).withColumn(SLICE_COLUMN, number)
    keyed_df = salted_df.withColumn(
        SLICE_COLUMN, shiftleft(group_hash, 32) + nvl(SLICE_COLUMN, lit(0))
    )
    return keyed_df.drop(*hot_groups.columns)


def in_hot_group() -> Column:
    """Return whether a row's group is split across multiple slices."""
    return col(SLICE_COLUMN).bitwiseAND(2**32 - 1) != 0


def repartition_salted(
    df: DataFrame, near: Sequence[str], salt: Sequence[str]
) -> DataFrame:
    """Add :data:`SLICE_COLUMN` and repartition by it. ``salt`` must vary within a group.

    The DataFrame is evaluated twice, the first time only for its ``near`` columns.
    """
    return _assign_slices(
        df, df, near, pmod(xxhash64(*salt), "_slices") + 1
    ).repartition(SLICE_COLUMN)


def join_and_repartition_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    near: Sequence[str],
    salt: Sequence[str],
) -> DataFrame:
    """Inner join to ``lookup``, with the output partitioned as by :func:`repartition_salted`.

    Lookup columns are added only after the shuffle. ``near`` must be a subset of the join keys with
    matching types on both sides. Each group is expected to have few rows in ``lookup``.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    replicated_lookup = _assign_slices(
        lookup, df, near, expr("explode_outer(sequence(1L, _slices))")
    )
    replicated_lookup = replicated_lookup.withColumnsRenamed(lookup_keys).hint(
        "shuffle_hash"
    )
    joined_df = join_on_keys(
        repartition_salted(df, near, salt), replicated_lookup, [SLICE_COLUMN]
    )
    for key, lookup_key in lookup_keys.items():
        # Use between(): Spark would treat an equality as another join key and reshuffle both sides.
        joined_df = joined_df.filter(col(key).between(col(lookup_key), col(lookup_key)))
    return joined_df.drop(*lookup_keys.values())
