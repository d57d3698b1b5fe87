"""Skew-safe sorting, ranking and row numbering that never require a whole group in one task.

Sort keys are columns or column names. A leading ``-`` on a name sorts it descending, and null is
the lowest value in both directions. Sort keys should break all ties, since Spark rows are unordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from furrow.operators.joins import join_on_keys
from furrow.operators.ranges import can_range_partition, range_partition
from furrow.operators.slices import SLICE_COLUMN, repartition_salted, in_hot_group
from furrow.runtime import FILE_ROWS, materialize

SortKeys = Sequence[Column | str]


def _sort_key(key: Column | str) -> Column:
    if isinstance(key, str):
        return desc(key[1:]) if key.startswith("-") else asc(key)
    return key


def _sort_column_names(order_by: Sequence[str]) -> list[str]:
    return [key.removeprefix("-") for key in order_by]


def sort_rows(df: DataFrame, keys: SortKeys, packed: bool = False) -> DataFrame:
    """Sort on several keys with mixed directions.

    With ``packed``, the keys must be names, and the rows are shuffled as compressed blocks if the
    key types allow it. This is useful for wide tables; see :mod:`furrow.operators.ranges`.
    """
    if packed and can_range_partition(df, _sort_column_names(keys)):
        return range_partition(df, keys).sortWithinPartitions(*map(_sort_key, keys))
    return df.orderBy(*map(_sort_key, keys))


def window_by(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``; a leading hash speeds up multi-column sorts."""
    return Window.partitionBy(*([xxhash64(*keys)] if len(keys) > 1 else []), *keys)


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: SortKeys,
    by: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so hot keys do not cause skew.
    """
    rank = F.row_number().over(window_by(by).orderBy(*map(_sort_key, order_by)))
    return df.withColumn(name, rank).filter(F.col(name) <= k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Keep the first row per key. Null is treated as a regular key value."""
    return top_k_per_group(df, 1, order_by, keys, "_rank").drop("_rank")


def deduplicate_by_min(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Like :func:`deduplicate_by_key`, for a single ascending sort column with no nulls or ties.

    This uses an aggregation, so no sort is needed if only numeric columns are read from the result.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(expr(f"min_by({c}, {order_by}) AS {c}") for c in value_cols)
    )


def skip_first_rows(
    df: DataFrame, n: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Drop the first ``n`` rows of each group."""
    join_keys = list(dict.fromkeys([*by, *_sort_column_names(order_by)]))
    skipped_keys = top_k_per_group(df.select(*join_keys), n, order_by, by, "_rank")
    return join_on_keys(df, skipped_keys, join_keys, "left_anti", null_safe=True)


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    near: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split rows into materialised ``(deduplicated, duplicates)``, keeping the first row per key.

    Rows are shuffled once into salted slices, by ``keys`` or the subset given in ``near``. Input
    that is already sliced this way skips that shuffle. A hot key stays spread across slices, and
    only its first row from each slice is compared in a second pass.
    """

    def flag_first_row(rows: DataFrame, window: WindowSpec) -> DataFrame:
        rank = F.row_number().over(window.orderBy(*map(_sort_key, order_by)))
        return rows.withColumn("_first", rank == 1)

    salted = (
        df
        if SLICE_COLUMN in df.columns
        else repartition_salted(df, near or keys, _sort_column_names(order_by))
    )
    rows = flag_first_row(salted, Window.partitionBy(SLICE_COLUMN, *keys))
    rows = rows.withColumn("_contested", F.col("_first") & in_hot_group()).drop(
        SLICE_COLUMN
    )
    rows = materialize(rows, compression="zstd", maxRecordsPerFile=FILE_ROWS)
    reranked = materialize(flag_first_row(rows.filter("_contested"), window_by(keys)))
    rows = rows.filter("NOT _contested").unionByName(reranked).drop("_contested")
    return rows.filter("_first").drop("_first"), rows.filter("NOT _first").drop(
        "_first"
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: SortKeys, by: Sequence[str]
) -> DataFrame:
    """Sort rows into range partitions (``_part``), with consecutive ``_slot`` IDs within each.

    Range bounds are sampled, so the result is materialised to keep them stable across reads.
    """
    helper_cols = {
        "_group": struct(*by) if by else lit(0),
        "_part": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(sort_rows(df, [*by, *order_by]).withColumns(helper_cols))


def _with_partition_offsets(
    df: DataFrame, order_by: SortKeys, by: Sequence[str], weight: Column
) -> DataFrame:
    """Sort rows and add each group's partition offset, total weight and first ``_slot``.

    The offset is the group's weight in preceding partitions. The windows process one summary row
    per partition, regardless of group size. Without grouping there is at most one summary per
    partition, so the offsets are safe to broadcast.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by, by)
    running_window = Window.partitionBy("_group").orderBy("_part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = sorted_df.groupBy("_group", "_part").agg(
        F.sum(weight).alias("_weight"), F.min("_slot").alias("_first_slot")
    )
    offsets = summaries.withColumns(
        {
            "_carry": F.sum("_weight").over(running_window) - F.col("_weight"),
            "_whole": F.sum("_weight").over(full_window),
        }
    )
    return sorted_df.join(offsets if by else broadcast(offsets), ["_group", "_part"])


def add_row_number(
    df: DataFrame,
    order_by: SortKeys,
    by: Sequence[str] = (),
    name: str = "row_no",
    size_name: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, and optionally add the group size."""
    size_cols = [F.col("_whole").alias(size_name)] if size_name else []
    row_number = expr("_carry + (_slot - _first_slot) + 1").alias(name)
    return _with_partition_offsets(df, order_by, by, lit(1)).select(
        *df.columns, row_number, *size_cols
    )


def add_file_order_row_number(scan: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the rows of a file scan from 1, by file path and position, without sorting them.

    Each file split is read in order by one task, so only one summary row per split is sorted.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    helper_cols = {"_split": split, "_slot": monotonically_increasing_id()}
    # Parquet v2 delta-encodes the increasing IDs, so _slot takes almost no space.
    write_options = {"compression": "zstd", "parquet.writer.version": "v2"}
    rows = materialize(scan.withColumns(helper_cols), **write_options)
    split_stats = rows.groupBy("_split").agg(
        count("*").alias("size"), F.max("_slot").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_split")) - F.col("last")
    offsets = materialize(split_stats.select("_split", offset.alias("_shift")))
    return rows.join(offsets, "_split").select(
        *scan.columns, expr("_slot + _shift").alias(name)
    )


def add_running_total(
    df: DataFrame, count_col: str, order_by: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of a count column."""
    partition_window = Window.partitionBy("_group", "_part").orderBy("_slot")
    return _with_partition_offsets(df, order_by, by, F.col(count_col)).select(
        *df.columns,
        (F.col("_carry") + F.sum(count_col).over(partition_window)).alias(
            "running_total"
        ),
        F.col("_whole").alias("group_total"),
    )


def rank_rows(
    df: DataFrame, order_by: SortKeys, by: Sequence[str] = (), name: str = "rank_no"
) -> DataFrame:
    """Add a 1-based row number within each group, as a 32-bit rank for reports."""
    return add_row_number(df, order_by, by, name).withColumn(
        name, F.col(name).cast("int")
    )


def add_sequence_key(
    df: DataFrame,
    order_by: SortKeys,
    by: Sequence[str] = (),
    start: int = 1,
    step: int = 2,
    name: str = "position_code",
) -> DataFrame:
    """Number each group's rows ``start``, ``start + step`` and so on; by default 1, 3, 5."""
    return add_row_number(df, order_by, by, name).withColumn(
        name, (F.col(name) - 1) * step + start
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``cols`` that contain no nulls, in ascending order."""
    return sort_rows(df.select(*cols).dropna().distinct(), cols)


def enumerate_distinct_values(
    df: DataFrame, col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values, with their ``ordinal`` and count (``list_size``)."""
    return add_row_number(
        distinct_values(df, [*by, col]), [col], by, "ordinal", "list_size"
    )
