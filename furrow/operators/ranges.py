"""Range partitioning of wide rows using compressed columnar blocks.

Spark shuffles row by row, so repeated strings take several times the space they need in a columnar
format. Here each task packs its rows into blocks by range, and Spark shuffles the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from furrow.runtime import get_shuffle_partitions

# Target rows per range, small enough for a task to sort in memory.
RANGE_ROWS = 400_000
# With more ranges than this, blocks would be too small to compress, so the ranges grow instead.
MAX_RANGES = 2_000
# Number of keys sampled per range to choose the bounds.
SAMPLED_KEYS_PER_RANGE = 100
# Bytes of rows a task buffers before packing, and rows per batch when unpacking.
GATHERED_BYTES = 64 << 20
UNPACKED_ROWS = 10_000
# A task flushes its blocks when its input ends, or once it has buffered this many bytes.
HELD_BYTES = 256 << 20

# A (column index, descending) pair for each sort key.
_SortKeySpec = Sequence[tuple[int, bool]]


def can_range_partition(df: DataFrame, cols: Sequence[str]) -> bool:
    """Return whether all ``cols`` exist and sort the same in Arrow and Spark; floats do not."""
    supported_types = IntegralType | BooleanType | DateType | TimestampType
    supported_cols = [
        c.name
        for c in df.schema
        if isinstance(c.dataType, supported_types) or c.dataType == StringType()
    ]
    return set(map(str.lower, cols)) <= set(map(str.lower, supported_cols))


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by``, without sorting within partitions.

    A leading ``-`` means descending; the columns must pass :func:`can_range_partition`. Rows with
    equal keys share a partition. ``df`` is evaluated three times: to count, sample and shuffle it.
    """
    col_indices = {name.lower(): index for index, name in enumerate(df.columns)}
    keys = [
        (col_indices[key.removeprefix("-").lower()], key.startswith("-"))
        for key in order_by
    ]
    bounds = _sample_range_bounds(df, keys)
    blocks = df.mapInArrow(
        partial(_pack_batches, keys=keys, bounds=bounds), "part int, block binary"
    )
    return blocks.repartitionById(len(bounds) + 1, col("part")).mapInArrow(
        _unpack_batches, df.schema
    )


def _sample_range_bounds(df: DataFrame, keys: _SortKeySpec) -> pa.Table:
    """Sample an upper bound for every range but the last. Bounds affect only partition sizes."""
    spark, row_count = df.sparkSession, df.count()
    min_ranges = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    num_ranges = min(max(math.ceil(row_count / RANGE_ROWS), min_ranges), MAX_RANGES)
    fraction = min(num_ranges * SAMPLED_KEYS_PER_RANGE / max(row_count, 1), 1.0)
    sample = (
        df.select(*(df[index] for index, _ in keys)).sample(fraction, seed=0).toArrow()
    )
    buckets = np.array_split(
        _sort_indices(sample, keys), max(min(num_ranges, len(sample)), 1)
    )
    return sample.take(pa.array([indices[-1] for indices in buckets[:-1]], pa.uint64()))


def _sort_indices(values: pa.Table, keys: _SortKeySpec) -> np.ndarray:
    """Return the indices that stably sort a table of keys, with null as the lowest value."""
    columns, sort_keys = {}, []
    for index, (column, (_, descending)) in enumerate(zip(values.columns, keys)):
        key_columns = {f"filled_{index}": column.is_valid(), f"value_{index}": column}
        columns |= key_columns
        sort_keys += [
            (name, "descending" if descending else "ascending") for name in key_columns
        ]
    return pc.sort_indices(pa.table(columns).combine_chunks(), sort_keys).to_numpy()


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _pack_batches(
    batches: Iterable[pa.RecordBatch], keys: _SortKeySpec, bounds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, buffering output since a socket full in both directions can stall."""
    return chain.from_iterable(
        _buffer_batches(_split_into_range_blocks(batches, keys, bounds), HELD_BYTES)
    )


def _split_into_range_blocks(
    batches: Iterable[pa.RecordBatch], keys: _SortKeySpec, bounds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Sort buffered rows with the bounds and split at each, yielding a block per non-empty range."""
    for buffer in _buffer_batches(batches, GATHERED_BYTES):
        rows = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        values = rows.select([index for index, _ in keys])
        order = _sort_indices(
            pa.concat_tables([values, bounds.cast(values.schema)]), keys
        )
        for partition_id, indices in enumerate(
            np.split(order, np.flatnonzero(order >= len(rows)))
        ):
            row_indices = indices[indices < len(rows)]
            if len(row_indices):
                block = _serialize_block(rows.take(row_indices))
                yield pa.record_batch(
                    {"part": pa.array([partition_id], pa.int32()), "block": [block]}
                )


def _serialize_block(rows: pa.Table) -> bytes:
    columns = [
        c.dictionary_encode() if pa.types.is_string(c.type) else c for c in rows.columns
    ]
    encoded = pa.table(columns, rows.column_names)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as compressed:
        with pa.ipc.new_stream(compressed, encoded.schema) as writer:
            writer.write_table(encoded)
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["block"]):
        stream = pa.CompressedInputStream(pa.BufferReader(block.as_buffer()), "zstd")
        for encoded in pa.ipc.open_stream(stream).read_all().to_batches(UNPACKED_ROWS):
            columns = [
                c.dictionary_decode() if pa.types.is_dictionary(c.type) else c
                for c in encoded.columns
            ]
            yield pa.record_batch(columns, encoded.column_names)
