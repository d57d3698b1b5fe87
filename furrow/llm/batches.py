"""Apply vectorized functions to text in size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.llm.columns import passthrough_columns, sanitize_text

# Approximate bytes of text that a task processes at once. A larger row is processed unsplit.
SLICE_SIZE = 1 << 20


def _slice_batch(
    batch: pa.RecordBatch, sizing_col: pa.Array, slice_size: int
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(sizing_col.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(sizing_col).fill_null(0).to_numpy(), dtype=np.int64
    )
    start_indices = np.flatnonzero(np.diff(end_offsets // slice_size, prepend=-1))
    for start, stop in pairwise([*start_indices, batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    added_ddl: str,
    carry: Sequence[str],
    input_cols: Sequence[Column | str] | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return one row per input row, with the ``carry`` columns and those computed by ``batch_fn``.

    ``batch_fn`` receives one Arrow array per input column (by default, only the full text) and
    returns one sequence of values per column in ``added_ddl``. Slice size is measured on the first
    input column.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = passthrough_columns(carry, added_schema.names)
    input_df = docs.select(*passthrough_cols, *(input_cols or [sanitize_text()]))
    schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(
                batch, batch.column(len(passthrough_cols)), slice_size
            ):
                results = map(
                    _as_array,
                    batch_fn(*chunk.columns[len(passthrough_cols) :]),
                    arrow_types,
                )
                yield pa.record_batch(
                    [*chunk.columns[: len(passthrough_cols)], *results], schema.names
                )

    renamed_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    return renamed_df.mapInArrow(process_batches, schema)


def _as_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
