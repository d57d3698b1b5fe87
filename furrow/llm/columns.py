"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    from_json,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    substr,
    transform,
    xxhash64,
)

ID_COLUMNS = ("doc_id",)

TextSlicer = Callable[[Column, Column], Column]


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def document_key() -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def pack_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions, and select ``extra_cols`` too."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def passthrough_columns(carry: Sequence[str], added_cols: Iterable[str]) -> list[str]:
    """Return the ``carry`` columns not overwritten by ``added_cols``, ignoring case."""
    added_names = {name.lower() for name in added_cols}
    return [name for name in carry if name.lower() not in added_names]


def nested_literal(value: Sequence, dtype: str) -> Column:
    """Encode a nested value as a single literal so the query plan does not grow with its size."""
    return from_json(lit(json.dumps(value)), dtype)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute an array's prefix sums, with a leading zero, in O(log n) passes."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def compute_prefix_sums(terms: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(terms))) - 1), terms, scan_step
        )

    return let(array_prepend(values, 0).cast("array<long>"), compute_prefix_sums)


def with_text_slicer(text: Column, body: Callable[[TextSlicer], Column]) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` slices the text by code point.

    ``substr`` scans UTF-8 from the start on every call. These slices use a fixed-width encoding,
    so their cost depends only on their length.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        offset = greatest(start, lit(0))
        slice_bytes = substr(
            utf32, (4 * offset + 1).cast("int"), (4 * (end - offset)).cast("int")
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    return let(encode(text, "UTF-32"), lambda utf32: body(partial(slice_text, utf32)))
