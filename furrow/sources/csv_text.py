"""Parse CSV files stored in a string column, each with its own header.

Spark's CSV reader assumes one header for all files, silently repairs malformed quoting and provides
no line numbers. These expressions expose all three so that malformed lines can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from furrow.operators.columns import with_column_computed_once

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Match one field and its comma, anchored at the end of the previous match. The capture group
# excludes enclosing quotes. Possessive quantifiers keep matching linear and avoid stack overflows
# on very long lines.
_QUOTED_FIELD_PATTERN = r'(?<=")(?:[^"]++|"")*+(?=",)'
_UNQUOTED_FIELD_PATTERN = r'(?<!")[^",]*+(?=,)'
_FIELD_PATTERN = rf'\G"?+({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'


def _with_fields(df: DataFrame, line_col: str, name: str) -> DataFrame:
    """Strip each line's trailing CR and add its raw fields, or null if its quoting is malformed."""
    line = col(line_col)
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    # Append a newline as a sentinel field, since no line contains one. Matching stops at an
    # unclosed or misplaced quote, so a missing sentinel indicates a malformed line.
    matches = regexp_extract_all(concat(line, lit(",\n,")), lit(_FIELD_PATTERN), 1)
    fields = when(try_element_at(name, lit(-1)) == "\n", array_remove(name, "\n"))
    return with_column_computed_once(
        df.withColumn(line_col, stripped), name, matches
    ).withColumn(name, fields)


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a raw field and trim surrounding spaces."""
    return trim(replace(field, lit('""'), lit('"')))


def add_headers(files: DataFrame, text_col: str) -> DataFrame:
    """Parse each file's first line into ``headers``, or null if it is missing or malformed."""
    has_lines = ~col(text_col).isin("", _BYTE_ORDER_MARK)
    raw_first_line = when(has_lines, substring_index(text_col, "\n", 1))
    first_line = regexp_replace(raw_first_line, f"^{_BYTE_ORDER_MARK}", "")
    parsed = _with_fields(files.withColumn("_line", first_line), "_line", "headers")
    return parsed.withColumn("headers", transform("headers", unescape_field)).drop(
        "_line"
    )


def parse_csv_lines(
    files: DataFrame, file_id_col: str, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty data line, with ``file_line``, ``line_text`` and ``fields``.

    Line numbers are 1-based, and the raw ``fields`` are null if the quoting is malformed. Lines are
    repartitioned before parsing so that one very large file does not cause a straggler task.
    """
    indexed_lines = posexplode(split(text_col, "\n")).alias("index", "line_text")
    lines = (
        files.select(file_id_col, *keep_cols, indexed_lines)
        .filter((col("index") > 0) & ~col("line_text").isin("", "\r"))
        .selectExpr(file_id_col, *keep_cols, "index + 1 AS file_line", "line_text")
        .repartition(file_id_col, "file_line")
    )
    return _with_fields(lines, "line_text", "fields")
