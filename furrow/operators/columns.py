"""Helpers for selecting, renaming, filling and validating columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit
from pyspark.sql.types import NumericType, StringType

from furrow.errors import SchemaError
from furrow.functions.text import quote_identifier, trim_to_null


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise :class:`SchemaError` if any required column is missing (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in cols if name.lower() not in existing]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise :class:`SchemaError` if any required column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def get_columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    """Return the names of columns whose Spark type is an instance of ``data_type``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` in order (default: all), excluding ``drop`` columns if they exist."""
    excluded = {name.lower() for name in drop}
    names = df.columns if keep is None else keep
    return df.selectExpr(
        *(quote_identifier(name) for name in names if name.lower() not in excluded)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, allowing swaps. Raise if a source column is missing."""
    require_columns(df, list(mapping))
    new_names = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*(new_names.get(name.lower(), name) for name in df.columns))


def sanitize_column_name(header: str) -> str:
    """Convert a header to a valid lowercase identifier: ``CV (%)`` becomes ``cv____``."""
    name = re.sub("[^A-Za-z0-9]", "_", header.strip(" ")).lower()
    return f"_{name}" if not name or name[0].isdigit() else name


def sanitize_headers(headers: Sequence[str]) -> list[str]:
    """Sanitize each header, appending 2, 3 and so on to make duplicate names unique."""
    names: list[str] = []
    for base_name in map(sanitize_column_name, headers):
        name, suffix = base_name, 1
        while name in names:
            suffix += 1
            name = f"{base_name}{suffix}"
        names.append(name)
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns using :func:`sanitize_headers`."""
    return df.toDF(*sanitize_headers(df.columns))


def trim_string_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces from string columns (default: all) and convert empty strings to null."""
    cols = get_columns_of_type(df, StringType) if cols is None else cols
    return df.withColumns({name: trim_to_null(quote_identifier(name)) for name in cols})


def fill_numeric_nulls(
    df: DataFrame, value: float, cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in numeric columns (default: all), widening them to double to fit any value."""
    cols = get_columns_of_type(df, NumericType) if cols is None else cols
    return df.withColumns(
        {name: coalesce(quote_identifier(name), lit(float(value))) for name in cols}
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Spark inlines a regular column's expression into every filter that references it, including
    filters inferred from joins. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def null_count(cols: Sequence[str]) -> Column:
    """Count the null values across ``cols`` in each row."""
    return F.expr(" + ".join(f"int({quote_identifier(name)} IS NULL)" for name in cols))


def get_value_by_column_name(name: str, cols: Sequence[str]) -> Column:
    """For each row, return the value of whichever of ``cols`` is named in the ``name`` column."""
    when_clauses = " ".join(
        f"WHEN '{col}' THEN {quote_identifier(col)}" for col in cols
    )
    return F.expr(f"CASE {quote_identifier(name)} {when_clauses} END")
