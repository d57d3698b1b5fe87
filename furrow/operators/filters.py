"""Helpers for filtering rows and routing them to side tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, isnull, lit, trim


def filter_by_value(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Return rows where ``col`` equals ``value``; ``None`` matches nulls."""
    return df.filter(isnull(col) if value is None else F.col(col) == value)


def filter_by_allowed_values(
    df: DataFrame, allowed_values: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Return rows where every specified column contains one of its allowed values."""
    for name, values in allowed_values.items():
        df = df.filter(F.col(name).isin(list(values)))
    return df


def is_marker(col: str, markers: Sequence[str]) -> Column:
    """Check whether the trimmed value is in ``markers``. Never null, so it is safe to negate."""
    return coalesce(trim(col).isin(list(markers)), lit(False))


def split_by_markers(
    df: DataFrame, col: str, markers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(unmarked, marked)``. Null, blank and unparseable values are unmarked."""
    has_marker = is_marker(col, markers)
    return df.filter(~has_marker), df.filter(has_marker)


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def select_periods_with_fallback(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    preferred_periods: Sequence[int],
    fallback_periods: Sequence[int],
) -> DataFrame:
    """Keep each entity's preferred periods, or its fallback periods if no preferred one exists.

    Adds ``is_fallback``. Expects one row per entity and period, which bounds window partition size.
    """
    is_preferred = F.col(period_col).isin(list(preferred_periods))
    return (
        filter_by_allowed_values(
            df, {period_col: [*preferred_periods, *fallback_periods]}
        )
        .withColumn(
            "is_fallback", ~bool_or(is_preferred).over(Window.partitionBy(*keys))
        )
        .filter(is_preferred | F.col("is_fallback"))
    )
