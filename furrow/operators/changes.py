"""Percentage change between two periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, first, struct

from furrow.functions.numbers import percent_change, round_to_unit
from furrow.operators.ordering import window_by
from furrow.operators.reshape import pivot_first

# Rounding increment for reported changes, in percentage points.
CHANGE_UNIT = 0.2


def rounded_change(
    old_col: Column | str, new_col: Column | str, unit: float = CHANGE_UNIT
) -> Column:
    """Return the percentage change, rounded to a multiple of ``unit``."""
    return round_to_unit(percent_change(old_col, new_col), unit)


def pair_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    offset: int,
    cols: Sequence[str],
) -> DataFrame:
    """Add the same key's ``cols`` from ``offset`` periods ahead as a ``later`` struct.

    Unmatched rows are dropped. The input must have one row per key and period, which bounds the
    window size. Unlike a self-join, this computes and shuffles the input only once.
    """
    window = window_by(keys).orderBy(col(period_col).cast("long"))
    later_values = first(struct(*cols)).over(window.rangeBetween(offset, offset))
    valid_df = df.dropna(subset=[*keys, period_col])
    return valid_df.withColumn("later", later_values).filter("later IS NOT NULL")


def period_change(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    base_period: int,
    current_period: int,
    measures: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
    order_by: str | None = None,
    unit: float = CHANGE_UNIT,
) -> DataFrame:
    """Compute the rounded percentage change of each measure for keys present in both periods.

    ``measures`` maps each measure to its output column name, and ``passthrough_cols`` are taken
    from the base period. If a key has multiple rows in a period, the row with the lowest
    ``order_by`` is used. Runs as a single aggregation.
    """
    pivoted_df = pivot_first(
        df,
        keys,
        period_col,
        [base_period, current_period],
        [*passthrough_cols, *measures],
        order_by,
    )
    change_cols = [
        rounded_change(
            f"{measure}_{base_period}", f"{measure}_{current_period}", unit
        ).alias(name)
        for measure, name in measures.items()
    ]
    return pivoted_df.select(
        *keys,
        *(expr(f"{name}_{base_period} AS {name}") for name in passthrough_cols),
        *change_cols,
    )


def compare_totals(
    base_df: DataFrame, current_df: DataFrame, join_key: str, old_col: str, new_col: str
) -> DataFrame:
    """Join two periods' totals and add unrounded ``percent_change`` from ``old_col`` to ``new_col``.

    Keys present in only one period are dropped.
    """
    return base_df.join(current_df, join_key).withColumn(
        "percent_change", percent_change(old_col, new_col)
    )
