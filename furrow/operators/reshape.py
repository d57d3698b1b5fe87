"""Union, pivot, unpivot and pad panel data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, lit, when

from furrow.functions.text import quote_identifier
from furrow.operators.columns import rename_columns, require_columns
from furrow.operators.filters import filter_by_value


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def pivot_mean(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    aliases: Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Pivot long to wide using the mean. ``aliases`` maps pivot values to output column names.

    Runs as a single aggregation, which also computes ``extra_aggs``.
    """
    pivot_key = col(pivot_col)
    value = col(value_col)
    means = [
        avg(when(pivot_key == pivot_value, value)).alias(name)
        for pivot_value, name in aliases.items()
    ]
    return df.groupBy(*index).agg(*means, *extra_aggs)


def pivot_first(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[int | str],
    value_cols: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Pivot to ``<value_col>_<pivot_value>`` columns, keeping keys that have all ``pivot_values``.

    If several rows map to a cell, the one with the lowest ``order_by`` is used, even if its value
    is null. Each output column is a separate aggregate, so Spark can prune the unused ones.
    """
    sort_keys = {
        pivot_value: f"IF({pivot_col} = {pivot_value!r}, {order_by or 0}, NULL)"
        for pivot_value in pivot_values
    }
    agg_exprs = [
        f"min_by({value_col}, {sort_key}) AS {value_col}_{pivot_value}"
        for pivot_value, sort_key in sort_keys.items()
        for value_col in value_cols
    ]
    is_complete = " AND ".join(
        f"count({sort_key}) > 0" for sort_key in sort_keys.values()
    )
    wide_df = df.groupBy(*index).agg(
        *map(expr, [*agg_exprs, f"{is_complete} AS _complete"])
    )
    return wide_df.filter("_complete").drop("_complete")


def unpivot_periods(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    value_name: str,
    period_col: str = "period",
) -> DataFrame:
    """Unpivot columns suffixed with ``_<period>`` to long format, keeping null values."""
    require_columns(df, cols)
    stack_args = ", ".join(
        f"{int(name.rpartition('_')[2])}, {quote_identifier(name)}" for name in cols
    )
    return df.selectExpr(
        *id_cols, f"stack({len(cols)}, {stack_args}) AS ({period_col}, {value_name})"
    )


def suffix_measures(
    df: DataFrame, measures: Sequence[str], period_col: str, period: int
) -> DataFrame:
    """Filter to one period, drop the period column and suffix measure names with ``_<period>``."""
    period_df = filter_by_value(df, period_col, period).drop(period_col)
    return rename_columns(period_df, {name: f"{name}_{period}" for name in measures})


def cross_join_periods(
    entities: DataFrame, period_col: str, periods: Sequence[int]
) -> DataFrame:
    """Repeat every row once per period."""
    return entities.withColumn(period_col, explode(lit(list(periods))))


def pad_panel(
    df: DataFrame,
    entities: DataFrame,
    keys: Sequence[str],
    period_col: str,
    periods: Sequence[int],
) -> DataFrame:
    """Return a row for each given entity and period, with null measures where data is missing.

    Rows for other entities or periods are dropped.
    """
    return cross_join_periods(entities, period_col, periods).join(
        df, [*keys, period_col], "left"
    )
