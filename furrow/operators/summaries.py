"""Totals, rankings and value lists by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_set,
    count,
    grouping,
    size,
    sort_array,
)

from furrow.functions.numbers import format_compact_money
from furrow.operators.ordering import rank_rows


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str = "mean",
    count_name: str = "n",
) -> DataFrame:
    """Compute the non-null count and unweighted mean per key."""
    return df.groupBy(*keys).agg(
        count(value_col).alias(count_name), avg(value_col).alias(name)
    )


def summarize_by_category(
    df: DataFrame,
    category_col: str,
    value_col: str,
    by: Sequence[str] = (),
    total: bool = False,
) -> DataFrame:
    """Compute the row count and the count, mean and sum of ``value_col`` per non-null category.

    If ``total`` is set, each group also gets a row over all its categories, flagged ``is_total``.
    """
    grouping_sets = [[*by, category_col], list(by)] if total else [[*by, category_col]]
    return (
        df.dropna(subset=[category_col])
        .groupingSets(grouping_sets, *by, category_col)
        .agg(
            (grouping(category_col) == 1).alias("is_total"),
            count("*").alias("row_count"),
            count(value_col).alias(f"{value_col}_count"),
            avg(value_col).alias(f"{value_col}_mean"),
            F.sum(value_col).alias(f"{value_col}_sum"),
        )
    )


def category_totals(
    df: DataFrame, category_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each non-null category's ``total`` and a currency-formatted ``total_label``."""
    totals = (
        df.dropna(subset=[category_col])
        .groupBy(*by, category_col)
        .agg(F.sum(value_col).alias("total"))
    )
    return totals.withColumn("total_label", format_compact_money("total"))


def rank_categories(
    df: DataFrame, category_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank category totals in each group as ``rank_no``, descending, breaking ties by category."""
    return rank_rows(
        category_totals(df, category_col, value_col, by), ["-total", category_col], by
    )


def bar_series(
    df: DataFrame, category_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build bar chart data per group: category sums as ``height``, ranked descending as ``bar_no``.

    Categories with only null values are omitted.
    """
    grouped = df.dropna(subset=[category_col, value_col]).groupBy(*by, category_col)
    return rank_rows(
        grouped.agg(F.sum(value_col).alias("height")),
        ["-height", category_col],
        by,
        "bar_no",
    )


def concat_distinct_values(
    df: DataFrame, col: str, sep: str = " ", by: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each group's sorted distinct values as ``listing``, counted in ``list_size``.

    Values are deduplicated before the shuffle, so a group's state is bounded by its output size.
    """
    values = sort_array(collect_set(col))
    return df.groupBy(*by).agg(
        array_join(values.cast("array<string>"), sep).alias("listing"),
        size(values).alias("list_size"),
    )
