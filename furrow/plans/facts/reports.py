"""Commodity totals, rankings and data series for the study's bar charts."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    lit,
    zeroifnull,
)

from furrow.functions.numbers import percent_change, safe_ratio
from furrow.functions.text import recode
from furrow.operators.changes import compare_totals
from furrow.operators.filters import filter_by_value
from furrow.operators.ordering import rank_rows, sort_rows
from furrow.operators.reshape import union_with_source, suffix_measures
from furrow.operators.summaries import (
    bar_series,
    category_totals,
    summarize_by_category,
    rank_categories,
)
from furrow.plans.facts.direct import load_facts
from furrow.runtime import run_concurrently, materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore, publish_transaction
from furrow.sources.views import projection_view

_AMOUNT_COLUMNS = ["census_year", "commodity", "amount"]


def _materialize_yearly_totals(facts: DataFrame) -> DataFrame:
    return materialize(category_totals(facts, "commodity", "amount", ["census_year"]))


def yearly_total_aggregates(scope: Scope) -> list[Column]:
    """Return a ``total_<year>`` expression that sums ``amount`` for each census year."""
    return [
        expr(f"sum(IF(census_year = {year}, amount, NULL)) AS total_{year}")
        for year in scope.years
    ]


def _compare_yearly_totals(totals: DataFrame, scope: Scope) -> DataFrame:
    labelled = totals.withColumnRenamed("total_label", "label")
    yearly_dfs = (
        suffix_measures(labelled, ["total", "label"], "census_year", year)
        for year in scope.years
    )
    comparison = compare_totals(
        *yearly_dfs, "commodity", *(f"total_{year}" for year in scope.years)
    )
    columns = (f"{name}_{year}" for name in ("total", "label") for year in scope.years)
    return comparison.select("commodity", *columns, "percent_change")


def _rank_by_percent_change(totals: DataFrame, scope: Scope) -> DataFrame:
    return rank_rows(
        _compare_yearly_totals(totals, scope), ["-percent_change", "commodity"]
    )


def build_change_report(facts: DataFrame, scope: Scope) -> DataFrame:
    """Rank commodities present in both years by the percentage change in their totals."""
    return _rank_by_percent_change(_materialize_yearly_totals(facts), scope)


def save_change_report(facts: DataFrame, scope: Scope, store: TableStore) -> DataFrame:
    """Save each year's commodity totals in descending order, then the ranked comparison."""
    totals = _materialize_yearly_totals(facts)
    yearly_tables = {
        f"commodity_totals_{year}": sort_rows(
            filter_by_value(totals, "census_year", year), ["-total", "commodity"]
        )
        for year in scope.years
    }
    _, report = run_concurrently(
        store.spark,
        lambda: store.save_all(yearly_tables),
        lambda: _rank_by_percent_change(totals, scope),
    )
    return store.save(report, "commodity_change_report")


def commodity_change_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Rank commodities by the percentage change in their dollar totals between censuses.

    Saves ``commodity_change_report`` and ``commodity_totals_<year>``.
    """
    facts = load_facts(SourceTables(spark, input_dir, scope), _AMOUNT_COLUMNS)
    with publish_transaction(spark, output_dir) as store:
        return save_change_report(facts, scope, store)


def commodity_change_breakdown(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Decompose each commodity's dollar change into like-for-like and coverage changes.

    A county is classified as ``same_item`` or ``other_item`` if it has an amount in both censuses,
    and otherwise as ``entered`` or ``left``. The four ``contribution`` values sum to the
    commodity's percentage change. Only ``same_item`` is a like-for-like comparison.
    """
    facts = load_facts(
        SourceTables(spark, input_dir, scope), ["fips", "data_item", *_AMOUNT_COLUMNS]
    )
    base_col, current_col = total_cols = [f"total_{year}" for year in scope.years]
    movement_expr = f"""CASE
        WHEN {base_col} IS NULL THEN 'entered'
        WHEN {current_col} IS NULL THEN 'left'
        WHEN min(data_item) = max(data_item) THEN 'same_item'
        ELSE 'other_item'
    END AS movement"""
    base_total = F.sum(base_col).over(Window.partitionBy("commodity"))
    return (
        facts.dropna(subset=["commodity", "amount"])
        .groupBy("commodity", "fips")
        .agg(*yearly_total_aggregates(scope), expr(movement_expr))
        .groupBy("commodity", "movement")
        .agg(
            count("*").alias("county_count"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
        .withColumns(
            {
                "percent_change": percent_change(base_col, current_col),
                "contribution": 100
                * safe_ratio(
                    zeroifnull(current_col) - zeroifnull(base_col), base_total
                ),
            }
        )
    )


def commodity_class_summary(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Count, average and sum the dollar amounts per year and commodity, with a total per year."""
    facts = load_facts(SourceTables(spark, input_dir, scope), _AMOUNT_COLUMNS)
    return summarize_by_category(
        facts, "commodity", "amount", ["census_year"], total=True
    ).select(
        "census_year",
        "is_total",
        "commodity",
        "row_count",
        "amount_count",
        "amount_mean",
        "amount_sum",
    )


def state_commodity_ranking(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Rank each state's commodities by dollar total in each census year."""
    facts = load_facts(
        SourceTables(spark, input_dir, scope), ["state_fips", *_AMOUNT_COLUMNS]
    )
    return rank_categories(facts, "commodity", "amount", ["state_fips", "census_year"])


def build_chart_tables(facts: DataFrame, scope: Scope) -> dict[str, DataFrame]:
    """Return ``commodity`` and ``height`` data for the three bar charts, keyed by chart name."""
    totals = _materialize_yearly_totals(facts)
    heights = totals.withColumnRenamed("total", "height")
    charts = {
        f"total_{year}": filter_by_value(heights, "census_year", year)
        for year in scope.years
    }
    changes = _compare_yearly_totals(totals, scope).withColumnRenamed(
        "percent_change", "height"
    )
    return charts | {"percent_change": changes}


def chart_bar_series(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Build the three bar chart series: each year's commodity totals and their percentage change.

    Each chart's data is registered as the temporary view ``chart_<name>`` while the job runs.
    """
    charts = build_chart_tables(
        load_facts(SourceTables(spark, input_dir, scope), _AMOUNT_COLUMNS), scope
    )
    with ExitStack() as stack:
        chart_dfs = {}
        for name, chart in charts.items():
            view = projection_view(chart, f"chart_{name}", ["commodity", "height"])
            chart_dfs[name] = spark.sql(
                f"SELECT commodity, height FROM {stack.enter_context(view)}"
            )
        return bar_series(
            union_with_source(chart_dfs, "chart"), "commodity", "height", ["chart"]
        )


def district_change_rollup(
    spark: SparkSession, input_dir: str, *, scope: Scope = Scope()
) -> DataFrame:
    """Compare each commodity's yearly totals by agricultural district, by state and overall."""
    columns = ["fips", "state_fips", "ag_district", *_AMOUNT_COLUMNS]
    facts = load_facts(SourceTables(spark, input_dir, scope), columns).dropna(
        subset=["commodity"]
    )
    group_cols = ["commodity", "state_fips", "ag_district"]
    total_cols = [f"total_{year}" for year in scope.years]
    area_level = get(lit(["district", "state", "all"]), bit_count(grouping_id()))
    return (
        facts.withColumn(
            "ag_district", recode(col("ag_district"), {}, missing="Missing")
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            area_level.alias("area_level"),
            count_distinct("fips").alias("county_count"),
            *yearly_total_aggregates(scope),
        )
        .select(
            "area_level",
            "state_fips",
            "ag_district",
            "commodity",
            "county_count",
            *total_cols,
            percent_change(*total_cols).alias("percent_change"),
        )
    )
