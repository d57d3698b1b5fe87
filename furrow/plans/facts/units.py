"""The study's code lists and census tables partitioned by unit of measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from furrow.operators.columns import select_columns
from furrow.operators.filters import filter_by_value
from furrow.operators.joins import filter_to_cohort
from furrow.operators.ordering import enumerate_distinct_values, rank_rows
from furrow.operators.reshape import union_with_source, union_by_name
from furrow.plans.facts.direct import load_facts, load_deduplicated_demographics
from furrow.plans.facts.integration import (
    COMBINED_COLUMNS,
    NAME_YEAR_KEY,
    load_combined,
    load_census_lines,
)
from furrow.runtime import materialize
from furrow.scope import Scope
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store


def _load_units(inputs: SourceTables) -> DataFrame:
    """Load the combined census's distinct units without running the full enrichment joins."""
    county_units = load_census_lines(inputs).select(*NAME_YEAR_KEY, "unit").distinct()
    matched = filter_to_cohort(
        county_units, NAME_YEAR_KEY, load_deduplicated_demographics(inputs)
    )
    return materialize(
        matched.selectExpr("'unit' AS list_name", "unit AS entry").distinct()
    )


def _load_fact_codes(inputs: SourceTables) -> DataFrame:
    return load_facts(inputs, ["commodity", "subject"]).unpivot(
        [], None, "list_name", "entry"
    )


def distinct_code_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Build sorted, numbered lists of census units and fact table commodities and subjects.

    Saves ``unit_list``, ``commodity_list`` and ``subject_list``.
    """
    entry_dfs = SourceTables(spark, input_dir, scope).load_all(
        _load_units, _load_fact_codes
    )
    codes = enumerate_distinct_values(union_by_name(entry_dfs), "entry", ["list_name"])
    list_names = ["unit", "commodity", "subject"]
    saved_tables = open_store(spark, output_dir).save_all(
        {
            f"{name}_list": filter_by_value(codes, "list_name", name).drop("list_name")
            for name in list_names
        }
    )
    return union_with_source(dict(zip(list_names, saved_tables.values())), "list_name")


def unit_tables_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    scope: Scope = Scope(),
) -> DataFrame:
    """Partition the combined census by unit of measure to avoid summing incompatible units.

    Saves ``census_by_unit`` partitioned by unit, and returns per-unit aggregates of the saved data.
    """
    combined = select_columns(
        load_combined(SourceTables(spark, input_dir, scope)), COMBINED_COLUMNS
    )
    saved_df = open_store(spark, output_dir).split_by_value(
        combined, "unit", "census_by_unit"
    )
    unit_stats = saved_df.groupBy("unit").agg(
        count("*").alias("row_count"),
        count_distinct("fips").alias("county_count"),
        F.sum("amount").alias("amount_sum"),
    )
    ranked = rank_rows(unit_stats, ["unit"], name="ordinal")
    return ranked.select("unit", "ordinal", "row_count", "county_count", "amount_sum")
