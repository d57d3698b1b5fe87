"""Check that query plans scale to large and skewed tables."""

import re

import pytest

from furrow import jobs
from furrow.operators import spelling
from furrow.operators.ordering import add_row_number, top_k_per_group
from furrow.plans.census.cleaning import build_cleaning_tables, parse_census_lines
from furrow.plans.facts.integration import (
    enrich_census_lines,
    load_demographics,
    load_census_lines,
)
from furrow.plans.weather.panel import load_weather
from furrow.sources.inputs import SourceTables
from furrow.sources.payloads import parse_payloads
from furrow.sources.schemas import SCHEMAS
from furrow.statements import has_statement
from tests.awkward import write_tables
from tests.comparison import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    run_reference_query,
)


def test_census_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(
        load_census_lines(SourceTables(spark, sample_dir)).select("commodity", "amount")
    )
    assert (
        "ReadSchema: struct<census_year:int,commodity:string,value_text:string>" in plan
    )
    assert "PushedFilters: [In(census_year, [2012,2017])]" in plan


def test_payload_is_parsed_once_when_filtered(spark, sample_dir):
    responses = SourceTables(spark, sample_dir).table("weather_responses")
    valid_df = parse_payloads(responses, "payload", "value double").filter(
        "failure IS NULL"
    )
    assert get_physical_plan(valid_df).count('{"_body":') == 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 10_000, numPartitions=4).selectExpr(
        "id", "id % 2 AS a", "id % 3 AS b"
    )
    assert re.search(
        r"Exchange.*\n.*Partial",
        get_physical_plan(top_k_per_group(df, 500, ["id"], ["a", "b"])),
    )


def test_row_numbering_distributes_single_group_across_partitions(
    spark, many_partitions
):
    numbered = add_row_number(
        spark.range(80_000).selectExpr("id", "'hot' AS g"), ["id"], ["g"]
    )
    partition_sizes = (
        numbered.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 30_000


def test_skewed_county_uses_skew_join_when_broadcast_is_disabled(
    spark, sample_dir, configure
):
    configure(NO_BROADCASTS)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    inputs = SourceTables(spark, sample_dir)
    census = inputs.table("census_raw")
    hot_key = (
        census.groupBy("county_name").count().orderBy("count").tail(1)[0].county_name
    )
    for _ in range(3):
        census = census.union(census.filter(census.county_name == hot_key))
    clean = build_cleaning_tables(census, inputs.table("counties"))["census_clean"]
    clean.toArrow()
    assert "skew=true" in get_physical_plan(clean)
    combined = enrich_census_lines(
        parse_census_lines(census), *inputs.load_all(load_demographics, load_weather)
    )
    combined.toArrow()
    assert "skew=true" in get_physical_plan(combined)


@pytest.mark.parametrize(
    "name",
    [
        "county_changes",
        "dollar_duplicates_audit",
        "map_legend_counts",
        "map_vertex_merge",
    ],
)
def test_jobs_run_without_broadcast_or_cross_joins(
    spark, awkward_dir, configure, many_partitions, name
):
    configure(NO_BROADCASTS | {"spark.sql.crossJoin.enabled": False})
    assert_same_rows(
        getattr(jobs, name)(spark, awkward_dir).toArrow(),
        run_reference_query(name, awkward_dir),
    )


@pytest.mark.parametrize(
    "name",
    [
        "full_study_run",
        "census_loss_audit",
        "column_catalog",
        "stream_commodity_totals",
        "robust_change_regression",
        "growth_classifier",
        "factor_principal_components",
        "county_profile_clusters",
        "withheld_amount_estimates",
        "study_release_history",
    ],
)
def test_jobs_handle_empty_tables(spark, tmp_path, name):
    folder = write_tables(dict.fromkeys(SCHEMAS, []), tmp_path)
    result = getattr(jobs, name)(spark, folder).toArrow()
    assert_same_rows(
        result, run_reference_query(name, folder) if has_statement(name) else result[:0]
    )


def test_county_names_are_aggregated_before_anti_join(
    spark, awkward_dir, written_plans
):
    jobs.county_name_repair(spark, awkward_dir)
    assert not any(
        "LeftAnti" in plan.partition("partial_count")[2] for plan in written_plans()
    )


def test_fuzzy_match_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_LOOKUPS", 500)
    for count in (200, 400):
        names = spark.range(count).selectExpr("lpad(string(id), 8, 'x') AS name")
        plan = get_physical_plan(spelling.fuzzy_match_names(names, names, "name"))
        assert (
            re.findall(r"hashpartitioning\(lookup#\w+, (\d+)\)", plan)
            == [str(count // 5)] * 2
        )
