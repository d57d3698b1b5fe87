"""End-to-end tests for the study pipeline: output tables, resuming, scope and CLI."""

from pathlib import Path

import pytest

from furrow import Scope, jobs
from furrow.errors import SchemaError
from furrow.plans import study
from furrow.sources.store import open_store
from tests.awkward import make_edge_case_tables, write_table, write_tables
from tests.comparison import assert_same_rows, rows, run_reference_query


def assert_results(store, input_dir: str) -> None:
    for name in study.RESULTS:
        assert_same_rows(
            store.load(name).toArrow(), run_reference_query(name, input_dir)
        )


def test_interrupted_study_resumes_and_recomputes_when_sources_change(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    input_dir = write_tables(tables, tmp_path / "in")
    store = open_store(spark, tmp_path / "out")

    def crash_during_write(inputs, store):
        spark.range(1).write.parquet(f"{store.root}/county_changes/v000001-stopped")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        (changes_stage,) = (
            stage for stage in study.STAGES if "county_changes" in stage.tables
        )
        patch.setattr(changes_stage, "save", crash_during_write)
        jobs.full_study_run(spark, input_dir, store.root)
    committed_paths = store.paths()
    assert "dollar_facts" in committed_paths and "county_changes" not in committed_paths

    row_counts = dict(rows(jobs.full_study_run(spark, input_dir, store.root)))
    assert committed_paths.items() <= store.paths().items()
    assert_results(store, input_dir)
    table_shapes = [
        (name, row_counts[name], len(store.load(name).columns))
        for name in sorted(study.RESULTS)
    ]
    statuses = run_reference_query("census_value_parse", input_dir)[
        "status"
    ].to_pylist()
    assert rows(store.load("study_stages")) == table_shapes
    assert store.load("census_suppressed").count() == statuses.count("suppressed")
    assert store.load("dollar_duplicates").count() == len(
        run_reference_query("dollar_duplicates_audit", input_dir)
    )

    write_table(
        "census_raw", tables["census_raw"][::2], Path(input_dir, "census_raw.parquet")
    )
    jobs.full_study_run(spark, input_dir, store.root)
    assert_results(store, input_dir)


def test_state_scope_is_equivalent_to_prefiltering_inputs(spark, awkward_dir, tmp_path):
    state_filter = {"state_fips": "02", "state_code": "EO", "state_name": "ÉASTWOLD"}
    state_tables = {
        name: [
            row
            for row in table
            if all((row.get(c, v) or "").upper() == v for c, v in state_filter.items())
        ]
        for name, table in make_edge_case_tables().items()
    }
    jobs.full_study_run(
        spark, awkward_dir, tmp_path / "out", scope=Scope(state="éastwold")
    )
    assert_results(
        open_store(spark, tmp_path / "out"),
        write_tables(state_tables, tmp_path / "alone"),
    )


@pytest.mark.parametrize("name", ["weather_base_cohort", "stream_weather_panel"])
def test_weather_is_filtered_to_counties_in_scoped_state(spark, awkward_dir, name):
    in_scope_fips = {
        c["fips"]
        for c in make_edge_case_tables()["counties"]
        if c["state_fips"] == "02"
    }
    unfiltered = run_reference_query(name, awkward_dir)
    expected = unfiltered.filter(
        [fips in in_scope_fips for fips in unfiltered["fips"].to_pylist()]
    )
    result_df = getattr(jobs, name)(spark, awkward_dir, scope=Scope(state="02"))
    assert_same_rows(result_df.toArrow(), expected)


def test_comparison_years_are_configurable(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    for row in tables["census_raw"]:
        row["census_year"] = {2012: 2011, 2017: 2018}.get(row["census_year"])
    report_df = jobs.commodity_change_report(
        spark, write_tables(tables, tmp_path), scope=Scope(2011, 2018)
    )
    expected = run_reference_query("commodity_change_report", awkward_dir)
    assert report_df.columns[1:3] == ["total_2011", "total_2018"]
    assert_same_rows(report_df.toDF(*expected.column_names).toArrow(), expected)


def test_all_invalid_sources_are_reported_before_writing_output(spark, tmp_path):
    tables = {
        n: t
        for n, t in make_edge_case_tables().items()
        if n not in ("counties", "state_codes")
    }
    input_dir = write_tables(tables, tmp_path / "in")
    spark.sql("SELECT '1' AS fips").write.parquet(f"{input_dir}/counties.parquet")
    with pytest.raises(SchemaError) as exc_info:
        jobs.full_study_run(spark, input_dir, tmp_path / "out", scope=Scope(2012, 2022))
    for message in (
        "fips should be bigint",
        "sqmi",
        "state_codes is missing",
        "pop_estimate_2022",
    ):
        assert message in str(exc_info.value)
    assert not (tmp_path / "out").exists()
    with pytest.raises(SchemaError, match="county_name"):
        jobs.census_clean(spark, input_dir)


def test_invalid_scopes_are_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="before"):
        Scope(2017, 2012)
    with pytest.raises(ValueError, match="unknown state"):
        jobs.census_clean(spark, awkward_dir, scope=Scope(state="Nowhere"))
    with pytest.raises(SchemaError, match="2022"):
        jobs.indicator_panel(spark, awkward_dir, scope=Scope(2012, 2022))


def test_census_combined_uses_broadcast_join_on_code_and_filters_years(
    spark, awkward_dir, written_plans
):
    jobs.full_study_run(spark, awkward_dir)
    (plan,) = written_plans("/census_combined/")
    assert "BroadcastHashJoin [_code" in plan and "IN (2012,2017)" in plan
