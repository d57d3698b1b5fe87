"""Tests for the auxiliary tables that jobs write to their output directory."""

import pytest

from furrow import jobs
from furrow.errors import DataCheckError
from furrow.plans.census import downloads
from furrow.plans.facts import integration
from furrow.plans.models.two_factor import MODEL_TABLE, score_changes
from tests.awkward import make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, rows, run_reference_query


def read_column_in_file_order(store, name: str, column: str) -> list:
    files = sorted(store.load(name).inputFiles())
    return [
        row[column]
        for file in files
        for row in store.spark.read.parquet(file).collect()
    ]


def test_indicators_are_saved_in_descending_year_order(spark, awkward_dir, store):
    jobs.indicator_panel(spark, awkward_dir, store.root)
    for name in ("population", "unemployment"):
        years = read_column_in_file_order(store, name, "census_year")
        assert years == sorted(years, reverse=True) and set(years) == {2012, 2017}


def test_yearly_totals_are_sorted_and_keep_single_year_commodities(
    spark, awkward_dir, store
):
    report = jobs.commodity_change_report(spark, awkward_dir, store.root)
    assert report.filter("commodity LIKE 'ONLY %'").isEmpty()
    for year in (2012, 2017):
        *totals, last = read_column_in_file_order(
            store, f"commodity_totals_{year}", "total"
        )
        assert totals == sorted(totals, reverse=True) and last is None
        assert f"ONLY {year}" in read_column_in_file_order(
            store, f"commodity_totals_{year}", "commodity"
        )


def test_combined_rows_are_partitioned_by_unit(spark, awkward_dir, store):
    row_counts = dict(
        rows(
            jobs.unit_tables_split(spark, awkward_dir, store.root)["unit", "row_count"]
        )
    )
    assert_same_rows(
        store.load("census_by_unit").toArrow(),
        run_reference_query("census_combined", awkward_dir),
    )
    for unit in ("Dollar", "Missing", "bu", "BU", "m²"):
        partition_df = store.load_split("census_by_unit", unit)
        assert rows(partition_df.groupBy("unit").count()) == [(unit, row_counts[unit])]


def test_driver_report_saves_correlations(spark, awkward_dir, store):
    jobs.commodity_driver_report(spark, awkward_dir, store.root)
    saved = store.load("change_correlations").toArrow()
    assert_same_rows(saved, run_reference_query("change_correlations", awkward_dir))


def test_partitioned_table_has_one_file_per_value_regardless_of_task_count(
    spark, store
):
    df = spark.range(0, 3000, numPartitions=32).selectExpr(
        "id", "string(id % 30) AS kind"
    )
    assert len(store.split_by_value(df, "kind", "t").inputFiles()) == 30


@pytest.mark.parametrize("new_extract", [False, True])
def test_interrupted_upsert_preserves_merged_cells(
    spark, store, monkeypatch, tmp_path, new_extract
):
    def interrupt(*_):
        raise InterruptedError

    tables = make_edge_case_tables()
    sources = write_tables(tables, tmp_path / "in")
    jobs.census_revision_upsert(spark, sources, store.root)
    merged = rows(store.load(downloads.CELLS_TABLE))
    if new_extract:
        write_tables({"census_raw": tables["census_raw"][::2]}, tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(downloads, "merge_cells", interrupt)
        jobs.census_revision_upsert(spark, sources, store.root)
    assert rows(store.load(downloads.CELLS_TABLE)) == merged
    result = jobs.census_revision_upsert(spark, sources, store.root)
    assert_same_rows(
        result.toArrow(), run_reference_query("census_revision_upsert", sources)
    )


def test_scoring_uses_stored_models(spark, awkward_dir, store):
    scored = jobs.model_store_scoring(spark, awkward_dir, store.root).dropna(
        subset="predicted"
    )
    models = store.load(MODEL_TABLE).drop("intercept", "slopes")
    store.save(
        models.selectExpr("*", "7D AS intercept", "array(0D, 0D) AS slopes"),
        MODEL_TABLE,
    )
    changes = spark.createDataFrame(run_reference_query("county_changes", awkward_dir))
    rescored = score_changes(changes, store).dropna(subset="predicted")
    assert rows(rescored.groupBy("predicted").count()) == [(7, scored.count())]


def test_facts_are_not_saved_if_deduplication_loses_rows(
    spark, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr(
        integration, "dedup_first", lambda df, *_: (df.limit(1), df.limit(1))
    )
    combined = spark.createDataFrame(
        run_reference_query("census_combined", awkward_dir)
    )
    with pytest.raises(DataCheckError):
        integration.save_facts(combined, store)
    assert not store.has("dollar_facts")


def test_facts_for_each_county_are_colocated_in_one_file(spark, awkward_dir):
    county_files = jobs.dollar_facts(spark, awkward_dir).selectExpr(
        "fips", "input_file_name()"
    )
    distinct_pairs = set(rows(county_files))
    assert len(distinct_pairs) == len(dict(distinct_pairs)) > 1
