"""Tests for atomic multi-table commits, partition overwrites, bucketing and row counts on write."""

import shutil
from dataclasses import replace

import pytest

from furrow import Scope, folders, jobs
from furrow.errors import SchemaError
from furrow.plans.facts.changes import build_change_table
from furrow.sources.store import TableStore, open_store
from tests.comparison import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    rows,
    run_reference_query,
)


def get_row_counts(store: TableStore) -> list[int]:
    return [table.count() for table in store.load_all(["a", "b"]).values()]


@pytest.mark.parametrize("markers_written", [0, 1, 2])
def test_interrupted_commit_leaves_both_tables_unchanged(
    spark, store, monkeypatch, markers_written
):
    store.save_all({"a": spark.range(1), "b": spark.range(1)})
    allowed_writes = iter(range(markers_written))
    write_text = folders.write_text

    def write_or_fail(*args):
        if next(allowed_writes, None) is None:
            raise InterruptedError
        write_text(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_text", write_or_fail)
        store.save_all({"a": spark.range(2), "b": spark.range(2)})
    assert get_row_counts(store) == [1, 1]
    store.save_all({"a": spark.range(3), "b": spark.range(3)})
    assert get_row_counts(store) == [3, 3]


def test_invalid_lookup_file_leaves_all_lookups_unchanged(spark, tmp_path):
    store = open_store(spark, tmp_path / "out")
    schemas = dict.fromkeys("ab", "n int")
    store.save_all({"a": spark.range(1), "b": spark.range(1)})
    (tmp_path / "a.csv").write_text("n\n1\n2\n")
    (tmp_path / "b.csv").write_text("other\n1\n2\n")
    with pytest.raises(SchemaError):
        jobs.import_lookups(spark, str(tmp_path), store.root, schemas=schemas)
    assert get_row_counts(store) == [1, 1]


def test_weather_and_census_are_published_atomically(
    spark, awkward_dir, store, monkeypatch
):
    save = TableStore.save

    def fail_on_census_save(self, df, name):
        if name == "census_combined":
            raise InterruptedError
        return save(self, df, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "save", fail_on_census_save)
        jobs.census_combined(spark, awkward_dir, store.root)
    assert not store.paths()
    jobs.census_combined(spark, awkward_dir, store.root)
    assert store.paths().keys() >= {"weather_panel", "census_combined"}


def test_transaction_writes_are_isolated_until_commit(spark, store):
    store.save_all({"a": spark.range(1), "b": spark.range(1)})
    with store.transaction() as staged:
        staged.save_all({"a": spark.range(2)})
        staged.split_by_value(staged.load("a"), "id", "b")
        assert (get_row_counts(staged), get_row_counts(store)) == ([2, 2], [1, 1])
    assert get_row_counts(store) == [2, 2]


def test_load_all_reads_consistent_snapshot_during_concurrent_commit(
    spark, store, monkeypatch
):
    store.save_all({"a": spark.range(1), "b": spark.range(1)})

    def commit_then_read(*args):
        monkeypatch.undo()
        store.save_all({"a": spark.range(2), "b": spark.range(2)})
        return folders.read_text(*args)

    monkeypatch.setattr(folders, "read_text", commit_then_read)
    assert get_row_counts(store) in ([1, 1], [2, 2]) and get_row_counts(store) == [2, 2]


def test_replace_splits_reuses_unchanged_partitions_after_store_relocation(
    spark, frame, tmp_path
):
    store = open_store(spark, tmp_path / "here")
    schema = "state string, n int"
    original = frame(schema, [("a/b: 1%", 1), ("gone", 2), ("edited", 3), (None, 4)])
    original = store.split_by_value(original, "state", "old")
    updates = frame(schema, [("edited", 5), ("new", 6)])
    changed_states = ["edited", "gone", "new"]
    patched = store.replace_splits(updates, "state", "patched", "old", changed_states)
    assert len(set(patched.inputFiles()) & set(original.inputFiles())) == 2
    store.replace_splits(updates.limit(0), "state", "patched", "patched", [])
    store.share_splits("current", "patched")

    relocated = open_store(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "there")
    )
    assert rows(relocated.load("current")) == [
        (None, 4),
        ("a/b: 1%", 1),
        ("edited", 5),
        ("new", 6),
    ]
    assert all("/there/" in file for file in relocated.load("current").inputFiles())
    assert rows(relocated.load_split("current", None, "new", "gone")) == [
        (None, 4),
        ("new", 6),
    ]
    assert rows(relocated.load("old")) == rows(original)


def test_save_counts_rows_without_extra_spark_job(spark, store):
    counting_store = replace(store, counts_rows=True)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "counted save")
    counting_store.save(spark.range(1000).filter("id % 3 = 0"), "a")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobIdsForGroup("counted save")) == 1
    counting_store.save_bucketed(spark.range(0), "b", ["id"])
    assert [store.notes_of(name) for name in "ab"] == [{"rows": 334}, {"rows": 0}]


def test_bucketed_facts_join_across_years_without_shuffle(
    spark, awkward_dir, tmp_path, configure
):
    configure(NO_BROADCASTS)
    output_dir = tmp_path / "it's here"
    wide_df = jobs.facts_year_columns(spark, awkward_dir, output_dir)
    assert_same_rows(
        wide_df.toArrow(), run_reference_query("facts_year_columns", awkward_dir)
    )

    jobs.dollar_facts(spark, awkward_dir, output_dir)
    changes = build_change_table(
        open_store(spark.newSession(), output_dir).load("dollar_facts"), Scope()
    )
    assert_same_rows(
        changes.toArrow(), run_reference_query("county_changes", awkward_dir)
    )
    assert "SortMergeJoin" in get_physical_plan(wide_df)
    assert "Exchange" not in get_physical_plan(wide_df) + get_physical_plan(changes)
    assert not spark.catalog.listTables(pattern="furrow_*")
