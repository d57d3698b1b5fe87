"""Tests for concurrent writes to the same tables."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from furrow import folders, jobs
from furrow.errors import WriteConflictError
from furrow.plans import releases
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore


def get_row_counts(store: TableStore) -> list[int]:
    return [table.count() for table in store.load_all(["a", "b"]).values()]


@pytest.mark.parametrize("winner", [0, 1])
def test_first_committer_wins_for_interleaved_transactions(spark, store, winner):
    transactions = [store.transaction(), store.transaction()]
    staged = [txn.__enter__() for txn in transactions]
    for writer, name in (0, "a"), (1, "a"), (1, "b"), (0, "b"):
        staged[writer].save(spark.range(writer), name)
    transactions[winner].__exit__(None, None, None)
    with pytest.raises(WriteConflictError):
        transactions[1 - winner].__exit__(None, None, None)
    assert get_row_counts(store) == [winner, winner]


def test_write_based_on_stale_read_raises_conflict(spark, store):
    store.save_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(WriteConflictError), store.transaction() as staged:
        stale = staged.load("a")
        store.save(spark.range(5), "a")
        staged.save_all({"a": stale.union(stale), "b": stale.union(stale)})
    assert get_row_counts(store) == [5, 1]


def test_transactions_on_different_tables_both_commit(spark, store):
    with store.transaction() as first, store.transaction() as second:
        first.save(spark.range(1), "a")
        second.save(spark.range(2), "b")
    assert get_row_counts(store) == [1, 2]


def test_concurrent_write_between_conflict_check_and_commit_wins(
    spark, store, monkeypatch
):
    def inject_concurrent_commit(*args):
        monkeypatch.undo()
        store.save_all({"a": spark.range(2), "b": spark.range(2)})
        return folders.decide(*args)

    monkeypatch.setattr(folders, "decide", inject_concurrent_commit)
    with pytest.raises(WriteConflictError):
        store.save_all({"a": spark.range(1), "c": spark.range(1)})
    assert get_row_counts(store) == [2, 2] and not store.has("c")


def test_exactly_one_concurrent_writer_records_outcome(spark, tmp_path):
    barrier = threading.Barrier(6)

    def propose(path: str, outcome: int) -> bool:
        barrier.wait(timeout=60)
        return folders.decide(spark, path, str(outcome))

    with ThreadPoolExecutor(barrier.parties) as pool:
        for trial in range(10):
            paths = [f"{tmp_path}/{trial}"] * barrier.parties
            assert sum(pool.map(propose, paths, range(barrier.parties))) == 1


def test_concurrent_appends_with_retries_lose_no_rows(spark, store):
    store.save_all({"a": spark.range(0), "b": spark.range(0)})

    def append_with_retry(row_id: int) -> None:
        for _ in range(50):
            with suppress(WriteConflictError):
                with store.transaction() as staged:
                    appended = staged.load("a").union(
                        spark.range(row_id, row_id + 1, 1, 1)
                    )
                    staged.save_all({"a": appended, "b": appended})
                return

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_with_retry, range(4)))
    assert sorted(row.id for row in store.load("b").collect()) == [0, 1, 2, 3]


def test_refresh_does_not_overwrite_concurrently_published_release(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = SourceTables(spark, awkward_dir).study_store(tmp_path)
    original_apply = releases.apply_downloads

    def publish_then_apply(*args):
        releases.Release.numbered(store, 0).make_current()
        original_apply(*args)

    monkeypatch.setattr(releases, "apply_downloads", publish_then_apply)
    with pytest.raises(WriteConflictError):
        jobs.study_revision_refresh(spark, awkward_dir, tmp_path)
    assert store.notes_of("county_changes")["release"] == "release_0"
    assert not store.paths("revised_*")
