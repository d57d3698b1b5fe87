"""Test that streaming jobs produce correct results after a crash and with late-arriving files."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from furrow import jobs
from furrow.errors import SourceChangedError
from furrow.sources.store import open_store
from furrow.streaming import arrivals, census, tables, weather
from furrow.streaming.firsts import track_first_row_changes
from furrow.streaming.tables import StreamTable, build_latest_row_query
from tests.awkward import make_edge_case_tables, write_table, write_tables
from tests.comparison import assert_same_rows, rows, run_reference_query

OLD_TIMESTAMP = 10**9
STREAMED_TABLES = {
    "stream_census_routing": "census_raw",
    "stream_commodity_totals": "census_raw",
    "stream_value_changes": "census_raw",
    "stream_csv_landing": "census_files",
    "stream_weather_panel": "weather_responses",
    "stream_fetch_health": "weather_responses",
    "stream_station_corrections": "station_readings",
}


def crash_after_second_batch(stream, store, name, on_batch):
    def write_then_crash(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the batch was committed")

    arrivals.catch_up(stream, store, name, write_then_crash)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name, table
):
    static_tables = make_edge_case_tables()
    streamed_rows = static_tables.pop(table)
    random.Random(3).shuffle(streamed_rows)
    job = getattr(jobs, name)
    source_dir = write_tables(static_tables, tmp_path / "in")

    def write_source_files(*parts: int) -> None:
        for part in parts:
            write_table(
                table,
                streamed_rows[part::4],
                Path(source_dir, f"{table}.parquet/{part}.parquet"),
            )

    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    write_source_files(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        for module in (census, weather):
            patch.setattr(module, "catch_up", crash_after_second_batch)
        job(spark, source_dir, tmp_path / "out")
    write_source_files(3)
    os.utime(
        Path(source_dir, f"{table}.parquet/3.parquet"), (OLD_TIMESTAMP, OLD_TIMESTAMP)
    )
    for _ in range(2):
        assert_same_rows(
            job(spark, source_dir, tmp_path / "out").toArrow(),
            run_reference_query(name, source_dir),
        )


def test_imported_table_contains_only_current_deliveries(spark, awkward_dir, tmp_path):
    current_file_ids = {
        row.file_id
        for row in jobs.stream_csv_landing(spark, awkward_dir, tmp_path).collect()
    }
    lines = run_reference_query("census_csv_import", awkward_dir).to_pylist()
    valid_lines = [
        (line["file_id"], line["file_line"]) for line in lines if line["status"] == "ok"
    ]
    store = open_store(spark, tmp_path)
    imported = rows(store.load("delivered_lines").select("file_id", "file_line"))
    assert imported == sorted(
        line for line in valid_lines if line[0] in current_file_ids
    ) and len(imported) < len(valid_lines)
    invalid_lines = [
        (x["file_id"], x["file_line"], x["status"])
        for x in lines
        if x["status"] != "ok"
    ]
    assert (
        rows(store.load("delivery_quarantine").drop("line_text"))
        == sorted(invalid_lines)
        != []
    )


def test_load_split_reads_single_route_by_name(spark, awkward_dir, store):
    counts_df = jobs.stream_census_routing(spark, awkward_dir, store.root)
    for route, count in counts_df.groupBy("route").sum("row_count").collect():
        route_df = store.load_split("census_routed", route)
        assert rows(route_df.groupBy("route").count()) == [(route, count)]


def test_invalid_responses_are_quarantined_with_payload(spark, awkward_dir, store):
    jobs.stream_weather_panel(spark, awkward_dir, store.root)
    valid_ids = set(
        run_reference_query("weather_records", awkward_dir)["response_id"].to_pylist()
    )
    responses = make_edge_case_tables()["weather_responses"]
    invalid_responses = [
        response for response in responses if response["response_id"] not in valid_ids
    ]
    expected = {
        (response["response_id"], response["payload"]) for response in invalid_responses
    }
    assert (
        set(rows(store.load("response_quarantine")["response_id", "payload"]))
        == expected
    )


def test_stream_rejects_overwritten_source_file_and_stores_state_in_rocksdb(
    spark, tmp_path
):
    responses = make_edge_case_tables()["weather_responses"]
    path = tmp_path / "weather_responses.parquet"
    write_table("weather_responses", responses[::2], path)
    first_run_rows = rows(
        jobs.stream_fetch_health(spark, str(tmp_path), tmp_path / "out")
    )
    assert (
        rows(jobs.stream_fetch_health(spark, str(tmp_path), tmp_path / "out"))
        == first_run_rows
    )
    assert any((tmp_path / "out").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in arrivals.STATE_SETTINGS)

    write_table("weather_responses", responses, path)
    with pytest.raises(SourceChangedError):
        jobs.stream_fetch_health(spark, str(tmp_path), tmp_path / "out")


def test_keyed_table_reads_are_consistent_across_snapshots(frame, store, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    table = StreamTable(store, "t", "k int, v string", build_latest_row_query(["k"]))
    assert rows(table.finish()) == []
    for batch_id, batch_rows in [
        (0, [(1, "a"), (2, "a")]),
        (1, [(9, "lost")]),
        (1, [(2, "b")]),
    ]:
        table.write(frame(table.layout, batch_rows), batch_id)
    assert rows(store.load("t")) == rows(table.finish()) == [(1, "a"), (2, "b")]
    assert all("snapshot" in path for path in store.load("t").inputFiles())
    table.write(frame(table.layout, [(1, "c")]), 2)
    assert rows(store.load("t")) == [(1, "c"), (2, "b")]
    assert len(store.in_use()) == 3


def test_running_stream_compacts_batches_even_when_replayed(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    table = StreamTable(store, "t", "k bigint, v bigint", build_latest_row_query(["k"]))
    max_part_count = 0
    table.write(spark.range(50_000).selectExpr("id AS k", "xxhash64(id) AS v"), 0)
    for batch_id in [1, 2, 3, 3, *range(4, 13), 12]:
        table.write(
            spark.sql(f"SELECT {batch_id % 2}L AS k, {batch_id}L AS v"), batch_id
        )
        max_part_count = max(max_part_count, len(store.parts("t")))
    assert max_part_count <= 5 and "snapshot-0000000002" in store.parts("t")[0]
    assert rows(store.load("t").filter("k < 2")) == [(0, 12), (1, 11)]
    assert rows(table.before(12).filter("k < 2")) == [(0, 10), (1, 11)]
    assert store.load("t").count() == 50_000


def test_emits_only_changes_to_first_row_per_key(spark, frame, store, tmp_path):
    schema = "k string, line long, v double"
    emitted_batches = []
    for batch_rows in [("a", 5, 1.0), ("a", 6, 2.0), ("b", 5, 3.0)], [
        ("a", 4, None),
        ("b", 9, 4.0),
    ]:
        frame(schema, batch_rows).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        changes_df = track_first_row_changes(stream, ["k"], "line", "v")
        arrivals.catch_up(
            changes_df,
            store,
            "firsts",
            lambda batch_df, _: emitted_batches.append(rows(batch_df)),
        )
    assert emitted_batches == [
        [("a", 5, 1.0, False), ("b", 5, 3.0, False)],
        [("a", 4, None, True)],
    ]
