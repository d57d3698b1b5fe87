"""Test that a packed sort matches a standard sort and keeps the sorted export's disk usage low."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from furrow import jobs
from furrow.operators import ranges
from furrow.operators.ordering import add_file_order_row_number, sort_rows
from furrow.plans.census.export import STUDY_SORT_KEYS
from furrow.sources.inputs import SourceTables
from furrow.sources.store import TableStore
from tests.awkward import make_edge_case_tables, write_tables

# Synthetic test strings. The last two sort differently in code point order and UTF-16 order.
TEXTS = [None, "", " ", " a", "a", "a ", "a\0", "B", 'b,"c"\n', "é", "～", "\U0001f33e"]


def get_shuffle_write_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the bytes written by its last shuffle."""
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().executedPlan()
    exchange = final_plan.plan().collectLeaves().head().plan()
    return exchange.metrics().apply("shuffleBytesWritten").value()


@pytest.mark.parametrize(
    "order", [["-year", "name", "id"], ["-NAME", "at", "flag", "-id"]]
)
def test_packed_sort_matches_standard_sort(frame, configure, monkeypatch, order):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    configure({"spark.sql.session.timeZone": "America/Chicago"})
    monkeypatch.setattr(ranges, "GATHERED_BYTES", 5_000)
    monkeypatch.setattr(ranges, "UNPACKED_ROWS", 7)
    column_values = {
        "year int": [None, -1, 2012, 2017],
        "name string": TEXTS,
        "at timestamp": [
            None,
            datetime(1999, 1, 2),
            datetime(2017, 11, 5, 6, 30, 0, 1),
        ],
        "flag boolean": [None, False, True],
        "note string": TEXTS,
        "blank string": [None],
        "tags array<string>": [None, [], TEXTS],
    }
    rng = random.Random(0)
    records = [(n, *map(rng.choice, column_values.values())) for n in range(3_000)]
    df = frame(", ".join(["id long not null", *column_values]), records)
    assert sort_rows(df, order, packed=True).collect() == sort_rows(df, order).collect()


@pytest.mark.parametrize("keys", [[], [None], [3, 1], [5] * 2_000], ids=len)
def test_packed_sort_handles_fewer_keys_than_partitions(frame, keys):
    sorted_df = sort_rows(frame("key int", zip(keys)), ["key"], packed=True)
    assert [row.key for row in sorted_df.collect()] == sorted(keys)


def test_packed_sort_preserves_spark_nan_and_collation_order(frame):
    df = frame(
        "x double, name string",
        [(1.0, "a"), (float("nan"), "B"), (2.0, "c"), (None, "D")],
    )
    df = df.selectExpr("x", "name COLLATE UTF8_LCASE AS name")
    assert [row.name for row in sort_rows(df, ["-x"], packed=True).collect()] == list(
        "BcaD"
    )
    assert [row.name for row in sort_rows(df, ["name"], packed=True).collect()] == list(
        "aBcD"
    )


def test_range_partitions_are_sized_by_row_count_despite_skew(spark, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 2_000)
    df = spark.range(40_000).selectExpr("'hot' AS g", "id")
    partition_ids = ranges.range_partition(df, ["g", "id"]).selectExpr(
        "spark_partition_id() AS part"
    )
    sizes = [size for _, size in partition_ids.groupBy("part").count().collect()]
    assert len(sizes) == 20 and sum(sizes) == 40_000 and max(sizes) < 3_000


@pytest.mark.parametrize(("limit", "unread"), [(1 << 20, 0), (1, 4)])
def test_pack_batches_buffers_until_end_of_input_or_byte_limit(
    monkeypatch, limit, unread
):
    monkeypatch.setattr(ranges, "GATHERED_BYTES", 1)
    monkeypatch.setattr(ranges, "HELD_BYTES", limit)
    batches = (pa.record_batch({"id": [n]}) for n in range(5))
    next(ranges._pack_batches(batches, [(0, False)], pa.table({"id": [2]})))
    assert len(list(batches)) == unread


def test_sorted_export_shuffles_fewer_bytes_than_standard_sort(
    spark, tmp_path, monkeypatch
):
    records = random.Random(0).choices(make_edge_case_tables()["census_raw"], k=20_000)
    census = [record | {"line_no": n} for n, record in enumerate(records)]
    input_dir = write_tables({"census_raw": census}, tmp_path)
    saved_dfs, save_csv = [], TableStore.save_csv
    monkeypatch.setattr(
        TableStore,
        "save_csv",
        lambda self, df, name: saved_dfs.append(df) or save_csv(self, df, name),
    )
    assert jobs.census_sorted_export(spark, input_dir).count() == len(census)
    baseline_df = sort_rows(
        SourceTables(spark, input_dir).table("census_raw"), STUDY_SORT_KEYS
    )
    assert (
        0
        < get_shuffle_write_bytes(saved_dfs[0])
        < get_shuffle_write_bytes(baseline_df) / 4
    )


def test_file_order_numbering_uses_under_one_scratch_byte_per_row(spark, store):
    csv_df = store.save_csv(spark.range(1, 100_001, numPartitions=3), "t")
    numbered = add_file_order_row_number(csv_df)
    assert numbered.filter("row_no = id").count() == 100_000
    scratch_files = [Path(file.removeprefix("file:")) for file in numbered.inputFiles()]
    assert sum(file.stat().st_size for file in scratch_files) < 100_000
