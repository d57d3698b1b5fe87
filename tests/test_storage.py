"""Tests for file I/O, stored tables, temp views, scratch storage and job outputs."""

import csv
import re
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, transform

from furrow import jobs
from furrow.errors import SchemaError
from furrow.plans.census.downloads import (
    CELLS_TABLE,
    get_latest_downloaded_cells,
    load_extract_cells,
    merge_cells,
)
from furrow.plans.lookups.catalog import LOOKUP_SCHEMAS
from furrow.runtime import (
    run_concurrently,
    iterate_until_done,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from furrow.sources.csv_files import read_csv
from furrow.sources.csv_text import unescape_field, parse_csv_lines
from furrow.sources.inputs import SourceTables
from furrow.sources.schemas import CENSUS_HEADERS
from furrow.sources.store import open_store
from furrow.sources.views import projection_view
from tests.comparison import rows, run_reference_query

SPARK_FAILURES = (PySparkException, Py4JJavaError)


def read_csv_records(folder: str) -> list[dict]:
    records = []
    for path in sorted(Path(folder.removeprefix("file:")).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_save_can_overwrite_its_source_table(spark, store):
    store.save(spark.range(3), "t")
    store.save(store.load("t").filter("id > 1"), "t")
    assert rows(store.load("t")) == [(2,)] and list(store.paths()) == ["t"]


def test_failed_save_preserves_previous_version(spark, store):
    failing_df = spark.range(8).filter("assert_true(id < 7) IS NULL")
    store.save(spark.range(1), "old")
    for name in ("old", "new"):
        with pytest.raises(SPARK_FAILURES):
            store.save(failing_df, name)
    assert rows(store.load("old")) == [(0,)] and not store.has("new")
    with pytest.raises(FileNotFoundError):
        store.load("new")


def test_partitions_load_individually_and_are_replaced_on_rerun(frame, store):
    values = ["LB", "lb", "007", "a/b=c%", "m²", "m³", "", " ", "_x", "W" * 400, None]
    df = frame("unit string, n int", [(value, n) for n, value in enumerate(values)])
    assert rows(store.split_by_value(df, "unit", "t")) == rows(df)
    for n, value in enumerate(values):
        assert rows(store.load_split("t", value)) == [(value, n)]
    store.split_by_value(df.limit(0), "unit", "t")
    assert rows(store.load_split("t", "LB")) == []


def test_csv_round_trip_preserves_edge_case_values(frame, store):
    texts = [
        " outer ",
        'a,"b"\\',
        "two\nlines",
        "c\rr",
        "cr\r\nlf",
        "NA",
        "001",
        "é🥛",
        "#x",
        "\tx",
        "",
        None,
    ]
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 678901)
    df = frame(
        "text string, id long, at timestamp",
        [(text, 2**62 + 1, timestamp) for text in texts],
    )
    assert rows(store.save_csv(df, "t")) == rows(store.load("t")) == rows(df)


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_headers_are_validated_or_sanitized(spark, tmp_path, multi_line):
    path = tmp_path / "download.csv"
    path.write_text('Year,CV (%),Value\n2012,1.5,"1,200"\n')
    inferred_df = read_csv(spark, str(path), multi_line=multi_line)
    assert inferred_df.dtypes == [
        ("year", "int"),
        ("cv____", "double"),
        ("value", "string"),
    ]
    with pytest.raises(SchemaError if multi_line else SPARK_FAILURES):
        read_csv(
            spark, str(path), "year int, other double, value string", multi_line
        ).collect()


def test_projection_view_replaces_existing_view_and_is_dropped_on_exit(spark):
    spark.range(9).createOrReplaceTempView("bars")
    with projection_view(spark.range(1).withColumn("x", lit(5)), "bars", ["x"]) as name:
        result_df = spark.sql(f"SELECT * FROM {name}")
    assert rows(result_df) == [(5,)] and not spark.catalog.tableExists("bars")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (files,) = run_concurrently(spark, lambda: materialize(outer_df).inputFiles())
        assert all(Path(file.removeprefix("file:")).exists() for file in files)
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert rows(materialize(outer_df)) == [(0,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///a/"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///a"


def test_iterate_until_done_completes_rows_independently(spark):
    def increment_steps(state_df):
        return state_df.selectExpr("id", "steps + 1 AS steps", "steps >= id AS done")

    initial_df = spark.range(3).withColumn("steps", lit(0))
    assert rows(iterate_until_done(initial_df, increment_steps)) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert rows(iterate_until_done(initial_df.filter("id != 1"), increment_steps)) == [
        (0, 1),
        (2, 3),
    ]
    assert rows(iterate_until_done(initial_df.limit(0), increment_steps)) == []


def test_every_line_is_imported_or_quarantined_once_after_rerun(
    spark, awkward_dir, store
):
    for _ in range(2):
        lines_df = jobs.census_csv_import(spark, awkward_dir, store.root)
    imported_df = store.load("census_imported")
    quarantine_df = store.load("census_quarantine")
    key_cols = ["file_id", "file_line"]
    saved_df = imported_df.select(*key_cols, lit("ok")).union(
        quarantine_df.select(*key_cols, "reason")
    )
    assert rows(saved_df) == rows(lines_df.select(*key_cols, "status"))
    assert set(CENSUS_HEADERS) <= set(imported_df.columns)
    assert ("2O17,1", "bad_year") in rows(quarantine_df.select("line_text", "reason"))


def test_line_parsing_follows_strict_csv_rules(frame):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    files_df = frame("id int, text string", [(1, "\n".join(["header", *lines]))])
    parsed_df = parse_csv_lines(files_df, "id", "text").select(
        "line_text", transform("fields", unescape_field)
    )
    valid_line_pattern = re.compile(r'(("([^"]|"")*"|[^",]*),)+')
    assert dict(parsed_df.collect()) == {
        line: (
            next(csv.reader([line]))
            if valid_line_pattern.fullmatch(f"{line},")
            else None
        )
        for line in lines
    }


def test_lookup_import_preserves_codes_and_ids(spark, tmp_path, store):
    records = {"counties": '9007199254740993, NA ,"A, B",01,001,NaN,1.5,\n'}
    for name, schema in LOOKUP_SCHEMAS.items():
        header = ",".join(column.split()[0] for column in schema.split(","))
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{records.get(name, '')}")
    checksums = rows(jobs.import_lookups(spark, str(tmp_path), store.root))
    expected_county = (9007199254740993, "NA", "A, B", "01", "001", None, 1.5, None)
    assert rows(store.load("counties")) == [expected_county] and len(checksums) == 34
    assert ("counties", "state_name", 1, 0, 1, 4, None) in checksums
    assert ("population_wide", "fips", 0, 0, 0, None, None) in checksums


def test_download_upsert_is_idempotent_and_order_independent(spark, awkward_dir, store):
    jobs.census_revision_upsert(spark, awkward_dir, store.root)
    expected = rows(store.load(CELLS_TABLE))
    inputs = SourceTables(spark, awkward_dir)
    store = open_store(spark, f"{store.root}/in_parts")
    load_extract_cells(inputs.table("census_raw"), store)
    for part in (1, 0, 1):
        files_df = inputs.table("census_files").filter(f"file_id % 2 = {part}")
        merged_df = merge_cells(get_latest_downloaded_cells(files_df), store)
    assert rows(merged_df) == expected


def test_export_preserves_sort_order_across_files(
    spark, awkward_dir, store, many_partitions
):
    ordered_rows = (
        jobs.census_sorted_export(spark, awkward_dir, store.root)
        .orderBy("row_no")
        .collect()
    )
    exported = read_csv_records(store.path("census_export"))
    assert len(store.load("census_export").inputFiles()) > 1
    assert [int(record["line_no"]) for record in exported] == [
        row.line_no for row in ordered_rows
    ]
    items_by_line = dict(
        rows(
            SourceTables(spark, awkward_dir)
            .table("census_raw")
            .select("line_no", "data_item")
        )
    )
    assert all(
        record["data_item"] == (items_by_line[int(record["line_no"])] or "")
        for record in exported
    )


def test_weather_panel_writes_sorted_csv_and_failures_table(spark, awkward_dir, store):
    panel_df = jobs.weather_panel(spark, awkward_dir, store.root)
    records = read_csv_records(store.path("weather_panel"))
    keys = [(int(record["census_year"]), int(record["fips"])) for record in records]
    failed_fips = run_reference_query("weather_fetch_failures", awkward_dir)[
        "fips"
    ].to_pylist()
    assert list(records[0]) == panel_df.columns and keys == sorted(set(keys))
    assert rows(store.load("weather_failures").select("fips")) == sorted(
        zip(failed_fips)
    )


def test_upsert_prunes_cells_to_affected_counties(spark, awkward_dir, written_plans):
    jobs.census_revision_upsert(spark, awkward_dir)
    initial_plan, merge_plan = written_plans(f"/{CELLS_TABLE}/")
    assert "Partial" not in initial_plan
    assert merge_plan.count("BroadcastHashJoin [hash(state_key") == 3
