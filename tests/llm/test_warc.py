"""Test that WARC normalization preserves records, one per gzip member. All pages are synthetic."""

import gzip
import random
import zlib
from collections import Counter
from pathlib import Path

from furrow.llm.files import Storage
from furrow.llm.page_records import build_page_records, read_pages
from furrow.llm.warc import (
    list_archives,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import sha256


def record(record_id: int, block: bytes) -> bytes:
    fields = f"WARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    header = f"WARC/1.0\r\n{fields}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def run_normalization(
    spark, tmp_path: Path, archives: dict[str, bytes]
) -> tuple[dict, str]:
    input_dir = tmp_path / "in put"
    output_dir = str(tmp_path / "out put")
    input_dir.mkdir(exist_ok=True)
    for name, content in archives.items():
        (input_dir / name).write_bytes(content)
    summary_df = normalize_archives(list_archives(spark, str(input_dir)), output_dir)
    return {Path(row.source).name: row for row in summary_df.collect()}, output_dir


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        record(9, b"inside a block"),
        random.Random(0).randbytes(3 << 20),
        b"\n",
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks)]
    warc_bytes = b"".join(records)
    archives = {
        "one.warc.gz": gzip.compress(warc_bytes, 1),
        "cut anywhere.warc.gz": gzip.compress(warc_bytes[:150])
        + gzip.compress(warc_bytes[150:], 1),
        "plain.warc": warc_bytes,
    }
    run_normalization(spark, tmp_path, archives)
    summary, output_dir = run_normalization(spark, tmp_path, archives)
    assert {(row.records, row.error) for row in summary.values()} == {(4, None)}

    index_df = read_index(spark, output_dir)
    entries = index_df.orderBy("offset").collect()
    for row in summary.values():
        content = Path(row.archive).read_bytes()
        archive_entries = [entry for entry in entries if entry.archive == row.archive]
        members = [
            content[entry.offset : entry.offset + entry.length]
            for entry in archive_entries
        ]
        assert [zlib.decompress(member, 31) for member in members] == records
        assert b"".join(members) == content
    fetched = read_records(index_df.filter("record_id = '<urn:test:1>'")).collect()
    assert [row.block for row in fetched] == [blocks[1]] * 3


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid_record = record(0, b"fine")
    large_record = record(1, random.Random(0).randbytes(500_000))
    archives = {
        "empty.warc.gz": gzip.compress(b""),
        "truncated.warc.gz": gzip.compress(valid_record + large_record)[:-1000],
        "short.warc.gz": gzip.compress(valid_record + large_record[:-1000]),
        "noise.warc": valid_record + b"no record",
        "unsized.warc": valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
    }
    summary, output_dir = run_normalization(spark, tmp_path, archives)
    assert summary.pop("empty.warc.gz")[2:] == (0, None)
    assert len(summary) == 4 and all(
        row.records == 1 and row.error for row in summary.values()
    )
    assert [
        row.block for row in read_records(read_index(spark, output_dir)).collect()
    ] == [b"fine"] * 4
    assert {
        gzip.decompress(Path(row.archive).read_bytes()) for row in summary.values()
    } == {valid_record}
    assert not list(Path(output_dir).glob(".*"))


def test_preserves_very_large_headers(spark, tmp_path):
    pages_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS page_id",
        "repeat('u', IF(id = 1, 21 * 1024 * 1024, 1)) AS url",
        "'<p>' AS html",
    )
    archives = write_archives(build_page_records(pages_df), f"{tmp_path}/in")
    assert normalize_archives(archives, f"{tmp_path}/out").first()[2:] == (3, None)
    result_df = read_pages(read_records(read_index(spark, f"{tmp_path}/out")))
    assert dict(result_df.selectExpr("page_id", "length(url)").collect()) == {
        0: 1,
        1: 21 << 20,
        2: 1,
    }


def test_unqualified_paths_resolve_to_default_file_system():
    storage = Storage("hdfs://name:8020/user/me")
    assert storage.qualified("/scratch") == "hdfs://name:8020/scratch"
    assert storage.qualified("out") == "hdfs://name:8020/user/me/out"
    assert storage.qualified("file:/tmp/a") == "file:/tmp/a"


def test_pages_round_trip_with_duplicates_as_revisits(spark, frame, tmp_path):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    large_html = "<p>\r\n\r\nWARC/1.1\r\n" * 100_000
    pages = [
        (7, "http://a.test/\r\nWARC-Type: x", duplicate_html),
        (-3, None, duplicate_html),
        (-3, None, duplicate_html),
        (None, "", duplicate_html),
        (1, "u", small_html),
        (2, "u", small_html),
        (4, "u", None),
        (5, "u", large_html),
    ]
    df = frame("page_id long, url string, html string", pages)
    df = df.selectExpr("*", "1 AS digest", "2 AS size")
    warc_bytes = b"".join(row.record for row in build_page_records(df).collect())
    _, output_dir = run_normalization(
        spark, tmp_path, {"pages.warc.gz": gzip.compress(warc_bytes)}
    )

    def build_expected_row(page_id: int | None, html: str) -> tuple:
        is_revisit = html == duplicate_html and page_id != -3
        record_fields = (
            ("revisit", -3, None) if is_revisit else ("response", None, html.encode())
        )
        return page_id, len(html.encode()), sha256(html), *record_fields

    result = (
        read_pages(read_records(read_index(spark, output_dir))).drop("url").collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        build_expected_row(n, html or "") for n, _, html in pages
    )
    assert build_page_records(df.limit(0)).collect() == []


def test_empty_input_returns_no_records(spark, tmp_path):
    summary, output_dir = run_normalization(spark, tmp_path, {})
    assert (
        summary == {}
        and read_pages(read_records(read_index(spark, output_dir))).collect() == []
    )
