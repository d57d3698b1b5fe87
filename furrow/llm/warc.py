"""Make WARC archives seekable and read records through their index.

An archive stored as a single gzip stream can only be read sequentially by one task. The normaliser
decompresses that stream once and recompresses each record as a separate gzip member, as annex D of
ISO 28500 recommends. The output decompresses to the same records, and a sidecar index stores each
member's byte range, so records can be fetched individually and archives can be split across tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.batches import SLICE_SIZE
from furrow.llm.files import Storage
from furrow.runtime import materialize

INDEX_SUFFIX = ".idx"
# The index has one JSON line per record, with its gzip member's location and these header fields.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_READ_FIELDS = {name.encode() for name in ("content-length", *_INDEXED_FIELDS.values())}


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in the decompressed stream is malformed or truncated."""


def _iter_header_chunks(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the next record's header as ``(field name, chunk)`` pairs of bounded size.

    Yields nothing at the end of the stream.
    """
    chunk = stream.readline(SLICE_SIZE)
    while chunk.isspace():
        chunk = stream.readline(SLICE_SIZE)
    if chunk and not chunk.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    field, at_line_start = b"", False
    while chunk:
        if at_line_start and not chunk.startswith((b" ", b"\t")):
            field = chunk.partition(b":")[0].strip().lower()
        yield field, chunk
        if at_line_start and chunk in (b"\r\n", b"\n"):
            return
        at_line_start = chunk.endswith(b"\n")
        chunk = stream.readline(SLICE_SIZE)
        if not chunk:
            raise CorruptArchiveError("a record's header does not end")


def _fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase name. Repeated fields keep their last value."""
    unfolded = header.decode(errors="replace").replace("\r\n", "\n")
    unfolded = unfolded.replace("\n ", " ").replace("\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _copy_record(stream: BinaryIO, target: pa.NativeFile, level: int) -> dict | None:
    """Stream the next record into a gzip member and return its indexed fields, or None at EOF."""
    chunks = _iter_header_chunks(stream)
    if (version := next(chunks, None)) is None:
        return None
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    field_chunks = [b"\n"]
    for field, chunk in chain([version], chunks):
        target.write(compressor.compress(chunk))
        if field in _READ_FIELDS:
            field_chunks.append(chunk)
    fields = _fields(b"".join(field_chunks))
    if not re.fullmatch("[0-9]{1,30}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, SLICE_SIZE))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than its Content-Length")
        target.write(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    target.write(compressor.compress(_RECORD_END) + compressor.flush())
    return {name: fields.get(field) for name, field in _INDEXED_FIELDS.items()}


def _normalize_archive(source: str, folder: str, level: int, storage: Storage) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    summary = {
        "source": source,
        "archive": f"{folder}/{filename}",
        "records": 0,
        "error": None,
    }

    def rewrite_records(record_numbers: Iterable[int]) -> None:
        with ExitStack() as stack:
            # Close the index last so that it never references an archive that does not exist yet.
            index = stack.enter_context(
                storage.publish(summary["archive"] + INDEX_SUFFIX)
            )
            target = stack.enter_context(storage.publish(summary["archive"]))
            stream = stack.enter_context(
                io.BufferedReader(storage.open(source), SLICE_SIZE)
            )
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            for record_number in record_numbers:
                offset = target.tell()
                if (fields := _copy_record(stream, target, level)) is None:
                    break
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": target.tell() - offset,
                }
                index.write(json.dumps(entry | fields).encode() + b"\n")
                summary["records"] = record_number

    try:
        rewrite_records(count(1))
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        # The corrupt record may be partially written, so rewrite with only the complete records.
        summary["error"] = str(exc)
        rewrite_records(range(1, summary["records"] + 1))
    return summary


def _normalize_task(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = [
            _normalize_archive(path, **settings) for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)


def write_archives(records_df: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write the binary ``record`` column as single-stream gzip archives and return their paths.

    Each non-empty partition produces one archive. Null records are skipped.
    """
    storage = Storage.of(records_df.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        with storage.publish(path) as target, gzip.GzipFile(
            "", "wb", level, target, 0
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.writelines(
                    record.as_buffer() for record in batch["record"].drop_null()
                )
        yield pa.record_batch([[path]], ["path"])

    storage.make_folder(folder)
    return materialize(
        records_df.select("record").mapInArrow(write_partition, "path string")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every non-empty WARC file under a folder, partitioned by file size."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def normalize_archives(
    archives_df: DataFrame, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite each archive ``path`` into ``folder`` with one gzip member per record and an index.

    Sources may be single-member gzip, multi-member gzip or uncompressed. They are streamed, so only
    the indexed fields are held in memory, regardless of archive, record or header size. Runs
    eagerly and returns each ``source`` with its output ``archive``, number of ``records`` and any
    ``error``. For a corrupt source, the complete records before the corruption are kept and
    ``error`` describes the failure. An empty source produces an empty archive, null paths are
    skipped, and a duplicate path rewrites the same files.
    """
    storage = Storage.of(archives_df.sparkSession)
    storage.make_folder(folder)
    task = partial(_normalize_task, folder=folder, level=level, storage=storage)
    paths_df = archives_df.select("path").dropna()
    return materialize(paths_df.mapInArrow(task, from_arrow_schema(_SUMMARY_SCHEMA)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: ``archive``, ``offset``, ``length`` and header fields."""
    fields = ", ".join(f"{name} string" for name in _INDEXED_FIELDS)
    schema = f"file string, offset long, length long, {fields}"
    reader = spark.read.option("maxStringLen", 2**31 - 1)
    index_df = reader.json(
        folder, schema, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    archive = concat(lit(f"{folder}/"), "file").alias("archive")
    return index_df.select(archive, "offset", "length", *_INDEXED_FIELDS)


def _fetch_records(batch: pa.RecordBatch, storage: Storage) -> Iterator[dict]:
    entries = zip(*(column.to_pylist() for column in batch.columns))
    for archive, members in groupby(entries, key=lambda entry: entry[0]):
        with storage.open(archive) as archive_file:
            for _, offset, length in members:
                record = io.BytesIO(
                    zlib.decompress(archive_file.read_at(length, offset), _GZIP_WINDOW)
                )
                headers = _fields(
                    b"".join(chunk for _, chunk in _iter_header_chunks(record))
                )
                block = record.read(int(headers["content-length"]))
                yield {
                    "archive": archive,
                    "offset": offset,
                    "headers": headers,
                    "block": block,
                }


def _fetch_task(
    batches: Iterator[pa.RecordBatch], storage: Storage
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for record in _fetch_records(batch, storage):
            records.append(record)
            buffered_bytes += (
                len(record["block"]) + sum(map(len, record["headers"].values())) + 1024
            )
            if buffered_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the record ``headers`` and content ``block`` for each row from :func:`read_index`.

    Only the referenced gzip members are read, so filter the index first, and repartition it to read
    a large archive with more tasks. Header names are lowercased. Entries with a null archive,
    offset or length are skipped, and duplicate entries produce duplicate records.
    """
    locations_df = index_df.select("archive", "offset", "length").dropna()
    task = partial(_fetch_task, storage=Storage.of(index_df.sparkSession))
    return locations_df.mapInArrow(task, from_arrow_schema(_RECORD_SCHEMA))
