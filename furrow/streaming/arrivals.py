"""Helpers for streaming a source table and processing all available micro-batches."""

from __future__ import annotations

import threading
import zlib
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow import folders
from furrow.errors import SourceChangedError
from furrow.runtime import scratch_scope
from furrow.sources.inputs import SourceTables, nullify_non_finite
from furrow.sources.schemas import SCHEMAS
from furrow.sources.store import TableStore

# Target number of micro-batches for a backlog; more are used if they would exceed the file limit.
BATCHES = 3
MAX_FILES_PER_BATCH = 2000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def _prepare_stream_dir(
    inputs: SourceTables, name: str, store: TableStore, columns: Sequence[str]
) -> str:
    spark, path = inputs.spark, inputs.path(name)
    staging_table = f"arrivals/{name}-{zlib.crc32(repr(list(columns)).encode()):08x}"
    is_staged = bool(store.paths(staging_table))
    if path.endswith(".parquet") and folders.is_folder(spark, path) and not is_staged:
        return path
    tagged_store = replace(
        store, tag=SourceTables(spark, inputs.folder).fingerprint([name])
    )
    if not is_staged:
        num_files = BATCHES * spark.sparkContext.defaultParallelism
        tagged_store.save(
            inputs.stored(name).select(*columns).repartition(num_files), staging_table
        )
    elif not tagged_store.has(staging_table):
        raise SourceChangedError(
            f"{path} has changed since it was streamed into {store.root}; use a new output folder,"
            " and deliver later rows as further files of a source folder"
        )
    return store.path(staging_table)


def read_source_stream(
    inputs: SourceTables, name: str, store: TableStore, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream a source table, or some of its columns, with its declared schema.

    A directory source is read in place, and files added later are picked up by the next run.
    A single-file source is staged once as multiple files, since a micro-batch reads whole files.
    If that file is replaced, its new rows cannot be identified, so the next run raises
    :class:`SourceChangedError`. The same applies to an imported table.
    """
    spark = inputs.spark
    path = _prepare_stream_dir(inputs, name, store, columns)
    files_per_batch = min(
        max(folders.count(spark, f"{path}/[^_.]*") // BATCHES, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(SCHEMAS[name])
    # The default maxFileAge would skip new files modified over a week before the latest file.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return inputs.in_scope(
        nullify_non_finite(reader.parquet(path).select(*columns)), name
    )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with :data:`STATE_SETTINGS` as defaults for unset session configs.

    The query copies the session config at startup, so the defaults can be unset afterwards.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def catch_up(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``on_batch`` for each available micro-batch of new or updated rows, then stop.

    After a failure, the last batch is replayed with the same batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            on_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    _start_query(stream_df.sparkSession, writer).awaitTermination()
