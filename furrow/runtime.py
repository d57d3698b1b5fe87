"""Spark runtime helpers: session settings, materialization, concurrent actions and iteration."""

from __future__ import annotations

import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, count_if, expr

from furrow import folders

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark sizes scan tasks by file count and bytes. Highly compressible tables are limited to this
# many rows per file so that each task can still sort its input in memory.
FILE_ROWS = 100_000

_application_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str] = ContextVar("block_scratch")


def build_session(
    name: str = "furrow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run in any other session."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the application or scratch scope ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_scratch_dirs:
        _application_scratch_dirs[checkpoint_dir] = folders.create_app_temp_folder(
            spark, checkpoint_dir
        )
    return f"{_scoped_scratch_dir.get(_application_scratch_dirs[checkpoint_dir])}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so they do not accumulate."""
    with folders.temp_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, **options: Any) -> DataFrame:
    """Write a DataFrame to a scratch table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins broadcast the DataFrame only if it is actually small.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the value of ``aggregate`` over the stored rows."""
    materialized = materialize(df)
    return materialized, materialized.agg(aggregate).first()[0]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_aggregate(df, count("*"))


def write_and_count_rows(
    df: DataFrame, write: Callable[[DataFrame], Any], timeout: float = 300
) -> int:
    """Call ``write`` on a DataFrame and return the row count observed during the write.

    ``write`` must write the DataFrame unchanged, so that the count is collected in the job's final
    stage, where Spark counts each task once regardless of retries. The metric arrives as a listener
    event that may be dropped under load, so this falls back to ``df.count()`` after ``timeout``
    seconds.
    """
    observation = Observation()
    count_queue = queue.SimpleQueue()
    write(df.observe(observation, count("*").alias("rows")))
    threading.Thread(
        target=lambda: count_queue.put(observation.get["rows"]), daemon=True
    ).start()
    try:
        return count_queue.get(timeout=timeout)
    except queue.Empty:
        return df.count()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if at most half would be used."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def iterate_until_done(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until it has marked every row ``done``, and return the completed rows.

    There is no iteration limit, so ``step`` must also mark rows that stop making progress.
    The state is materialized after each iteration, and completed rows are excluded from later ones.
    """
    completed = []
    is_pending = expr("done IS NOT true")
    counts = array(count_if("done"), count_if(is_pending))
    while True:
        state, (done_count, pending_count) = materialize_with_aggregate(
            step(state), counts
        )
        if done_count or not pending_count:
            completed.append(state.filter("done"))
        if not pending_count:
            return reduce(DataFrame.unionByName, completed).drop("done")
        state = state.filter(is_pending).drop("done")
