"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's file system and working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically by renaming a temporary file."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def decide(spark: SparkSession, path: str, outcome: str) -> bool:
    """Create the marker ``<path>/<outcome>`` unless an outcome is already recorded.

    Return whether the recorded outcome is ``outcome``. A rename never overwrites a non-empty
    directory, so the first concurrent writer wins. Requires a file system with atomic renames.
    """
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        write_text(spark, f"{temp_path}/{outcome}", "")
        if not fs.rename(_locate(spark, temp_path)[1], hadoop_path) and not fs.exists(
            hadoop_path
        ):
            raise OSError(f"could not create {path}")
    return exists(spark, f"{path}/{outcome}")


def _create_temp_folder(spark: SparkSession, parent: str):
    path = f"{parent}/furrow-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temp directory under ``parent`` that is deleted when the Spark application exits."""
    path, fs, hadoop_path = _create_temp_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temp_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temp directory under ``parent`` that is deleted when the context exits."""
    path, fs, hadoop_path = _create_temp_folder(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
