"""Streaming file I/O on shared storage from within tasks, for any file system Arrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from furrow import folders


def _split_uri(path: str) -> tuple[str | None, str | None, str]:
    """Split a Spark path (a URI without percent-encoding) into scheme, authority and path."""
    return re.fullmatch(r"(?:(\w+):(//[^/]*)?)?(.*)", path, re.DOTALL).groups()


@dataclass(frozen=True)
class Storage:
    """File access that resolves paths against a session's fully qualified ``working_folder``."""

    working_folder: str

    @classmethod
    def of(cls, spark: SparkSession) -> Storage:
        """Return the storage that the session's readers and writers use for unqualified paths."""
        return cls(folders.qualified(spark, "."))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so tasks do not resolve it against their local disk."""
        if _split_uri(path)[0]:
            return path
        scheme, authority, base_dir = _split_uri(self.working_folder)
        return f"{scheme}:{authority or ''}{posixpath.join(base_dir, path)}"

    def _locate(self, path: str) -> tuple[FileSystem, str]:
        scheme, authority, uri_path = _split_uri(self.qualified(path))
        if scheme == "file":
            return LocalFileSystem(), uri_path
        scheme = "s3" if scheme == "s3a" else scheme
        return FileSystem.from_uri(f"{scheme}:{authority or '//'}{quote(uri_path)}")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, fs_path = self._locate(path)
        fs.create_dir(fs_path)

    def open(self, path: str) -> pa.NativeFile:
        """Open a binary file for sequential or random-access reads."""
        fs, fs_path = self._locate(path)
        return fs.open_input_file(fs_path)

    @contextmanager
    def publish(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``path`` on success.

        A failed task leaves no partial output visible to readers, and a retry overwrites its work.
        """
        fs, fs_path = self._locate(path)
        temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
        try:
            with stream:
                yield stream
        except Exception:
            fs.delete_file(temp_path)
            raise
        fs.move(temp_path, fs_path)
