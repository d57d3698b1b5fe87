"""A versioned table store with atomic overwrites and multi-table transactions.

Each save writes a new directory, ``<root>/<name>/v<number>-<id>``, followed by a completion marker.
Reads use the latest committed version, so an interrupted or failed save leaves the previous one in
place, and a table can be overwritten by a query that reads it. Markers written in a transaction
become visible only once its single entry under ``<root>/_commits`` records the commit. The store
never deletes data; superseded versions are left to the storage retention policy.

A version can also reference previously written directories and define a query over them.
"""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from itertools import starmap
from string import Formatter
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, sha2, transform, when
from pyspark.sql.types import StructType

from furrow import folders
from furrow.errors import WriteConflictError
from furrow.runtime import (
    run_concurrently,
    write_and_count_rows,
    new_scratch_path,
    get_shuffle_partitions,
)
from furrow.sources.buckets import read_bucketed_table, write_bucketed_table
from furrow.sources.csv_files import read_exported_csv, write_csv

_COMMITS_DIR = "_commits"
_COMMITTED, _ABANDONED = "committed", "abandoned"
_PARTITION_COLUMN = "split_value"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _encode_partition_value(value: Column) -> Column:
    """Keep short, safe ASCII values as is; sanitize others and append a hash for uniqueness."""
    text = value.cast("string")
    prefix = F.left(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit(32))
    return when(text.rlike(r"^[A-Za-z0-9][ -}]{0,63}\z"), text).otherwise(
        concat(prefix, lit("~"), sha2(text, 224))
    )


def _get_transaction_id(marker: str) -> str:
    """Return a marker's transaction ID, or an empty string for a non-transactional save."""
    return marker.removesuffix(".json").rpartition("/")[2].partition("-")[2]


@dataclass
class _Transaction:
    """Transaction state: the tables ``written``, and each table's marker when first ``seen``."""

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    seen: dict[str, str] = field(default_factory=dict)
    written: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class TableStore:
    """A store of versioned tables under ``root``.

    Each save records ``tag``, which identifies its inputs, and any custom metadata in ``notes``.
    If ``counts_rows`` is set, rows are counted during the write and recorded as ``rows``.
    ``file_rows`` sets the maximum number of rows per Parquet file for non-bucketed tables.
    """

    spark: SparkSession
    root: str
    tag: str = ""
    notes: Mapping[str, Any] = field(default_factory=dict)
    counts_rows: bool = False
    pending: _Transaction | None = None
    file_rows: int = 0

    @contextmanager
    def transaction(self) -> Iterator[TableStore]:
        """Yield a store whose writes are committed atomically when the block exits successfully.

        Uncommitted writes are visible only to that store. A nested transaction joins the outer one.

        The commit raises :class:`WriteConflictError` if another job has replaced a written table
        since this transaction first read or wrote it. Concurrency control is optimistic: no locks
        are taken, so an interrupted job cannot block others.
        """
        if self.pending:
            yield self
            return
        txn_store = replace(self, pending=_Transaction())
        yield txn_store
        if txn_store.pending.written:
            txn_store._commit()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace a Parquet table and read it back."""
        return self._publish(name, df, self._write_parquet, format="parquet")

    def save_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace a CSV table and read it back with its original schema."""
        return self._publish(name, df, write_csv, format="csv")

    def save_bucketed(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str],
        num_buckets: int | None = None,
    ) -> DataFrame:
        """Save a table as one sorted file per hash bucket of ``keys``, which must not be skewed.

        This avoids a shuffle when grouping by those keys or joining on them to a table with the
        same bucket count. ``num_buckets`` defaults to the number of shuffle partitions.
        """
        bucket_spec = {
            "keys": list(keys),
            "buckets": num_buckets or get_shuffle_partitions(self.spark),
        }
        repartitioned_df = df.repartition(bucket_spec["buckets"], *keys)
        write_fn = partial(write_bucketed_table, **bucket_spec)
        return self._publish(
            name, repartitioned_df, write_fn, format="bucketed", layout=bucket_spec
        )

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several Parquet tables concurrently in a single transaction."""
        with self.transaction() as txn_store:
            save_tasks = (
                partial(txn_store.save, df, name) for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, *save_tasks)))

    def split_by_value(
        self, df: DataFrame, col: str, name: str, few_values: bool = False
    ) -> DataFrame:
        """Save a table partitioned by a column, encoding its values as safe directory names.

        The data files retain the column, so each partition can be read as a standalone table. Rows
        are rebalanced by value and only large partitions are split across tasks, so the file count
        depends on the number and size of the partitions. Set ``few_values`` to skip that shuffle.
        """
        encoded_df = df.withColumn(
            _PARTITION_COLUMN, _encode_partition_value(F.col(col))
        )
        output_df = (
            encoded_df
            if few_values
            else encoded_df.hint("rebalance", _PARTITION_COLUMN)
        )
        return self._publish(name, output_df, self._write_parquet, format="parquet")

    def replace_splits(
        self, df: DataFrame, col: str, name: str, base_table: str, values: Sequence
    ) -> DataFrame:
        """Save ``base_table`` as ``name``, overwriting the partitions for ``values`` with ``df``.

        ``df`` must contain only those values. Other partitions are referenced, not read or copied.
        There is no shuffle: each task writes a file for each partition value that it holds.
        """
        replaced = self._split_names(values)
        partitions = self._splits(self._current(base_table))
        shared_paths = [
            path for partition, path in partitions.items() if partition not in replaced
        ]
        encoded_df = df.withColumn(
            _PARTITION_COLUMN, _encode_partition_value(F.col(col))
        )
        return self._publish(
            name, encoded_df, self._write_parquet, format="splits", parts=shared_paths
        )

    def share_splits(self, name: str, base_table: str) -> None:
        """Create ``name`` as a shallow clone of the current partitions of ``base_table``."""
        version = self._current(base_table)
        metadata = {"format": "splits", "parts": list(self._splits(version).values())}
        self._mark(
            self._new_version(name), StructType.fromJson(version["schema"]), **metadata
        )

    def save_view(
        self,
        name: str,
        parts: Sequence[str],
        schema: StructType,
        query: str = "SELECT * FROM {rows}",
        partition_col: str | None = None,
    ) -> None:
        """Create or replace a view over Parquet directories; see :meth:`query`."""
        metadata = {
            "format": "view",
            "parts": list(parts),
            "query": query,
            "split_by": partition_col,
        }
        self._mark(self._new_version(name), schema, **metadata)

    def query(self, query: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Run SQL with ``{rows}`` bound to the data in ``parts`` and other placeholders to tables."""
        table_names = {table for _, table, _, _ in Formatter().parse(query)} - {
            None,
            "rows",
        }
        return self.spark.sql(
            query, rows=self._read_parts(parts, schema), **self.load_all(table_names)
        )

    def load(self, name: str) -> DataFrame:
        """Load the current version of a table."""
        return self._read(self._current(name))

    def load_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load a consistent snapshot of several tables, even during a concurrent commit."""
        previous, versions = None, {name: self._current(name) for name in names}
        while len(versions) > 1 and versions != previous:
            previous, versions = versions, {name: self._current(name) for name in names}
        return {name: self._read(version) for name, version in versions.items()}

    def load_split(self, name: str, *values: str | int | None) -> DataFrame:
        """Load the partitions for the given values without scanning the rest of the table."""
        version = self._current(name)
        if version["format"] == "view":
            predicates = map(F.col(version["split_by"]).eqNullSafe, values)
            return self._read(version).filter(
                reduce(operator.or_, predicates, lit(False))
            )
        partition_names = self._split_names(values)
        parts = [
            path
            for partition, path in self._splits(version).items()
            if partition in partition_names
        ]
        return self._read_parts(parts, StructType.fromJson(version["schema"]))

    def load_unshared(self, left_table: str, right_table: str) -> list[DataFrame]:
        """Load the partitions that two tables do not share, since only those can differ."""
        versions = [self._current(name) for name in (left_table, right_table)]
        left, right = (set(self._splits(version).values()) for version in versions)
        schema = StructType.fromJson(versions[0]["schema"])
        return [
            self._read_parts(sorted(paths), schema)
            for paths in (left - right, right - left)
        ]

    def path(self, name: str) -> str:
        """Return the directory of a table's current version."""
        return self._current(name)["path"]

    def paths(self, pattern: str = "*") -> dict[str, str]:
        """Map each table whose name matches a glob pattern to its current version's directory."""
        return {
            name: path.rpartition("/")[0]
            for name, path in self._markers(pattern).items()
        }

    def parts(self, name: str) -> list[str]:
        """List the previously written directories that a table references, if it exists."""
        markers = self._markers(name).values()
        return [part for marker in markers for part in self._version(marker)["parts"]]

    def notes_of(self, name: str) -> dict[str, Any] | None:
        """Return a table's custom metadata if its current version has this store's tag, else None."""
        versions = map(self._version, self._markers(name).values())
        return next(
            (v.get("notes", {}) for v in versions if v["tag"] == self.tag), None
        )

    def has(self, name: str) -> bool:
        """Return whether the table has a current version that was saved with this store's tag."""
        return self.notes_of(name) is not None

    def in_use(self) -> list[str]:
        """List the directories that current tables need and a retention policy must not delete."""
        commit_dirs = folders.glob_paths(self.spark, f"{self.root}/{_COMMITS_DIR}")
        return [*self.paths().values(), *self.parts("*"), *commit_dirs]

    def _decide(self, txn_id: str, outcome: str) -> bool:
        return folders.decide(
            self.spark, f"{self.root}/{_COMMITS_DIR}/{txn_id}", outcome
        )

    def _commit(self) -> None:
        """Abort conflicting uncommitted transactions, then commit this one.

        Each transaction writes its markers before checking for conflicts, so at least one of two
        concurrent writers sees the other. An outcome is set only once, so they cannot both commit.
        """
        txn = self.pending
        conflicts = [
            marker
            for name in txn.written
            for marker in self._all_markers(name)
            if marker > txn.seen[name] and _get_transaction_id(marker) != txn.id
        ]
        outcomes = dict.fromkeys(map(_get_transaction_id, conflicts), _ABANDONED) | {
            txn.id: _COMMITTED
        }
        if any(map(self._counts, conflicts)) or not all(
            starmap(self._decide, outcomes.items())
        ):
            names = ", ".join(sorted(txn.written))
            raise WriteConflictError(
                f"another job also wrote one of {names} under {self.root}"
            )

    def _counts(self, marker: str) -> bool:
        txn_id = _get_transaction_id(marker)
        if not txn_id or (self.pending and txn_id == self.pending.id):
            return True
        return folders.exists(
            self.spark, f"{self.root}/{_COMMITS_DIR}/{txn_id}/{_COMMITTED}"
        )

    def _all_markers(self, pattern: str) -> list[str]:
        return folders.glob_paths(self.spark, f"{self.root}/{pattern}/v*/_table*.json")

    def _markers(self, pattern: str) -> dict[str, str]:
        """Return the latest visible marker for each table whose name matches the pattern."""
        latest, depth = {}, pattern.count("/") + 1
        for marker in reversed(self._all_markers(pattern)):
            name = "/".join(marker.split("/")[-depth - 2 : -2])
            if name not in latest and self._counts(marker):
                latest[name] = marker
        if self.pending:
            for name in latest or [pattern]:
                self.pending.seen.setdefault(name, latest.get(name, ""))
        return dict(reversed(latest.items()))

    def _current(self, name: str) -> dict:
        markers = self._markers(name)
        if not markers:
            raise FileNotFoundError(f"no finished table {name!r} under {self.root}")
        return self._version(markers[name])

    def _version(self, marker: str) -> dict:
        version = json.loads(folders.read_text(self.spark, marker))
        parts = [
            self._home + p[1:] if p.startswith("./") else p
            for p in version.get("parts", ())
        ]
        return version | {"path": marker.rpartition("/")[0], "parts": parts}

    @cached_property
    def _home(self) -> str:
        return folders.qualified(self.spark, self.root)

    def _new_version(self, name: str) -> str:
        if self.pending:
            self._markers(name)
            self.pending.written.add(name)
        table_dir = f"{self._home}/{name}"
        version_dirs = folders.glob_paths(self.spark, f"{table_dir}/v[0-9]*-*")
        next_version = (
            int(version_dirs[-1].rpartition("/v")[2].partition("-")[0]) + 1
            if version_dirs
            else 1
        )
        return f"{table_dir}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"

    def _mark(
        self, path: str, schema: StructType, parts: Sequence[str] = (), **metadata
    ) -> dict:
        """Write a version's marker, with ``parts`` relative to the root so the store can be moved."""
        root = self._home
        marker = f"_table-{self.pending.id}.json" if self.pending else "_table.json"
        version = {
            "tag": self.tag,
            "notes": self.notes,
            "schema": schema.jsonValue(),
            **metadata,
        }
        relative_parts = [
            "." + p.removeprefix(root) if p.startswith(f"{root}/") else p for p in parts
        ]
        folders.write_text(
            self.spark,
            f"{path}/{marker}",
            json.dumps(version | {"parts": relative_parts}),
        )
        return version | {"path": path, "parts": parts}

    def _write_parquet(self, df: DataFrame, path: str) -> None:
        writer = df.write.options(compression="zstd")
        if self.file_rows:
            writer = writer.options(maxRecordsPerFile=self.file_rows)
        writer.parquet(
            path,
            partitionBy=_PARTITION_COLUMN if _PARTITION_COLUMN in df.columns else None,
        )

    def _publish(
        self,
        name: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        **metadata,
    ) -> DataFrame:
        path = self._new_version(name)
        if self.counts_rows:
            metadata["notes"] = {
                **self.notes,
                "rows": write_and_count_rows(df, partial(write_fn, path=path)),
            }
        else:
            write_fn(df, path)
        schema = StructType(
            [column for column in df.schema if column.name != _PARTITION_COLUMN]
        )
        return self._read(self._mark(path, schema, **metadata))

    def _split_names(self, values: Sequence) -> set[str]:
        names = transform(lit(list(values)), _encode_partition_value)
        return {
            name or _NULL_PARTITION
            for name in self.spark.sql("VALUES 1").select(names).first()[0]
        }

    def _splits(self, version: dict) -> dict[str, str]:
        paths = [
            *version["parts"],
            *folders.glob_paths(self.spark, f"{version['path']}/{_PARTITION_COLUMN}=*"),
        ]
        return {
            unquote(path.rpartition(f"/{_PARTITION_COLUMN}=")[2]): path
            for path in paths
        }

    def _read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.schema(schema).parquet(*parts)

    def _read(self, version: dict) -> DataFrame:
        path = version["path"]
        schema = StructType.fromJson(version["schema"])
        match version["format"]:
            case "csv":
                return read_exported_csv(self.spark, path, schema)
            case "bucketed":
                return read_bucketed_table(
                    self.spark, path, schema, **version["layout"]
                )
            case "splits":
                return self._read_parts(list(self._splits(version).values()), schema)
            case "view":
                return self.query(version["query"], version["parts"], schema)
        df = self.spark.read.schema(schema).parquet(path)
        return df if df.columns == schema.names else df.select(*schema.names)


def open_store(
    spark: SparkSession, output_dir: str | None, tag: str = ""
) -> TableStore:
    """Open the store in ``output_dir``, or a temporary one on shared storage if none is given."""
    return TableStore(
        spark, str(output_dir or new_scratch_path(spark)).rstrip("/"), tag
    )


def publish_transaction(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[TableStore]:
    """Open a transaction on a job's store so that all its tables are replaced atomically."""
    return open_store(spark, output_dir).transaction()
