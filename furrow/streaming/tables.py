"""Streaming sink tables with exactly-once micro-batch writes.

Each batch is saved under its batch ID, so a retried batch overwrites its previous attempt.
The table is published as a view that computes the current rows from its parts, and is loaded by
name like any other table.

While the stream runs, batches are compacted into snapshots, along with any earlier snapshots that
are not much larger. This keeps the part count low and write amplification logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from furrow import folders
from furrow.sources.store import TableStore

# Minimum number of batches that makes compaction into a snapshot worthwhile.
SNAPSHOT_EVERY = 16


def build_latest_row_query(keys: Sequence[str], order_by: str = "_batch") -> str:
    """Build a SQL template that selects the row with the greatest ``order_by`` for each key."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} DESC)"
    )
    return (
        f"SELECT * FROM (SELECT *, {rank_expr} AS _rank FROM {{rows}}) WHERE _rank = 1"
    )


def _parse_part_name(part: str) -> tuple[str, int]:
    """Parse a part's path into its kind (``batch`` or ``snapshot``) and its last batch ID."""
    kind, batch_id = part.split("/")[-2].split("-")
    return kind, int(batch_id)


@dataclass(frozen=True)
class StreamTable:
    """A table that each micro-batch appends to, optionally partitioned by a column.

    ``current`` is the query that derives the table from ``{rows}``: all appended rows, with their
    ``_batch``. Its result must not change if consecutive batches are replaced by its own output.
    """

    store: TableStore
    name: str
    layout: str
    current: str = "SELECT * FROM {rows}"
    split_by: str | None = field(default=None, kw_only=True)

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table's DDL schema, ``layout``."""
        return StructType.fromDDL(self.layout).names

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and make its rows visible to readers."""
        previous_parts = self._folded(self._parts_before(batch_id))
        self._show([*previous_parts, self._save(rows, "batch", batch_id)])

    def before(self, batch_id: int) -> DataFrame:
        """Return the table as it was before ``batch_id``, even if that batch is already written."""
        return self._rows(self._parts_before(batch_id))

    def publish(self) -> None:
        """Publish the table's view over the committed batches, even if there are none."""
        self._show(self.store.parts(self.name))

    def finish(self) -> DataFrame:
        """Compact if needed, publish and return the current rows. Call after the stream stops."""
        parts = self._folded(self.store.parts(self.name))
        self._show(parts)
        return self._rows(parts)

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.layout}, _batch bigint")

    @property
    def _query(self) -> str:
        return f"SELECT {', '.join(self.columns)} FROM ({self.current})"

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        return self.store.query(self._query, parts, self._schema)

    def _show(self, parts: Sequence[str]) -> None:
        self.store.save_view(self.name, parts, self._schema, self._query, self.split_by)

    def _parts_before(self, batch_id: int) -> list[str]:
        return [
            part
            for part in self.store.parts(self.name)
            if _parse_part_name(part)[1] < batch_id
        ]

    def _folded(self, parts: list[str]) -> list[str]:
        num_retained = sum(_parse_part_name(part)[0] == "snapshot" for part in parts)
        if len(parts) - num_retained < SNAPSHOT_EVERY:
            return parts
        sizes = [folders.size(self.store.spark, part) for part in parts]
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        snapshot = self._save(
            self._rows(parts[num_retained:]), "snapshot", _parse_part_name(parts[-1])[1]
        )
        return [*parts[:num_retained], snapshot]

    def _save(self, rows: DataFrame, kind: str, batch_id: int) -> str:
        output_df = rows.select(
            *self.columns, lit(batch_id).cast("long").alias("_batch")
        )
        part = f"{self.name}/{kind}-{batch_id:010d}"
        if self.split_by:
            self.store.split_by_value(output_df, self.split_by, part, few_values=True)
        else:
            self.store.save(output_df, part)
        return self.store.path(part)
