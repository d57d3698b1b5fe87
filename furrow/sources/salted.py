"""Salted, bucketed tables for shuffle-free joins on skewed keys.

Plain bucketing puts all rows of a key in one file, and adaptive query execution cannot split a
skewed join that has no shuffle. Hot keys are therefore salted when the large table is saved, and
the salt is part of the bucket key. A partner table (the other side of the join) is bucketed the
same way, with each hot key's rows replicated per salt value. The large table is shuffled only
once, no matter how many tables are later joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64

from furrow.errors import DataCheckError
from furrow.operators.joins import join_on_keys
from furrow.runtime import materialize_with_aggregate, get_shuffle_partitions
from furrow.sources.store import TableStore

# Ratio of the average bucket's row count to the target row count per salted key.
SALTS_PER_BUCKET = 8

_SALT_COLUMN = "_slice"
# Other join types would return a replicated partner row once per salt value.
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def _add_salt(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], salt_expr: Column
) -> DataFrame:
    """Add the salt column, computed by ``salt_expr`` from each key's salt count (``_slices``).

    Keys with the same hash share a salt count. Each hot key fills at least one salt value, so
    there are at most :data:`SALTS_PER_BUCKET` hot keys per bucket to broadcast.
    """
    joined_df = df.join(broadcast(hot_keys_df), xxhash64(*keys) == col("_key"), "left")
    return (
        joined_df.fillna({"_slices": 1})
        .withColumn(_SALT_COLUMN, salt_expr)
        .drop(*hot_keys_df.columns)
    )


@dataclass(frozen=True)
class SaltedTable:
    """A stored table salted into balanced buckets, with its hot keys in ``<name>_hot_keys``."""

    store: TableStore
    name: str

    def save(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt: Sequence[str],
        num_buckets: int | None = None,
    ) -> None:
        """Create or replace the table. The ``salt`` columns must vary among the rows of a key.

        The DataFrame is evaluated twice, the first time only to count rows per key.
        """
        num_buckets = num_buckets or get_shuffle_partitions(self.store.spark)
        key_counts_df = df.groupBy(xxhash64(*keys).alias("_key")).count()
        materialized_df, total_rows = materialize_with_aggregate(
            key_counts_df, F.sum("count")
        )
        num_salts = ceil(
            col("count") / ((total_rows or 0) // (SALTS_PER_BUCKET * num_buckets) + 1)
        )
        hot_keys_df = materialized_df.select("_key", num_salts.alias("_slices")).filter(
            "_slices > 1"
        )
        with self.store.transaction() as txn_store:
            hot_keys_df = txn_store.save(hot_keys_df, self._hot_keys)
            salt_spec = {
                "keys": [[key, df.schema[key].dataType.simpleString()] for key in keys],
                "buckets": num_buckets,
                "version": txn_store.path(self._hot_keys).rpartition("/")[2],
            }
            salted_df = _add_salt(
                df, hot_keys_df, keys, pmod(xxhash64(*salt), "_slices")
            )
            self._save_sliced(txn_store, salted_df, self.name, salt_spec)

    def save_partner(self, df: DataFrame, name: str) -> None:
        """Save a co-bucketed table with the same join keys. Duplicate keys are allowed."""
        salt_spec = self._slicing(self.name)
        key_types = dict(salt_spec["keys"])
        # Cast the keys to match, since a value's hash, and so its bucket, depends on its type.
        cast_df = df.withColumns(
            {key: col(key).cast(dtype) for key, dtype in key_types.items()}
        )
        all_salts = expr("explode(sequence(0L, _slices - 1))")
        replicated_df = _add_salt(
            cast_df, self.store.load(self._hot_keys), list(key_types), all_salts
        )
        self._save_sliced(self.store, replicated_df, name, salt_spec)

    def load(self) -> DataFrame:
        """Load the table without its salt column."""
        return self.store.load(self.name).drop(_SALT_COLUMN)

    def join(self, partner_name: str, how: str = "inner") -> DataFrame:
        """Run a bucketed inner, left, semi or anti join with a partner table.

        Null keys never match, and shared non-key columns are taken from this table. Raises if the
        partner was saved for an earlier version of this table, since it may lack some salt values.
        """
        if how not in _SUPPORTED_JOIN_TYPES:
            raise ValueError(f"the join must be one of {_SUPPORTED_JOIN_TYPES}")
        salt_spec = self._slicing(partner_name)
        tables = self.store.load_all([self.name, partner_name])
        if salt_spec != self._slicing(self.name):
            raise DataCheckError(
                f"{partner_name} was not saved for the current {self.name}"
            )
        join_keys = [*dict(salt_spec["keys"]), _SALT_COLUMN]
        return join_on_keys(
            tables[self.name], tables[partner_name], join_keys, how
        ).drop(_SALT_COLUMN)

    @property
    def _hot_keys(self) -> str:
        return f"{self.name}_hot_keys"

    def _slicing(self, name: str) -> dict:
        metadata = self.store.notes_of(name) or {}
        if "slicing" not in metadata:
            raise FileNotFoundError(f"no salted table {name!r} under {self.store.root}")
        return metadata["slicing"]

    @staticmethod
    def _save_sliced(
        store: TableStore, df: DataFrame, name: str, salt_spec: dict
    ) -> None:
        annotated_store = replace(store, notes={**store.notes, "slicing": salt_spec})
        annotated_store.save_bucketed(
            df, name, [*dict(salt_spec["keys"]), _SALT_COLUMN], salt_spec["buckets"]
        )
