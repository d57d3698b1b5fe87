"""Access to the directory of source tables that a job reads."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from furrow import folders
from furrow.errors import SchemaError
from furrow.functions.numbers import finite_or_null
from furrow.functions.text import normalize_key
from furrow.operators.columns import get_columns_of_type, require_columns
from furrow.operators.filters import filter_by_value
from furrow.operators.joins import filter_to_cohort
from furrow.runtime import run_concurrently, spread
from furrow.scope import Scope
from furrow.sources.schemas import get_declared_columns
from furrow.sources.store import TableStore, open_store

# Source tables used to build the fact and change tables.
FACT_SOURCES = [
    "census_raw",
    "counties",
    "state_codes",
    "population_wide",
    "unemployment_wide",
    "weather_responses",
]

# The column used to filter each table by state.
_STATE_COLUMNS = {
    "census_raw": "state_name",
    "counties": "state_fips",
    "county_vertices": "state_fips",
    "population_wide": "state_code",
    "unemployment_wide": "state_code",
    "weather_responses": "fips",
    "station_readings": "fips",
}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns."""
    double_cols = get_columns_of_type(df, DoubleType)
    return (
        df.withColumns({name: finite_or_null(name) for name in double_cols})
        if double_cols
        else df
    )


@dataclass(frozen=True)
class SourceTables:
    """Reader for the ``<name>.parquet`` source tables under ``folder``, filtered to ``scope``."""

    spark: SparkSession
    folder: str
    scope: Scope = Scope()
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def path(self, name: str) -> str:
        """Return the path of a table's imported version, falling back to ``<name>.parquet``."""
        imported_paths = open_store(self.spark, self.folder).paths(name)
        return imported_paths.get(name, f"{self.folder}/{name}.parquet")

    def study_store(self, folder: str | None) -> TableStore:
        """Open a study's store, tagged with a fingerprint of the scope and the fact sources."""
        return open_store(self.spark, folder, self.fingerprint(FACT_SOURCES))

    def saved(self, name: str) -> DataFrame | None:
        """Return a fact or change table of the scope's saved study, or None if missing or stale."""
        if self.scope.saved_in is None:
            return None
        store = self.study_store(self.scope.saved_in)
        return store.load(name) if store.has(name) else None

    def stored(self, name: str) -> DataFrame:
        """Read an unfiltered table, with NaN and infinity as null. Raise if a column is missing."""
        if name not in self._opened:
            df = self.spark.read.parquet(self.path(name))
            require_columns(df, list(get_declared_columns(name)))
            self._opened[name] = nullify_non_finite(df)
        return self._opened[name]

    def table(self, name: str, spread_out: bool = False) -> DataFrame:
        """Read a table's in-scope rows. Set ``spread_out`` to repartition before costly parsing."""
        df = self.stored(name)
        return self.in_scope(spread(df) if spread_out else df, name)

    def in_scope(self, df: DataFrame, name: str) -> DataFrame:
        """Filter a batch or streaming DataFrame of the named table to the scope's state."""
        state_col = _STATE_COLUMNS.get(name)
        if self.scope.state is None or state_col is None:
            return df
        if state_col == "fips":
            return filter_to_cohort(df, [state_col], self.table("counties")).select(
                *df.columns
            )
        if state_col == "state_name":
            return df.filter(
                normalize_key(state_col) == normalize_key(lit(self._state[state_col]))
            )
        return filter_by_value(df, state_col, self._state[state_col])

    def load_all(self, *loaders: Callable[[SourceTables], Any]) -> list[Any]:
        """Run the loaders concurrently and return their results in order."""
        return run_concurrently(
            self.spark, *(partial(loader, self) for loader in loaders)
        )

    def validate(self, names: Sequence[str]) -> None:
        """Raise :class:`SchemaError` listing all missing tables and schema mismatches, if any."""
        results = run_concurrently(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, names: Sequence[str]) -> str:
        """Hash the scope and the paths, sizes and modification times of the tables' files."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([self.path(name) for name in names])
        )
        files_hash = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        return hashlib.sha256(f"{self.scope} {files_hash}".encode()).hexdigest()

    @cached_property
    def _state(self) -> Row:
        states_df = self.stored("state_codes")
        lookup_cols = map(normalize_key, get_declared_columns("state_codes"))
        state = states_df.filter(
            normalize_key(lit(self.scope.state)).isin(*lookup_cols)
        ).first()
        if state is None:
            raise ValueError(f"unknown state {self.scope.state!r}")
        return state

    def _problems(self, name: str) -> list[str]:
        if not folders.glob_paths(self.spark, self.path(name)):
            return [f"{name} is missing"]
        actual_types = {
            c.lower(): dtype
            for c, dtype in self.spark.read.parquet(self.path(name)).dtypes
        }
        return [
            f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in get_declared_columns(name, self.scope.years).items()
            if actual_types.get(column) != dtype
        ]


Loader = Callable[[SourceTables], DataFrame]
