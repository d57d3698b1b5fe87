"""Helpers for comparing a job's output with the result of its reference SQL query in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.sources.schemas import SCHEMAS
from furrow.statements import build_query

# Projected coordinates are small numbers, so they get a tighter absolute tolerance than the rest.
_ABSOLUTE_TOLERANCES = {"x": 1e-12, "y": 1e-12, "area": 1e-16}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan (the final adaptive plan if it has been executed)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_reference_query(name: str, folder: str | Path) -> pa.Table:
    """Run the named SQL query in DuckDB against the source tables in the folder."""
    return open_tables(folder).sql(build_query(name)).to_arrow_table()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    schemas = [
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual), _sort_rows(expected)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            tolerance = _ABSOLUTE_TOLERANCES.get(name, 1e-9)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
