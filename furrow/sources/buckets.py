"""Read and write hash-bucketed Parquet tables, which Spark joins and groups without a shuffle.

Spark supports bucketing only through its catalog. Each directory is therefore registered as an
external table just long enough to write or open it, so no persistent metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.functions.text import quote_identifier


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"furrow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed_table(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> None:
    """Write Parquet bucketed and sorted by ``keys`` to a new directory at the absolute ``path``."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed_table` in this or any other session."""
    columns = ", ".join(map(quote_identifier, keys))
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(table_name)
