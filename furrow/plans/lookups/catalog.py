"""Import the lookup files and catalog the imported tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.operators import profiles
from furrow.operators.columns import trim_string_columns
from furrow.operators.reshape import union_with_source
from furrow.runtime import run_concurrently
from furrow.sources.csv_dialect import CsvDialect
from furrow.sources.csv_files import read_csv
from furrow.sources.inputs import SourceTables, nullify_non_finite
from furrow.sources.schemas import INDICATORS, SCHEMAS
from furrow.sources.store import TableStore, publish_transaction

PUBLISHED_YEARS = range(2010, 2019)
LOOKUP_SCHEMAS = {"counties": SCHEMAS["counties"]} | {
    indicator.table: indicator.schema(PUBLISHED_YEARS)
    for indicator in INDICATORS.values()
}
LOOKUP_TABLES = list(LOOKUP_SCHEMAS)


def import_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schemas: Mapping[str, StructType | str] = LOOKUP_SCHEMAS,
    multi_line: bool = True,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Import the county, population and unemployment CSV files and compute column checksums.

    Each ``<name>.csv`` is read with its declared schema, which its header must match and which
    keeps codes such as ``001`` and ``NA`` as strings. It is saved as ``<name>`` with strings trimmed
    and non-finite values set to null. Returns per-column counts and sums read back from the saved
    tables. For ``multi_line``, see :func:`furrow.sources.csv_files.read_csv`.
    """

    def import_table(store: TableStore, name: str) -> DataFrame:
        path = f"{input_dir}/{name}.csv"
        raw_df = read_csv(spark, path, schemas[name], multi_line, dialect=dialect)
        return profiles.compute_column_checksums(
            store.save(nullify_non_finite(trim_string_columns(raw_df)), name)
        )

    with publish_transaction(spark, output_dir) as store:
        checksums = run_concurrently(
            spark, *(partial(import_table, store, name) for name in schemas)
        )
    return union_with_source(dict(zip(schemas, checksums)), "table_name")


def column_catalog(
    spark: SparkSession,
    input_dir: str,
    *,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """List the columns of the census and lookup tables, optionally within a range of positions."""
    inputs = SourceTables(spark, input_dir)
    table_names = ["census_raw", *LOOKUP_TABLES]

    def describe_table(name: str) -> DataFrame:
        return profiles.column_catalog(inputs.table(name), first, last)

    catalogs = run_concurrently(
        spark, *(partial(describe_table, name) for name in table_names)
    )
    return union_with_source(dict(zip(table_names, catalogs)), "table_name")
