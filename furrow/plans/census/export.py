"""Export the census for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.ordering import add_file_order_row_number, sort_rows
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store

STUDY_SORT_KEYS = ["-census_year", "state_name", "county_name", "commodity", "line_no"]


def census_sorted_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full census as ``census_export``, sorted by year (desc), location and commodity.

    The CSV files preserve the global sort order when read in filename order. Returns each line's
    ``row_no``, computed by reading the files back so that the census is sorted only once.
    """
    census = SourceTables(spark, input_dir).table("census_raw")
    store = open_store(spark, output_dir)
    sort_columns = ["census_year", "state_name", "county_name", "commodity"]
    exported = store.save_csv(
        sort_rows(census, STUDY_SORT_KEYS, packed=True), "census_export"
    )
    numbered = add_file_order_row_number(exported.select("line_no", *sort_columns))
    return numbered.select("line_no", "row_no", *sort_columns)
