"""Stateful tracking of the first row per key, including replacement by late-arriving rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, unix_micros


def track_first_row_changes(
    stream_df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Emit each new first row per key, setting ``displaces`` if it replaces an earlier batch's row.

    A built-in streaming aggregation pre-aggregates hot keys before the shuffle and keeps the state
    in the JVM. Batches are identified by their timestamp, which is stable across retries.
    """
    timestamped_df = stream_df.withColumn("batch", unix_micros(current_timestamp()))
    first_rows_df = timestamped_df.groupBy(*keys).agg(
        F.min(order_by).alias(order_by),
        min_by(value_col, order_by).alias(value_col),
        min_by("batch", order_by).alias("batch"),
        (F.min("batch") != F.max("batch")).alias("displaces"),
    )
    return first_rows_df.filter(col("batch") == unix_micros(current_timestamp())).drop(
        "batch"
    )
