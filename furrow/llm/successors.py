"""Pair each document with its successor without a global window over the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    try_subtract,
    when,
)

from furrow.llm.columns import sanitize_text
from furrow.runtime import get_shuffle_partitions

_RANGES_PER_TASK = 8
_LOWEST = -(1 << 63)


def _find_range_index(key: Column, lower_bounds: list[int]) -> Column:
    """Binary search for the index of the last lower bound that is at most ``key``."""
    bounds_array = from_json(lit(str(lower_bounds)), "array<long>")
    steps = lit(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step) <= key, low + step
        ).otherwise(low),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add the ``next`` text by ascending id, nulls first; the last row wraps around to the first.

    Ids are partitioned into ranges that each start at an existing id. Boundary rows are replicated
    to the previous range, so the texts are shuffled once and each range is processed independently.
    """
    rows = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(_LOWEST)).alias("key"),
        sanitize_text().alias("text"),
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_ranges = _RANGES_PER_TASK * num_partitions
    fractions = from_json(
        lit(str([n / num_ranges for n in range(num_ranges)])), "array<double>"
    )
    min_key, quantiles = rows.agg(
        F.min("key"), percentile_approx("key", fractions, 10 * num_ranges)
    ).first()
    lower_bounds = sorted({min_key or 0, *(quantiles or ())})

    key_range, prev_key_range = (
        _find_range_index(col(name), lower_bounds) for name in ("key", "lower")
    )
    bucketed = rows.withColumn("lower", try_subtract("key", lit(1))).withColumns(
        {
            "own": key_range,
            "opens": (col("key") == lower_bounds[0]) | (prev_key_range != key_range),
        }
    )
    replicated = bucketed.withColumn(
        "guest", expr("explode(IF(opens, array(0, 1), array(0)))")
    ).select(
        *rows.columns,
        "guest",
        expr(f"pmod(own - guest, {len(lower_bounds)}) AS range_no"),
    )
    window = Window.partitionBy("range_no").orderBy("guest", "key", "text")
    paired = replicated.repartition(num_partitions, "range_no").withColumn(
        "next", lead("text").over(window)
    )
    return paired.filter("guest = 0").select("doc_id", "text", "next")
