"""Fuzzy name matching by edit distance, using blocking keys to avoid all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, length, levenshtein, lit

from furrow.runtime import get_shuffle_partitions

# Names up to this length use deletion blocking keys; longer names use segment blocking keys.
SHORT_NAME = 24
# Target number of blocking keys per join task. Does not affect results.
TASK_LOOKUPS = 500_000


def _deletion_blocking_keys(names: DataFrame, col: str, max_edits: int) -> DataFrame:
    """Generate a ``lookup`` key for each variant of a name with up to ``max_edits`` deletions.

    Names within that edit distance share at least one key.
    """
    variants = names.selectExpr("*", f"{col} AS rest", "0 AS start")
    for _ in range(max_edits):
        variants = variants.selectExpr(
            "*", "explode(sequence(start, length(rest))) AS cut"
        ).selectExpr(
            *names.columns,
            "concat(left(rest, cut), substr(rest, cut + 2)) AS rest",
            "cut AS start",
        )
    return variants.selectExpr(*names.columns, "xxhash64(rest) AS lookup")


def _segment_blocking_keys(
    names: DataFrame, col: str, max_edits: int, tolerance: int
) -> DataFrame:
    """Generate a ``lookup`` key for each of ``max_edits + 1`` equal-length segments of a name.

    At least one segment is unchanged after ``max_edits`` edits. Keys cover every length and offset
    within ``tolerance``, to allow for insertions and deletions in a matching name.
    """
    width = f"int(size DIV {max_edits + 1})"
    segment = f"substr({col}, piece_no * {width} + shift + 1, {width})"
    return (
        names.selectExpr(
            "*", f"explode(sequence(-{tolerance}, {tolerance})) AS stretch"
        )
        .selectExpr("*", f"explode(sequence(-{tolerance}, {tolerance})) AS shift")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece_no")
        .selectExpr("*", f"length({col}) + stretch AS size")
        .selectExpr(*names.columns, f"xxhash64(size, piece_no, {segment}) AS lookup")
    )


def _estimate_partition_count(names: DataFrame, col: str, max_edits: int) -> int:
    """Estimate the join's partition count from the number of deletion variants per name."""
    positions = least(length(col), lit(SHORT_NAME + max_edits)) + max_edits
    key_count = (
        names.agg(
            F.sum(F.pow(positions, max_edits) / math.factorial(max_edits))
        ).first()[0]
        or 0
    )
    return max(
        math.ceil(key_count / TASK_LOOKUPS), get_shuffle_partitions(names.sparkSession)
    )


def fuzzy_match_names(
    names: DataFrame,
    known_names: DataFrame,
    col: str,
    by: Sequence[str] = (),
    max_edits: int = 2,
) -> DataFrame:
    """Match each name to every ``known_name`` in its group within ``max_edits`` edits.

    Matching names always share a blocking key, so an equi-join finds all matches and the
    Levenshtein distance, ``edits``, is computed only for candidate pairs. The partition count
    scales with the number of keys.
    """
    num_partitions = _estimate_partition_count(
        names.select(col).union(known_names.select(col)), col, max_edits
    )

    def with_blocking_keys(df: DataFrame, tolerance: int) -> DataFrame:
        # An explicit partition count stops Spark from coalescing partitions just before the explode.
        distinct_names = (
            df.select(*by, col)
            .distinct()
            .repartition(get_shuffle_partitions(df.sparkSession))
        )
        short_names = distinct_names.filter(length(col) <= SHORT_NAME + tolerance)
        long_names = distinct_names.filter(length(col) > SHORT_NAME - tolerance)
        keys = _deletion_blocking_keys(short_names, col, max_edits).union(
            _segment_blocking_keys(long_names, col, max_edits, tolerance)
        )
        return keys.repartition(num_partitions, *by, "lookup")

    edit_distance = levenshtein(col, "known_name", max_edits)
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    return (
        with_blocking_keys(names, max_edits)
        .hint("merge")
        .join(
            with_blocking_keys(known_names, 0).withColumnRenamed(col, "known_name"),
            [*by, "lookup"],
        )
        .select(*by, col, "known_name", edit_distance.alias("edits"))
        .filter("edits >= 0")
        .distinct()
    )
