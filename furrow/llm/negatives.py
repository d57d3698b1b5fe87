"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

A negative that outscores its positive is often a mislabelled match, and one that scores far lower
provides no training signal. Each positive therefore defines a score window below its own score,
and :mod:`furrow.llm.multi_index` finds the top rows with other labels in it. The search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    forall,
    lit,
    struct,
    transform,
    xxhash64,
)

from furrow.functions.numbers import finite_or_null
from furrow.llm.multi_index import BLOCK_QUERIES, CODES, PAGE_ROWS, MultiIndex
from furrow.operators.ordering import deduplicate_by_key
from furrow.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class MiningRules:
    """Positive and negative counts, and window bounds as percentages of a positive's score.

    Vector components are multiplied by ``scale`` and rounded down, so scores are integers and do
    not depend on summation order. ``codes``, ``page_rows`` and ``block_queries`` affect only
    performance.
    """

    positives: int = 5
    negatives: int = 3
    floor_percent: int = 50
    ceiling_percent: int = 95
    scale: int = 256
    codes: int = CODES
    page_rows: int = PAGE_ROWS
    block_queries: int = BLOCK_QUERIES


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantize the rest into the input schema of :meth:`MultiIndex.build`."""
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string").alias("label"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid_rows = rows.dropna().filter(
        forall("vector", lambda x: finite_or_null(x).isNotNull())
    )
    return valid_rows.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, ["id"], [xxhash64("label", "vector")])


def _score_window(rules: MiningRules) -> Column:
    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    return struct(
        "positive_id",
        ceil(one_percent * rules.floor_percent).cast("long").alias("low"),
        floor(one_percent * rules.ceiling_percent).cast("long").alias("high"),
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Build training triplets from rows with ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with
    ties broken by ascending id. An anchor's positives are the top rows with the same label,
    excluding itself. Each positive is paired with the top rows with other labels in its score
    window (bounds inclusive), so a positive that scores below zero gets no negatives. The result
    has ``anchor_id``, ``positive_id``, a one-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows with a null id, label, vector or component, or with NaN or infinity, are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, using a hash to choose between conflicting
    rows. Other columns are ignored, and empty input returns no rows. Vectors large enough that a
    score could overflow 64 bits raise an error.
    """
    rows = quantize_embeddings(embeddings, rules.scale)
    anchor_rows = quantize_embeddings(embeddings.filter(is_anchor), rules.scale)
    if not embeddings.groupBy("vec_id").count().filter("count > 1").isEmpty():
        rows = materialize(_deduplicate_by_id(rows))
    index, anchors = run_concurrently(
        embeddings.sparkSession,
        lambda: MultiIndex.build(rows, rules.page_rows, rules.codes),
        lambda: materialize(_deduplicate_by_id(anchor_rows)),
    )

    unbounded_windows = array(struct("id", lit(-(2**63)), lit(2**63 - 1)))
    positive_queries = anchors.withColumn("windows", unbounded_windows)
    positives = materialize(
        index.search(
            positive_queries, rules.positives, True, rules.block_queries
        ).selectExpr(
            "query_id AS anchor_id", "id AS positive_id", "score AS positive_score"
        )
    )
    windows = (
        positives.select(
            col("anchor_id").alias("id"), _score_window(rules).alias("window")
        )
        .filter("window.low <= window.high")
        .groupBy("id")
        .agg(collect_list("window").alias("windows"))
    )
    hits = index.search(
        anchors.join(windows, "id"), rules.negatives, False, rules.block_queries
    )
    negatives = hits.toDF(
        "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
    )
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
