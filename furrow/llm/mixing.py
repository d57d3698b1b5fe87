"""Mix sources to target weights using proportionate-fair (Pfair) block scheduling.

Each source's documents are shuffled and split into blocks. For weight ``w``, zero-based block ``j``
is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is
assigned to the released block with the earliest deadline. No block misses its deadline, so after
any number of slots each source is less than one block from its target share (Baruah, Cohen,
Plaxton and Varvel, 1996).

Weights are never rounded. Tasks compute the schedule over ranges of slots, as described in
:mod:`furrow.llm.timeline`, and each document is joined to its block's slot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from furrow.llm.columns import document_key, pack_rows
from furrow.llm.timeline import Cohort, Timeline, assign_block_slots
from furrow.operators.joins import join_salted
from furrow.operators.ordering import add_row_number, add_running_total
from furrow.runtime import (
    materialize,
    materialize_with_aggregate,
    get_shuffle_partitions,
)

# Weights apply to block counts. With one document per block, they also apply to document counts.
BLOCK_DOCS = 1

# Maps source name to weight. The None key covers all unlisted sources, including null.
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class LevellingRule:
    """Weights sources in proportion to their size, with a common cap on dominant sources.

    The cap is at least ``dominant_share`` of the corpus, and high enough that at most
    ``max_surplus`` of the corpus is excluded, regardless of the number of small sources.
    """

    dominant_share: float = 0.25
    max_surplus: float = 0.05

    def level(self, size_counts: Mapping[int, int]) -> int:
        """Return the per-source weight cap in blocks, given the number of sources of each size."""
        total_blocks = sum(size * n_sources for size, n_sources in size_counts.items())
        cap = self.dominant_share * total_blocks
        n_top = 0
        top_blocks = 0
        for size in sorted(size_counts, reverse=True):
            n_top = n_top + size_counts[size]
            top_blocks = top_blocks + size * size_counts[size]
            cap = max(cap, (top_blocks - self.max_surplus * total_blocks) / n_top)
        return max(math.ceil(cap), 1)


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same proportions as ``weights``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if not any(exact_weights) or min(exact_weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    total = sum(exact_weights)
    ratios = [weight / total for weight in exact_weights]
    period = math.lcm(*(ratio.denominator for ratio in ratios))
    return [int(ratio * period) for ratio in ratios]


def _distinct_keys(docs: DataFrame) -> tuple[Column, DataFrame]:
    """Return the document key expression and a DataFrame of distinct keys.

    Reads ``text`` only if ``source`` and ``doc_id`` do not uniquely identify each row.
    """
    source = col("source").cast("string").alias("source")
    key = struct(source, struct("doc_id").alias("document")).alias("key")
    keys, max_count = materialize_with_aggregate(
        docs.groupBy(key).count(), F.max("count")
    )
    if max_count in (None, 1):
        return key, keys.select("key")
    key = struct(source, document_key().alias("document")).alias("key")
    return key, materialize(docs.select(key).distinct())


def _levelled_cohorts(
    sources: DataFrame, rule: LevellingRule
) -> tuple[DataFrame, dict[int, Cohort]]:
    """Group sources into cohorts by size. ``n`` blocks produce at most ``sqrt(2 n)`` cohorts."""
    size_counts = dict(sources.groupBy("n_blocks").count().collect())
    cap = rule.level(size_counts)
    cohorts = {
        size: Cohort(min(size, cap), size, count) for size, count in size_counts.items()
    }
    with_cohort = sources.withColumn("cohort", col("n_blocks"))
    return add_row_number(with_cohort, ["stream"], ["cohort"], "member"), cohorts


def _create_lookup_df(df: DataFrame, **columns: Sequence) -> DataFrame:
    return df.sparkSession.createDataFrame(pa.table(columns))


def _weighted_cohorts(
    sources: DataFrame, weights: Weights
) -> tuple[DataFrame, dict[int, Cohort]]:
    """Create a single-member cohort for each weight, ordered by source name."""
    names = [*sorted(name for name in weights if name is not None), None]
    shares = to_integer_shares([weights.get(name, 0) for name in names])
    block_counts = dict(sources.select("stream.name", "n_blocks").collect())
    missing = [
        name for name, share in zip(names, shares) if share and name not in block_counts
    ]
    if missing and block_counts:
        raise ValueError(f"these sources have a weight but no documents: {missing}")
    cohorts = {
        i: Cohort(shares[i], block_counts.get(name, 0)) for i, name in enumerate(names)
    }
    lookup = _create_lookup_df(
        sources, name=pa.array(names, pa.string()), cohort=range(len(names))
    )
    members = sources.join(lookup, expr("stream.name <=> name")).drop("name")
    return members.withColumn("member", lit(1).cast("long")), cohorts


def _shuffle_keys(
    keys: DataFrame, weights: Weights | LevellingRule, seed: int
) -> DataFrame:
    """Number the keys by ``stream`` (documents sharing a weight), in random order within each."""
    if isinstance(weights, LevellingRule):
        with_name = keys.withColumn("name", col("key.source"))
    else:
        names = _create_lookup_df(keys, name=pa.array(list(weights), pa.string()))
        with_name = keys.join(names, col("key.source") == col("name"), "left")
    hashed = with_name.withColumn("draw", xxhash64("key.document.doc_id", lit(seed)))
    numbered = add_row_number(hashed, ["name", "draw", "key"])
    return numbered.select("key", struct("name").alias("stream"), "row_no")


def _build_schedule(
    keys: DataFrame, weights: Weights | LevellingRule, block_docs: int, seed: int
) -> DataFrame:
    if block_docs < 1:
        raise ValueError("a block must hold at least one document")
    shuffled = _shuffle_keys(keys, weights, seed)
    sources = materialize(
        shuffled.groupBy("stream")
        .agg(F.count("*").alias("size"), F.min("row_no").alias("first_row"))
        .withColumn("n_blocks", expr(f"(size - 1) div {block_docs} + 1"))
    )
    if isinstance(weights, LevellingRule):
        members, cohorts = _levelled_cohorts(sources, weights)
    else:
        members, cohorts = _weighted_cohorts(sources, weights)

    # Schedule one extra sentinel block per source. The earliest sentinel marks the end of the mix.
    timeline = Timeline(
        {n: c._replace(blocks=c.blocks + 1) for n, c in cohorts.items()}
    )
    if timeline.horizon * block_docs >= 1 << 63:
        raise ValueError(
            "a weight is so small that its positions would not fit in 64 bits"
        )
    stats = _create_lookup_df(
        keys,
        cohort=pa.array(list(cohorts), pa.int64()),
        lacking=pa.array([c.blocks for c in cohorts.values()], pa.int64()),
        weight=pa.array(
            [c.share / timeline.period for c in cohorts.values()], pa.float64()
        ),
    )
    slots, end_slot = materialize_with_aggregate(
        assign_block_slots(keys.sparkSession, timeline)
        .join(stats, "cohort")
        .drop("weight"),
        expr("min(slot) FILTER (WHERE block = lacking)"),
    )
    blocks = (
        join_salted(
            shuffled,
            materialize(members.join(stats, "cohort")),
            "stream",
            "size",
            "key",
        )
        .withColumn("block", expr(f"(row_no - first_row) div {block_docs}"))
        .join(slots, ["cohort", "member", "block"], "left")
    )
    return blocks.select(
        *("key", "weight", "block", "release", "deadline", "slot"),
        expr(f"slot * {block_docs} + (row_no - first_row) % {block_docs}").alias(
            "position"
        ),
        coalesce(col("slot") < lit(end_slot), lit(False)).alias("in_mix"),
    )


def schedule_sources(
    docs: DataFrame,
    weights: Weights | LevellingRule = LevellingRule(),
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document its source's ``weight``, a ``block`` and a ``position`` in the schedule.

    A block's ``slot`` is at or after its ``release`` and before its ``deadline``. A document is
    ``in_mix`` if its slot precedes the first slot that a source cannot fill. The remaining
    documents are the surplus, ordered as if the schedule continued. A source's last block may be
    partial. Zero-weight sources get no slots, and a weighted source with no documents raises an
    error unless the input is empty. With :class:`LevellingRule`, every source gets its own weight,
    however small, including the null source.

    Reads ``doc_id`` and ``source``, plus ``text`` only if that pair has duplicates. Null, empty and
    long texts each count as one document. Null is treated as a regular id, and rows with the same
    id, source and text are deduplicated to one output row. Only keys are sorted, using range
    partitioning, so a dominant source is spread across all tasks.
    """
    schedule = _build_schedule(_distinct_keys(docs)[1], weights, block_docs, seed)
    return schedule.select("key.document.doc_id", "key.source", *schedule.columns[1:])


def mix_sources(
    docs: DataFrame,
    weights: Weights | LevellingRule = LevellingRule(),
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`schedule_sources` includes in the mix, in schedule order.

    Rows are otherwise unchanged, and duplicates are kept adjacent. Once written, file names
    preserve the order; see :func:`with_stored_position`. Positions are already known, so the sort
    needs no sampling pass.
    """
    key, keys = _distinct_keys(docs)
    mix = _build_schedule(keys, weights, block_docs, seed).filter("in_mix")
    positions, max_pos = materialize_with_aggregate(
        mix.select("key", "position"), F.max("position")
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = expr(f"int(position div {(max_pos or 0) // n_partitions + 1})")
    rows = (
        pack_rows(docs, key)
        .join(positions, "key")
        .repartitionById(n_partitions, partition_id)
    )
    return rows.sortWithinPartitions("position").select("row.*")


def with_stored_position(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a Parquet table and add a zero-based ``position`` in write order.

    Spark orders files by size when reading, so the write order is recovered from file names and
    row indices. Only per-file row counts are sorted. A DataFrame that is not file-backed is
    materialized first.
    """
    try:
        meta = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(materialize(docs.select(*columns)), columns)
    row = struct(*columns).alias("row")
    rows = docs.select(
        row, meta["file_path"].alias("file"), meta["row_index"].alias("place")
    )
    row_counts = rows.groupBy("file").agg((F.max("place") + 1).alias("size"))
    files = materialize(add_running_total(materialize(row_counts), "size", ["file"]))
    return rows.join(files, "file").selectExpr(
        "row.*", "running_total - size + place AS position"
    )
