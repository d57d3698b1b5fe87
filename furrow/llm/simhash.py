"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a Gray-order index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from furrow.llm.batches import map_texts
from furrow.llm.columns import ID_COLUMNS, document_key, pack_rows
from furrow.llm.gray_index import PAGE_SIZE, link_close_fingerprints
from furrow.operators.graph import connected_components
from furrow.operators.joins import join_salted
from furrow.operators.ordering import deduplicate_by_key
from furrow.runtime import materialize, materialize_with_aggregate

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Count bit votes in batches of this many shingles so the per-batch counts fit in 16 bits.
_VOTE_BATCH_SIZE = 1 << 15


def _fingerprint(text: bytes, width: int) -> int:
    # On bytes, lower() affects only A-Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), signed=True)


def _fingerprints(texts: pa.Array, width: int) -> list[list[int]]:
    return [[_fingerprint(text, width) for text in texts.cast(pa.binary()).to_pylist()]]


def simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each row's full ``text``.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles; ties give 0.
    A text shorter than a shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        docs, partial(_fingerprints, width=shingle_words), "fingerprint long", carry
    )


def _distinct_fingerprint_components(
    fingerprints: DataFrame, name: str, max_distance: int, page_size: int
) -> DataFrame:
    """Assign each distinct fingerprint to a connected ``component``.

    ``copies`` is the fingerprint's row count, and ``first`` is the minimum of its ``name`` column.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.min(name).alias("first")
        )
    )
    edges = link_close_fingerprints(distinct, max_distance, page_size)
    components = connected_components(edges, "a", "b").toDF("fingerprint", "component")
    return distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Identical fingerprints are searched once. Rows with a null id are grouped
    normally, but ``component_id`` is null only if every id in the component is null. Duplicate rows
    are preserved.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = _distinct_fingerprint_components(
        fingerprints, "doc_id", max_distance, page_size
    )
    groups = distinct.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("members")
    )
    groups = materialize(groups.filter("members > 1"))
    grouped = join_salted(distinct, groups, "component", "members", "fingerprint")
    component_ids = materialize(grouped.select("fingerprint", "copies", "component_id"))
    return join_salted(
        fingerprints, component_ids, "fingerprint", "copies", "doc_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Null and blank texts all have fingerprint zero, so they form one group.
    """
    return group_fingerprints(simhash_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by text
    and then by a hash of the other columns. Null and blank texts form one group.

    Rows are selected using keys only. The texts are joined only against dropped or duplicated keys,
    so they are not shuffled when that set is small, and are shuffled once otherwise.
    """
    key = struct(isnull("doc_id").alias("unnamed"), document_key().alias("document"))
    keyed = docs.select(key.alias("key"), "text")
    fingerprints = materialize(
        simhash_fingerprints(keyed, shingle_words, carry=["key"])
    )
    distinct = _distinct_fingerprint_components(
        fingerprints, "key", max_distance, PAGE_SIZE
    )
    canonical_keys = distinct.groupBy("component").agg(F.min("first").alias("key"))
    duplicate_keys, needs_tiebreak = materialize_with_aggregate(
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .filter("component IS NULL OR count > 1")
        .select("key", isnotnull("component").alias("survives")),
        bool_or("survives"),
    )
    rows = pack_rows(docs, key.alias("key"))
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if needs_tiebreak:
        tied_rows = rows.join(duplicate_keys.filter("survives"), "key", "left_semi")
        tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(tied_rows, ["key"], [tiebreaker])
        )
    return deduplicated.select("row.*")
