"""A hierarchical index for finding all 64-bit fingerprints within a small Hamming distance.

Fingerprints are sorted by Gray code rank, so adjacent ranges differ in a single leading bit. Each
index node covers a contiguous range and stores the bit masks common to it: ``ones`` for bits set in
every member and ``zeros`` for bits clear in every member. Each lower level fixes more bits, so the
distance between two nodes never decreases, and a pair that already exceeds the threshold is pruned
along with its subtrees. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The index is stored in pages with a fixed number of nodes. Spark joins expand page pairs into pairs
of child pages, and a task traverses the levels within each pair, so dense clusters of similar
fingerprints are distributed across tasks like any other data.

Fingerprints within ``d`` bits match on at least one of ``d + 1`` bit blocks. The index is built
once per rotation (the ``turn`` column), each moving a different block to the front and requiring an
exact match on it. This misses no edges, and most pages are compared only with adjacent pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from furrow.llm.columns import let
from furrow.operators.graph import find_min_reachable_nodes
from furrow.operators.ordering import add_row_number
from furrow.runtime import materialize

PAGE_SIZE = 1024


def gray_rank(code: Column) -> Column:
    """Return a 64-bit word's reflected Gray code rank as an order-preserving signed long."""
    for step in (1, 2, 4, 8, 16, 32):
        code = let(
            code,
            lambda bits, step=step: bits.bitwiseXOR(shiftrightunsigned(bits, step)),
        )
    return code.bitwiseXOR(shiftleft(lit(1).cast("long"), 63))


def _build_tree_levels(nodes: np.ndarray) -> list[np.ndarray]:
    """Build tree levels bottom-up by ANDing the ``(ones, zeros)`` masks of sibling nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            np.bitwise_and.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2))
        )
    return levels


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node into its child indices below ``level_size``, repeating its paired node."""
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    return (
        children[children < level_size],
        np.tile(paired_nodes, 2)[children < level_size],
    )


@dataclass(frozen=True)
class _HammingSearch:
    max_distance: int
    page_size: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def close_nodes(
        self, left: np.ndarray, right: np.ndarray, rotation: int
    ) -> np.ndarray:
        """Return a 2 x N index array of the two pages' node pairs that may contain a match."""
        mask = np.uint64(
            ((1 << self.block_bits) - 1) << (64 - (rotation + 1) * self.block_bits)
        )
        left_levels = _build_tree_levels(left)
        right_levels = _build_tree_levels(right)
        a = b = np.zeros(1, np.int64)
        while True:
            conflicts = left_levels[-1][a] & right_levels[-1][b, ::-1]
            diff_bits = conflicts[:, 0] | conflicts[:, 1]
            is_close = (np.bitwise_count(diff_bits) <= self.max_distance) & (
                diff_bits & mask == 0
            )
            a, b = a[is_close], b[is_close]
            if len(left_levels) == len(right_levels) == 1:
                return np.stack([a, b])
            if len(left_levels) >= len(right_levels):
                left_levels.pop()
                a, b = _expand_children(a, b, len(left_levels[-1]))
            else:
                right_levels.pop()
                b, a = _expand_children(b, a, len(right_levels[-1]))

    def page_pairs(self, batches: Iterator[pa.RecordBatch], leaves: bool) -> Iterator:
        """Expand page pairs into candidate child page pairs, or into edges at the leaf level."""
        for batch in batches:
            key_columns = (batch[name].to_pylist() for name in ("turn", "a", "b"))
            for rotation, a, b, *pages in zip(
                *key_columns, batch["left"], batch["right"]
            ):
                left, right = (
                    np.stack(p.values.flatten(), 1).view(np.uint64) for p in pages
                )
                indices = self.close_nodes(left, right, rotation)
                pairs = indices + np.array([[a], [b]]) * self.page_size
                if leaves:
                    left_idx, right_idx = indices[:, pairs[0] < pairs[1]]
                    pairs = _spanning_links(left[left_idx, 0], right[right_idx, 0])
                else:
                    pairs = pairs[:, pairs[0] <= pairs[1]]
                rotations = np.full(pairs.shape[1], rotation, np.int32)
                yield pa.record_batch([rotations, *pairs], ["turn", "a", "b"])


def _spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Reduce the edges to a spanning forest with the same connected components."""
    fingerprints, node_ids = np.unique(
        np.concatenate([a, b]).view(np.int64), return_inverse=True
    )
    roots = fingerprints[
        find_min_reachable_nodes(*node_ids.reshape(2, -1), len(fingerprints))
    ]
    return np.stack([fingerprints, roots])[:, fingerprints != roots]


def _build_pages(
    fingerprints: DataFrame, n_nodes: int, search: _HammingSearch
) -> list[DataFrame]:
    """Build and materialize each level's pages, from the leaves to one root page per rotation."""
    bits = col("fingerprint")
    shifts = [
        rotation * search.block_bits for rotation in range(search.max_distance + 1)
    ]
    rotations = (
        shiftleft(bits, n).bitwiseOR(shiftrightunsigned(bits, 64 - n)) for n in shifts
    )
    rotated = fingerprints.select(
        bits, posexplode(array(*rotations)).alias("turn", "rotated")
    )
    ranked = rotated.select("turn", bits, gray_rank(col("rotated")).alias("rank"))
    nodes = add_row_number(ranked, ["turn", "rank"]).selectExpr(
        "turn",
        f"row_no - 1 - turn * {n_nodes}L AS page",
        "fingerprint AS ones",
        "~fingerprint AS zeros",
    )
    masks = struct("ones", "zeros").alias("bits")
    children = sort_array(collect_list(struct("page", masks)))
    levels: list[DataFrame] = []
    while n_nodes > 1 or not levels:
        parents = nodes.groupBy(
            "turn", expr(f"page div {search.page_size} AS parent")
        ).agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            children["bits"].alias("nodes"),
        )
        nodes = materialize(parents.withColumnRenamed("parent", "page"))
        levels.append(nodes)
        n_nodes = -(-n_nodes // search.page_size)
    return levels


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``a``-``b`` edges that connect fingerprints within ``max_distance`` bits.

    The edges have exactly the same connected components as the graph of all close pairs.
    ``fingerprints`` must be materialized, with a unique, non-null ``fingerprint`` column. Matches
    for each page pair are reduced to a spanning forest within the task.
    """
    if not 0 <= max_distance < 64 or page_size < 2:
        raise ValueError(
            "the distance must be from 0 to 63, and a page must hold two nodes"
        )
    search = _HammingSearch(max_distance, page_size)
    levels = _build_pages(fingerprints, fingerprints.count(), search)
    pairs = levels[-1].selectExpr("turn", "page AS a", "page AS b")
    while levels:
        pages = levels.pop().select("turn", "page", "nodes")
        joined = pairs.join(pages.toDF("turn", "a", "left"), ["turn", "a"]).join(
            pages.toDF("turn", "b", "right"), ["turn", "b"]
        )
        expand_pairs = partial(search.page_pairs, leaves=not levels)
        pairs = materialize(joined.mapInArrow(expand_pairs, "turn int, a long, b long"))
    return pairs.select("a", "b")
