"""Test that rows are distributed by shard weight and that tree changes cause minimal rebalancing."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from furrow.llm.queries import read_table, shard_assignments
from furrow.llm.sharding import (
    ShardPlacement,
    assign_shards,
    locate_shard,
    build_uniform_tree,
)
from tests.llm.corpus import make_edge_case_documents

NUM_ROWS = 12_000


def collect_shard_assignments(spark, *trees) -> np.ndarray:
    shard_cols = (
        locate_shard("id", tree)["shard"].alias(f"tree_{n}")
        for n, tree in enumerate(trees)
    )
    return spark.range(NUM_ROWS).select(*shard_cols).toPandas().to_numpy().T


def assert_shard_distribution(shards: np.ndarray, tree: list[ShardPlacement]) -> None:
    weights = np.array(
        [0 if placement.vacant else placement.weight for placement in tree]
    )
    expected = NUM_ROWS * weights / weights.sum()
    assert (
        abs(np.bincount(shards, minlength=len(tree)) - expected) <= 4 * expected**0.5
    ).all()


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    trees = [build_uniform_tree(count) for count in range(1, 14)]
    for new_shard, (before, after) in enumerate(
        pairwise(collect_shard_assignments(spark, *trees)), start=1
    ):
        assert set(after[before != after]) == {new_shard}
        assert_shard_distribution(after, trees[new_shard])


def test_weight_change_moves_rows_only_into_affected_subtrees(spark):
    tree = [
        replace(placement, weight=1 + placement.shard % 3)
        for placement in build_uniform_tree(12)
    ]
    reweighted_tree = [replace(tree[0], weight=5.0), *tree[1:]]
    drained_tree = [replace(tree[0], vacant=True), *tree[1:]]
    before, reweighted, drained = collect_shard_assignments(
        spark, tree, reweighted_tree, drained_tree
    )
    for shards, placements in (
        (before, tree),
        (reweighted, reweighted_tree),
        (drained, drained_tree),
    ):
        assert_shard_distribution(shards, placements)
    moved = before != reweighted
    assert (reweighted[moved] < 4).all()
    assert (reweighted[moved & (before < 4)] < 2).all() and (
        reweighted[moved & (before < 2)] == 0
    ).all()
    assert set(before[before != drained]) == {0}


def test_slots_are_contiguous(spark, sample_dir, many_partitions):
    assignments = shard_assignments(spark, sample_dir).toPandas().sort_values("doc_id")
    assert set(assignments.shard) == set(range(8))
    assert (assignments.slot == assignments.groupby("shard").cumcount()).all()
    assert set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {8}


def test_preserves_columns_of_edge_case_rows(odd_docs, no_docs):
    assignments = assign_shards(odd_docs, build_uniform_tree(3)).collect()
    assert Counter(row[:5] for row in assignments) == Counter(
        make_edge_case_documents()
    )
    assert len({(row.shard, row.slot) for row in assignments}) == len(assignments)
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    assert {(row.key, row["a.b"], row["_part"]) for row in assignments} == {
        ("key", "a.b", "_part")
    }
    assert assign_shards(no_docs, build_uniform_tree(3)).collect() == []


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [ShardPlacement(0, 0, 0), ShardPlacement(1, 1, 0)],
        [ShardPlacement(0, 0, 0, 0.0)],
    ],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        locate_shard("id", tree)


def reference_shard(key: int, tree: list[ShardPlacement]) -> int:
    """Return the key's shard using hierarchical weighted rendezvous hashing.

    Each node's lowest-scoring child inherits the node's score. The non-vacant shard with the
    lowest score is selected.
    """
    seed = xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)

    def score_shards(
        placements: list[ShardPlacement], levels: list[str], path: str, score: float
    ) -> list[tuple]:
        if not levels:
            return [
                (score, placement.shard)
                for placement in placements
                if not placement.vacant
            ]
        children, child_scores = {}, {}
        for placement in placements:
            children.setdefault(f"{path}/{getattr(placement, levels[0])}", []).append(
                placement
            )
        for child, members in children.items():
            uniform = ((xxh64_intdigest(child.encode(), seed) >> 12) + 0.5) / 2**52
            child_scores[child] = -math.log(uniform) / sum(
                placement.weight for placement in members
            )
        offset = score - min(child_scores.values())
        subtree_scores = (
            score_shards(children[c], levels[1:], c, offset + child_scores[c])
            for c in children
        )
        return sum(subtree_scores, [])

    return min(score_shards(tree, ["region", "rack", "shard"], "", 0.0))[1]


def test_assignments_match_reference_for_unbalanced_tree(spark):
    tree = [
        ShardPlacement(n % 3, n % 5, n, 1 + n % 4, vacant=n % 7 == 0) for n in range(24)
    ]
    (shards,) = collect_shard_assignments(spark, tree)
    assert shards[:1500].tolist() == [reference_shard(key, tree) for key in range(1500)]


def test_shard_assignments_query_matches_reference(spark, sample_dir):
    shard_counts, expected = Counter(), []
    for doc_id, text in sorted(
        read_table(spark, sample_dir)["doc_id", "text"].collect()
    ):
        shard, grown_shard = (
            reference_shard(doc_id, build_uniform_tree(num_shards))
            for num_shards in (8, 9)
        )
        size = len(text.encode()) + 1
        crc = zlib.crc32(text.encode())
        expected.append(
            (doc_id, size, crc, "key", shard, shard_counts[shard], grown_shard)
        )
        shard_counts[shard] += 1
    assert (
        sorted(row[:7] for row in shard_assignments(spark, sample_dir).collect())
        == expected
    )
