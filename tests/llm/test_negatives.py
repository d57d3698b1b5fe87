"""Tests for hard negative mining against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from furrow.llm import multi_index
from furrow.llm.multi_index import (
    MultiIndex,
    multi_sequence,
    deserialize_page,
    search_page,
)
from furrow.llm.negatives import MiningRules, mine_hard_negatives, quantize_embeddings
from furrow.runtime import materialize
from tests.comparison import rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(embeddings: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in embeddings
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        anchor_vector, label = quantized[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, quantized[n][0]))
            for n in quantized
            if n != anchor
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        candidates = [n for n in ranked if quantized[n][1] != label]
        for positive in [n for n in ranked if quantized[n][1] == label][:5]:
            pos_score = scores[positive]
            negatives = [
                n
                for n in candidates
                if 50 * pos_score <= 100 * scores[n] <= 95 * pos_score
            ][:3]
            triples += [
                (anchor, positive, r, n, pos_score, scores[n])
                for r, n in enumerate(negatives, 1)
            ]
    return sorted(triples)


def make_clustered_embeddings(count: int, cluster_std: float) -> list[tuple]:
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 7))
    cluster_ids = rng.integers(12, size=count)
    vectors = centroids[cluster_ids] + cluster_std * rng.normal(size=(count, 7))
    return [(n, vectors[n].tolist(), int(cluster_ids[n]) % 4) for n in range(count)]


def make_edge_case_embeddings() -> list[tuple]:
    base_rows = make_clustered_embeddings(500, 0.6)
    duplicates = [(1000 + n, base_rows[0][1], n % 3) for n in range(250)]
    vectors = [
        None,
        [],
        [0.0] * 7,
        [1.0],
        [0.5] * 12,
        [1.0, None],
        [math.nan],
        [math.inf],
    ]
    vectors.append([1e6] * 7)
    vector_edge_cases = [(-10 * n, vector, 1) for n, vector in enumerate(vectors, 1)]
    unpaired_rows = [
        (None, [1.0] * 7, 1),
        (2000, [1.0] * 7, None),
        (2010, [1.0] * 7, 99),
    ]
    large_value_rows = [(2**62 + 1, [1e6 + 1] * 7, 1), (2**62 + 3, [9e5 + 0.5] * 7, 2)]
    return (
        base_rows
        + duplicates
        + vector_edge_cases
        + unpaired_rows
        + large_value_rows
        + base_rows[:30]
    )


@pytest.mark.parametrize(
    "rules", [MiningRules(), MiningRules(codes=3, page_rows=90, block_queries=20)]
)
def test_triples_match_brute_force_regardless_of_partitioning(frame, rules):
    colliding_cols = dict.fromkeys(
        ["id", "vector", "page", "score", "rank", "windows"], lit("x")
    )
    embeddings_df = frame(EMBEDDINGS_SCHEMA, make_edge_case_embeddings()).withColumns(
        colliding_cols
    )
    triples_df = mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0, rules)
    assert rows(triples_df) == reference_triples(make_edge_case_embeddings(), 10) != []
    assert [dtype for _, dtype in triples_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3


def test_multi_sequence_yields_all_cells_by_descending_summed_bound():
    first, second = np.random.default_rng(1).integers(9, size=(2, 6)).astype(float)
    bounds, cells = zip(*multi_sequence(first, second))
    assert sorted(cells) == list(range(36)) and list(bounds) == sorted(
        bounds, reverse=True
    )
    assert list(bounds) == np.add.outer(first, second).ravel()[list(cells)].tolist()


def test_search_prunes_most_rows_of_clustered_data(frame):
    quantized_df = quantize_embeddings(
        frame(EMBEDDINGS_SCHEMA, make_clustered_embeddings(4000, 0.05)), 256
    )
    (page_row,) = MultiIndex.build(quantized_df).pages.collect()
    windows = expr("array(struct(id, 0L AS low, 1000000000000L AS high))")
    query_table = (
        quantized_df.filter("id < 50").withColumn("windows", windows).toArrow()
    )
    page = deserialize_page(page_row["index"])
    queries = query_table.to_struct_array().combine_chunks()
    hits, n_scored = search_page(page, pa.array(page_row.labels), queries, 5, True)
    assert len(hits[0]) == 50 * 5 and n_scored < 50 * 4000 / 2


def test_search_skips_duplicates_above_score_upper_bound(frame):
    duplicates = [(n, [9.0] * 7, n % 4) for n in range(1000, 3000)]
    quantized_df = quantize_embeddings(
        frame(EMBEDDINGS_SCHEMA, make_clustered_embeddings(1000, 0.05) + duplicates),
        256,
    )
    (page_row,) = MultiIndex.build(quantized_df).pages.collect()
    windows = expr(f"array(struct(id, 0L AS low, {6 * (9 * 256) ** 2}L AS high))")
    query_table = (
        quantized_df.filter("id = 1000").withColumn("windows", windows).toArrow()
    )
    page = deserialize_page(page_row["index"])
    queries = query_table.to_struct_array().combine_chunks()
    hits, n_scored = search_page(page, pa.array(page_row.labels), queries, 3, False)
    assert len(hits[0]) == 3 and n_scored <= 1000


def test_later_passes_return_fewer_hits_and_preserve_top_k(frame, monkeypatch):
    embeddings = make_clustered_embeddings(1200, 0.6)
    embeddings += [
        (2000 + n, [3 * x for x in embeddings[0][1]], n % 4) for n in range(60)
    ]
    quantized_df = quantize_embeddings(frame(EMBEDDINGS_SCHEMA, embeddings), 256)
    pass_hits = []
    original_hits = MultiIndex._hits

    def record_hits(*args, **kwargs):
        pass_hits.append(materialize(original_hits(*args, **kwargs)))
        return pass_hits[-1]

    monkeypatch.setattr(multi_index, "_PASS_GROWTH", 2)
    monkeypatch.setattr(MultiIndex, "_hits", record_hits)
    windows = expr("array(struct(0, -1000000000, 1000000000))")
    queries_df = quantized_df.filter("id < 20").withColumn("windows", windows)
    result_df = MultiIndex.build(quantized_df, page_rows=160).search(
        queries_df, 3, False
    )

    indexed_rows = quantized_df.collect()
    expected = [
        (query.id, rank, row_id)
        for query in indexed_rows[:20]
        for candidates in [(row for row in indexed_rows if row.label != query.label)]
        for ranked in [
            sorted((-np.dot(query.vector, row.vector), row.id) for row in candidates)
        ]
        for rank, (_, row_id) in enumerate(ranked[:3], 1)
    ]
    assert rows(result_df.select("query_id", "rank", "id")) == expected
    assert (
        len(pass_hits) == 3
        and pass_hits[2].count() < pass_hits[0].count() == 2 * 20 * 3
    )


@pytest.mark.parametrize(
    "embeddings", [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [], 1)]]
)
def test_input_without_pairs_returns_no_triples(frame, embeddings):
    assert (
        mine_hard_negatives(
            frame(EMBEDDINGS_SCHEMA, embeddings), col("vec_id") == 0
        ).count()
        == 0
    )
