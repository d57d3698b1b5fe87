"""Test SimHash fingerprints and the Gray code index against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from furrow.llm.gray_index import gray_rank
from furrow.llm.queries import read_table, simhash_groups
from furrow.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import make_edge_case_documents


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_gray_rank_inverts_gray_code(frame):
    ranks = [0, 1, 2, 3, 1000, 2**63 - 1, 2**63, 2**64 - 1]
    codes_df = frame(
        "code long", [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks]
    )
    assert [
        row[0] + 2**63 for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == ranks


@pytest.mark.parametrize(
    ("distance", "page_size"), [(2, 7), (2, 1024), (4, 50), (0, 1024)]
)
def test_index_components_match_brute_force(frame, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        # About a third of the fingerprints cluster around a single value; the rest form chains.
        parent = fingerprints[3] if rng.random() < 1 / 3 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
        )
    df = frame(
        "doc_id long, fingerprint long", enumerate(map(to_signed_int64, fingerprints))
    )
    groups = group_fingerprints(df, distance, page_size).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == reference_components(
        fingerprints, distance
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir).orderBy("doc_id").collect()
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    group_ids = [docs[i].doc_id for i in reference_components(fingerprints, 2)]
    expected = [
        (d.doc_id, f"{bits:016x}", group_id)
        for d, bits, group_id in zip(docs, fingerprints, group_ids)
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == expected


def test_grouping_preserves_edge_case_rows(odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    expected = Counter(
        (doc[0], to_signed_int64(reference_fingerprint(doc[1])))
        for doc in make_edge_case_documents()
    )
    assert Counter(row[:2] for row in groups) == expected
    assert [row.component_id for row in groups if row.fingerprint == 0] == [30] * 4
    assert near_duplicate_groups(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    dropped = Counter(odd_docs.collect()) - Counter(deduplicated_df.collect())
    assert Counter(row.doc_id for row in dropped.elements()) == Counter(
        [31, 32, None, 36]
    )
