"""Test closed syncmers against their definition, and positional matching on known edits."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import size

from furrow.llm.hashing import SubstringHashes, code_points
from furrow.llm.syncmers import (
    Syncmers,
    compare_documents,
    fingerprint_documents,
    match_anchors,
)
from tests.llm.corpus import make_edge_case_documents, generate_text


def hash_full_text(text: str) -> int:
    return int(SubstringHashes(code_points(text)).windows(len(text))[0])


@pytest.mark.parametrize(("k", "s"), [(16, 4), (5, 4), (9, 1), (20, 5)])
def test_anchors_match_closed_syncmer_definition(k, s):
    text = f"{generate_text(k, 40)} {'a' * 30} 😀 {'ab' * 20}"
    expected = []
    for start in range(len(text) - k + 1):
        smer_hashes = [
            hash_full_text(text[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((hash_full_text(text[start : start + k]), start))
    anchors = Syncmers(k, s).anchors(text)
    assert list(zip(anchors.hashes.tolist(), anchors.offsets.tolist())) == expected
    assert max(anchors.offsets[1:] - anchors.offsets[:-1]) <= k - s


def test_locates_moved_passage():
    passage = generate_text(1, 60)
    prefix = generate_text(2, 30).upper()
    other_prefix = generate_text(3, 90).title()
    text, other_text = f"{prefix}|{passage}|END", f"{other_prefix}#{passage}#"
    similarity, matches = match_anchors(*map(Syncmers().anchors, (text, other_text)))
    ((start, other_start, length),) = matches
    assert (
        text[start : start + length] == other_text[other_start : other_start + length]
    )
    assert len(passage) - 24 <= length <= len(passage) and 0.2 < similarity < 0.45


def test_similarity_ranks_identical_edited_and_unrelated_texts(frame):
    text = generate_text(1, 400)
    other = generate_text(2, 400)
    edited = text[: -len(text) // 4] + other[: len(text) // 4]
    schema = "doc_id long, text string, same string, edited string, other string"
    pairs_df = frame(
        schema, [(1, text, text, edited, other), (2, None, "", "short", other)]
    )
    text_row, null_row = (
        compare_documents(pairs_df, ["same", "edited", "other"])
        .orderBy("doc_id")
        .collect()
    )
    assert text_row.same_match[:2] == (text_row.fingerprint, 1.0)
    assert (
        0.5 < text_row.edited_match.likeness < 0.7
        and text_row.other_match.likeness < 0.01
    )
    assert [match.likeness for match in null_row[2:]] == [1.0, 0.0, 0.0]


def test_fingerprints_are_equal_iff_texts_are_equal(odd_docs, no_docs):
    result = fingerprint_documents(odd_docs, carry=["text", "fingerprint"])
    result = result.select(
        "text", "fingerprint", size("anchors").alias("anchors")
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in result}
    assert len(result) == len(make_edge_case_documents()) and all(
        row.anchors for row in result
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprint_documents(no_docs).collect() == []


def test_similarity_matches_substring_based_reference():
    def index_anchors(text: str) -> dict[tuple, int]:
        occurrences, offsets = Counter(), {}
        for offset in Syncmers().anchors(text).offsets.tolist():
            occurrences[kmer := text[offset : offset + 16]] += 1
            offsets[kmer, occurrences[kmer]] = offset
        return offsets

    rng = random.Random(0)
    passages = [generate_text(n, 2 + n) for n in range(9)]
    for _ in range(100):
        texts = [" ".join(rng.choices(passages, k=8)) for _ in range(2)]
        left, right = map(index_anchors, texts)
        shifts = [
            None,
            *(right[anchor] - left[anchor] for anchor in left if anchor in right),
            None,
        ]
        num_shared = sum(
            b in (0, a, c) for a, b, c in zip(shifts, shifts[1:], shifts[2:])
        )
        similarity, _ = match_anchors(*map(Syncmers().anchors, texts))
        assert similarity == num_shared / (len(left) + len(right) - num_shared)
