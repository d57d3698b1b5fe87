"""Test segment-tree merging against naive BPE, and tokenization against ``tokenizers``."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from furrow.llm import bpe
from furrow.llm.bpe import decode_ids, encode_texts
from furrow.llm.merge_tree import MergeTable, merge_words
from furrow.llm.queries import read_table, token_digests
from tests.llm.corpus import make_edge_case_documents, generate_text, sha256

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|>b <|endoftext|> <|ENDOFTEXT|>",
    "it's I'LL 'd 'x",
    "12 3.5",
    "a  b \n\n c\t\td ",
    " lead",
    "á ́a",
    " x　y᠎z​",
    "ǅ ẞ ſ K",
    "?",
    "a" * 100_000,
    "a.b, c.'s d,. e.\u0301 été, straße.\nx ÿ.",
    " " + "z" * 65,
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_merge(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    pairs = rng.sample([(a, b) for a in range(7) for b in range(7)], 25)
    merges = [(a, b, rng.randrange(7)) for a, b in pairs]
    words = [rng.choices(range(3), k=n) for n in [*range(40), 63, 64, 65, 300] * 9] + [
        [0] * 33
    ]
    lengths = np.array([len(word) for word in words])
    tokens = merge_words(
        np.array(sum(words, [])), lengths, MergeTable(np.array(merges))
    )
    merged = [
        word[word >= 0].tolist() for word in np.split(tokens, lengths.cumsum()[:-1])
    ]
    assert merged == [reference_merge(word, merges) for word in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(frame, monkeypatch, name):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 10_000)
    monkeypatch.setattr(bpe, "SLICE_SIZE", 200)
    rng = random.Random(0)
    alphabet = [chr(c) for c in [*range(0x250), *range(0x1F600, 0x1F610)]] + [" "] * 100
    texts = [doc[1] for doc in make_edge_case_documents()] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    path = tokenizer_path(name)
    encoded_df = encode_texts(
        frame("doc_id long, text string", enumerate(texts)).coalesce(2), path
    )
    reference = Tokenizer.from_file(path)
    decoded_rows = decode_ids(encoded_df, path, carry=["doc_id", "ids"]).collect()
    assert len(decoded_rows) == len(texts)
    for row in decoded_rows:
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
        )


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc in read_table(spark, sample_dir).collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_case_documents_and_unknown_ids(frame, odd_docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    encoded_rows = encode_texts(
        odd_docs, path, carry=["text", "ids", "row"], round_trip=True
    ).collect()
    assert len(encoded_rows) == len(make_edge_case_documents())
    assert all(
        row.decoded == (row.text or "") and row.row == "row" for row in encoded_rows
    )
    assert encode_texts(no_docs, path).collect() == []
    blank_df = frame("doc_id long, text string", [(1, None), (2, "")]).coalesce(1)
    assert [row.ids for row in encode_texts(blank_df, path).collect()] == [[], []]
    ids_df = frame(
        "doc_id long, ids array<int>", [(1, None), (2, [64, None, -3, 10**6, 65])]
    )
    assert [row.decoded for row in decode_ids(ids_df.coalesce(1), path).collect()] == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_config(frame, tmp_path):
    spec = json.loads(Path(tokenizer_path("word_bpe_49k.json")).read_text())
    spec["model"]["dropout"] = 0.1
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(
            frame("doc_id long, text string", [(1, generate_text(1))]), str(path)
        )


@pytest.mark.parametrize(
    "normalizer",
    [
        {"type": "NFD"},
        {"type": "Replace", "pattern": {"String": "colour"}, "content": "hue"},
    ],
)
def test_applies_custom_normalizer_to_plain_words(frame, tmp_path, normalizer):
    spec = json.loads(Path(tokenizer_path("word_bpe_49k.json")).read_text())
    (path := tmp_path / "tokenizer.json").write_text(
        json.dumps(spec | {"normalizer": normalizer})
    )
    text = "the colour of a café, in été."
    (row,) = encode_texts(
        frame("doc_id long, text string", [(1, text)]), str(path)
    ).collect()
    assert (
        row.ids
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )
