"""Test secret patterns against a reference, and randomness tests on random and non-random tokens.

All keys and passwords in this module are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark import errors, ml, sql

from furrow.llm.queries import secret_findings
from furrow.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
    runs,
    serial_correlation,
    symbol_uniformity,
)
from furrow.llm.secret_scan import (
    TokenLengths,
    find_secrets,
    fit_cutoffs,
    redact_secrets,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    sha256,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
NON_RANDOM_TOKENS = [
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "x1x1x1x1x1x1x1x1x1x1x1x1",
    "some_long_variable_name_2",
    "org/licenses/by-sa/4",
    "QUFBQUFBQUFBQUFBQUFBQUFBQQ1",
    "-" * 40,
    "1" * 25,
]


def reference_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) > 7]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def test_known_patterns_match_reference(spark, frame, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "secret",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "short",
        "x.y",
    ]
    docs = [make_document(n, "".join(rng.choices(fragments, k=40))) for n in range(400)]
    frame(DOCUMENTS_SCHEMA, [*docs, make_document(400, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(findings, [*(doc[1] for doc in docs), ""], strict=True):
        spans = reference_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        span_strings = [":".join(map(str, s)) for s in spans]
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))
    assert all(sum(row[column] for row in findings) > 10 for column in (1, 2, 3))


def test_assignment_span_includes_keyword_but_only_value_is_redacted(frame):
    docs = frame(DOCUMENTS_SCHEMA, [make_document(1, f'😀 Token = "{"ab" * 16}"')])
    assert find_secrets(docs).first().secrets == [("assign", 2, 43), ("hex", 11, 43)]
    assert redact_secrets(docs, mask="#").first().text == '😀 Token = "#"'


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_p_values_of_random_tokens_are_approximately_uniform(encoding):
    rng = random.Random(1)
    for length in (20, 64):
        tokens = (random_token(rng, encoding.alphabet, length) for _ in range(600))
        p_values = np.array([randomness_p_value(token, encoding) for token in tokens])
        assert (p_values < 0.01).mean() < 0.05 and 0.4 < np.median(p_values) < 0.65


def test_infers_smallest_matching_encoding():
    tokens = ["9f86d081", "MZXW6YTB", "z9z8z1", "aZ9bY8", "aZ9+bY/8", "aZ9-bY_8"]
    names = ["hex", "base32", "base36", "base62", "base64", "base64url"]
    assert [infer_encoding(token).name for token in tokens] == names
    assert (
        infer_encoding("Plain_words-and-2024") is None
        and infer_encoding("a1+b2_") is None
    )


def test_detects_random_tokens_and_ignores_non_random_tokens(frame):
    rng = random.Random(2)
    keys = [random_token(rng, e.alphabet, n) for e in ENCODINGS for n in (24, 30) * 10]
    texts = [f"😀 see {token} here" for token in [*NON_RANDOM_TOKENS, *keys]]
    findings_df = find_secrets(
        frame("doc_id long, text string", enumerate(texts))
    ).orderBy("doc_id")
    spans = [row.secrets for row in findings_df.collect()]
    assert not any(spans[: len(NON_RANDOM_TOKENS)])
    offsets = [
        [span[1:] for span in doc_spans]
        for doc_spans in spans[len(NON_RANDOM_TOKENS) :]
    ]
    hits = [
        doc_offsets == [(6, 6 + len(key))] for doc_offsets, key in zip(offsets, keys)
    ]
    assert np.mean(hits) > 0.95


def test_redacts_short_alphabetic_and_url_embedded_keys(frame):
    rng = random.Random(3)

    def generate_keys(alphabet: str, length: int) -> list[str]:
        return [random_token(rng, alphabet, length) for _ in range(100)]

    url_safe_keys = [
        f"{k[:10]}-{k[10:20]}_{k[20:]}"
        for k in generate_keys(ascii_letters + digits, 30)
    ]
    cases = [("seed #", key) for key in generate_keys(ascii_uppercase + "234567", 16)]
    cases += [("upper #", key) for key in generate_keys(ascii_uppercase, 20)]
    cases += [("lower #", key) for key in generate_keys(ascii_lowercase, 32)]
    cases += [("https://example.org/reset/#/confirm", key) for key in url_safe_keys]
    words = (
        "internationalization RESPONSIBILITIES geschichtsschreibung najprawdopodobniej"
    )
    rows = [(masked, masked.replace("#", key)) for masked, key in cases] + [
        (words, words)
    ]
    result = redact_secrets(
        frame("masked string, text string", rows), mask="#"
    ).collect()
    correct_counts = Counter(row.masked for row in result if row.text == row.masked)
    assert correct_counts[words] == 1 and all(
        correct_counts[masked] >= 90 for masked, _ in cases
    )


def test_detection_respects_minimum_token_length(frame):
    rng = random.Random(4)
    keys = [
        (n, random_token(rng, ascii_letters + digits, n))
        for n in (11, 12, 15, 16) * 100
    ]
    for lengths in TokenLengths(), TokenLengths(mixed=11), TokenLengths(mixed=16):
        findings = find_secrets(
            frame("doc_id long, text string", keys), lengths=lengths
        ).collect()
        hits_by_length = Counter(row.doc_id for row in findings if row.secrets)
        assert (
            min(hits_by_length) == lengths.mixed and min(hits_by_length.values()) >= 90
        )


def test_ignores_mixed_case_names(frame):
    namespaces = [
        errors,
        ml.feature,
        sql.types,
        sql.DataFrame,
        sql.Catalog,
        ml.feature.Word2Vec,
    ]
    names = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 12
    }
    brands = [
        "McDonald-Douglas",
        "iPhone12-Pro-Max",
        "MacBookPro2021",
        "utf8EncodedString",
    ]
    docs = frame(
        "doc_id string, text string", [(name, name) for name in [*names, *brands]]
    )
    flagged = {row.doc_id for row in find_secrets(docs).collect() if row.secrets}
    assert (
        len(names) > 150
        and len(flagged) <= len(names) / 100
        and not flagged & set(brands)
    )


def test_statistics_match_enumeration_over_small_alphabet():
    tokens = np.array(list(product(range(4), repeat=7)))
    class_probs = np.array([0.25, 0.75])
    classes = tokens.clip(max=1)
    transition_counts = np.count_nonzero(np.diff(classes), axis=1)
    lag_products = ((tokens[:, 1:] - 1.5) * (tokens[:, :-1] - 1.5)).sum(axis=1)
    sum_squares = sum(np.square((tokens == symbol).sum(axis=1)) for symbol in range(4))
    for i in range(0, len(tokens), 97):
        cases = (runs(classes[i], class_probs), transition_counts), (
            serial_correlation(tokens[i], 4),
            lag_products,
        )
        for p_value, values in cases:
            z = abs(values[i] - values.mean()) / values.std()
            assert p_value == pytest.approx(math.erfc(z / math.sqrt(2)))
        p_greater = (sum_squares > sum_squares[i]).mean()
        p_at_least = (sum_squares >= sum_squares[i]).mean()
        assert p_greater - 0.02 < symbol_uniformity(tokens[i], 4) < p_at_least + 0.02


def test_cutoffs_match_benjamini_hochberg_procedure(frame):
    rng, strata = random.Random(5), defaultdict(list)
    alphabets = [
        "0123456789abcdef",
        "012345abc",
        "0a",
        "zqxjkZQXJK019",
        ascii_letters + digits,
    ]
    tokens = {
        random_token(rng, rng.choice(alphabets), rng.randint(16, 70))
        for _ in range(900)
    }
    for token in tokens:
        if encoding := infer_encoding(token):
            level = int(
                -8 * math.log2(max(randomness_p_value(token, encoding), 2**-64))
            )
            strata[encoding.name, len(token).bit_length()].append(level)
    expected = {
        stratum: level
        for stratum, levels in strata.items()
        for rank, level in enumerate(sorted(levels, reverse=True), 1)
        if 2 ** (-level / 8) <= 0.01 * rank / len(levels)
    }
    assert (
        fit_cutoffs(frame("text string", zip(tokens))) == expected and len(expected) > 3
    )


def test_duplicate_tokens_do_not_affect_cutoffs(frame):
    unique_df = frame("text string", [(token,) for token in NON_RANDOM_TOKENS])
    duplicated_df = unique_df.union(
        frame("text string", [(NON_RANDOM_TOKENS[1],)] * 500)
    )
    assert fit_cutoffs(unique_df) == fit_cutoffs(duplicated_df) != {}


def test_redaction_changes_only_the_secrets(frame, odd_docs, no_docs):
    text = f'é token = "{"0123456789abcdef" * 2}", key_live_4eC39HqLyjWDarjtT1zdp7dc.'
    docs = frame(DOCUMENTS_SCHEMA, [make_document(1, text)])
    (row,) = redact_secrets(docs, mask="#", length_col="n_chars").collect()
    assert row.text in ('é token = "#", #.', 'é token = "#", key_live_#.')
    assert row.n_chars == len(row.text)
    redacted_df = redact_secrets(odd_docs, length_col="n_chars")
    assert Counter(redacted_df.collect()) == Counter(odd_docs.collect())
    assert find_secrets(odd_docs).count() == len(make_edge_case_documents())
    assert redact_secrets(no_docs).collect() == []
