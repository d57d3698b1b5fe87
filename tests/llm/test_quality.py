"""Tests for quality metrics and per-group outlier thresholds against brute-force references."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from furrow.llm.quality import QualityRules, filter_quality, evaluate_quality
from furrow.llm.quantiles import (
    BUCKET_GROWTH_FACTOR,
    MIN_BUCKET_VALUE,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from furrow.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None, width: int) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(width)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def reference_signals(text: str) -> dict[str, tuple]:
    """Return the value, sample size and dispersion factor of each quality signal."""
    n, n_chars, n_symbols, n_dup_lines, *_ = reference_counts(text, 5)
    words = re.findall(r"[^ \t-\r]+", text)
    n_lines = sum(bool(line.strip(" \t\x0b\x0c\r")) for line in text.split("\n"))
    return {
        "word_length": (n_chars / n, n, 1),
        "symbols": (n_symbols / n, n, 4),
        "non_letters": (
            sum(c in string.digits + string.punctuation for c in text) / n_chars,
            n,
            4,
        ),
        "capitals": (sum(map(str.isupper, text)) / n_chars, n, 4),
        "echoes": (sum(a == b for a, b in pairwise(words)) / n, n, 1),
        "duplicate_lines": (n_dup_lines / n_lines, n_lines, 1),
    }


def reference_rule_violations(docs: list[tuple]) -> dict[int, list[str]]:
    """Return the outlier rules violated by each document that passes the base rules."""
    valid_docs = [
        (doc, reference_signals(doc[1]))
        for doc in docs
        if not reference_counts(doc[1], 5)[-1]
    ]
    groups = defaultdict(list)
    for doc, signals in valid_docs:
        for name, (value, sample_size, _) in signals.items():
            for depth in range(3):
                groups[name, doc[2 : 2 + depth]].append((value, 1 / (sample_size + 2)))
    quartiles = {}
    for key, values in groups.items():
        exact = np.quantile(values, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
        quartiles[key] = BUCKET_GROWTH_FACTOR ** np.ceil(
            np.log(exact.clip(MIN_BUCKET_VALUE)) / math.log(BUCKET_GROWTH_FACTOR)
        )

    def is_outlier(
        doc: tuple,
        n_words: int,
        name: str,
        value: float,
        sample_size: int,
        dispersion: int,
    ) -> bool:
        smoothed = quartiles[name, ()]
        for key in (name, doc[2:3]), (name, doc[2:4]):
            smoothed = smoothed + len(groups[key]) / (len(groups[key]) + 5) * (
                quartiles[key] - smoothed
            )
        (q1, median, q3), rate_floor = smoothed[:, 0], smoothed[2, 1]
        std_error = math.sqrt(
            dispersion * max(q3, rate_floor, 1 / sample_size) / max(sample_size, 10)
        )
        margin = 3 * max(q3 - q1, std_error)
        value = median + n_words / (n_words + 20) * (value - median)
        return value > q3 + margin or (name == "word_length" and value < q1 - margin)

    return {
        doc[0]: [
            name
            for name in doc_signals
            if is_outlier(doc, doc_signals["echoes"][1], name, *doc_signals[name])
        ]
        for doc, doc_signals in valid_docs
    }


@pytest.mark.parametrize("width", [2, 5])
def test_counts_match_brute_force(frame, width):
    rng = random.Random(width)
    fragments = ["a ", "b ", "#é ", "\n", "a\r\n", " \n", "a b\t"]
    texts = ["".join(rng.choices(fragments, k=n // 3)) for n in range(200)] + [
        "a " * 5,
        "a " * 6,
    ]
    docs = make_edge_case_documents() + [
        make_document(100 + n, text) for n, text in enumerate(texts)
    ]
    verdicts_df = evaluate_quality(
        frame(DOCUMENTS_SCHEMA, docs), rules=QualityRules(repeat_window=width)
    )
    expected = Counter((doc[0], *reference_counts(doc[1], width)) for doc in docs)
    assert (
        Counter(map(tuple, verdicts_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )


def test_merged_sketch_quantiles_are_within_error_bound(frame):
    values = np.random.default_rng(1).lognormal(0, 2, 2000)
    rows = [(i % 7, 0, x) for i, x in enumerate(values.tolist())]
    df = frame("part int, whole int, x double", rows)
    merged_df = merge_sketches(build_sketches(df, "x", ["whole", "part"]), ["whole"])
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(merged_df, ["whole"], quantiles).first()
    assert estimates.n == len(values)
    for name, q in quantiles.items():
        assert (
            1
            <= estimates[name] / np.quantile(values, q, method="inverted_cdf")
            <= BUCKET_GROWTH_FACTOR
        )


def test_applies_thresholds_per_source(frame):
    def make_table_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    docs = [make_document(n, generate_text(n)) for n in range(300)]
    docs += [
        make_document(n, make_table_text(n), source="tables") for n in range(300, 360)
    ]
    docs += [
        make_document(1000, make_table_text(1), source="tables"),
        make_document(1001, make_table_text(1)),
        make_document(1002, make_table_text(1), source="too small to have fences"),
        make_document(1003, make_table_text(1), "unseen", None),
        make_document(1004, generate_text(1).upper()),
        make_document(
            1005, " ".join(f"{word} {word} {word}" for word in generate_text(1).split())
        ),
    ]
    rejected = (
        evaluate_quality(frame(DOCUMENTS_SCHEMA, docs)).filter("NOT kept").collect()
    )
    violations = {row.doc_id: row.broken_rules for row in rejected}
    assert violations == {
        n: rules for n, rules in reference_rule_violations(docs).items() if rules
    }
    assert (violations.pop(1004), violations.pop(1005)) == (["capitals"], ["echoes"])
    assert violations.keys() == {1001, 1002, 1003} and all(
        "symbols" in v for v in violations.values()
    )


def test_source_thresholds_adapt_as_sample_size_grows(frame):
    docs = [make_document(n, generate_text(n)) for n in range(900)]
    for size in (1, 20, 49, 50):
        table_texts = (generate_text(n).replace(" ", " | ") for n in range(size))
        docs += [make_document(-1, text, source=f"{size}") for text in table_texts]
    accepted = (
        evaluate_quality(frame(DOCUMENTS_SCHEMA, docs), carry=["source"])
        .filter("kept")
        .collect()
    )
    assert Counter(row.source for row in accepted) == {
        "web": 900,
        "20": 20,
        "49": 49,
        "50": 50,
    }


def test_verdicts_match_python_reference(spark, sample_dir):
    violations = reference_rule_violations(read_table(spark, sample_dir).collect())
    verdicts = quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id for row in verdicts if row.kept} == {
        n for n in violations if not violations[n]
    }
    assert any(violations.values())


def test_mild_noise_is_rejected_only_when_outlier_within_group(frame):
    # These synthetic texts are intentionally corrupted.
    def make_noisy_text(seed: int, percent: int, transform) -> str:
        words = generate_text(seed, 200).split()
        return " ".join(
            transform(w) if n % 100 < percent else w for n, w in enumerate(words)
        )

    def to_digits(word: str) -> str:
        return "".join(str(ord(letter) % 10) for letter in word)

    groups = {"calm": (3, str.upper), "loud": (15, str.upper), "dated": (3, to_digits)}
    docs = []
    for source, (baseline_percent, transform) in groups.items():
        docs += [
            make_document(
                n, make_noisy_text(n, baseline_percent, transform), source=source
            )
            for n in range(60)
        ]
        docs.append(
            make_document(100, make_noisy_text(100, 30, transform), source=source)
        )
        docs.append(
            make_document(101, f"{generate_text(101, 200)} & 5% #1", source=source)
        )
    rejected_df = evaluate_quality(
        frame(DOCUMENTS_SCHEMA, docs), carry=["doc_id", "source"]
    ).filter("NOT kept")
    assert {
        (row.source, row.doc_id): row.broken_rules for row in rejected_df.collect()
    } == {
        ("calm", 100): ["capitals"],
        ("dated", 100): ["non_letters"],
    }


def test_filter_preserves_columns_and_passing_rows(odd_docs, no_docs):
    filtered_df = filter_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    dropped = Counter(odd_docs.collect()) - Counter(filtered_df.collect())
    assert Counter(row.doc_id for row in dropped) == Counter(
        [30, 31, 32, 33, None, -5, 41]
    )
    assert filter_quality(no_docs).collect() == []


def test_classifies_labelled_documents_without_python_udfs(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    base_passed_df = verdicts_df.join(labels_df, "doc_id").filter("NOT base_failed")
    pass_rates = base_passed_df.toPandas().groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
    assert not re.search(
        "Python|Arrow|Pandas", verdicts_df._jdf.queryExecution().toString()
    )
