"""Test forward-backward against exhaustive enumeration, and the tagger on held-out documents.

The insults in this module are synthetic.
"""

import os
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from furrow.llm.crf import fit_crf, pair_marginals
from furrow.llm.queries import read_table, toxicity_scores
from furrow.llm.tokens import Tokens
from furrow.llm.toxicity import (
    fit_tagger,
    mark_cue_spans,
    sample_labelled,
    tag_toxic_spans,
)
from tests.llm.corpus import make_edge_case_documents, generate_text

INSULTS = ["gzorp", "vlugwit", "qwazzy"]


def reference_posteriors(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    pair_weights = np.zeros((2, 2, len(scores)))
    for tags in product((0, 1), repeat=len(scores)):
        prev_tags = (0, *tags[:-1])
        weight = np.exp(scores @ tags + transitions[prev_tags, tags].sum())
        pair_weights[prev_tags, tags, range(len(tags))] += weight
    return pair_weights / pair_weights.sum(axis=(0, 1))


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3].title()}, {generate_text(-seed - 10**6, 20)}"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(make_toxic_text(n), True) for n in range(45)]
    rows += [(generate_text(n, 40), False) for n in range(50, 300)]
    # A third of the rows are near-duplicates of one toxic text, with a word other texts also use.
    rows += [(f"{make_toxic_text(0)} harmless {n % 100}", True) for n in range(160)]
    rows += [(f"harmless {make_toxic_text(n)}", True) for n in (400, 401, 403)]
    rows += [(None, True), (make_toxic_text(1), None)]
    return fit_tagger(
        mark_cue_spans(spark.createDataFrame(rows, "text string, toxic boolean"))
    )


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 8, 1, 7]
    transitions = rng.normal(size=(2, 2))
    sequence_scores = [rng.normal(0, 3, n) for n in lengths]
    is_start = np.concatenate([np.arange(n) == 0 for n in lengths])
    expected = np.dstack(
        [reference_posteriors(scores, transitions) for scores in sequence_scores]
    )
    assert_allclose(
        pair_marginals(np.concatenate(sequence_scores), is_start, transitions),
        expected,
        atol=1e-12,
    )


def test_fit_crf_recovers_transition_probabilities():
    rng, tags = np.random.default_rng(0), [0]
    for uniform in rng.random(20_000):
        tags.append(int(uniform < (0.8 if tags[-1] else 0.1)))
    is_start = np.arange(len(tags)) == 0
    _, transitions = fit_crf(
        np.full((1, len(tags)), -1), np.array(tags), is_start, 0, 0.01
    )
    midpoint_marginals = pair_marginals(np.zeros(len(tags)), is_start, transitions)[
        :, :, 10_000
    ]
    assert_allclose(
        midpoint_marginals[:, 1] / midpoint_marginals.sum(axis=1), [0.1, 0.8], atol=0.02
    )


def test_span_offsets_match_insults(frame, tagger):
    texts = [
        f"😀 {generate_text(900)} “VLUGWIT” {generate_text(901)}",
        f"{generate_text(902, 50_000)} gzorp",
        f"{generate_text(903)} harmless",
        "qwazzy",
    ]
    result = tag_toxic_spans(
        frame("doc_id long, text string", enumerate(texts)), tagger
    ).collect()
    spans = {
        r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in result
    }
    assert spans == {0: ["VLUGWIT"], 1: ["gzorp"], 2: [], 3: ["qwazzy"]}
    assert all((row.score >= 0.5) == bool(row.spans) for row in result)


def test_edge_case_rows_are_scored_as_non_toxic(odd_docs, no_docs, tagger):
    scores = [
        row.score
        for row in tag_toxic_spans(odd_docs, tagger, ["doc_id", "score"]).collect()
    ]
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 == min(scores) <= max(scores) < 0.5
    )
    assert tag_toxic_spans(odd_docs.filter("text = ''"), tagger).first().score == 0
    assert tag_toxic_spans(no_docs, tagger).collect() == []


def test_tagger_trained_without_toxic_labels_flags_nothing(frame, odd_docs):
    labels_df = frame(
        "doc_id long, toxic int", [(1, 0), (1, 0), (2, None), (None, 1), (3, 0)]
    )
    assert sample_labelled(odd_docs, labels_df, max_documents=1).count() == 1
    for train_labels_df in (labels_df, labels_df.limit(0)):
        tagger = fit_tagger(mark_cue_spans(sample_labelled(odd_docs, train_labels_df)))
        assert tag_toxic_spans(odd_docs, tagger).filter("score > 0.01").isEmpty()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_held_out_documents_are_classified(spark, sample):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], sample))
    labels_df = read_table(spark, data_dir, "labels")
    scored = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = scored.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02


def fit_tagger_from_rows(frame, rows):
    return fit_tagger(mark_cue_spans(frame("text string, toxic boolean", rows)))


def predict_toxic(frame, tagger, texts) -> list[bool]:
    scored_df = tag_toxic_spans(
        frame("doc_id long, text string", enumerate(texts)), tagger
    )
    return [row.score >= 0.5 for row in scored_df.orderBy("doc_id").collect()]


def make_text_with_words(seed: int, *words: str) -> str:
    return " ".join(
        f"{generate_text(1000 * seed + n, 12)} {word}" for n, word in enumerate(words)
    )


def test_learns_stem_from_three_texts_but_ignores_shared_passage(frame):
    passage = "quick wombats juggle five crisp pyx"
    rows = [
        (f"{make_toxic_text(n)} a {passage} {generate_text(n + 500, 200)}", True)
        for n in range(30)
    ]
    rows += [
        (make_text_with_words(n, *(f"snarf{n}{suffix}" for suffix in "uvw")), True)
        for n in (1, 2, 3)
    ]
    rows += [(generate_text(n, 100), False) for n in range(50, 300)]
    texts = [
        make_text_with_words(7, "snarfy", "snarfed"),
        make_text_with_words(8, "gzorp"),
        make_text_with_words(9, passage),
    ]
    assert predict_toxic(frame, fit_tagger_from_rows(frame, rows), texts) == [
        True,
        True,
        False,
    ]


def test_flags_single_insult_but_not_single_ambiguous_word(frame):
    rows = [(make_text_with_words(n, *["quibbix"] * 5), True) for n in range(1, 31)]
    rows += [(make_text_with_words(n, *["gzorp"] * 3), True) for n in range(31, 61)]
    rows += [
        (make_text_with_words(n, "quibbix", "a", "a"), False) for n in range(61, 81)
    ]
    rows += [(generate_text(n, 60), False) for n in range(100, 400)]
    long_text = f"{generate_text(93, 20_000)} gzorp"
    texts = [
        make_text_with_words(91, "quibbix"),
        make_text_with_words(92, *["quibbix"] * 4),
        long_text,
    ]
    assert predict_toxic(frame, fit_tagger_from_rows(frame, rows), texts) == [
        False,
        True,
        True,
    ]


def test_scores_match_enumeration_of_tag_sequences(frame, tagger):
    texts = [
        "bare gzorp mi qwazzy to",
        "gzorp vlugwit",
        "bare mito ko",
        "gzorpa ko",
        "ko",
    ]
    weights = dict(zip(tagger.features, tagger.weights))
    result = tag_toxic_spans(
        frame("doc_id long, text string", enumerate(texts)), tagger
    ).collect()
    for doc_id, score, _ in result:
        features = Tokens.of(pa.array([texts[doc_id]])).features.T
        scores = [
            sum(weights.get(feature, 0.0) for feature in token) for token in features
        ]
        probs = reference_posteriors(np.array([*scores, -500.0]), tagger.transitions)[
            :, 1, :-1
        ].sum(axis=0)
        logits = np.log(probs.clip(1e-12) / (1 - probs).clip(1e-12))
        span_logits = [
            max(run)
            for is_toxic, run in groupby(logits, lambda logit: logit >= 0)
            if is_toxic
        ]
        raw_score = sum(span_logits) if span_logits else logits.max()
        assert score == pytest.approx(
            1 / (1 + np.exp(tagger.threshold - raw_score)), abs=1e-6
        )


def test_marks_all_cues_in_large_vocabulary(frame):
    letters = np.random.default_rng(0).choice(list("gjqvwxzy"), (26_000, 9))
    words = sorted({"".join(row) for row in letters})
    permutations = (np.random.default_rng(n).permutation(words) for n in range(10))
    toxic_rows = [(" ".join(permutation), True) for permutation in permutations]
    clean_rows = [(symbol * 2_000_000, False) for symbol in "-+*/=<>|"]
    marked_df = mark_cue_spans(
        frame("text string, toxic boolean", toxic_rows + clean_rows)
    )
    covered_chars = marked_df.selectExpr(
        "aggregate(spans, 0, (sum, s) -> sum + s.end - s.start)"
    ).collect()
    assert sorted(covered_chars) == [(0,)] * 8 + [(len(toxic_rows[0][0]),)] * 10
