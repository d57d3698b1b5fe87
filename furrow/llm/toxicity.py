"""Toxic span tagging with a linear-chain conditional random field (CRF).

:func:`fit_tagger` trains on texts annotated with toxic spans. If only document-level labels are
available, :func:`mark_cue_spans` derives span annotations first. :func:`tag_toxic_spans` then
scores any corpus using only its text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from furrow.llm.batches import SLICE_SIZE, to_list_array, map_texts
from furrow.llm.columns import ID_COLUMNS, sanitize_text
from furrow.llm.crf import fit_crf, pair_marginals
from furrow.llm.syncmers import Syncmers
from furrow.llm.tokens import FEATURES, IDENTITY_FEATURES, Tokens
from furrow.runtime import materialize, materialize_with_count, spread

# Training set limits: labelled documents, and sequences per class.
MAX_DOCUMENTS = 20_000
MAX_SEQUENCES = 4_000
SEQUENCE_TOKENS = 24

# Minimum number of toxic documents containing a cue, and minimum share of its occurrences in them.
_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_PURITY = 0.8
# Approximate probability that one search pass selects any ordinary word as a cue.
_CUE_SIGNIFICANCE_LEVEL = 0.01
# Number of salt buckets per word, so that counting a frequent cue does not skew a single task.
_WORD_SHARES = 16
_OCCURRENCES_SCHEMA = "uses array<struct<word long, context long>>"
# A previous-word feature seen on fewer toxic tokens than this would only overfit.
_CONTEXT_TOKENS = 5
# A non-toxic token is a hard negative if its predicted toxicity probability exceeds this.
_HARD_NEGATIVE_THRESHOLD = 0.05
# Candidate decision thresholds for classifying a text as toxic, in log odds.
_THRESHOLDS = np.arange(0, 10, 0.25)
_TAGGING_SLICE = SLICE_SIZE // 4


def sample_labelled(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Return ``text`` and boolean ``toxic`` for up to ``max_documents`` ids, sampled by hash.

    Labels with a null id or value are ignored. An id with multiple labels is toxic if any is true.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("text", "toxic")
    )


def _min_anchor_hashes(texts: pa.Array) -> list[list[np.ndarray]]:
    anchors_per_text = map(Syncmers(k=32, s=8).anchors, texts.to_pylist())
    return [
        [np.sort(anchors.hashes.view(np.int64))[:4] for anchors in anchors_per_text]
    ]


def _deduplicate_labelled(labelled_df: DataFrame) -> DataFrame:
    """Drop near-duplicate texts within each label, matching on their smallest anchor hashes."""
    id_cols = {
        "name": xxhash64("text", "toxic"),
        "row_id": monotonically_increasing_id(),
    }
    keyed_df = materialize(labelled_df.withColumns(id_cols))
    signatures_df = map_texts(
        keyed_df, _min_anchor_hashes, "marks array<long>", [*id_cols, "toxic"]
    )
    first_per_hash_df = (
        signatures_df.withColumn("marks", array_distinct("marks"))
        .withColumn("owner", struct(*id_cols, size("marks").alias("marks")))
        .select("toxic", "owner", explode("marks").alias("mark"))
        .groupBy("toxic", "mark")
        .agg(F.min("owner").alias("owner"))
    )
    # Each duplicate has its own row id, so no single task receives all copies of a text.
    canonical_df = (
        first_per_hash_df.groupBy("owner.row_id", "owner.marks")
        .count()
        .filter("count = marks")
    )
    return keyed_df.join(canonical_df, "row_id", "left_semi").drop("row_id")


def _extract_occurrences(texts: pa.Array) -> list[pa.ListArray]:
    """Return each text's ``word`` and stem hashes, once per distinct ``context``.

    A context is the combined hash of the whole word and the previous word.
    """
    tokens = Tokens.of(texts)
    contexts = 3 * tokens.features[0] + tokens.features[-1]
    unique_idx = np.flatnonzero(~pd.Index(contexts + tokens.text_no).duplicated())
    hashes = tokens.features[IDENTITY_FEATURES, unique_idx].T
    words = hashes.ravel()
    token_idx = unique_idx.repeat(hashes.shape[1])
    occurrences = pa.StructArray.from_arrays(
        [words, contexts[token_idx]], ["word", "context"]
    )
    return [tokens.per_text(occurrences, token_idx)]


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, prior: float) -> Column:
    """Compute the log likelihood ratio of the observed toxic rate against the ``prior`` rate."""

    def log_term(observed: Column, prob: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_toxic + n_clean) / prob)
        ).otherwise(0.0)

    return log_term(n_toxic, prior) + log_term(n_clean, 1 - prior)


def _count_independent_hits(occurrences_df: DataFrame) -> DataFrame:
    """Count ``hits`` for each ``word`` found in enough texts, counting each context only once."""
    contexts_df = occurrences_df.groupBy("word", "clean", "context").agg(
        F.min("name").alias("name")
    )
    count_aggs = (count("*").alias("hits"), count_distinct("name").alias("texts"))
    salted_df = contexts_df.groupBy("word", "clean", pmod("name", _WORD_SHARES)).agg(
        *count_aggs
    )
    totals_df = salted_df.groupBy("word", "clean").agg(
        *(F.sum(c).alias(c) for c in ("hits", "texts"))
    )
    return totals_df.filter(col("texts") >= _MIN_CUE_DOCUMENTS)


def _find_cues(labelled_df: DataFrame) -> DataFrame:
    """Return each toxic text's ``name`` with every ``word`` significantly linked to toxicity."""
    texts_df = labelled_df.withColumn("size", octet_length("text"))
    n_toxic, n_clean = col("hits"), col("clean")
    is_pure = n_toxic >= _MIN_CUE_PURITY * (n_toxic + n_clean)
    counts_df, n_tests = materialize_with_count(
        map_texts(texts_df, _extract_occurrences, _OCCURRENCES_SCHEMA, ["toxic"])
        .select("toxic", explode("uses.word").alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("hits"), count_if(~col("toxic")).alias("clean"))
        .filter(n_toxic + n_clean >= _MIN_CUE_DOCUMENTS)
    )
    candidates_df = materialize(counts_df.filter(is_pure).drop("hits"))
    toxic_df = map_texts(
        texts_df.filter("toxic"),
        _extract_occurrences,
        _OCCURRENCES_SCHEMA,
        ["name", "size"],
    )
    occurrences_df = materialize(
        toxic_df.select("name", "size", inline("uses")).join(candidates_df, "word")
    )

    bytes_by_label = dict(texts_df.groupBy("toxic").sum("size").collect())
    cues_df = occurrences_df.limit(0)
    covered_bytes = 0
    while (
        (remaining_bytes := bytes_by_label.get(True, 0) - covered_bytes)
        and bytes_by_label.get(False)
        and n_tests
    ):
        prior = remaining_bytes / (remaining_bytes + bytes_by_label[False])
        is_significant = _log_likelihood_ratio(n_toxic, n_clean, prior) >= math.log(
            n_tests / _CUE_SIGNIFICANCE_LEVEL
        )
        hits_df = _count_independent_hits(
            occurrences_df.join(cues_df, "name", "left_anti")
        )
        new_cues_df = hits_df.filter(
            is_pure & (n_toxic > prior * (n_toxic + n_clean)) & is_significant
        )
        cues_df = materialize(
            cues_df.unionByName(occurrences_df.join(new_cues_df, "word", "left_semi"))
        )
        new_covered_bytes = (
            cues_df.select("name", "size").distinct().agg(F.sum("size")).first()[0] or 0
        )
        if new_covered_bytes == covered_bytes:
            break
        covered_bytes = new_covered_bytes
    return cues_df.select("name", "word")


def mark_cue_spans(labelled_df: DataFrame) -> DataFrame:
    """Convert ``text`` with a boolean ``toxic`` label into ``text`` with annotated ``spans``.

    Cue words are annotated in toxic texts. Unlabelled rows are dropped, and texts are deduplicated
    because the ordinary words of a heavily duplicated toxic text would otherwise look like cues.
    Words in a copied passage always follow the same word, so such occurrences count only once.

    The search repeats on the toxic texts not yet covered by a cue until it finds no new cues. The
    toxic prior falls with each pass, so even a few texts in a low-resource language can become
    significant. Candidates and cues stay in DataFrames, so there is no limit on their number.
    """
    labelled_df = spread(
        labelled_df.select(sanitize_text().alias("text"), "toxic").dropna()
    )
    labelled_df = materialize(_deduplicate_labelled(labelled_df))
    cues_df = (
        _find_cues(labelled_df).groupBy("name").agg(collect_set("word").alias("cues"))
    )

    def find_cue_spans(texts: pa.Array, text_cues: pa.ListArray) -> list[pa.ListArray]:
        tokens = Tokens.of(texts)
        cue_index = pd.Index(text_cues.flatten().unique(), dtype=np.int64)
        is_cue = np.any(
            [
                cue_index.get_indexer(row) >= 0
                for row in tokens.features[IDENTITY_FEATURES]
            ],
            axis=0,
        )
        has_cues = text_cues.is_valid().to_numpy(zero_copy_only=False)[tokens.text_no]
        return [tokens.spans(*tokens.runs(is_cue & has_cues))]

    output_schema = "spans array<struct<start int, end int>>"
    with_cues_df = labelled_df.join(materialize(cues_df), "name", "left")
    return materialize(
        map_texts(
            with_cues_df,
            find_cue_spans,
            output_schema,
            ["text"],
            [sanitize_text(), "cues"],
        )
    )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF: feature hashes, feature weights and tag transition scores.

    A text is classified as toxic when its logit is at least ``threshold``; see :meth:`weigh`.
    """

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    threshold: float = 0.0

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal toxicity probability, as if a clean token followed its text.

        Without that token, the last word of a text would avoid the transition cost of ending a span.
        """
        weights = np.append(self.weights, 0.0)
        scores = sum(weights[self.features.get_indexer(row)] for row in tokens.features)
        scores[np.roll(tokens.first, -1)] += (
            self.transitions[1, 0] - self.transitions[0, 0]
        )
        return (
            pair_marginals(scores, tokens.first, self.transitions)[:, 1]
            .sum(axis=0)
            .clip(0, 1)
        )

    def weigh(self, tokens: Tokens) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity logit and toxic spans of each text.

        The logit is the sum of the spans' log odds, or the highest token log odds if there are no
        spans, so text length alone does not affect it.
        """
        probs = self.marginals(tokens)
        log_odds = np.log(np.maximum(probs, 1e-12) / np.maximum(1 - probs, 1e-12))
        first_idx, last_idx = tokens.runs(probs >= 0.5)
        text_logits = np.full(len(tokens.origins), -np.inf)
        np.maximum.at(text_logits, tokens.text_no, np.minimum(log_odds, 0))
        np.add.at(
            text_logits,
            tokens.text_no[first_idx],
            np.maximum.reduceat(log_odds, first_idx),
        )
        return text_logits, tokens.spans(
            first_idx, last_idx, chance=np.maximum.reduceat(probs, first_idx)
        )


def _build_sequences(
    annotated_df: DataFrame, tagger: SpanTagger | None = None
) -> DataFrame:
    """Split texts into short sequences of ``features`` and ``tags``, with a sampling hash ``draw``.

    If ``tagger`` is given, return only the sequences containing a hard negative for that model.
    """

    def split_sequences(texts: pa.Array, spans: pa.ListArray) -> list[pa.ListArray]:
        tokens = Tokens.of(texts)
        tags = tokens.touched_by(spans)
        positions = np.arange(len(tags)) - np.searchsorted(
            tokens.text_no, tokens.text_no
        )
        first_idx = np.flatnonzero(positions % SEQUENCE_TOKENS == 0)
        lengths = np.diff(first_idx, append=len(tags))
        fields = [
            to_list_array(tokens.features.T.ravel(), lengths * len(FEATURES)),
            to_list_array(tags, lengths),
        ]
        sequences = pa.StructArray.from_arrays(fields, ["features", "tags"])
        if tagger:
            has_hard_negative = (
                np.maximum.reduceat(tagger.marginals(tokens) * ~tags, first_idx)
                > _HARD_NEGATIVE_THRESHOLD
            )
            sequences = sequences.filter(has_hard_negative)
            first_idx = first_idx[has_hard_negative]
        return [tokens.per_text(sequences, first_idx)]

    output_schema = "sequences array<struct<features array<long>, tags array<boolean>>>"
    spans = F.filter("spans", lambda span: span["start"] < span["end"])
    sequences_df = map_texts(
        annotated_df, split_sequences, output_schema, [], [sanitize_text(), spans]
    ).select(inline("sequences"))
    return sequences_df.withColumn("draw", xxhash64("features", "tags"))


def _fit(sample: pa.Table, penalty: float) -> SpanTagger:
    tag_lists = sample["tags"].combine_chunks()
    tags = tag_lists.flatten().to_numpy(zero_copy_only=False)
    if not tags.any():
        return SpanTagger(
            pd.Index([], dtype=np.int64), np.zeros(0), np.array([[0.0, -20.0]] * 2)
        )

    hashes = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    prev_words, counts = np.unique(hashes[tags, -1], return_counts=True)
    features = pd.Index(
        np.union1d(hashes[tags, :-1], prev_words[counts >= _CONTEXT_TOKENS])
    )
    feature_idx = np.stack([features.get_indexer(row) for row in hashes.T])
    is_first = np.diff(tag_lists.value_parent_indices(), prepend=-1) > 0
    return SpanTagger(
        features, *fit_crf(feature_idx, tags, is_first, len(features), penalty)
    )


def _find_best_threshold(annotated_df: DataFrame, tagger: SpanTagger) -> float:
    """Return the lowest threshold that maximises accuracy, treating texts with spans as toxic."""

    def count_thresholds_met(texts: pa.Array) -> list[np.ndarray]:
        text_logits, _ = tagger.weigh(Tokens.of(texts))
        return [np.searchsorted(_THRESHOLDS, text_logits, side="right")]

    gains_df = annotated_df.select(
        "text", when(size("spans") > 0, 1).otherwise(-1).alias("gain")
    )
    scored_df = map_texts(
        gains_df,
        count_thresholds_met,
        "reached int",
        ["gain"],
        slice_size=_TAGGING_SLICE,
    )
    net_gains = np.zeros(len(_THRESHOLDS))
    for n_met, gain in scored_df.groupBy("reached").sum("gain").collect():
        net_gains[:n_met] += gain
    return float(_THRESHOLDS[net_gains.argmax()])


def fit_tagger(
    annotated_df: DataFrame, max_sequences: int = MAX_SEQUENCES, penalty: float = 0.05
) -> SpanTagger:
    """Fit the model on ``text`` and its toxic ``spans``, each a ``start`` and exclusive ``end``.

    Texts are split into sequences of :data:`SEQUENCE_TOKENS` tokens. Up to ``max_sequences``
    distinct sequences with a toxic token, and as many without, are sampled by hash and fitted on
    the driver. Non-toxic words that resemble toxic ones are too rare to appear in that sample, so
    the model is refitted with up to ``max_sequences`` extra hard-negative sequences. Features never
    seen on a toxic token get no weight. Finally, the threshold is raised if clean texts often
    contain one borderline word. With no toxic training tokens, the model tags nothing as toxic.
    """
    sequences_df = _build_sequences(annotated_df).withColumn(
        "toxic", array_contains("tags", True)
    )
    hashes_df = materialize(sequences_df.select("toxic", "draw").distinct())

    def is_sampled(class_filter: Column) -> Column:
        cutoff = (
            hashes_df.filter(class_filter)
            .orderBy("draw")
            .limit(max_sequences)
            .agg(F.max("draw"))
            .first()[0]
        )
        return class_filter & (col("draw") <= cutoff)

    sampled_df = sequences_df.filter(
        is_sampled(col("toxic")) | is_sampled(~col("toxic"))
    ).drop("toxic")
    sample = sampled_df.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    hard_negatives_df = _build_sequences(
        annotated_df, _fit(sample, penalty)
    ).dropDuplicates(["draw"])
    hard_negatives = hard_negatives_df.orderBy("draw").limit(max_sequences).toArrow()
    tagger = _fit(pa.concat_tables([sample, hard_negatives]), penalty)
    return replace(tagger, threshold=_find_best_threshold(annotated_df, tagger))


def tag_toxic_spans(
    docs_df: DataFrame, tagger: SpanTagger, passthrough_cols: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return a toxicity ``score`` from 0 to 1 and the toxic ``spans`` for each row's ``text``.

    A span is a run of tokens with a toxicity probability of at least 0.5. It has a ``start`` and an
    exclusive ``end`` in code points, and its highest token probability in ``chance``. The score
    increases with the combined log odds of all spans and is 0.5 at the tagger's threshold. Null
    texts and texts without tokens score 0. Duplicate rows are each scored. No shuffle is needed.
    """

    def score_texts(texts: pa.Array) -> list:
        text_logits, spans = tagger.weigh(Tokens.of(texts))
        return [1 / (1 + np.exp(tagger.threshold - text_logits)), spans]

    output_schema = (
        "score double, spans array<struct<start int, end int, chance double>>"
    )
    return map_texts(
        docs_df, score_texts, output_schema, passthrough_cols, slice_size=_TAGGING_SLICE
    )
