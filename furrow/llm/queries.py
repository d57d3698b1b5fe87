"""Reports that each run one corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from furrow import folders
from furrow.llm.bpe import encode_texts
from furrow.llm.columns import sanitize_text
from furrow.llm.mixing import schedule_sources
from furrow.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii
from furrow.llm.quality import evaluate_quality
from furrow.llm.secret_scan import KNOWN_KINDS, find_secrets
from furrow.llm.sharding import assign_shards, locate_shard, build_uniform_tree
from furrow.llm.simhash import near_duplicate_groups
from furrow.llm.toxicity import (
    fit_tagger,
    mark_cue_spans,
    sample_labelled,
    tag_toxic_spans,
)

WORD_TOKENIZER = "word_bpe_49k.json"
# Default Parquet row group size. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the corpus table stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to parallelize costly per-row work."""
    docs = read_table(spark, input_dir)
    path = f"{input_dir}/documents.parquet"
    if folders.is_folder(spark, path) or folders.size(spark, path) > _ROW_GROUP_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def get_tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """Return the URI of a tokenizer file in the local directory set by ``TOKENIZER_DIR``."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


def toxicity_scores(
    spark: SparkSession, input_dir: str, num_folds: int = 5
) -> DataFrame:
    """Train a toxicity tagger with one fold of labels held out, then score every document."""
    held_out = crc32(sanitize_text("doc_id")) % num_folds == 0
    docs = read_documents(spark, input_dir)
    labels = read_table(spark, input_dir, "labels")
    tagger = fit_tagger(mark_cue_spans(sample_labelled(docs, labels.filter(~held_out))))
    return tag_toxic_spans(docs, tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return concat_ws(",", formatted)


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's secrets by known kind and list all spans, including random tokens."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        sha2(
            _format_spans(filter_by_kind(*KNOWN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def pii_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's emails, IPs, cards and phone numbers, and list all its PII spans."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return find_pii(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(
            _format_spans(
                filter_by_kind(*high_confidence_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(col("pii"), "kind", "start", "end").alias("spans"),
        _format_spans(col("pii"), "score").alias("span_scores"),
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, input_dir)
    return encode_texts(
        docs, tokenizer_path or get_tokenizer_path(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a position in a training order that rebalances dominant sources."""
    return schedule_sources(read_table(spark, input_dir))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate documents against the base rules and the outlier fences per language and source."""
    return evaluate_quality(read_documents(spark, input_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", concat_ws(",", "broken_rules").alias("broken_rules")),
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, input_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_assignments(
    spark: SparkSession, input_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document to a shard by id, and report its assignment if one shard were added."""
    sizes_df = read_table(spark, input_dir).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
    )
    return assign_shards(sizes_df, build_uniform_tree(num_shards)).select(
        *sizes_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        locate_shard("doc_id", build_uniform_tree(num_shards + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )
