"""Build a cleaned, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
Every stage but the last preserves its input columns, regardless of their names. All stages accept
an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from furrow.llm.bpe import encode_texts
from furrow.llm.mixing import mix_sources, with_stored_position
from furrow.llm.quality import filter_quality
from furrow.llm.queries import get_tokenizer_path, read_documents
from furrow.llm.secret_scan import redact_secrets
from furrow.llm.simhash import drop_near_duplicates
from furrow.runtime import build_session, scratch_scope, spread
from furrow.sources.store import open_store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Null and empty texts form a single group. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(spread(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are left unchanged. Long texts are scanned in full.
    """
    return redact_secrets(spread(docs), length_col="n_chars")


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, dropping at most 5% of the rows, only from dominant sources.

    Rows are returned in training order, with duplicates adjacent. Documents without a source are
    treated as an additional source. Null, empty and long texts each count as one document.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``n_tokens``, without truncation.

    Null and empty texts produce no tokens. ``position`` is the zero-based row index in the order
    written by the previous stage.
    """
    passthrough_cols = ["doc_id", "lang", "source"]
    indexed_df = with_stored_position(docs, [*passthrough_cols, "text"])
    encoded_df = encode_texts(
        indexed_df, get_tokenizer_path(), carry=[*passthrough_cols, "position"]
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_by_source_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each output as the next stage's input table.

    Clean documents dropped during mixing are recorded in ``mixing_surplus``. Their texts remain
    available in ``secret_scans``.
    """
    store = open_store(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store.save(stage(spark, docs, sf_dir), name)
    clean_df, mixed_df = (
        store.load(table)["doc_id", "source"]
        for table in ("secret_scans", "source_mixing")
    )
    store.save(clean_df.exceptAll(mixed_df), "mixing_surplus")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the path of each output table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where to keep the table of each stage"
    )
    args = parser.parse_args()
    spark = build_session("furrow corpus pipeline")
    run(spark, args.input, args.output)
    for name, path in open_store(spark, args.output).paths().items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
