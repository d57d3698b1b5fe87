"""Tests that each pipeline stage's output feeds the next. The password is a dummy test value."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from furrow.sources.store import open_store
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_document, generate_text


def test_each_stage_consumes_previous_stage_output(spark, frame, tmp_path):
    docs = [
        make_document(n, generate_text(n), source="hot" if n < 256 else f"site{n % 4}")
        for n in range(320)
    ]
    long_text = generate_text(1000, 5000)
    docs += [
        make_document(400, "too short", source="site0"),
        make_document(401, generate_text(401).replace(" ", "$$ "), source="site0"),
        make_document(402, long_text, source="site0"),
        make_document(403, f"{long_text} more", source="site0"),
        make_document(404, generate_text(300).replace(" ", "\n"), source="site0"),
        make_document(
            405, f"{generate_text(405)} password=made-up-1234", source="site0"
        ),
    ]
    frame(DOCUMENTS_SCHEMA, docs).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    store = open_store(spark, f"{tmp_path}/out")
    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in store.load(name).collect()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert {doc[0] for doc in docs} - filtered.keys() == {400, 401}
    assert filtered.keys() - deduplicated.keys() == {403, 404}
    assert [n for n in deduplicated if redacted[n] != deduplicated[n]] == [405]
    assert redacted[405].text.endswith("password=[SECRET]")
    assert redacted[405].n_chars == len(redacted[405].text)
    assert {redacted[n].source for n in redacted.keys() - mixed.keys()} == {"hot"}
    surplus = store.load("mixing_surplus").collect()
    assert {row.doc_id for row in surplus} == redacted.keys() - mixed.keys()
    assert Counter(row.doc_id for row in result) == Counter(mixed.keys())
    assert all(row.n_tokens == len(row.ids) > 0 for row in result)


def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, odd_docs, no_docs, tmp_path
):
    for name, docs_df, expected_count in (("odd", odd_docs, 31), ("empty", no_docs, 0)):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        result_df = corpus_pipeline.run(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out"
        )
        assert result_df.count() == expected_count
        store = open_store(spark, f"{tmp_path}/{name}/out")
        assert all(
            store.load(n).columns == docs_df.columns
            for n, _ in corpus_pipeline.STAGES[:-1]
        )


@pytest.mark.parametrize(
    ("name", "rows"), list(zip(dict(corpus_pipeline.STAGES), [32, 35, 39, 39, 39]))
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, name, rows):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert len(result_df.collect()) == rows
    assert result_df.columns == odd_docs.columns or name == "bpe_encoding"


def test_positions_preserve_mixing_order_across_files(spark, frame, store, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    sources = ["hot"] * 300 + ["b"] * 140 + ["c"] * 100 + ["d"] * 60
    docs = [
        make_document(n, generate_text(n, 1 + n * n % 97), source=name)
        for n, name in enumerate(sources)
    ]
    mixed_df = store.save(
        corpus_pipeline.mix_by_source_weights(spark, frame(DOCUMENTS_SCHEMA, docs), ""),
        "mixed",
    )
    tokenized = store.save(
        corpus_pipeline.tokenize(spark, mixed_df, ""), "final"
    ).toPandas()
    assert len(mixed_df.inputFiles()) == 16 and sorted(tokenized.position) == list(
        range(len(tokenized))
    )
    order = tokenized.sort_values("position").source
    shares = {"hot": 270, "b": 140, "c": 100, "d": 60}
    for source, share in shares.items():
        expected_counts = share / 570 * np.arange(1, len(order) + 1)
        assert np.abs((order == source).cumsum() - expected_counts).max() < 1
    unsaved_rows = corpus_pipeline.tokenize(
        spark, frame(DOCUMENTS_SCHEMA, docs[:9]), ""
    ).collect()
    assert all(row.position == row.doc_id for row in unsaved_rows)
