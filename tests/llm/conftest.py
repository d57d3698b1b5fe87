"""Edge-case and empty document fixtures used to test every corpus operator."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    docs_df = spark.createDataFrame(
        make_edge_case_documents(), DOCUMENTS_SCHEMA
    ).coalesce(3)
    docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
