"""Shared pytest fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from furrow.runtime import build_session
from furrow.sources.inputs import SourceTables
from furrow.sources.store import open_store
from tests.awkward import make_edge_case_tables, write_tables
from tests.comparison import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Query planning dominates test time, so the optimising JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("furrow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(list(rows), schema)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty table store in a temporary directory."""
    return open_store(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small data spans multiple partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def opened_sources(monkeypatch) -> set[str]:
    """Record the names of the source tables opened during the test."""
    opened = set()
    original_stored = SourceTables.stored
    monkeypatch.setattr(
        SourceTables,
        "stored",
        lambda self, name: opened.add(name) or original_stored(self, name),
    )
    return opened


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of Parquet writes and return a lookup by path substring."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda substring="": [
        plan for path, plan in plans.items() if substring in path
    ]
