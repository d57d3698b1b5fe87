"""Compare salted table joins on a hot key with the equivalent shuffle joins."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from furrow import jobs
from furrow.errors import DataCheckError
from furrow.sources.salted import SaltedTable
from tests.comparison import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    rows,
    run_reference_query,
)


@pytest.fixture
def lines(spark):
    """Return a skewed DataFrame: 50% of rows share one key and 10% have a null key."""
    county_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 499 END AS county"
    )
    return spark.range(8000).selectExpr(county_expr, "id")


def test_hot_key_join_uses_balanced_buckets_without_shuffle(
    frame, store, lines, configure
):
    configure(NO_BROADCASTS)
    rain = [
        (7, 1.0),
        (7, 2.0),
        (None, 3.0),
        (999, 4.0),
        *((n, n / 2) for n in range(100, 300)),
    ]
    rain = frame("county int, rain double", rain)
    table = SaltedTable(store, "lines")
    table.save(lines, ["county"], salt=["id"])
    table.save_partner(rain, "rain")

    assert rows(table.load()) == rows(lines)
    for how in "inner", "left", "left_semi", "left_anti":
        joined = table.join("rain", how)
        assert rows(joined) == rows(lines.join(rain, "county", how))
        assert "SortMergeJoin" in get_physical_plan(
            joined
        ) and "Exchange" not in get_physical_plan(joined)
    partition_ids = table.join("rain", "left").select(
        spark_partition_id().alias("task")
    )
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


def test_rejects_joins_that_could_drop_or_duplicate_rows(store, lines):
    table = SaltedTable(store, "lines")
    with pytest.raises(FileNotFoundError):
        table.save_partner(lines, "partner")
    table.save(lines.limit(0), ["county"], salt=["id"])
    table.save_partner(lines, "partner")
    assert table.join("partner").count() == 0
    with pytest.raises(ValueError):
        table.join("partner", "full")
    table.save(lines, ["county"], salt=["id"])
    with pytest.raises(DataCheckError):
        table.join("partner")


def test_weather_restatement_avoids_raw_census_scan_and_shuffle(
    spark, awkward_dir, tmp_path, opened_sources, configure
):
    sources = shutil.copytree(awkward_dir, tmp_path / "sources")
    study_dir = tmp_path / "study"
    initial = jobs.census_weather_restatement(spark, str(sources), study_dir).toArrow()
    assert_same_rows(
        initial, run_reference_query("census_weather_restatement", sources)
    )

    responses_path = sources / "weather_responses.parquet"
    for file in sorted(responses_path.glob("*.parquet")) or [responses_path]:
        responses = pq.read_table(file)
        pq.write_table(responses.slice(responses.num_rows // 2), file)
    opened_sources.clear()
    configure(NO_BROADCASTS)
    restated = jobs.census_weather_restatement(spark, str(sources), study_dir)
    assert_same_rows(
        updated := restated.toArrow(),
        run_reference_query("census_weather_restatement", sources),
    )
    assert (
        pc.sum(updated["station_cells"]).as_py()
        > pc.sum(initial["station_cells"]).as_py()
    )
    assert "census_raw" not in opened_sources and "Exchange" not in get_physical_plan(
        restated
    )
