"""Test that statistics pooled from subgroup summaries match those computed from raw rows."""

import numpy as np
import pytest

from furrow.operators.correlation import pairwise_correlations
from furrow.operators.pooling import MomentPool, summarize
from furrow.runtime import materialize
from tests.comparison import assert_same_rows, get_physical_plan, rows

COLUMNS = ["a", "b", "c", "y"]
POINTS_SCHEMA = "kind string, part int, a double, b double, c double, y double"
CHOICES_SCHEMA = "kind string, first string, second string"


def make_points() -> list[tuple]:
    """Generate subgroups with different means and random nulls. ``a`` has a large offset; ``c`` is constant."""
    rng, records = np.random.default_rng(5), []
    for i in range(600):
        part, (a, b, noise) = i % 7, rng.normal(size=3)
        values = [1e6 + a + part, b - part, 0.1, 2 * a - 3 * b + part + noise]
        with_nulls = [float(value) if rng.random() > 0.2 else None for value in values]
        records.append((["x", None, "z"][i % 3], part, *with_nulls))
    return records + records[:50] + [("lone", 0, 1.0, None, 2.0, 3.0)]


@pytest.fixture(scope="module")
def pool(spark) -> MomentPool:
    df = spark.createDataFrame(make_points(), POINTS_SCHEMA)
    return MomentPool(materialize(summarize(df, COLUMNS, ["kind", "part"])), ["kind"])


def test_pooled_correlations_use_pairwise_complete_rows(frame, pool):
    pairs = [("y", "a"), ("y", "b"), ("a", "c"), ("b", "b")]
    expected = pairwise_correlations(
        frame(POINTS_SCHEMA, make_points()), pairs, ["kind"]
    )
    assert_same_rows(pool.correlations(pairs).toArrow(), expected.toArrow())


def test_fit_uses_complete_cases_for_per_group_predictors(frame, pool):
    predictors = [
        ("x", "a", "b"),
        (None, "b", "a"),
        ("z", "a", "c"),
        ("lone", "a", None),
    ]
    fits = pool.fit("y", frame(CHOICES_SCHEMA, predictors), ["first", "second"])
    models = {model.kind: model for model in fits.collect()}
    assert models["z"].status == "degenerate"
    single_row_model = models["lone"]
    assert (
        single_row_model.status,
        single_row_model.rows_read,
        single_row_model.rows_used,
    ) == ("too_few", 1, 0)
    for kind in "x", None:
        model = models[kind]
        group_rows = np.array(
            [row[2:] for row in make_points() if row[0] == kind], float
        )
        selected = group_rows[:, [COLUMNS.index(name) for name in [*model.terms, "y"]]]
        complete = selected[~np.isnan(selected).any(axis=1)]
        centred = complete - complete.mean(axis=0)
        slopes = np.linalg.lstsq(centred[:, :2], centred[:, 2])[0]
        assert (model.rows_read, model.rows_used) == (len(group_rows), len(complete))
        assert model.slopes == pytest.approx(slopes, rel=1e-8)
        assert model.intercept == pytest.approx(
            complete.mean(axis=0) @ [*-slopes, 1], rel=1e-8
        )


def test_empty_pool_has_no_groups(pool):
    assert (
        rows(MomentPool(pool.summaries.limit(0), ["kind"]).correlations([("y", "a")]))
        == []
    )


def test_small_partitions_are_coalesced_to_one_task_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    numbers = spark.range(0, 900, numPartitions=3 * cores)
    df = numbers.selectExpr("id AS a", "nullif(id % 3, 0) AS b")
    summaries = summarize(df, ["a", "b"], []).selectExpr(
        "present[1]", "rows_read", "means"
    )
    assert f"Coalesce {cores}" in get_physical_plan(summaries)
    assert rows(summaries) == [(None, 300, [448.5, 0.0]), ("b", 600, [450.0, 1.5])]
