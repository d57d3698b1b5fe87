"""Test the statistical operators on worked examples and degenerate cases."""

import random
from functools import cache

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from furrow.operators import regression, spelling
from furrow.operators.clustering import k_means
from furrow.operators.correlation import (
    correlation_matrix,
    describe_columns,
    select_predictors,
)
from furrow.operators.logistic import fit_logistic, probability
from furrow.operators.multivariate import forward_selection, principal_components
from furrow.operators.regression import fit_linear
from furrow.operators.robust import fit_huber
from furrow.runtime import materialize
from tests.comparison import rows

EXAMPLE = [
    (1, 2, 3),
    (2, 1, 5),
    (3, 4, 4),
    (4, 3, 9),
    (5, 6, 8),
    (6, 5, 13),
    (7, None, 1),
]


def close(expected):
    return [pytest.approx(row, abs=1e-6) for row in expected]


def test_correlations_use_pairwise_complete_rows(frame):
    df = frame("x int, y int", [(1, 1), (2, 5), (4, 3), (None, 9), (7, None)])
    pair_stats = (3, 0.327327, 0.787704)
    expected = [
        ("x", "x", 4, 1, None),
        ("x", "y", *pair_stats),
        ("y", "x", *pair_stats),
        ("y", "y", 4, 1, None),
    ]
    assert rows(correlation_matrix(df, ["x", "y"])) == close(expected)


def test_constant_column_is_detected_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "double(id) AS x", "12.6D AS flat"
    )
    assert describe_columns(df, ["flat"]).first().std_dev == 0
    assert rows(
        correlation_matrix(df, ["x", "flat"]).dropna(subset="r").select("var_x")
    ) == [("x",)]
    assert principal_components(df, ["x", "flat"], min_rows=2).isEmpty()


def test_select_predictors(frame):
    matrix = [
        ("y", "y", 1.0),
        ("y", "a", None),
        ("y", "b", 0.5),
        ("y", "c", -0.5 - 1e-12),
    ]
    corr = frame("var_x string, var_y string, r double", matrix)
    assert select_predictors(corr, "y", ["a", "b", "c"], k=3).first()[:3] == (
        "b",
        "c",
        None,
    )
    assert select_predictors(corr, "y", ["a", "b", "c"], method="position").first()[
        :2
    ] == ("a", "b")


def test_regression_tables(frame):
    model = fit_linear(frame("a int, b int, y int", EXAMPLE), "y", ["a", "b"])
    terms = [
        (0, "intercept", 1.3125, 1.079521, 1.215818, 0.310999),
        (1, "a", 2.8125, 0.477352, 5.891883, 0.009759),
        (2, "b", -1.1875, 0.477352, -2.487684, 0.088665),
    ]
    effects = [
        ("a", 1, 58.514286),
        ("a", 3, 43.392857),
        ("b", 1, 7.735714),
        ("b", 3, 7.735714),
    ]
    anova = [
        (7, 6, 3, 66.25, 3.75, 70, 26.5, 0.012399, 0.946429, 1.118034, 15.971914, 7)
    ]
    assert rows(regression.coefficient_table(model).drop("inflation")) == close(terms)
    assert [row[:3] for row in rows(regression.compute_term_anova(model))] == close(
        effects
    )
    assert rows(regression.fit_summary(model)) == close(anova)
    assert rows(regression.response_surface(model, steps=2))[4:5] == close(
        [(1, 1, 3.5, 3.5, 7)]
    )


def test_regression_matches_mllib(spark):
    df = spark.range(200).selectExpr(
        "randn(1) + 50 AS a", "randn(2) AS b", "rand(3) AS c"
    )
    df = df.selectExpr("*", "a - 0.1 * b + randn(4) AS y")
    features = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)
    expected = LinearRegression(labelCol="y", solver="normal").fit(features)
    actual = regression.coefficient_table(
        fit_linear(df, "y", ["a", "b", "c"])
    ).toPandas()
    actual = actual.set_index("term").loc[["a", "b", "c", "intercept"]]
    np.testing.assert_allclose(
        actual.estimate, [*expected.coefficients, expected.intercept], rtol=1e-7
    )
    np.testing.assert_allclose(
        actual.std_error, expected.summary.coefficientStandardErrors, rtol=1e-7
    )
    np.testing.assert_allclose(actual.p_value, expected.summary.pValues, atol=1e-7)


def test_failed_group_fit_does_not_affect_other_groups(frame):
    complete = EXAMPLE[:6]
    groups = {
        "few": EXAMPLE[3:],
        "flat": [(a, b, 1) for a, b, _ in complete],
        "collinear": [(a, 3 * a + 1, y) for a, _, y in complete],
        "perfect": [(a, b, a + 2 * b) for a, b, _ in complete],
    }
    df = frame(
        "g string, a int, b int, y int",
        [(g, *row) for g in groups for row in groups[g]],
    )
    models = fit_linear(df, "y", ["a", "b"], ["g"])
    statuses = {
        "few": "too_few",
        "flat": "degenerate",
        "collinear": "degenerate",
        "perfect": "ok",
    }
    t_tests = regression.coefficient_table(models, ["g"]).select(
        "g", "std_error", "t_value", "p_value"
    )
    assert dict(rows(models.select("g", "status"))) == statuses
    assert rows(t_tests) == [("perfect", 0, None, None)] * 3
    assert rows(regression.fit_summary(models).select("ss_error", "p_value")) == [
        (0, None)
    ]


def test_forward_selection_skips_collinear_features_and_stops_at_perfect_fit(spark):
    df = spark.range(50).selectExpr(
        "1 AS g", "id AS a", "2 * id AS copy", "7 AS flat", "id % 3 AS b"
    )
    df = df.selectExpr("*", "hash(a) AS noise", "a + b AS y")
    steps = forward_selection(
        df, "y", ["flat", "a", "copy", "noise", "b"], ["g"], min_rows=20
    )
    assert rows(steps.select("step_no", "factor")) == [(0, None), (1, "a"), (2, "b")]


def test_huber_fit_is_optimal_when_nearly_all_rows_are_outliers(frame):
    rng = np.random.default_rng(8)
    groups = [
        rng.standard_cauchy((rng.integers(4, 40), 3)) * [10, 10, 300] for _ in range(40)
    ]
    data = [
        (group_id, *row)
        for group_id, values in enumerate(groups)
        for row in values.tolist()
    ]
    df = materialize(frame("g int, a double, b double, y double", data))
    initial_params = df.selectExpr(
        "g", "0.2D AS delta", "array(array(0D, 0D, 0D)) AS trials"
    ).distinct()
    models = fit_huber(df, "y", ["a", "b"], initial_params, ["g"]).collect()
    assert len(models) == len(groups)
    for model in models:
        design = np.insert(groups[model.g][:, :2], 0, 1, axis=1)
        y = groups[model.g][:, 2]
        dual = np.clip(y - design @ [model.intercept, *model.slopes], -0.2, 0.2)
        # A dual vector bounded by delta and orthogonal to the design matrix gives a lower bound
        # on the loss of any fit (weak duality).
        dual -= design @ np.linalg.lstsq(design, dual)[0]
        dual *= min(1, 0.2 / np.abs(dual).max())
        assert model.mean_loss == pytest.approx(
            np.mean(dual * y - dual**2 / 2), rel=1e-4
        )


def test_logistic_regression_handles_separable_and_constant_features(spark):
    df = spark.range(300).selectExpr(
        "1 AS g", "id = 0 AS hit", "IF(id = 0, 1e6, id) AS x", "0.2D AS flat"
    )
    model = fit_logistic(df, "hit", ["x", "flat"], ["g"], penalty=0.005)
    scored = df.join(model, "g").withColumn("p", probability(["x", "flat"])).toPandas()
    residuals = scored.hit - scored.p
    weights = scored.weights[0]
    standardised = (scored.x - scored.x.mean()) / scored.x.std()
    assert residuals.mean() == pytest.approx(0, abs=1e-8) and weights[2] == 0
    assert (residuals * standardised).mean() == pytest.approx(
        0.01 * weights[1], abs=1e-7
    )


@pytest.mark.parametrize(
    "values",
    [[0.1] * 9, [0.3, 0.1] * 7, [0.1, 0.5, 0.9], [0.1] * 400 + [0.5, 0.6, 0.8, 0.9]],
)
def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(
    frame, values
):
    points = frame(
        "id int, v map<string, double>",
        enumerate({"a": v, str(v): 0.1} for v in values),
    )
    distinct_values = list(dict.fromkeys(values))
    expected = [(i, distinct_values.index(v) + 1, 0) for i, v in enumerate(values)]
    assert rows(k_means(points, "id", "v", 5).drop("v")) == close(expected)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("short_name", [3, 6, 24])
def test_fuzzy_match_finds_all_pairs_within_max_edit_distance(
    frame, monkeypatch, short_name
):
    monkeypatch.setattr(spelling, "SHORT_NAME", short_name)
    rng = random.Random(6)
    names, reference_names = (
        {"".join(rng.choices("aé🥛", k=rng.randint(1, 9))) for _ in range(120)}
        for _ in "ab"
    )
    pairs = sorted((a, b, edit_distance(a, b)) for a in names for b in reference_names)
    matches = spelling.fuzzy_match_names(
        frame("s string", zip(names)), frame("s string", zip(reference_names)), "s"
    )
    assert rows(matches) == [pair for pair in pairs if pair[2] <= 2]
