"""Compare jobs that cannot be expressed in SQL with brute-force NumPy implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from furrow import jobs
from furrow.operators import fixed_effects, laplacian
from furrow.operators.clustering import k_means
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET
from furrow.sources.store import open_store
from tests.comparison import run_reference_query


@pytest.fixture(scope="module")
def changes(input_dir) -> pd.DataFrame:
    return run_reference_query("county_changes", input_dir).to_pandas()


@pytest.fixture(scope="module")
def large_groups(changes) -> dict[str, pd.DataFrame]:
    groups = changes.dropna(subset=CHANGES).groupby("commodity")
    return {name: group for name, group in groups if len(group) >= 20}


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_least_squares(pdf: pd.DataFrame, target: str, predictors: list[str]):
    design = add_intercept(pdf[predictors].to_numpy(float))
    coefficients = np.linalg.lstsq(design, pdf[target])[0]
    return coefficients, ((pdf[target] - design @ coefficients) ** 2).sum()


def unexplained_variance_ratio(
    pdf: pd.DataFrame, target: str, predictors: list[str]
) -> float:
    return (
        fit_least_squares(pdf, target, predictors)[1]
        / fit_least_squares(pdf, target, [])[1]
    )


def test_all_factor_regression(spark, input_dir, large_groups):
    result = jobs.all_factor_regression(spark, input_dir).toPandas()
    nonconstant = {
        name: group
        for name, group in large_groups.items()
        if group[CHANGES].nunique().min() > 1
    }
    assert (
        set(result.commodity) == set(nonconstant)
        and len(result) == 9 * len(nonconstant) > 0
    )
    for name, group in nonconstant.items():
        terms = (
            result[result.commodity == name]
            .set_index("term")
            .loc[["intercept", *FACTORS]]
        )
        vifs = [
            1 / unexplained_variance_ratio(group, f, [o for o in FACTORS if o != f])
            for f in FACTORS
        ]
        assert_allclose(
            terms.estimate, fit_least_squares(group, TARGET, FACTORS)[0], rtol=1e-7
        )
        assert_allclose(terms.inflation, [np.nan, *vifs], rtol=1e-7)
        assert_allclose(
            terms.r_squared,
            1 - unexplained_variance_ratio(group, TARGET, FACTORS),
            rtol=1e-7,
        )
        assert set(terms.n) == {len(group)}


def test_forward_factor_selection(spark, input_dir, large_groups):
    result = (
        jobs.forward_factor_selection(spark, input_dir)
        .toPandas()
        .sort_values("step_no")
    )
    nonconstant = {
        name: group
        for name, group in large_groups.items()
        if group[TARGET].nunique() > 1
    }
    assert set(result.commodity) == set(nonconstant) and result.step_no.max() > 1
    for name, group in nonconstant.items():
        selected, sse_history = [], [fit_least_squares(group, TARGET, [])[1]]
        while candidates := [factor for factor in FACTORS if factor not in selected]:
            candidate_sse = {
                f: fit_least_squares(group, TARGET, [*selected, f])[1]
                for f in candidates
            }
            best = min(candidate_sse, key=candidate_sse.get)
            if candidate_sse[best] >= sse_history[-1] * np.exp(-2 / len(group)):
                break
            selected.append(best)
            sse_history.append(candidate_sse[best])
        steps = result[result.commodity == name]
        assert list(steps.factor) == [None, *selected]
        assert_allclose(steps.sse, sse_history, rtol=1e-8)
        assert_allclose(
            steps.r_squared, 1 - np.array(sse_history) / sse_history[0], atol=1e-9
        )


def test_robust_regression_minimizes_huber_loss(spark, input_dir, changes):
    result = jobs.robust_change_regression(spark, input_dir).toPandas()
    report = (
        run_reference_query("commodity_driver_report", input_dir)
        .to_pandas()
        .query("status == 'ok'")
    )
    shared_cols = ["commodity", "predictor_1", "predictor_2", "rows_used"]
    assert sorted(result[shared_cols].values.tolist()) == sorted(
        report[shared_cols].values.tolist()
    )
    for model in result.itertuples():
        variables = [TARGET, model.predictor_1, model.predictor_2]
        values = (
            changes.loc[changes.commodity == model.commodity, variables]
            .dropna()
            .to_numpy()
        )
        y = values[:, 0]
        design = add_intercept(values[:, 1:])
        delta = max(0.2, 2 * np.median(np.abs(y - np.median(y))))
        irls_coefs = np.zeros(3)
        for _ in range(3000):
            sqrt_weights = np.sqrt(
                delta / np.maximum(np.abs(y - design @ irls_coefs), delta)
            )
            irls_coefs = np.linalg.lstsq(
                design * sqrt_weights[:, None], y * sqrt_weights
            )[0]
        assert model.delta == pytest.approx(delta)
        for coefficients in (
            irls_coefs,
            [model.intercept, model.slope_1, model.slope_2],
        ):
            e = np.abs(y - design @ coefficients)
            loss = np.where(e <= delta, e * e / 2, delta * (e - delta / 2)).mean()
            assert model.mean_loss == pytest.approx(loss, rel=1e-9)


def test_growth_classifier(spark, input_dir, large_groups, tmp_path):
    result = jobs.growth_classifier(spark, input_dir, tmp_path).toPandas()
    two_class_groups = {
        name: group
        for name, group in large_groups.items()
        if (group[TARGET] > 0).nunique() > 1
    }
    assert len(result) == sum(map(len, two_class_groups.values())) > 0
    assert open_store(spark, tmp_path).load("growth_models").count() == len(
        two_class_groups
    )
    for name, group in two_class_groups.items():
        design = add_intercept(
            (group[FACTORS] - group[FACTORS].mean()) / group[FACTORS].std()
        )
        labels = (group[TARGET] > 0).to_numpy()
        weights = np.zeros(9)
        for _ in range(8000):
            probabilities = 1 / (1 + np.exp(-design @ weights))
            weights -= 0.9 * (
                design.T @ (probabilities - labels) / len(group)
                + 0.01 * np.r_[0, weights[1:]]
            )
        scored = result[result.commodity == name].set_index("fips").loc[group.fips]
        assert list(scored.grew) == list(labels)
        assert_allclose(scored.probability, probabilities, atol=1e-6)


def test_factor_principal_components(spark, input_dir, changes):
    result = jobs.factor_principal_components(spark, input_dir).toPandas()
    counties = changes.drop_duplicates("fips")[FACTORS].dropna()
    loadings = result.pivot(
        index="factor", columns="component_no", values="loading"
    ).loc[FACTORS]
    eigenvalues = result.groupby("component_no").eigenvalue.first()
    assert set(result.n) == {len(counties)} and eigenvalues.is_monotonic_decreasing
    assert_allclose(loadings.T @ loadings, np.eye(8), atol=1e-9)
    assert_allclose(counties.corr() @ loadings, loadings * eigenvalues, atol=1e-9)
    assert_allclose(loadings.max(), loadings.abs().max())
    assert_allclose(result.variance_share, result.eigenvalue / 8)


def test_county_profile_clusters(spark, input_dir, tmp_path):
    result = jobs.county_profile_clusters(spark, input_dir, tmp_path).toPandas()
    result = result.set_index("fips").sort_index()
    facts = (
        run_reference_query("dollar_facts", input_dir)
        .to_pandas()
        .dropna(subset="commodity")
    )
    amounts = facts.query("census_year == 2017 and amount > 0").pivot(
        index="fips", columns="commodity", values="amount"
    )
    profiles = amounts.div(amounts.sum(axis=1), axis=0).fillna(0)
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    ordered = profiles.sort_values([profiles.var().idxmax(), "fips"]).to_numpy()
    baseline_sse = sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum()
        for chunk in np.array_split(ordered, 5)
    )
    stored = open_store(spark, tmp_path).load("cluster_profiles").toPandas()

    assert list(result.commodity_count) == list(amounts.count(axis=1))
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4, 5]
    assert_allclose(
        result.distance,
        distances[range(len(result)), result.cluster_no - 1],
        atol=1e-12,
    )
    assert (result.distance > distances.min(axis=1) + 1e-9).mean() <= 0.01
    assert (result.distance**2).sum() <= baseline_sse
    assert_allclose(
        stored.pivot(index="cluster_no", columns="commodity", values="mean_share"),
        centroids,
    )


def expected_estimates(input_dir: str) -> pd.DataFrame:
    census = (
        run_reference_query("parsed_census", input_dir)
        .to_pandas()
        .dropna(subset="census_year")
    )
    census = census.query(
        "unit == 'Dollar' and geo_level == 'COUNTY' and domain_name == 'TOTAL'"
    )
    join_keys = ["state_key", "county_key"]
    counties = (
        run_reference_query("keyed_counties", input_dir)
        .to_pandas()
        .dropna(subset=join_keys)
    )
    cells = census[census.value_text.str.strip(" ") != "(Z)"].merge(
        counties, on=join_keys
    )
    cells = cells.sort_values("line_no").drop_duplicates(
        ["census_year", "fips", "data_item"]
    )
    yearly_estimates = []
    for _, group in cells.groupby("census_year"):
        design = np.hstack(
            [pd.get_dummies(group[name], dtype=float) for name in ("fips", "data_item")]
        )
        observed = (group.amount > 0).to_numpy()
        missing = group.amount.isna().to_numpy()
        gram = design[observed].T @ design[observed]
        gram_pinv = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
        effects = gram_pinv @ design[observed].T @ np.log(group.amount[observed])
        estimable = (
            np.abs(design[missing] @ gram_pinv @ gram - design[missing]).max(axis=1)
            < 1e-6
        )
        estimates = np.where(estimable, np.exp(design[missing] @ effects), np.nan)
        counts = group.fips[missing].map(group.fips[observed].value_counts()).fillna(0)
        yearly_estimates.append(
            group[missing].assign(estimate=estimates, county_rows=counts)
        )
    return pd.concat(yearly_estimates)


def assert_estimates(spark, input_dir: str) -> None:
    sort_keys = ["census_year", "fips", "data_item", "county_rows"]
    result = (
        jobs.withheld_amount_estimates(spark, input_dir)
        .toPandas()
        .sort_values(sort_keys)
    )
    expected = expected_estimates(input_dir).sort_values(sort_keys)
    assert result[sort_keys].values.tolist() == expected[sort_keys].values.tolist()
    assert_allclose(result.estimate, expected.estimate, rtol=1e-8)
    assert result.estimate.notna().any()


def test_withheld_amount_estimates(spark, input_dir):
    assert_estimates(spark, input_dir)


def test_withheld_amount_estimates_from_many_shards(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(fixed_effects, "SHARD_ROWS", 100)
    assert_estimates(spark, awkward_dir)


def test_withheld_amount_estimates_above_direct_solver_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(fixed_effects, "DIRECT_ITEMS", 2)
    assert_estimates(spark, awkward_dir)


def test_fixed_effects_solves_long_chain_alongside_small_group(frame):
    num_items = 3000
    item_effects, county_effects = (
        np.random.default_rng(0).normal(size=(2, num_items)).tolist()
    )
    chain = [
        (1, u, f"item {i}", county_effects[u] + item_effects[i])
        for u in range(num_items - 1)
        for i in (u, u + 1)
    ]
    edge_cases = [
        (1, 0, f"item {num_items - 1}", None),
        (1, 0, "apart", None),
        (1, -1, "apart", 1.0),
    ]
    small_group = [
        (2, 0, "a", 1.0),
        (2, 0, "b", 3.0),
        (2, 1, "a", 5.0),
        (2, 1, "b", None),
    ]
    df = frame(
        "year int, county int, item string, y double", chain + edge_cases + small_group
    )
    result = fixed_effects.estimate_two_way_fixed_effects(
        df, "county", "item", "y", ["year"]
    )
    estimates = [row.estimate for row in result.orderBy("year", "item").collect()]
    assert estimates == [
        None,
        pytest.approx(county_effects[0] + item_effects[-1], abs=1e-8),
        pytest.approx(7),
    ]


def test_laplacian_falls_back_to_gradient_solver_for_dense_graph(frame, monkeypatch):
    monkeypatch.setattr(laplacian, "DIRECT_NODES", 2)
    weights = np.ones((13, 13))
    weights[:4, :4], weights[12, 1:], weights[1:, 12] = 3, 0, 0
    matrix = np.diag(weights.sum(axis=1)) - weights
    expected = np.arange(13.0) ** 2
    rhs = np.diag(matrix @ expected)
    data = [
        (0, a, b, matrix.item(a, b), rhs.item(a, b))
        for a, b in np.argwhere(matrix).tolist()
    ]
    entries = frame("g int, a int, b int, entry double, side double", data)
    solution = laplacian.solve_laplacian(entries, ["g"]).toPandas().sort_values("node")
    assert_allclose(solution.value - solution.value.iloc[0], expected, atol=1e-8)
    assert solution.component.nunique() == 1


def test_k_means_groups_identical_points_and_reseeds_empty_clusters(frame):
    vectors = [{"a": 1.0}] * 20 + [{"a": 0.5, "b": 0.5}, {"c": 1.0}]
    points = frame("id int, p map<string, double>", enumerate(vectors))
    result = k_means(points, "id", "p", 5).orderBy("id").collect()
    assert [row.cluster_no for row in result] == [1] * 20 + [2, 3]
    assert max(row.distance for row in result) < 1e-12
