"""Test that sketches, samples and bootstrap intervals stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from furrow import jobs
from furrow.operators.sampling import bootstrap_correlations, sample_per_group
from furrow.operators.sketches import frequent_values, approx_quantiles
from furrow.plans.facts.changes import CHANGES, FACTORS, TARGET
from tests.comparison import rows, run_reference_query


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_value_quantiles(spark, input_dir):
    result = jobs.approx_value_quantiles(spark, input_dir).collect()
    census = (
        run_reference_query("parsed_census", input_dir)
        .to_pandas()
        .dropna(subset="amount")
    )
    groups = dict(list(census.groupby(["census_year", "commodity", "unit"]).amount))
    assert len({row[:4] for row in result}) == len(result) == 5 * len(groups)
    for row in result:
        assert row.n == len(groups[row[:3]])
        assert_near_rank(groups[row[:3]], row.estimate, row.pct / 100, 0.001)


def test_map_breaks(spark, input_dir):
    result = jobs.quantile_map_breaks(spark, input_dir).collect()
    changes = (
        run_reference_query("county_changes", input_dir)
        .to_pandas()
        .dropna(subset=TARGET)
    )
    groups = dict(list(changes.groupby(["state_fips", "commodity"])[TARGET]))
    assert len({row[:3] for row in result}) == len(result) == 5 * len(groups)
    for row in result:
        assert row.n == len(groups[row[:2]])
        assert_near_rank(groups[row[:2]], row.edge, row.edge_no / 6, 0.005)


def test_weather_medians(spark, input_dir):
    result = jobs.approx_weather_medians(spark, input_dir).collect()
    panel = (
        run_reference_query("station_weather_pivot", input_dir)
        .to_pandas()
        .query("obs_year in (2012, 2017)")
    )
    assert len({row.datatype for row in result}) == 6
    for row in result:
        deviations = panel[row.datatype.lower()] - row.median_estimate
        assert (row.n, row.missing_count) == (
            deviations.count(),
            deviations.isna().sum(),
        )
        assert (
            max((deviations < -1e-9).sum(), (deviations > 1e-9).sum())
            <= 0.501 * row.n + 1
        )


def test_distinct_counts(spark, input_dir):
    result = jobs.approx_distinct_counts(spark, input_dir).collect()
    group_cols = ["census_year", "state_key"]
    census = (
        run_reference_query("parsed_census", input_dir)
        .to_pandas()
        .dropna(subset=group_cols)
    )
    groups = dict(list(census.groupby(group_cols)))
    groups |= {(year, None): group for year, group in census.groupby("census_year")}
    county_cols = ["state_key", "county_key"]
    assert len(result) == len(groups)
    for row in result:
        assert row.row_count == len(groups[row[:2]])
        for estimate, columns in zip(
            row[3:], [county_cols, ["data_item"], [*county_cols, "data_item"]]
        ):
            exact = len(groups[row[:2]][columns].dropna().drop_duplicates())
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_frequent_values(spark, input_dir):
    result = jobs.approx_frequent_values(spark, input_dir).toPandas()
    census = pd.read_parquet(f"{input_dir}/census_raw.parquet")
    for column in ("value_text", "data_item", "county_name"):
        counts = census[column].str.strip(" ").value_counts().drop("", errors="ignore")
        estimates = result[result.column_name == column].set_index("entry")
        n = counts.sum()
        assert set(estimates.n) == {n} and estimates.index.is_unique
        assert set(counts.index[counts >= 0.002 * n]) <= set(estimates.index)
        assert counts[estimates.index].min() >= 0.001 * n
        assert (
            estimates.frequency_estimate - counts[estimates.index]
        ).abs().max() <= 0.001 * n


def test_sketch_error_bounds_hold_after_overflow_and_merge(spark):
    n = 600_000
    df = spark.range(0, n, numPartitions=24).selectExpr(
        "double(id * 7919 % 600000) AS shuffled",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3"
        " ELSE id END AS entry",
    )
    heavy_hitters = dict(rows(frequent_values(df, "entry", [], 0.002).drop("n")))
    assert heavy_hitters == pytest.approx({-1: n / 3, -2: n / 300}, abs=0.0005 * n)
    quantiles = rows(approx_quantiles(df, "shuffled", [0.05, 0.5], [], 2e-4))
    assert [row[-1] for row in quantiles] == pytest.approx(
        [0.05 * n, 0.5 * n], abs=4e-4 * n
    )


def test_scatter_sample_preserves_values_and_assigns_weights(spark, input_dir):
    sample = jobs.scatter_point_sample(spark, input_dir, size=30).toPandas()
    changes = (
        run_reference_query("county_changes", input_dir)
        .to_pandas()
        .dropna(subset=TARGET)
    )
    group_sizes = changes.groupby("commodity").size()
    assert sample.groupby("commodity").fips.nunique().equals(group_sizes.clip(upper=30))
    assert len(sample.merge(changes, on=["commodity", "fips", *CHANGES])) == len(sample)
    np.testing.assert_allclose(sample.groupby("commodity").weight.sum(), group_sizes)


def test_sample_is_uniform_and_ignores_row_order(spark):
    population = spark.range(30_000).selectExpr("id", "id < 20000 AS early")
    sample = rows(sample_per_group(population, 500, ["id"], ["early"]))
    assert sample == rows(
        sample_per_group(population.repartition(5), 500, ["id"], ["early"])
    )
    assert sample != rows(sample_per_group(population, 500, ["id"], ["early"], seed=1))
    sampled_ids = np.array([row[1] for row in sample if row[0]])
    assert np.abs(sampled_ids / 20_000 - np.arange(500) / 500).max() < 0.08


def test_bootstrap_matches_resampling_with_replacement(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    data = pd.DataFrame(
        {"g": "a", "id": range(400), "x": x, "y": x + rng.normal(size=400), "flat": 0.2}
    )
    df = spark.createDataFrame(data).selectExpr(
        "g", "id", "y", "flat", "IF(id < 300, x, NULL) AS x"
    )
    resamples = rng.integers(300, size=(4000, 300))
    correlations = [
        np.corrcoef(x[indices], data.y.to_numpy()[indices])[0, 1]
        for indices in resamples
    ]

    def compute_intervals(input_df):
        return sorted(
            bootstrap_correlations(
                input_df, "y", ["x", "flat"], ["id"], ["g"]
            ).collect()
        )

    constant, correlated = compute_intervals(df)
    assert (constant.n, constant.r, constant.ci_low, constant.replicates) == (
        400,
        None,
        None,
        0,
    )
    assert (correlated.n, correlated.replicates) == (300, 1000)
    assert [correlated.ci_low, correlated.ci_high] == pytest.approx(
        np.percentile(correlations, [2.5, 97.5]), abs=0.01
    )
    assert correlated.std_error == pytest.approx(np.std(correlations), rel=0.1)
    assert compute_intervals(df.repartition(3))[1].ci_low == pytest.approx(
        correlated.ci_low, rel=1e-9
    )


def test_bootstrap_returns_null_interval_for_insufficient_data(frame):
    points = [
        (size, n, float(n), float(n * n % 7))
        for size in (2, 3, 12)
        for n in range(size)
    ]
    # x is constant except for one row, which about a third of the replicates omit.
    points += [(40, n, float(n == 0), float(n)) for n in range(40)]
    df = frame("g int, id int, x double, y double", points)
    result = (
        bootstrap_correlations(df, "y", ["x"], ["id"], ["g"]).orderBy("g").collect()
    )
    assert all(row.r is not None for row in result)
    interval_is_null = [
        (row.std_error, row.ci_low, row.ci_high) == (None, None, None) for row in result
    ]
    assert interval_is_null == [True, True, False, True]


def test_bootstrap_job_intervals_contain_point_estimates(spark, input_dir):
    result = jobs.correlation_bootstrap(spark, input_dir, replicates=300).toPandas()
    matrix = run_reference_query("change_correlations", input_dir).to_pandas()
    expected = matrix[(matrix.var_x == TARGET) & matrix.var_y.isin(FACTORS)]
    merged = result.merge(
        expected,
        left_on=["commodity", "factor", "n"],
        right_on=["commodity", "var_y", "n"],
    )
    assert len(merged) == len(result) == len(expected)
    np.testing.assert_allclose(merged.r_x, merged.r_y, atol=1e-9)
    large_groups = result.dropna(subset="r").query("n >= 30")
    assert large_groups.r.between(large_groups.ci_low, large_groups.ci_high).all()
