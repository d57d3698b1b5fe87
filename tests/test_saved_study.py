"""Tests for study-level jobs: import, per-state runs, reporting and refresh."""

import csv
import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from furrow import Scope, jobs
from furrow.sources.schemas import CENSUS_HEADERS
from furrow.sources.store import open_store
from tests.awkward import make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, rows, run_reference_query

FIGURES = {
    "chart_bar_series": ("chart", "height"),
    "factor_maps": ("factor", "factor_change"),
    "commodity_value_maps": ("commodity", "value_change"),
    "change_summary_stats": ("commodity", "std_dev"),
    "change_scatter_points": ("commodity", "x"),
    "top_correlates": ("commodity", "r"),
    "regression_anova": ("commodity", "ss_error"),
    "regression_term_effects": ("commodity", "sum_squares"),
    "regression_coefficients": ("commodity", "estimate"),
    "response_surface": ("commodity", "predicted"),
}


def write_census_csv(records: list[dict], path: Path) -> str:
    """Write census records to a CSV file in the download format and return its contents."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(CENSUS_HEADERS.values())
        writer.writerows(
            [record.get(name) for name in CENSUS_HEADERS] for record in records
        )
    return path.read_text(encoding="utf-8")


def test_per_state_study_matches_single_state_runs(spark, awkward_dir, tmp_path):
    store = open_store(spark, tmp_path / "out")
    tables = make_edge_case_tables()
    result = jobs.per_state_study(spark, awkward_dir, store.root)
    for state in {county["state_fips"] for county in tables["counties"]}:
        counties = [
            county for county in tables["counties"] if county["state_fips"] == state
        ]
        state_dir = write_tables(tables | {"counties": counties}, tmp_path / state)
        state_df = result.filter(result.state_fips == state).drop("state_fips")
        assert_same_rows(
            state_df.toArrow(),
            run_reference_query("commodity_driver_report", state_dir),
        )
        changes = store.load_split("state_county_changes", state)
        assert_same_rows(
            changes.toArrow(), run_reference_query("county_changes", state_dir)
        )
    assert (
        store.load("state_models").count() == result.filter("status = 'ok'").count() > 0
    )


def test_model_tables_match_least_squares(spark, awkward_dir):
    actual = jobs.demographic_model_tables(spark, awkward_dir).toPandas()
    models = (
        run_reference_query("state_demographic_models", awkward_dir)
        .to_pandas()
        .query("status == 'ok'")
    )
    assert len(actual) == 10 * len(models) > 0
    terms = ["intercept", "pop_density_change", "unemployment_change"]
    changes = (
        run_reference_query("county_changes", awkward_dir)
        .to_pandas()
        .assign(intercept=1.0)
    )
    complete_cases = changes.dropna(subset=["value_change", *terms]).groupby(
        ["state_fips", "commodity"]
    )
    for key, table in actual.groupby(["state_fips", "commodity"]):
        x, y = (
            complete_cases.get_group(key)[cols].to_numpy()
            for cols in (terms, "value_change")
        )
        sst, sse_first, sse_second, sse = (
            np.square(y - x[:, indices] @ np.linalg.lstsq(x[:, indices], y)[0]).sum()
            for indices in ([0], [0, 1], [0, 2], [0, 1, 2])
        )
        table = table.sort_values(["section", "term"])
        n = len(y)
        sequential = [sst - sse_first, sse_first - sse]
        partial = [sse_second - sse, sse_first - sse]
        sum_squares = [sse, sst - sse, sst, *sequential, *partial]
        assert table.df.tolist() == [n - 3, 2, n - 1] + [n - 3] * 3 + [1] * 4
        assert table.sum_squares.dropna().tolist() == pytest.approx(
            sum_squares, rel=1e-6, abs=1e-5
        )
        assert table.estimate[3:6].tolist() == pytest.approx(
            np.linalg.lstsq(x, y)[0], abs=1e-6
        )
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / (n - 3))
        assert table.std_error[3:6].tolist() == pytest.approx(
            std_errors, rel=1e-6, abs=1e-6
        )


def test_refresh_applies_downloads_to_saved_county_changes(spark, tmp_path):
    tables = make_edge_case_tables()
    sources = write_tables(tables, tmp_path / "in")
    fips = min(run_reference_query("county_changes", sources)["fips"].to_pylist())
    (county,) = (county for county in tables["counties"] if county["fips"] == fips)

    def make_row(
        commodity: str, year: int, value: str | None, measure: str = "SALES"
    ) -> dict:
        item = f"{commodity} - {measure}, MEASURED IN $"
        cell = {"census_year": year, "commodity": commodity, "data_item": item}
        return county | cell | {"value_text": value}

    extract = [
        make_row(name, 2012, "100")
        for name in ("SAME", "UP", "NEXT", "GONE", "NEW", "BLANK")
    ]
    extract += [
        make_row(name, 2017, "110") for name in ("SAME", "UP", "NEXT", "GONE", "BLANK")
    ]
    extract += [make_row("NEXT", 2017, "40", "COSTS")]
    revisions = [
        make_row("UP", 2017, "150"),
        make_row("UP", 2017, "200"),
        make_row("NEXT", 2017, "(D)"),
        make_row("GONE", 2017, "(D)"),
        make_row("BLANK", 2017, None),
        make_row("SAME", 2017, "1", "COSTS"),
        make_row("NEW", 2017, "90"),
        make_row("NEW", 2017, "1", "COSTS"),
    ]
    text = write_census_csv(revisions, tmp_path / "a.csv")
    download = {"file_id": 1, "file_name": "a.csv", "csv_text": text}
    numbered = [row | {"line_no": line_no} for line_no, row in enumerate(extract)]
    write_tables({"census_raw": numbered, "census_files": [download]}, tmp_path / "in")

    store = open_store(spark, tmp_path / "out")
    diff_df = jobs.study_revision_refresh(spark, sources, store.root).drop("fips")
    assert rows(diff_df) == [
        ("BLANK", 10, None, 3, None, "changed"),
        ("GONE", 10, None, 3, None, "removed"),
        ("NEW", None, -10, None, 2, "added"),
        ("NEXT", 10, -60, 3, 1, "changed"),
        ("SAME", 10, 10, 3, 3, "same"),
        ("UP", 10, 100, 3, 4, "changed"),
    ]
    unrevised = store.load("release_0_dollar_facts").toArrow()
    assert_same_rows(unrevised, run_reference_query("dollar_facts", sources))
    committed_paths = store.paths()
    assert rows(
        jobs.study_revision_refresh(spark, sources, store.root).drop("fips")
    ) == rows(diff_df)
    assert store.paths() == committed_paths


def test_weather_panel_supports_nearby_year_fallback_and_cohort_filter(spark, tmp_path):
    def make_response(fips: int, *years: int) -> dict:
        records = [
            {"date": f"{y}-01-01", "datatype": "PRCP", "value": y - 2000} for y in years
        ]
        return {
            "response_id": fips,
            "fips": fips,
            "payload": json.dumps({"results": records}),
        }

    def get_observed_prcp(**options: bool) -> list[tuple]:
        panel = jobs.weather_panel(spark, sources, scope=Scope(**options))
        return rows(
            panel.selectExpr("fips", "census_year", "IF(filled_cells = 5, prcp, NULL)")
        )

    responses = [
        make_response(1, 2012, 2016),
        make_response(2, 2013, 2016),
        make_response(3, 2017),
    ]
    counties = [{"fips": fips} for fips in (1, 2, 3)]
    sources = write_tables(
        {"counties": counties, "weather_responses": responses}, tmp_path
    )
    county_1 = [(1, 2012, 12), (1, 2017, None)]
    county_2 = [(2, 2012, 13), (2, 2017, 16)]
    assert get_observed_prcp(weather_fallback=True) == [
        *county_1,
        *county_2,
        (3, 2012, None),
        (3, 2017, 17),
    ]
    assert get_observed_prcp(weather_cohort=True) == county_1
