"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from furrow import jobs
from furrow.statements import has_statement
from tests.awkward import make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def results(spark, input_dir, request):
    """Run the selected jobs and return their futures, keyed by job name.

    Jobs spend most of their time waiting on small inputs, so several run concurrently.
    """
    cases = (item for item in request.session.items if "results" in item.fixturenames)
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def run_job(name: str):
        return getattr(jobs, name)(spark, input_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


@pytest.mark.parametrize("name", [name for name in jobs.__all__ if has_statement(name)])
def test_job_matches_reference_query(results, input_dir, name):
    assert_same_rows(results[name].result(), run_reference_query(name, input_dir))


@pytest.mark.parametrize(
    "name",
    [
        "county_changes",
        "commodity_class_summary",
        "census_loss_audit",
        "stream_commodity_totals",
    ],
)
def test_jobs_handle_many_to_many_state_fips_and_names(spark, tmp_path, name):
    tables = make_edge_case_tables()
    counties = tables["counties"]
    counties[37]["state_fips"] = counties[1]["state_fips"]
    counties[38]["state_name"] = counties[2]["state_name"]
    folder = write_tables(tables, tmp_path)
    assert_same_rows(
        getattr(jobs, name)(spark, folder).toArrow(), run_reference_query(name, folder)
    )
