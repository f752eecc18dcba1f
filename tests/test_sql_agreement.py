"""Check each job's output against its DuckDB reference query, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from cropsky.cli import find_jobs
from tests.comparing import assert_same_table, run_sql

JOBS = find_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := vars(importlib.import_module(f"{job.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare(name):
        expected = run_sql(STATEMENTS[name], data_dir)
        assert expected.num_rows > 0
        assert_same_table(JOBS[name](spark, data_dir), expected)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
