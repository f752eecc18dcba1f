"""Check job output against hand-computed results that are independent of the reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cropsky.cli import find_jobs
from tests.comparing import assert_rows
from tests.worked import regions_and_grids, stored_facts, write_tables

JOBS = find_jobs()
CASES = {
    name: case_factory
    for module in (regions_and_grids, stored_facts)
    for name, case_factory in inspect.getmembers(module, inspect.isfunction)
    if case_factory.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare(name, input_dir):
        case = CASES[name]()
        write_tables(input_dir, case.tables)
        assert_rows(JOBS[name](spark, str(input_dir)), case.expected, case.tolerance)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(comparisons, name):
    comparisons[name].result()
