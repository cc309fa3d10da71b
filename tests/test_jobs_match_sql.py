"""Tests that each job with reference SQL matches it exactly on sample, edge-case and empty tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.jobs.catalog import discover_jobs, get_expected_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_expected_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected test cases concurrently, since a single small job leaves most cores idle."""

    def run_and_compare(name, data_dir):
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, data_dir), JOBS_WITH_SQL[name], data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_and_compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
