"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill import registry
from tests.compare import REFERENCE_SQL, assert_matches_sql

JOBS = registry.jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in REFERENCE_SQL]
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def check_job(name: str, data_dir: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        assert_matches_sql(result_df, name, data_dir)
        assert not SLOW_OPERATORS.findall(
            result_df._jdf.queryExecution().executedPlan().toString()
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(
            check_job, name, request.getfixturevalue(f"{data}_dir")
        )
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
