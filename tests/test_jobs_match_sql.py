"""Check that each job expressible in SQL matches its reference query's schema and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.catalog import discover_jobs
from tests.support import SQL, assert_matches_sql

UNSCALABLE_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def check_job(name, data_dir):
        # Use a separate session per job, since some jobs register a view under a fixed name.
        result_df = discover_jobs()[name](spark.newSession(), data_dir)
        assert_matches_sql(result_df, data_dir, name)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["inputs"]): pool.submit(
                check_job, case["name"], request.getfixturevalue(case["inputs"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, inputs):
    comparisons[name, inputs].result()
