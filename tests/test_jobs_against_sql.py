"""Check that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from rowtide.plans.registry import JOBS
from rowtide.plans.sql import load_statements
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def comparisons(spark, sample_dir, awkward_dir, start_cases):
    def compare(job: str, data: str) -> None:
        data_dir = {"sample": sample_dir, "awkward": awkward_dir}[data]
        expected = run_sql(data_dir, STATEMENTS[job])
        assert expected.num_rows > 0
        assert_same_rows(JOBS[job](spark, data_dir), expected)

    return start_cases(compare)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, comparisons, job, data):
    comparisons[request.node.name].result()
