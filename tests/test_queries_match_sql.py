"""Compare every query that has a SQL equivalent with its DuckDB result, row for row."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from millrace.operators.skew import MIN_SPLIT_ROWS_KEY
from millrace.plans import all_queries, expected_sql
from tests.support import assert_matches_sql, setting

QUERIES = {name: query for name, query in all_queries().items() if expected_sql(name)}


class Case(NamedTuple):
    query: str
    archive: str
    batches: int


CASES = [
    Case(name, archive, batches)
    for archive, batches in (
        ("shop_archive", 1),
        ("tricky_archive", 3),
        ("empty_archive", 1),
    )
    for name in QUERIES
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently as each leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params["case"] for item in items]
    archives = {case.archive: request.getfixturevalue(case.archive) for case in cases}

    def check_case(case):
        query = QUERIES[case.query]
        archive = archives[case.archive]
        is_streaming = "batches" in inspect.signature(query).parameters
        result = (
            query(spark, archive, case.batches)
            if is_streaming
            else query(spark, archive)
        )
        assert_matches_sql(result, archive, expected_sql(case.query))

    with setting(spark, MIN_SPLIT_ROWS_KEY, "20"), ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(check_case, case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case.query}-{case.archive}")
def test_query_matches_reference_sql(case, outcomes):
    outcomes[case].result()
