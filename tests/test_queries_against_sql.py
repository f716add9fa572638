"""Tests that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from regionrisk.queries.catalog import discover_queries
from regionrisk.queries.statements import has_statement, build_statement
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Cases run concurrently because small queries spend most of their time waiting."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(build_statement(name), request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_rows(results[name, tables].result(), expected)
