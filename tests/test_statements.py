"""Tests that every query with reference DuckDB SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.plans.registry import QUERIES
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_statement,
    settings,
    statement_of,
)

QUERIES_WITH_SQL = list(filter(statement_of, QUERIES))
# Maps each dataset fixture name to the session config used for its comparisons.
CASES = {
    "small_dir": {},
    "awkward_dir": LARGE_TABLE_CONF,
    "tiny_dir": {},
    "empty_dir": {},
}


def compare(spark, name, data_dir, values):
    session = spark.newSession()
    with settings(session, values):
        assert_matches_statement(QUERIES[name](session, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Futures for the selected comparisons, run concurrently as small queries are latency-bound."""
    tests = [item for item in request.session.items if item.parent is request.node]
    selected = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            compare, spark, name, request.getfixturevalue(dataset), CASES[dataset]
        )
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
