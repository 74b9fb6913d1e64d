"""Verify that each named query with an SQL statement returns the same results as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linesift.catalog import discover_queries
from linesift.definitions import get_sql, list_statement_names
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare_with_sql(name: str, tables: str) -> int:
        data_dir = data_dirs[tables]
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), get_sql(name), data_dir
        )

    items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
        for item in items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_query_matches_statement(request, outcomes, name, tables):
    row_count = outcomes[request.node.nodeid].result()
    assert row_count > 0, f"the {tables} tables do not exercise {name}"


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_statement_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
