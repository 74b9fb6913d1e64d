"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from linesift.definitions import resolve_dependencies
from linesift.sources.tables import TABLE_COLUMNS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def fetch(data_dir, sql: str) -> list[tuple]:
    """Return the rows of a query, which may read the tables and the library's named queries."""
    return connect(data_dir).sql(resolve_dependencies(sql)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot misalign rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal, with a float tolerance for summation order."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert (
            is_equal
        ), f"got {row}, expected {expected_row} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir) -> int:
    """Assert that a DataFrame matches a query's columns and rows, and return the row count."""
    relation = connect(data_dir).sql(sql)
    assert actual.columns == list(relation.columns)
    expected = relation.fetchall()
    assert_rows_equal(actual, expected)
    return len(expected)
