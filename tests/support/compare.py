"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb

from fareloom.queries import expected


def connect(store_path):
    """Return a DuckDB connection with one view per table in the landing store."""
    connection = duckdb.connect()
    for table_path in Path(store_path).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, reference):
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    reference = sorted(map(tuple, reference), key=_sort_key)
    for row, ref_row in zip(actual, reference):
        assert len(row) == len(ref_row) and all(
            map(_values_match, row, ref_row)
        ), f"got {row}, expected {ref_row}"
    assert len(actual) == len(
        reference
    ), f"got {len(actual)} rows, expected {len(reference)}"


def assert_matches_sql(columns, rows, connection, query_name):
    """Assert that the columns and rows match the result of the named reference query."""
    result = connection.execute(expected.sql(query_name))
    assert list(columns) == [column[0] for column in result.description]
    assert_same_rows(rows, result.fetchall())


def assert_table_matches_sql(df, store_path, query_name):
    """Assert that a table's rows match the result of the named reference query, ignoring extra columns."""
    with connect(store_path) as connection:
        reference = connection.sql(expected.sql(query_name))
        assert_same_rows(df.select(*reference.columns).collect(), reference.fetchall())
