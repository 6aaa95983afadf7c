"""Helpers for comparing Spark results with DuckDB queries or expected rows."""

from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the tables in `data_dir` and return the rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of `sql`."""
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        expected_schema = [
            (name, str(data_type)) for name, data_type, *_ in expected.description
        ]
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes
        ] == expected_schema, expected_schema
        assert_rows_equal(actual, expected.fetchall())


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            substitution_cost = prev_costs[j] + (char != other_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
