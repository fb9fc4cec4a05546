"""Helpers for comparing results with expected rows and reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return _sort_rows(df.select(list(columns) or "*").collect())


def query_tables(root: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    connection = duckdb.connect()
    for table in Path(root).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the SQL query result."""
    expected = query_tables(root, sql)
    expected_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
    assert len(actual) == len(expected)


def _close(actual: object, expected: object) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return math.isclose(actual, expected) if both_floats else actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
