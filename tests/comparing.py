"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb
from pyspark.sql import DataFrame

from citelake.sources.inputs import INPUT_SCHEMAS, input_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables in `data_dir` and return its rows."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = input_path(data_dir, name)
        if os.path.exists(path):
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection.sql(sql).fetchall()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    row_lists = [
        rows_of(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(rows, key=_non_float_sort_key) for rows in row_lists
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame matches a SQL query's columns, types and rows, and return the row count."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    expected_rows = run_sql(data_dir, sql)
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
