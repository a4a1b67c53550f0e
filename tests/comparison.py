"""Assertions that compare a Spark DataFrame with expected rows or a DuckDB query result."""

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
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[Sequence] | DataFrame) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(
    sql: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(data_type, data_type))
            for name, data_type, *_ in schema
        ]
        return columns, connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.dtypes == columns, f"got {actual.dtypes}, expected {columns}"
    assert_rows(actual, rows)
