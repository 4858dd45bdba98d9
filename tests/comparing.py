"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.plans.sql import expand_placeholders


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(expand_placeholders(sql)))


def sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        # Compare doubles last so that floating-point error cannot reorder rows that differ in other columns.
        return (
            1,
            [_sort_key(0.0 if isinstance(v, float) else v) for v in value],
            list(map(_sort_key, value)),
        )
    return (0,) if value is None else (1, value)


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Lists and structs become tuples, and timestamps become naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
