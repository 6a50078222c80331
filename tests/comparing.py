"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.sources.dataset import TABLE_SCHEMAS


def connect(data_dir: str | Path, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per dataset table. ``overrides`` replaces tables by name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    # Parquet min/max statistics exclude NaN, so this optimizer would wrongly assume there are no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in TABLE_SCHEMAS.keys() - overrides.keys():
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def run_sql(data_dir: str | Path, statement: str, **overrides: pa.Table) -> pa.Table:
    with connect(data_dir, **overrides) as connection:
        return connection.sql(statement).to_arrow_table()


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def _sort_key(row: dict, float_columns: set[str]) -> tuple:
    exact_values = [str(row[name]) for name in sorted(row) if name not in float_columns]
    return exact_values, [
        "" if row[name] is None else f"{row[name] + 0.0:.8e}"
        for name in sorted(float_columns)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in [*actual, *expected]
        for name, value in row.items()
        if isinstance(value, float)
    }
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row, float_columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column order, data types and rows."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        table.column_names == expected.column_names
    ), f"{table.column_names} instead of {expected.column_names}"
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema.types} instead of {expected.schema.types}"
    assert_same_rows(table, expected)


def column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()
