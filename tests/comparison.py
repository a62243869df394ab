"""Helpers for comparing a DataFrame with DuckDB results computed from the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with every table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _row_sort_key(row: dict) -> tuple[str, list[float]]:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    non_floats = [
        value.timestamp() if hasattr(value, "timestamp") else value
        for value in non_floats
    ]
    return repr(non_floats), [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def _type_name(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _type_name(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in place of {expected.num_rows}"
    sorted_rows = (
        sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
