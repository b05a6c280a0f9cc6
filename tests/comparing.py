"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trailhouse.sources.inputs import INPUT_SCHEMAS, input_path


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(input_path(str(data_dir), name)).create_view(name)
    return connection


def assert_same_rows(
    result_df: DataFrame, expected: pa.Table, check_row_order: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats to nine significant digits."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [
        _normalize_type(dtype) for dtype in actual.schema.types
    ] == expected.schema.types
    actual_rows = _to_tuples(actual.cast(expected.schema))
    expected_rows = _to_tuples(expected)
    if not check_row_order:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
