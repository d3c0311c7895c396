"""Helpers for comparing query results regardless of row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airtraffic.sources import dataset


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in dataset.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{dataset.path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, selecting only `columns` if any are given."""
    table = _to_arrow(result)
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    If `expected` is a DataFrame or Arrow table, column names and types must match too.
    """
    actual = _to_arrow(actual)
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        expected = _to_arrow(expected)
        assert _column_types(actual) == _column_types(expected)
        expected_rows = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {arrow_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so that rounding errors cannot reorder distinct rows."""
    exact_values = [
        _to_sortable(value) for value in row if not isinstance(value, float)
    ]
    float_values = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, float_values


def _to_sortable(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return str(value) if value is None or isinstance(value, list | dict) else value


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
