"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteflow.catalog import build_sql

INPUT_TABLES = (
    "bronze_quotes",
    "quote_payloads",
    "quote_batches",
    "watchlists",
    "board_requests",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query and return its result."""
    return run_sql(build_sql(name), data_dir)


def to_row_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to plain tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(
                column.cast(_normalize_arrow_type(column.type)).to_pylist()
                for column in result.columns
            )
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(to_row_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows all match."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} differs from {_columns(expected)}"
    assert_same_rows(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]


def _normalize_arrow_type(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first so that floating-point error does not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
