"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilake.sources.extracts import EXTRACT_SCHEMAS, get_extract_location

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _row_sort_key(row: Sequence[Any]) -> tuple:
    """Return a sort key with non-floats first and floats rounded, so floating-point noise does not reorder rows."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC datetimes."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries keyed by column name."""
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def unreadable(folder: str, pattern: str) -> Iterator[None]:
    """Temporarily corrupt the matching files to verify that a job neither reads nor replaces them."""
    original_contents = {path: path.read_bytes() for path in Path(folder).glob(pattern)}
    assert original_contents
    for path in original_contents:
        path.write_text("spoilt for the test")
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def log_loss(predictions: Sequence[tuple[int, float]]) -> float:
    """Return the mean negative log-likelihood of (label, probability of class 1) pairs."""
    return -sum(
        math.log(probability if label else 1 - probability)
        for label, probability in predictions
    ) / len(predictions)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the data directory."""
    connection = duckdb.connect()
    for table_name in EXTRACT_SCHEMAS:
        connection.read_parquet(get_extract_location(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the data directory and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return _to_tuples(connection.sql(query).to_arrow_table())


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query run against the same data directory."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} is not {expected_schema}"
        assert_rows_equal(df, _to_tuples(expected.to_arrow_table()))
