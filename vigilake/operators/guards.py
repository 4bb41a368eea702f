"""Validation checks that fail a job before it publishes invalid data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.errors import (
    ReconciliationError,
    EmptyInputError,
    MissingColumnsError,
    RejectedRowsError,
)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail if any required columns are missing, listing them in the error."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks the columns: {', '.join(missing_columns)}"
        )


def require_non_empty(row_count: int, description: str) -> None:
    """Fail if an input has no rows."""
    if not row_count:
        raise EmptyInputError(f"{description} is empty")


def require_unique(df: DataFrame, key: str, description: str) -> None:
    """Fail if there are no rows, or if the string key has null, empty or duplicate values."""
    non_empty_key = F.nullif(key, F.lit(""))
    row_count, key_count, distinct_count = df.agg(
        F.count("*"), F.count(non_empty_key), F.count_distinct(non_empty_key)
    ).first()
    require_non_empty(row_count, description)
    if distinct_count < row_count:
        raise RejectedRowsError(
            f"{description} has {row_count - key_count} missing and {key_count - distinct_count} repeated {key} values"
        )


def require_no_rejects(rejected_count: int, description: str) -> None:
    """Fail a strict-mode run if any records were rejected."""
    if rejected_count:
        raise RejectedRowsError(f"Strict mode: {rejected_count} {description}")


def require_equal(actual: object, expected: object, description: str) -> None:
    """Fail if the actual value differs from the expected value."""
    if actual != expected:
        raise ReconciliationError(f"{description}: expected {expected}, found {actual}")


def verify_written(
    written_df: DataFrame, columns: Sequence[str], row_count: int, description: str
) -> None:
    """Fail unless a table read back from storage has exactly the expected columns and row count."""
    require_equal(written_df.columns, list(columns), f"Columns of {description}")
    require_equal(written_df.count(), row_count, f"Rows of {description}")
