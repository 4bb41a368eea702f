"""Null-safe sums and ratios that guard against division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is not positive."""
    return ratio(100.0 * numerator, denominator)
