"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_to_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert microseconds to whole units using exact integer floor division."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(micros_per_unit)), F.lit(micros_per_unit)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        micros_to_units(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        micros_to_units(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def current_timestamp_iso(now: datetime | None = None) -> Column:
    """Return the current UTC time as an ISO string literal, so retried tasks use the same value."""
    utc_now = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return F.lit(utc_now.isoformat(timespec="microseconds"))


def format_year(date_col: Column | str) -> Column:
    """Format a date as `yyyy`."""
    return F.lpad(F.year(date_col).cast("string"), 4, "0")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.concat(
        format_year(date_col),
        F.lit("-"),
        F.lpad(F.month(date_col).cast("string"), 2, "0"),
    )
