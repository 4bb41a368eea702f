"""Strict parsers for untrusted strings. Malformed input returns null instead of raising or being coerced.

Spark's casts are more lenient than the source formats (they accept `5d` as a number and `2021` as a
date), so each parser validates the format first. Parsers take a column name or nested field path and
are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_OF_DAY_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = (
    rf"(?!0000)\d\d\d\d-\d\d-\d\d(?:{_TIME_OF_DAY_PATTERN}(?:{_OFFSET_PATTERN})?)?"
)
_COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"
_NUMBER_PATTERN = r" *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def read_time(text: str) -> Column:
    """Parse an ISO date or datetime as a timestamp. The offset defaults to UTC and the time to midnight."""
    default_suffix = f"""CASE
        WHEN octet_length({text}) = 10 THEN 'T00:00:00Z'
        WHEN endswith({text}, 'Z') OR substr({text}, -6, 1) IN ('+', '-') THEN ''
        ELSE 'Z'
    END"""
    return F.expr(
        f"IF({_full_match_sql(text, _TIMESTAMP_PATTERN)}, try_cast({text} || {default_suffix} AS TIMESTAMP_LTZ), NULL)"
    )


def read_written_date(text: str) -> Column:
    """Parse the local date of an ISO timestamp, ignoring its offset."""
    return F.expr(
        f"IF({_full_match_sql(text, _TIMESTAMP_PATTERN)}, try_cast(left({text}, 10) AS DATE), NULL)"
    )


def read_day(text: str) -> Column:
    """Parse a `yyyyMMdd` date of exactly eight digits."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return F.expr(
        f"IF({_full_match_sql(text, _COMPACT_DATE_PATTERN)}, try_cast({iso_date} AS DATE), NULL)"
    )


def read_number(text: str) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    number = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"IF({_full_match_sql(text, _NUMBER_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"
    )


def or_empty(text: str) -> Column:
    """Replace null with an empty string."""
    return F.expr(f"coalesce({text}, '')")


def is_blank(text: str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings do not count as blank."""
    return F.expr(f"coalesce({text}, '') = ''")


def null_field_names(*fields: str) -> Column:
    """Return the comma-separated names of null columns or nested fields, or an empty string if there are none."""
    name_exprs = ", ".join(
        f"IF({field} IS NULL, '{field.rpartition('.')[2]}', NULL)" for field in fields
    )
    return F.expr(f"concat_ws(', ', {name_exprs})")
