"""DuckDB SQL expression builders for parsing source text formats.

Each package has a `duckdb_sql` module that reimplements its results as single-node reference SQL over
the source tables. Tests compare the Spark output against these queries; no job depends on them.
"""

from __future__ import annotations

from collections.abc import Iterable

_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    + _OFFSET_PATTERN
    + "?)?"
)
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def time_of(text: str) -> str:
    """Parse an ISO timestamp and convert it to UTC; null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%' THEN
        TRY_CAST(regexp_replace({text}, '{_OFFSET_PATTERN}$', '') AS TIMESTAMP)
        - coalesce(TRY_CAST(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
    END"""


def try_parse_local_date(text: str) -> str:
    """Parse the local date of an ISO timestamp, ignoring its offset; null if invalid."""
    return f"CASE WHEN {time_of(text)} IS NOT NULL THEN TRY_CAST(left({text}, 10) AS DATE) END"


def day_of(text: str) -> str:
    """Parse a `yyyyMMdd` date; null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{8}}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%Y%m%d')::DATE END"


def number_of(text: str) -> str:
    """Parse a finite decimal number; null if invalid. Adding 0 normalizes negative zero."""
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({number}) THEN {number} + 0e0 END"


def try_parse_json(text: str) -> str:
    """Parse text as JSON; null if invalid."""
    return f"TRY_CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"


def extract_json_string(document: str, path: str) -> str:
    """Extract the string at a JSON path; null for any other type."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"
