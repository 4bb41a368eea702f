"""Read and write all-string CSV so that field values round-trip exactly.

Spark's defaults escape quotes with backslashes, trim fields and split records at line breaks, each of
which corrupts embedded JSON. CSV cannot distinguish nulls from empty strings, so both are read as empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilake.schemas import string_schema

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so one task reads each file. At 20 KB per report, this caps files at 100 MB.
ROWS_PER_FILE = 5_000


def write_csv(df: DataFrame, location: str, folders: Sequence[str] = ()) -> None:
    """Write new CSV files partitioned by `folders`, with a header, all fields quoted and embedded quotes doubled."""
    writer = df.fillna("").write.partitionBy(*folders)
    writer.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(location)


def read_csv(
    spark: SparkSession,
    locations: Sequence[str],
    columns: Sequence[str],
    **options: str,
) -> DataFrame:
    """Read files written by `write_csv`. Fails if a header does not match `columns`."""
    reader = spark.read.options(
        **_CSV_OPTIONS, **options, multiLine="true", enforceSchema="false"
    )
    return reader.schema(string_schema(columns)).csv(list(locations)).fillna("")


def read_external_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read externally written CSV, taking column names from the header and normalizing CRLF to LF."""
    options = {name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"}
    return (
        spark.read.options(**options, multiLine="true", enforceSchema="false")
        .csv(location)
        .fillna("")
    )
