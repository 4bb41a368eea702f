"""Read the weekly source records from Parquet or from files that each contain one JSON array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vigilake.errors import RejectedRowsError
from vigilake.functions.strict_json import read_json, strip_byte_order_mark
from vigilake.schemas import WEEKLY_COUNTS_SCHEMA
from vigilake.sources.extracts import read_parquet
from vigilake.sources.file_listing import read_whole_files
from vigilake.sources.json_files import contains_parquet
from vigilake.sources.workspace import materialize


def read_weekly_records(spark: SparkSession, source: str) -> DataFrame:
    """Read all records at `source`. Fail and report the first JSON file, if any, that is not an array of objects."""
    if contains_parquet(spark, source):
        return read_parquet(spark, source, WEEKLY_COUNTS_SCHEMA)
    records = read_json(
        strip_byte_order_mark(F.col("content")), ArrayType(WEEKLY_COUNTS_SCHEMA)
    )
    files = materialize(
        read_whole_files(spark, source, ".json").select(
            "file_path", records.alias("records")
        )
    )
    malformed_files = files.filter(F.isnull("records") | F.exists("records", F.isnull))
    malformed_count, first_path = malformed_files.agg(
        F.count("*"), F.min("file_path")
    ).first()
    if malformed_count:
        raise RejectedRowsError(
            f"{first_path} is not a JSON array of objects ({malformed_count} such files)"
        )
    return files.select(F.inline("records"))
