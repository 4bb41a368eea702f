"""Readers for the source extracts, each stored as a Parquet table in one data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake import schemas
from vigilake.sources.storage import commit_staged_folders

EXTRACT_SCHEMAS = {
    "weekly_counts": schemas.WEEKLY_COUNTS_SCHEMA,
    "event_log": schemas.EVENT_LOG_SCHEMA,
    "event_archive": schemas.JSON_FILES_SCHEMA,
    "care_events": schemas.CARE_EVENTS_SCHEMA,
    "care_raw_files": schemas.JSON_FILES_SCHEMA,
    "report_pages": schemas.REPORT_PAGES_SCHEMA,
    "report_archive": schemas.REPORT_BRONZE_SCHEMA,
    "quality_rules": schemas.QUALITY_RULES_SCHEMA,
    "feature_labels": schemas.FEATURE_LABELS_SCHEMA,
}
MIN_BYTES_PER_TASK = 2**17


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Raise if it does not exist."""
    commit_staged_folders(spark, location).require()
    return spark.read.schema(schema).parquet(location).selectExpr(*schema.names)


def repartition_if_needed(df: DataFrame, location: str) -> DataFrame:
    """Repartition data from a single Parquet file that has too few row groups to use half the cores.

    The shuffle pays off before expensive per-row work such as JSON parsing. Multi-file tables are returned unchanged.
    """
    path = commit_staged_folders(df.sparkSession, location)
    if not (location.endswith(".parquet") and path.is_file()):
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(path.size() / MIN_BYTES_PER_TASK),
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * max(path.row_groups(), 1)
        else df
    )


def get_extract_location(data_dir: str, name: str) -> str:
    """Return the path of the named extract in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named extract from a data directory."""
    return read_parquet(
        spark, get_extract_location(data_dir, name), EXTRACT_SCHEMAS[name]
    )


def read_json_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named extract, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_if_needed(
        read_extract(spark, data_dir, name), get_extract_location(data_dir, name)
    )
