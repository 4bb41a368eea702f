"""Read directories with one JSON document per file as rows of `file_path` and `json_content`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.schemas import JSON_FILES_SCHEMA
from vigilake.sources.extracts import read_parquet, repartition_if_needed
from vigilake.sources.file_listing import read_whole_files
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.tables import Snapshot


def contains_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether a location contains Parquet rather than JSON or CSV files. Raise if it does not exist."""
    path = commit_staged_folders(spark, location)
    path.require()
    return (
        location.endswith(".parquet")
        or path.first_suffix((".parquet", ".json", ".csv")) == ".parquet"
    )


def read_json_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each `.json` file under a location as one row, including empty files. Skip partial `.json.tmp` files.

    The location can be a directory tree, a glob pattern, or a Parquet table of compacted JSON files.
    """
    compacted = Snapshot(spark, location)
    if "files" in compacted:
        return compacted.read("files").select(*JSON_FILES_SCHEMA.names)
    if contains_parquet(spark, location):
        return repartition_if_needed(
            read_parquet(spark, location, JSON_FILES_SCHEMA).filter(
                "endswith(file_path, '.json')"
            ),
            location,
        )
    return read_whole_files(spark, location, ".json").select(
        "file_path", F.col("content").alias("json_content")
    )


def extract_ingestion_date(path_column: str) -> Column:
    """Parse the date from the path's `ingestion_date=yyyy-MM-dd` partition; return null if missing or invalid."""
    return F.regexp_extract(
        path_column, r"(?<![^/])ingestion_date=((?!0000)\d{4}-\d{2}-\d{2})/", 1
    ).try_cast("date")
