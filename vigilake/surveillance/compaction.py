"""Losslessly compact one-file-per-event Bronze directories into a columnar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.strict_json import read_json
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_equal
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import string_schema
from vigilake.sources.json_files import extract_ingestion_date, read_json_files
from vigilake.sources.tables import TableLayout, commit, get_partition_values


def index_files(files: DataFrame) -> DataFrame:
    """Return the ingestion date, event ID and unmodified content of every file, including malformed ones."""
    parsed = with_columns_evaluated_once(
        files, _envelope=read_json("json_content", string_schema(["event_id"]))
    )
    return parsed.select(
        "file_path",
        extract_ingestion_date("file_path").alias("ingestion_date"),
        F.col("_envelope").isNotNull().alias("readable"),
        "_envelope.event_id",
        "json_content",
    )


def _count_mismatched_dates(expected: DataFrame, actual: DataFrame) -> int:
    """Count the ingestion dates whose expected and actual file counts differ."""
    expected_counts = expected.select(
        extract_ingestion_date("file_path").alias("ingestion_date"),
        F.lit(1).alias("files"),
    )
    signed_counts = expected_counts.union(
        actual.select("ingestion_date", F.lit(-1))
    ).groupBy("ingestion_date")
    return signed_counts.agg(F.sum("files").alias("files")).filter("files != 0").count()


@job
def compact_bronze(spark: SparkSession, bronze: str, output: str) -> Summary:
    """Compact Bronze files into the `files` table, partitioned by ingestion date with few files per partition.

    Rows are upserted by file path, and partitions for other dates are not modified. Nothing is committed
    unless the row count matches the file count for every date.
    """
    files = read_json_files(spark, bronze)
    paths = expected = files.select("file_path")
    dates = get_partition_values(
        paths.withColumn("ingestion_date", extract_ingestion_date("file_path")),
        "ingestion_date",
    )
    with commit(spark, output) as txn:
        if "files" in txn:
            expected = paths.union(
                txn.read_folders("files", dates).select("file_path")
            ).distinct()
        txn.upsert(
            "files", index_files(files), paths, dates, TableLayout(["ingestion_date"])
        )
        mismatch_count = _count_mismatched_dates(
            expected, txn.read_folders("files", dates)
        )
        require_equal(mismatch_count, 0, "Dates with a wrong file count")
    return {"stored_files": txn.read("files").count()}
