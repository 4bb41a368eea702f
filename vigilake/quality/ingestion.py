"""Ingestion audits: layer reconciliation, duplicate deliveries, reject rates and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.functions.clock import seconds_between, utc_date
from vigilake.functions.measures import percent, total
from vigilake.functions.strict_json import read_json
from vigilake.operators.guards import require_equal
from vigilake.operators.quantiles import exact_quantiles
from vigilake.operators.shaping import union_all, with_columns_evaluated_once
from vigilake.schemas import string_schema
from vigilake.sources.json_files import extract_ingestion_date
from vigilake.sources.tables import Snapshot
from vigilake.sources.workspace import materialize
from vigilake.streaming.consumer import Consumer

LAYERS = (
    "messages",
    "unparsed",
    "raw_records",
    "invalid",
    "duplicates",
    "bronze_records",
    "silver_records",
    "silver_rejected",
)


def reconcile_layers(
    log_df: DataFrame, consumer: Consumer, silver: Snapshot
) -> DataFrame:
    """Count log messages, records in each layer and skipped duplicates per log partition."""
    quarantine_df = consumer.layers.quarantine.read()
    bronze_df = consumer.layers.bronze.read()
    layer_dfs = {
        "messages": log_df,
        "unparsed": quarantine_df.filter("NOT parsed"),
        "raw_records": consumer.layers.raw.read(),
        "invalid": quarantine_df.filter("parsed"),
        "bronze_records": bronze_df,
        "silver_records": bronze_df.join(
            silver.read("events").select("event_id"), "event_id"
        ),
        "silver_rejected": silver.read("incomplete_events"),
    }
    indicator_dfs = [
        df.selectExpr("log_partition", f"1 AS {name}") for name, df in layer_dfs.items()
    ]
    duplicates_df = consumer.counters("log_partition").selectExpr(
        "log_partition", "duplicate_count AS duplicates"
    )
    counts_df = (
        union_all([*indicator_dfs, duplicates_df])
        .groupBy("log_partition")
        .agg(*(total(name).alias(name) for name in LAYERS))
    )
    return counts_df.withColumn(
        "unaccounted", F.expr("raw_records - bronze_records - duplicates - invalid")
    )


def require_reconciled(reconciliation_df: DataFrame) -> None:
    """Raise if record counts show that messages were lost or duplicated between layers."""
    mismatched_df = reconciliation_df.filter(
        "unaccounted != 0 OR messages != raw_records + unparsed OR bronze_records != silver_records + silver_rejected"
    )
    require_equal(mismatched_df.count(), 0, "Log partitions whose layers disagree")


def find_cross_file_duplicates(
    care_raw_files_df: DataFrame, bronze_files_df: DataFrame
) -> DataFrame:
    """Return event IDs that appear in multiple files within the same layer."""
    id_schema = string_schema(["event_id"])

    def extract_ids(layer: str, df: DataFrame, event_id: Column) -> DataFrame:
        return with_columns_evaluated_once(df, event_id=event_id).select(
            F.lit(layer).alias("layer"), "event_id", "file_path"
        )

    content = F.col("json_content")
    raw_df = extract_ids(
        "raw",
        care_raw_files_df,
        read_json(content, StructType().add("event", id_schema))["event"]["event_id"],
    )
    bronze_df = extract_ids(
        "bronze", bronze_files_df, read_json(content, id_schema)["event_id"]
    )
    grouped_ids = (
        raw_df.union(bronze_df)
        .filter("event_id IS NOT NULL")
        .groupBy("layer", "event_id")
    )
    return grouped_ids.agg(
        F.count("*").alias("copies"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    ).filter("copies > 1")


def reject_trend(classified_files_df: DataFrame) -> DataFrame:
    """Count duplicate and rejected Bronze files per ingestion date.

    The unpartitioned window processes only one row per date.
    """
    reason = F.col("reason")
    daily_counts_df = classified_files_df.groupBy(
        extract_ingestion_date("file_path").alias("ingestion_date")
    ).agg(
        F.count("*").alias("files"),
        F.count_if(reason == "unreadable").alias("unreadable"),
        F.count_if(reason == "duplicate").alias("duplicates"),
        F.count_if(reason == "required").alias("missing_required"),
        F.count_if(reason.isNull()).alias("silver_rows"),
    )
    return (
        daily_counts_df.filter("ingestion_date IS NOT NULL")
        .withColumn(
            "reject_pct",
            percent(F.col("unreadable") + F.col("missing_required"), F.col("files")),
        )
        .withColumn(
            "previous_reject_pct",
            F.lag("reject_pct").over(Window.orderBy("ingestion_date")),
        )
    )


def latency_by_day(events_df: DataFrame) -> DataFrame:
    """Compute mean, exact median and maximum latency in seconds per ingestion day and source.

    `source_lag` measures event time to ingestion, and `processing_lag` measures ingestion to Bronze.
    """
    group_cols = ["ingestion_day", "source"]
    lag_cols = ["source_lag", "processing_lag"]
    lags_df = events_df.select(
        utc_date("ingestion_time").alias("ingestion_day"),
        "source",
        seconds_between("event_time", "ingestion_time").alias("source_lag"),
        seconds_between("ingestion_time", "processed_time").alias("processing_lag"),
    )
    lags_df = materialize(lags_df)
    stats_df = lags_df.groupBy(group_cols).agg(
        F.count("*").alias("events"),
        F.count("processing_lag").alias("processed_events"),
        *(F.avg(lag).alias(f"{lag}_mean") for lag in lag_cols),
        *(F.max(lag).alias(f"{lag}_max") for lag in lag_cols),
    )
    quantiles_df = exact_quantiles(
        lags_df.unpivot(group_cols, lag_cols, "lag", "seconds"),
        [*group_cols, "lag"],
        "seconds",
        0.5,
    )
    medians_df = quantiles_df.groupBy(group_cols).agg(
        *(
            F.max(F.when(F.col("lag") == lag, F.col("quantile"))).alias(f"{lag}_median")
            for lag in lag_cols
        )
    )
    stat_cols = (
        f"{lag}_{stat}" for lag in lag_cols for stat in ("mean", "median", "max")
    )
    return stats_df.join(medians_df, group_cols).select(
        *group_cols, "events", "processed_events", *stat_cols
    )
