"""Queries that run data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from vigilake.ml.features import build_features
from vigilake.plans.stages import run_branches
from vigilake.quality import (
    ingestion,
    page_audits,
    report_audits,
    schema_drift,
    source_audits,
)
from vigilake.quality.published import validate_lake
from vigilake.quality.rules import check_rules
from vigilake.reports.queries import lake_with_silver
from vigilake.reports.silver import CHILD_LISTS, TABLES, events_with_names
from vigilake.sources.extracts import (
    get_extract_location,
    read_json_extract,
    read_extract,
)
from vigilake.sources.json_files import read_json_files
from vigilake.sources.lake import Lake, create_temp_lake
from vigilake.sources.tables import Snapshot, read_table, write_table
from vigilake.streaming.consumer import Consumer
from vigilake.streaming.feeds import WEEKLY_FEED
from vigilake.streaming.logs import FolderLog
from vigilake.streaming.queries import create_backlog
from vigilake.surveillance.incremental import append_to_silver
from vigilake.surveillance.queries import (
    read_accepted_messages,
    all_events,
    read_archived_files,
)
from vigilake.surveillance.silver import classify_files, build_silver_events


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into Silver and reconcile record counts per partition. Raise on any mismatch."""
    backlog = create_backlog(spark, data_dir, WEEKLY_FEED)
    lake = create_temp_lake(spark)

    def write_silver_batch(accepted_df: DataFrame, batch_id: int) -> None:
        append_to_silver(accepted_df, lake.surveillance_silver, batch_id)

    consumer = Consumer(
        spark,
        FolderLog(backlog.location),
        WEEKLY_FEED,
        lake.surveillance_landing,
        on_accepted=write_silver_batch,
    )
    backlog.drain(consumer.run)
    log_df = read_extract(spark, data_dir, "event_log")
    silver = Snapshot(spark, lake.surveillance_silver)
    counts_df = write_table(
        ingestion.reconcile_layers(log_df, consumer, silver),
        lake.quality,
        "reconciliation",
    )
    ingestion.require_reconciled(counts_df)
    return counts_df


def child_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the reaction and drug tables against the report and feature tables."""
    lake = lake_with_silver(spark, data_dir)
    build_features(spark, lake.report_silver, lake.features)
    silver = Snapshot(spark, lake.report_silver)
    return report_audits.check_referential_integrity(
        children={child.table: silver.read(child.table) for child in CHILD_LISTS},
        parents={
            "events": silver.read("events"),
            "features": read_table(spark, lake.features, "features"),
        },
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source periods missing from Bronze per state, and write their IDs for the next delivery."""
    source_df = read_extract(spark, data_dir, "weekly_counts")
    location = create_temp_lake(spark).quality
    source_audits.publish_delivery_gaps(
        source_df, read_accepted_messages(spark, data_dir), location
    )
    return read_table(spark, location, "gaps")


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source-to-ingestion and ingestion-to-Bronze latency of archived events per day and source."""
    return ingestion.latency_by_day(
        build_silver_events(read_archived_files(spark, data_dir))
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs duplicated within the RAW or Bronze directories."""
    raw_files_df = read_json_files(
        spark, get_extract_location(data_dir, "care_raw_files")
    )
    return ingestion.find_cross_file_duplicates(
        raw_files_df, read_archived_files(spark, data_dir)
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate counts and reject rates of Bronze files by ingestion date."""
    return ingestion.reject_trend(classify_files(read_archived_files(spark, data_dir)))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data freshness and reporting gaps per state across the archive and the event log."""
    return source_audits.compute_freshness(all_events(spark, data_dir))


def surveillance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods restated by the source, with the change in new cases."""
    return source_audits.find_restated_periods(
        read_extract(spark, data_dir, "weekly_counts")
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each source column that casting would silently convert to null."""
    weekly_failures_df, report_failures_df = (
        source_audits.count_cast_failures(
            read_extract(spark, data_dir, name), name, parsers
        )
        for name, parsers in source_audits.COLUMN_PARSERS.items()
    )
    return weekly_failures_df.unionByName(report_failures_df)


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field names and types in event log envelopes and check them against the expected schema."""
    return schema_drift.profile_envelope_fields(
        read_json_extract(spark, data_dir, "event_log")
    )


def report_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field names and types in fetched reports, including when each first appeared."""
    return schema_drift.profile_report_fields(
        read_json_extract(spark, data_dir, "report_pages")
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated fetch for missing pages and missing or duplicate reports."""
    return page_audits.check_run_completeness(
        read_json_extract(spark, data_dir, "report_pages")
    )


def report_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate report IDs that would fail a strict Bronze load."""
    return page_audits.find_invalid_report_ids(
        read_json_extract(spark, data_dir, "report_pages")
    )


def report_bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct IDs and missing required values in the archived reports."""
    return report_audits.inspect_bronze(
        spark, get_extract_location(data_dir, "report_archive")
    )


def report_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of archived reports by seriousness code, country and model target."""
    return report_audits.value_distribution(
        read_extract(spark, data_dir, "report_archive")
    )


def report_cardinality_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of drugs, reactions and senders, per country and overall."""
    return report_audits.estimate_cardinality(
        events_with_names(read_json_extract(spark, data_dir, "report_archive"))
    )


def refiled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate cases archived under multiple report IDs."""
    return report_audits.find_duplicate_cases(
        read_extract(spark, data_dir, "report_archive")
    )
