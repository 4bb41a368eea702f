"""Run the surveillance jobs end to end on a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.schemas import ENVELOPE_STRING_FIELDS
from vigilake.sources.extracts import get_extract_location, read_json_extract
from vigilake.sources.json_files import read_json_files
from vigilake.sources.lake import Lake, create_temp_lake
from vigilake.sources.tables import LOAD, Snapshot, read_table, write_table
from vigilake.sources.workspace import new_scratch_location
from vigilake.streaming.feeds import WEEKLY_FEED
from vigilake.surveillance.compaction import compact_bronze
from vigilake.surveillance.envelopes import from_messages, publish_events
from vigilake.surveillance.gold import GRAIN, build_gold, build_period_facts
from vigilake.surveillance.incremental import (
    merge_into_silver,
    preview_silver_merge,
    refresh_gold,
)
from vigilake.surveillance.lineage import build_lineage
from vigilake.surveillance.silver import (
    build_silver,
    classify_files,
    filter_rejected_files,
    build_silver_events,
)


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived Bronze event files."""
    return read_json_files(spark, get_extract_location(data_dir, "event_archive"))


def archived_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold facts from the archive without writing any layer."""
    return build_period_facts(build_silver_events(read_archived_files(spark, data_dir)))


def read_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored event log and return the messages a consumer would accept."""
    return WEEKLY_FEED.accepted(read_json_extract(spark, data_dir, "event_log"))


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Silver events from both the archive and the log without writing any layer."""
    return preview_silver_merge(
        build_silver_events(read_archived_files(spark, data_dir)),
        read_accepted_messages(spark, data_dir),
    )


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_temp_lake(spark)
    build_silver(
        spark, get_extract_location(data_dir, "event_archive"), lake.surveillance_silver
    )
    return lake


def published_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly records as log messages and return their envelopes."""
    outbox = new_scratch_location(spark, "outbox")
    publish_events(spark, get_extract_location(data_dir, "weekly_counts"), outbox)
    return from_messages(read_table(spark, outbox, "messages")).select(
        *ENVELOPE_STRING_FIELDS, "payload.*"
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the archived Bronze files and return one typed row per event ID."""
    return read_table(
        spark, _create_lake_with_silver(spark, data_dir).surveillance_silver, "events"
    )


def get_silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archived Bronze files rejected from Silver, with their rejection reasons."""
    rejects = filter_rejected_files(
        classify_files(read_archived_files(spark, data_dir))
    )
    return write_table(rejects, create_temp_lake(spark).surveillance_silver, "rejects")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the persisted Silver table and return the facts per state and period."""
    lake = _create_lake_with_silver(spark, data_dir)
    build_gold(spark, lake.surveillance_silver, lake.surveillance_gold)
    return read_table(spark, lake.surveillance_gold, "facts")


def run_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted log events and return Silver, with `origin` marking each row as `stored` or `inserted`."""
    silver = _create_lake_with_silver(spark, data_dir).surveillance_silver
    pre_merge_version = Snapshot(spark, silver).version
    merge_into_silver(read_accepted_messages(spark, data_dir), silver)
    origin = F.when(F.col(LOAD) > pre_merge_version, "inserted").otherwise("stored")
    return (
        Snapshot(spark, silver)
        .read_folders("events")
        .withColumn("origin", origin)
        .drop("processed_time", LOAD)
    )


def run_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold after a Silver merge and return the facts, with each period's change type in `row_change`."""
    lake = _create_lake_with_silver(spark, data_dir)
    build_gold(spark, lake.surveillance_silver, lake.surveillance_gold)
    merge_into_silver(read_accepted_messages(spark, data_dir), lake.surveillance_silver)
    refresh_gold(spark, lake.surveillance_silver, lake.surveillance_gold)
    gold_snapshot = Snapshot(spark, lake.surveillance_gold)
    changes = gold_snapshot.read("changes").select(*GRAIN, "row_change")
    return (
        gold_snapshot.read("facts")
        .join(changes, GRAIN, "left")
        .fillna("kept", "row_change")
    )


def run_bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived files into Parquet and return each with the SHA-256 hash of its stored content."""
    compacted_path = new_scratch_location(spark, "packed")
    compact_bronze(
        spark, get_extract_location(data_dir, "event_archive"), compacted_path
    )
    files = Snapshot(spark, compacted_path).read_folders("files")
    return files.withColumn("content_sha256", F.sha2("json_content", 256)).drop(
        "json_content"
    )


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver event's archived files and log messages, with their Gold fact and `is_counted` flag."""
    bronze, log = (
        get_extract_location(data_dir, name) for name in ("event_archive", "event_log")
    )
    output = create_temp_lake(spark).lineage
    build_lineage(spark, bronze, log, output)
    return read_table(spark, output, "lineage")
