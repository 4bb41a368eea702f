"""Run the streaming jobs against the stored logs in a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import utc_date
from vigilake.functions.strict_json import read_json
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import ENVELOPE_SCHEMA, LOG_POSITION_FIELDS, REPORT_PAGES_SCHEMA
from vigilake.sources.extracts import (
    get_extract_location,
    read_json_extract,
    read_extract,
)
from vigilake.sources.tables import read_table
from vigilake.sources.workspace import new_scratch_location
from vigilake.streaming.backlog import Backlog
from vigilake.streaming.bounded_dedup import pass_unique_events, audit_deduplication
from vigilake.streaming.consumer import Consumer
from vigilake.streaming.feeds import CARE_FEED, WEEKLY_FEED, Feed
from vigilake.streaming.layers import LandingLayers
from vigilake.streaming.logs import FolderLog
from vigilake.streaming.monitors import monitor_quarantine, summarise_care_events
from vigilake.streaming.page_loader import load_pages
from vigilake.streaming.recovery import reprocess_quarantine

OUTCOME_COLUMNS = (*LOG_POSITION_FIELDS, "outcome", "reason", "event_id")


def create_backlog(
    spark: SparkSession, data_dir: str, feed: Feed, min_slices: int = 1
) -> Backlog:
    """Create a backlog that replays a feed's stored log in arrival order."""
    order_by = (feed.arrival, *LOG_POSITION_FIELDS)
    return Backlog.of_table(
        spark,
        get_extract_location(data_dir, feed.name),
        feed.schema,
        order_by,
        min_slices,
    )


def consume_feed(spark: SparkSession, data_dir: str, feed: Feed) -> Consumer:
    """Run a new consumer over a feed's entire stored log, and return the consumer."""
    backlog = create_backlog(spark, data_dir, feed)
    consumer = Consumer(
        spark, FolderLog(backlog.location), feed, new_scratch_location(spark, "landing")
    )
    backlog.drain(consumer.run)
    return consumer


def ingest_surveillance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event log and return each message's outcome: accepted, duplicate or quarantined."""
    return _get_envelope_outcomes(consume_feed(spark, data_dir, WEEKLY_FEED).layers)


def _get_envelope_outcomes(layers: LandingLayers) -> DataFrame:
    valid_event_id = F.when(F.col("reason").isNull(), F.col("event_id"))
    return (
        layers.outcomes()
        .withColumn("event_id", valid_event_id)
        .select(*OUTCOME_COLUMNS)
    )


def ingest_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after one consumer stops partway through the log and a new one resumes from its checkpoint."""
    backlog = create_backlog(spark, data_dir, WEEKLY_FEED, min_slices=2)
    landing = new_scratch_location(spark, "landing")

    def create_consumer() -> Consumer:
        return Consumer(spark, FolderLog(backlog.location), WEEKLY_FEED, landing)

    backlog.drain(lambda: create_consumer().run())
    bronze = create_consumer().layers.bronze.read()
    return with_columns_evaluated_once(
        bronze, envelope=read_json("raw_payload", ENVELOPE_SCHEMA)
    ).select(
        "event_id",
        *LOG_POSITION_FIELDS,
        "ingestion_date",
        "event_time",
        *(
            f"envelope.{name}"
            for name in ("ingestion_time", "source", "source_dataset_id")
        ),
        *(f"envelope.payload.{name}" for name in ("state", "new_cases")),
        "processed_time",
    )


def ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes for a consumer group that starts from the latest offsets just before the log's last day."""
    log = read_json_extract(spark, data_dir, "event_log")
    last_day = log.agg(utc_date(F.max("enqueued_at"))).scalar()
    backlog = Backlog(log, (utc_date("enqueued_at") == last_day).cast("int"), 2)
    landing = new_scratch_location(spark, "landing")
    consumer = Consumer(
        spark,
        FolderLog(backlog.location),
        WEEKLY_FEED,
        landing,
        group="newcomer",
        start="latest",
    )
    backlog.drain(consumer.run)
    return _get_envelope_outcomes(consumer.layers)


def get_event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted event with its lateness and the maximum preceding event time on its partition."""
    return (
        consume_feed(spark, data_dir, WEEKLY_FEED)
        .layers.arrivals.read()
        .drop("received_at", "ingestion_date")
    )


def get_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's daily counts of raw, accepted, duplicate, quarantined and late messages."""
    return consume_feed(spark, data_dir, WEEKLY_FEED).counters("ingestion_date")


def raw_landing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to RAW and return statistics for each partition."""
    layers = LandingLayers(spark, new_scratch_location(spark, "landing"), WEEKLY_FEED)
    layers.land_raw(
        WEEKLY_FEED.inspect(read_json_extract(spark, data_dir, "event_log"))
    )
    return layers.raw_folders()


def get_quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's quarantined messages with their rejection reason and original content."""
    layers = LandingLayers(spark, new_scratch_location(spark, "landing"), WEEKLY_FEED)
    layers.land_quarantine(
        WEEKLY_FEED.inspect(read_json_extract(spark, data_dir, "event_log"))
    )
    columns = (
        *LOG_POSITION_FIELDS,
        "ingestion_date",
        "reason",
        "parsed",
        "event_id",
        "raw_payload",
    )
    return layers.quarantine.read().select(*columns)


def ingest_and_reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event log, recover repairable events and return one row per quarantined message."""
    return reprocess_quarantine(consume_feed(spark, data_dir, WEEKLY_FEED).layers)


def quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rejection rates by error type."""
    backlog = create_backlog(spark, data_dir, WEEKLY_FEED)
    output = new_scratch_location(spark, "monitor")
    backlog.drain(
        lambda: monitor_quarantine(
            spark, FolderLog(backlog.location), WEEKLY_FEED, output
        )
    )
    return read_table(spark, output, "hourly_rejects")


def care_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the care feed and return each message's outcome: accepted, duplicate or quarantined."""
    outcomes = consume_feed(spark, data_dir, CARE_FEED).layers.outcomes()
    return outcomes.select(
        *LOG_POSITION_FIELDS, "event_id", "status", "outcome", "reason"
    )


def care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of accepted care events by event type and region."""
    backlog = create_backlog(spark, data_dir, CARE_FEED)
    output = new_scratch_location(spark, "summary")
    backlog.drain(
        lambda: summarise_care_events(spark, FolderLog(backlog.location), output)
    )
    return read_table(spark, output, "summary")


def audit_bounded_care_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the care feed with 24-hour state retention, and return input and output counts per event ID."""
    backlog = create_backlog(spark, data_dir, CARE_FEED)
    output = new_scratch_location(spark, "unique")
    backlog.drain(
        lambda: pass_unique_events(
            spark, FolderLog(backlog.location), CARE_FEED, output
        )
    )
    valid = CARE_FEED.inspect(read_extract(spark, data_dir, "care_events")).filter(
        "reason IS NULL"
    )
    return audit_deduplication(
        valid, spark.read.schema("event_id string").parquet(f"{output}/events")
    )


def build_report_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report pages as a stream and return the daily ledger."""
    pages = get_extract_location(data_dir, "report_pages")
    backlog = Backlog.of_table(
        spark, pages, REPORT_PAGES_SCHEMA, ["fetched_at", "page_id"]
    )
    archive = get_extract_location(data_dir, "report_archive")
    output = new_scratch_location(spark, "pages")
    backlog.drain(lambda: load_pages(spark, backlog.location, archive, output))
    return read_table(spark, output, "ledger")
