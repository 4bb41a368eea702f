"""Streaming pipeline that updates the Gold surveillance table from the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.jobs import Summary, job
from vigilake.plans.stages import Stage, run_stages
from vigilake.quality.ingestion import reconcile_layers, require_reconciled
from vigilake.sources.lake import Lake
from vigilake.sources.tables import Snapshot, read_table
from vigilake.streaming.consumer import Consumer
from vigilake.streaming.feeds import WEEKLY_FEED
from vigilake.streaming.layers import LandingLayers
from vigilake.streaming.logs import FolderLog, Log
from vigilake.surveillance.envelopes import append_to_log
from vigilake.surveillance.incremental import (
    append_to_silver,
    merge_into_silver,
    refresh_gold,
)


def create_gold_consumer(spark: SparkSession, log: Log, lake: Lake) -> Consumer:
    """Create a consumer that appends each micro-batch to Silver and refreshes Gold.

    Each layer checkpoints its own progress, so the job can safely be stopped between any two layers.
    """

    def process_batch(accepted_df: DataFrame, batch_id: int) -> None:
        append_to_silver(accepted_df, lake.surveillance_silver, batch_id)
        refresh_gold(
            accepted_df.sparkSession, lake.surveillance_silver, lake.surveillance_gold
        )

    return Consumer(
        spark, log, WEEKLY_FEED, lake.surveillance_landing, on_accepted=process_batch
    )


@job
def stream_to_gold(
    spark: SparkSession, log: Log, root: str, every: str | None = None
) -> Summary:
    """Stream the log through Bronze and Silver into the lake's Gold table, resuming from the last checkpoint."""
    consumer = create_gold_consumer(spark, log, Lake(root))
    consumer.run(every)
    return consumer.counters().first().asDict()


def extract_to_gold(spark: SparkSession, source: str, root: str) -> Summary:
    """Load the weekly extract through the lake's log, RAW, Bronze and Silver into Gold, and reconcile the counts.

    An unchanged extract is not republished. For a changed extract, only new events are applied.
    """
    lake = Lake(root)
    publish_stage = Stage(
        "surveillance_log", append_to_log, [source], lake.surveillance_log
    )
    publish_summary = run_stages(spark, [publish_stage], lake.progress)[
        publish_stage.name
    ]
    consumer = create_gold_consumer(
        spark, FolderLog(f"{lake.surveillance_log}/messages"), lake
    )
    consumer.run()
    messages_df = read_table(spark, lake.surveillance_log, "messages")
    silver_snapshot = Snapshot(spark, lake.surveillance_silver)
    require_reconciled(reconcile_layers(messages_df, consumer, silver_snapshot))
    counts = consumer.counters().first().asDict()
    return {
        "source_records": publish_summary["messages"] + publish_summary["rejects"],
        "unkeyed_records": publish_summary["rejects"],
        **counts,
    }


def merge_bronze(
    spark: SparkSession, landing: str, silver: str, group: str = "default"
) -> Summary:
    """Merge a consumer group's Bronze events, including recovered events, into the Silver table."""
    return merge_into_silver(
        LandingLayers(spark, f"{landing}/{group}", WEEKLY_FEED).bronze.read(), silver
    )
