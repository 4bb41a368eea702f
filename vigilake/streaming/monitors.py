"""Streaming aggregations that maintain small monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.functions.clock import utc_hour
from vigilake.functions.measures import percent
from vigilake.sources.tables import Snapshot, commit
from vigilake.streaming.feeds import ARRIVAL_ORDER, CARE_FEED, Feed
from vigilake.streaming.first_deliveries import (
    extract_first_deliveries,
    with_delivery_totals,
)
from vigilake.streaming.logs import Log
from vigilake.streaming.runner import run_batches


def monitor_quarantine(
    spark: SparkSession, log: Log, feed: Feed, output: str, every: str | None = None
) -> None:
    """Maintain `hourly_rejects`: the percentage of each hour's messages rejected, by error type.

    There is no watermark, so late data is never dropped; the state is only a few rows per hour.
    """

    def write_rejection_rates(counts: DataFrame, _: int) -> None:
        with_totals = counts.withColumn(
            "messages", F.sum("rejected").over(Window.partitionBy("hour_start"))
        )
        rates = with_totals.withColumn(
            "rejected_pct", percent(F.col("rejected"), F.col("messages"))
        )
        with commit(counts.sparkSession, output) as txn:
            txn.replace("hourly_rejects", rates.filter("fault IS NOT NULL"))

    progress_dir = f"{output}/progress"
    messages = feed.inspect(log.stream(spark, feed, "earliest", progress_dir))
    grouped = messages.groupBy(
        utc_hour("received_at").alias("hour_start"),
        F.substring_index("reason", ":", 1).alias("fault"),
    )
    run_batches(
        grouped.agg(F.count("*").alias("rejected")),
        "complete",
        write_rejection_rates,
        progress_dir,
        every,
    )


def summarise_care_events(
    spark: SparkSession,
    log: Log,
    output: str,
    every: str | None = None,
    feed: Feed = CARE_FEED,
) -> None:
    """Maintain `summary`: accepted care event counts by type and region, using each event ID's first delivery."""
    group_cols = ["event_type", "region"]

    def update_summary(batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(batch.sparkSession, output)
        if snapshot.has_batch(batch_id):
            # Evaluating the batch commits the state store, which a retry must do even if it writes nothing.
            batch.count()
            return
        counts = extract_first_deliveries(batch, group_cols).withColumn(
            "event_count", F.lit(1)
        )
        if "summary" in snapshot:
            counts = counts.unionByName(snapshot.read("summary"))
        with commit(batch.sparkSession, output, batch_id=batch_id) as txn:
            txn.replace(
                "summary",
                counts.groupBy(group_cols).agg(
                    F.sum("event_count").alias("event_count")
                ),
            )

    progress_dir = f"{output}/progress"
    messages = feed.inspect(log.stream(spark, feed, "earliest", progress_dir))
    projected = messages.select(*ARRIVAL_ORDER, "event_id", "reason", *group_cols)
    run_batches(
        with_delivery_totals(projected), "update", update_summary, progress_dir, every
    )
