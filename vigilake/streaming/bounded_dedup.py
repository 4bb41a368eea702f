"""Streaming deduplication that uses a watermark to expire event ids and keep state bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import MICROS_PER_SECOND, micros_between, micros_to_units
from vigilake.schemas import LOG_POSITION_FIELDS
from vigilake.streaming.feeds import ARRIVAL_ORDER, Feed
from vigilake.streaming.logs import Log
from vigilake.streaming.runner import run_stream

NUM_SALT_BUCKETS = 64


def pass_unique_events(
    spark: SparkSession,
    log: Log,
    feed: Feed,
    output: str,
    memory: str = "24 hours",
    every: str | None = None,
) -> None:
    """Append valid events to `<output>/events`, dropping duplicates for at least the watermark delay `memory`.

    The watermark uses arrival time, so an old or unparseable event time never causes an event to be dropped.
    Events are first deduplicated within salt buckets to limit skew, so a hot key sends few rows to its final task.
    """
    checkpoint_dir = f"{output}/progress"
    valid_df = feed.inspect(log.stream(spark, feed, "earliest", checkpoint_dir)).filter(
        "reason IS NULL"
    )
    deduped_df = (
        valid_df.select(
            *ARRIVAL_ORDER,
            *feed.body,
            F.pmod(F.hash(*LOG_POSITION_FIELDS), F.lit(NUM_SALT_BUCKETS)).alias("salt"),
        )
        # The initial watermark is the Unix epoch, so rows timestamped at or before it would be dropped.
        .withColumn("clock", F.greatest("received_at", F.timestamp_seconds(F.lit(1))))
        .withWatermark("clock", memory)
        .dropDuplicatesWithinWatermark(["event_id", "salt"])
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop("salt", "clock")
    )
    run_stream(
        spark,
        deduped_df.writeStream.format("parquet").option("path", f"{output}/events"),
        checkpoint_dir,
        every,
    )


def audit_deduplication(valid_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return each event id's delivery count, seconds between first and last delivery, and output row count."""
    combined_df = valid_df.select("event_id", "received_at").unionByName(
        deduped_df.select("event_id"), True
    )
    return combined_df.groupBy("event_id").agg(
        F.count("received_at").alias("deliveries"),
        micros_to_units(
            micros_between(F.min("received_at"), F.max("received_at")),
            MICROS_PER_SECOND,
        ).alias("span_seconds"),
        F.count_if(F.isnull("received_at")).alias("passed"),
    )
