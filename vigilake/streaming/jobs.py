"""Jobs that produce messages, consume a log and reprocess quarantined events. Each returns summary counts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vigilake.jobs import Summary, job
from vigilake.sources.tables import read_table
from vigilake.streaming.consumer import Consumer
from vigilake.streaming.feeds import WEEKLY_FEED, Feed
from vigilake.streaming.layers import LandingLayers
from vigilake.streaming.logs import KafkaLog, Log
from vigilake.streaming.recovery import reprocess_quarantine


@job
def send_messages(spark: SparkSession, outbox: str, topic: str) -> Summary:
    """Send the published messages to a topic, given as `kafka://servers/topic`."""
    messages = read_table(spark, outbox, "messages")
    KafkaLog.from_url(topic).send(messages)
    return {"sent": messages.count()}


@job
def consume_log(
    spark: SparkSession,
    log: Log,
    feed: Feed,
    landing: str,
    group: str = "default",
    start: str = "earliest",
    every: str | None = None,
) -> Summary:
    """Consume a log into RAW, quarantine and Bronze, and return the consumer group's cumulative counts."""
    consumer = Consumer(spark, log, feed, landing, group, start)
    consumer.run(every)
    return consumer.counters().first().asDict()


@job
def recover_events(
    spark: SparkSession, landing: str, group: str = "default"
) -> Summary:
    """Add a consumer group's repairable quarantined events to Bronze, and return counts by resolution."""
    resolved = reprocess_quarantine(
        LandingLayers(spark, f"{landing}/{group}", WEEKLY_FEED)
    )
    return dict(resolved.groupBy("resolution").count().collect())
