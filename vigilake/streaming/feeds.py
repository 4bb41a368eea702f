"""Event feed definitions with a common interface, so one consumer can process any of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vigilake.care.events import check_care_events, check_care_messages
from vigilake.functions.clock import current_timestamp_iso, utc_date
from vigilake.operators.dedup import keep_first
from vigilake.schemas import (
    CARE_EVENTS_SCHEMA,
    CARE_FIELDS,
    EVENT_LOG_SCHEMA,
    LOG_POSITION_FIELDS,
)
from vigilake.surveillance.validation import check_envelopes

ARRIVAL_ORDER = ("received_at", *LOG_POSITION_FIELDS)


@dataclass(frozen=True)
class Feed:
    """The schema and validation for one type of log message.

    `arrival` names the log's arrival timestamp column. `check` validates messages, adding `reason` and
    `parsed`. `body` names the string columns in its output that hold the message content.
    """

    name: str
    schema: StructType
    arrival: str
    check: Callable[[DataFrame], DataFrame]
    body: Sequence[str]

    def __str__(self) -> str:
        return self.name

    def inspect(self, log_df: DataFrame) -> DataFrame:
        """Apply stateless, per-message validation to a streaming or batch DataFrame."""
        validated_df = self.check(log_df).withColumnRenamed(self.arrival, "received_at")
        ingestion_date = utc_date("received_at").alias("ingestion_date")
        return validated_df.select(
            *ARRIVAL_ORDER, ingestion_date, "reason", "parsed", *self.body
        )

    def accepted(self, log_df: DataFrame) -> DataFrame:
        """Return the first valid message per event id: the batch equivalent of what a consumer accepts."""
        valid_df = (
            self.inspect(log_df)
            .filter("reason IS NULL")
            .select(*ARRIVAL_ORDER, *self.body)
        )
        return keep_first(valid_df, ["event_id"], ARRIVAL_ORDER).withColumn(
            "processed_time", current_timestamp_iso()
        )


WEEKLY_FEED = Feed(
    "event_log",
    EVENT_LOG_SCHEMA,
    "enqueued_at",
    check_envelopes,
    ("event_id", "event_time", "raw_payload"),
)
CARE_FEED = Feed(
    "care_events", CARE_EVENTS_SCHEMA, "received_at", check_care_events, CARE_FIELDS
)
CARE_MESSAGE_FEED = Feed(
    "care_messages",
    EVENT_LOG_SCHEMA,
    "enqueued_at",
    check_care_messages,
    (*CARE_FIELDS, "raw_payload"),
)


def feed_named(name: str) -> Feed:
    """Look up a feed by name: `event_log`, `care_messages` (JSON) or `care_events` (decoded)."""
    for feed in (WEEKLY_FEED, CARE_MESSAGE_FEED, CARE_FEED):
        if feed.name == name:
            return feed
    raise ValueError(f"There is no feed named {name!r}")
