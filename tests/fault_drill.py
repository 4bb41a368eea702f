"""Fault injection for replays, to verify that a consumer handles late, duplicate and malformed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.schemas import ENVELOPE_SCHEMA
from vigilake.surveillance.envelopes import serialize_message_value

# Message kinds, in send order.
WAVES = ["on_time", "late", "duplicate", "malformed"]
FAULT_FRACTION = 0.01


def inject_faults(envelopes: DataFrame, fraction: float = FAULT_FRACTION) -> DataFrame:
    """Convert envelopes to log messages with injected faults, to be sent in order of `wave`, then `event_time`.

    The given fraction of events is delayed until after the on-time events, then sent twice. An equal fraction is
    followed by a malformed copy with a distinct ID and no event time. Selection depends only on the event ID, so
    runs are reproducible.
    """
    normalized_hash = F.expr(
        "double(conv(left(sha2(event_id, 256), 8), 16, 10)) / pow(16, 8)"
    )
    kinds = (
        F.when(normalized_hash < fraction, F.lit(["late", "duplicate"]))
        .when(normalized_hash < 2 * fraction, F.lit(["on_time", "malformed"]))
        .otherwise(F.lit(["on_time"]))
    )
    is_malformed = F.col("kind") == "malformed"
    event_id = F.when(
        is_malformed, F.concat("event_id", F.lit("-malformed"))
    ).otherwise(F.col("event_id"))
    messages = envelopes.withColumn("kind", F.explode(kinds)).withColumn(
        "event_id", event_id
    )
    malformed_value = serialize_message_value(
        *(name for name in ENVELOPE_SCHEMA.names if name != "event_time")
    )
    return messages.select(
        F.array_position(F.lit(WAVES), F.col("kind")).cast("int").alias("wave"),
        "kind",
        "event_time",
        F.col("event_id").cast("binary").alias("msg_key"),
        F.when(is_malformed, malformed_value)
        .otherwise(serialize_message_value(*ENVELOPE_SCHEMA.names))
        .alias("msg_value"),
    )
