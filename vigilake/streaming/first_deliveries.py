"""Deduplicate events across micro-batches, keeping the first delivery in arrival order.

`dropDuplicates` keeps an arbitrary row within a batch and does not expose the dropped rows. Instead, the state
store here only tracks a delivery count per event ID. An ID is new if and only if all its deliveries so far are in
the current batch, in which case the earliest one is kept. Both steps are aggregations, so hot keys benefit from
map-side partial aggregation, and the cost per batch does not grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.streaming.feeds import ARRIVAL_ORDER


def with_delivery_totals(messages: DataFrame) -> DataFrame:
    """Union inspected messages with a running `deliveries` count row per valid event ID. Requires update mode."""
    totals = (
        messages.filter("reason IS NULL")
        .groupBy("event_id")
        .agg(F.count("*").alias("deliveries"))
    )
    return messages.unionByName(totals, allowMissingColumns=True)


def extract_messages(batch: DataFrame) -> DataFrame:
    """Return the message rows of a `with_delivery_totals` batch, excluding the count rows."""
    return batch.filter("deliveries IS NULL").drop("deliveries")


def extract_first_deliveries(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of the earliest valid message for each event ID first seen in this batch."""
    is_message = F.col("deliveries").isNull()
    valid = batch.filter("reason IS NULL")
    per_id = valid.groupBy("event_id").agg(
        (F.count_if(is_message) == F.max("deliveries")).alias("is_new"),
        F.min_by(
            F.struct(*columns), F.when(is_message, F.struct(*ARRIVAL_ORDER))
        ).alias("earliest"),
    )
    return per_id.filter("is_new").select("earliest.*")
