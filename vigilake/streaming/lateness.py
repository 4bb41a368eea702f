"""Flag late events: those older than an event already accepted on the same log partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.clock import MICROS_PER_SECOND, micros_between, micros_to_units
from vigilake.functions.parsing import read_time
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.streaming.feeds import ARRIVAL_ORDER


def flag_late_events(accepted: DataFrame, max_event_times: DataFrame) -> DataFrame:
    """Flag accepted events older than the maximum preceding event time on their partition. Late events are kept.

    `max_event_times` holds the `newest_event_time` per `log_partition` from previous batches. Times are compared
    as instants; an unparseable time is never late and does not affect the maximum. Each log partition is processed
    in parallel blocks, so a skewed partition does not end up in a single task.
    """
    events = accepted.select(
        *ARRIVAL_ORDER,
        "ingestion_date",
        "event_id",
        read_time("event_time").alias("event_time"),
    )
    flagged = with_preceding_aggregates(
        events, ["log_partition"], ARRIVAL_ORDER, maxima={"newest_before": "event_time"}
    )
    running_max = F.greatest("newest_before", "newest_event_time")
    flagged = flagged.join(max_event_times, "log_partition", "left").withColumn(
        "newest_before", running_max
    )
    micros_late = F.greatest(micros_between("event_time", "newest_before"), F.lit(0))
    lateness = (micros_late > 0).alias("is_late"), micros_to_units(
        micros_late, MICROS_PER_SECOND
    ).alias("seconds_late")
    return flagged.select(*events.columns, "newest_before", *lateness)
