"""Exactly-once log consumer that validates, lands, deduplicates and counts messages, and flags late events."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import current_timestamp_iso
from vigilake.functions.measures import total
from vigilake.operators.shaping import union_all
from vigilake.schemas import typed_schema
from vigilake.sources.tables import StagedSnapshot, Snapshot, commit
from vigilake.sources.workspace import cached, create_literal_df, run_concurrently
from vigilake.streaming.feeds import ARRIVAL_ORDER, Feed
from vigilake.streaming.first_deliveries import (
    extract_first_deliveries,
    extract_messages,
    with_delivery_totals,
)
from vigilake.streaming.lateness import flag_late_events
from vigilake.streaming.layers import LandingLayers
from vigilake.streaming.logs import START_POSITIONS, Log
from vigilake.streaming.runner import run_batches

logger = logging.getLogger(__name__)

COUNTERS = (
    "messages",
    "raw_count",
    "accepted_count",
    "duplicate_count",
    "quarantine_count",
    "late_count",
)
RECOVERY_BATCH_ID = "recovered"

_COUNTS_SCHEMA = typed_schema(
    ingestion_date="date",
    log_partition="integer",
    **dict.fromkeys(COUNTERS, "long"),
    newest_event_time="timestamp",
)


def _read_stored_counts(ledger: Snapshot) -> DataFrame:
    return (
        ledger.read("counts")
        if "counts" in ledger
        else create_literal_df(ledger.spark, [], _COUNTS_SCHEMA)
    )


def _merge_batch_counts(
    stored_counts_df: DataFrame, messages_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Add a batch to the counts per date and log partition. Valid messages count as duplicates unless accepted."""
    group_cols = ("ingestion_date", "log_partition")
    received_df = messages_df.selectExpr(
        *group_cols,
        "1 AS messages",
        "int(parsed) AS raw_count",
        "int(reason IS NULL) AS duplicate_count",
        "int(reason IS NOT NULL) AS quarantine_count",
    )
    accepted_df = arrivals_df.selectExpr(
        *group_cols,
        "1 AS accepted_count",
        "-1 AS duplicate_count",
        "int(is_late) AS late_count",
        "event_time AS newest_event_time",
    )
    grouped = union_all([stored_counts_df, received_df, accepted_df]).groupBy(
        *group_cols
    )
    max_event_time = F.max("newest_event_time").alias("newest_event_time")
    return grouped.agg(*(total(name).alias(name) for name in COUNTERS), max_event_time)


def _record_batch(
    messages_df: DataFrame,
    accepted_df: DataFrame,
    batch_id: int,
    layers: LandingLayers,
    ledger: StagedSnapshot,
) -> None:
    """Flag late events using the ledger's max event time per log partition, then update the ledger's counts."""
    stored_counts_df = _read_stored_counts(ledger)
    max_times_df = stored_counts_df.groupBy("log_partition").agg(
        F.max("newest_event_time").alias("newest_event_time")
    )
    layers.arrivals.land(flag_late_events(accepted_df, max_times_df), batch_id)
    counts_df = _merge_batch_counts(
        stored_counts_df, messages_df, layers.arrivals.read(batch_id)
    )
    totals = Observation()
    ledger.replace(
        "counts",
        counts_df.observe(totals, *(F.sum(name).alias(name) for name in COUNTERS)),
    )
    logger.info("Consumed so far into %s: %s", layers.location, totals.get)


class Consumer:
    """Consumes a log into the landing layers under `<location>/<group>`.

    Each consumer group has its own checkpoint, state and output. `start` is the starting position for a new
    group; later runs resume from the checkpoint. `on_accepted` is called with each batch's Bronze rows and
    batch id before the batch is committed, and must be idempotent because batches can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Log,
        feed: Feed,
        location: str,
        group: str = "default",
        start: str = "earliest",
        on_accepted: Callable[
            [DataFrame, int], None
        ] = lambda accepted_df, batch_id: None,
    ) -> None:
        if start not in START_POSITIONS:
            raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
        self.spark = spark
        self.log = log
        self.feed = feed
        self.start = start
        self.on_accepted = on_accepted
        self.layers = LandingLayers(spark, f"{location}/{group}", feed)
        self._ledger = f"{self.layers.location}/ledger"

    def run(self, every: str | None = None) -> None:
        """Process all available messages and stop, or keep running at trigger interval `every`, e.g. `1 minute`."""
        checkpoint_dir = f"{self.layers.location}/progress"
        messages_df = self.feed.inspect(
            self.log.stream(self.spark, self.feed, self.start, checkpoint_dir)
        )
        run_batches(
            with_delivery_totals(messages_df),
            "update",
            self._consume,
            checkpoint_dir,
            every,
        )

    def counters(self, *by: str) -> DataFrame:
        """Return the running counts, overall or grouped by `ingestion_date`, `log_partition` or both."""
        counts_df = _read_stored_counts(Snapshot(self.spark, self._ledger))
        return counts_df.groupBy(*by).agg(
            *(total(name).alias(name) for name in COUNTERS)
        )

    def _consume(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        layers = LandingLayers(spark, self.layers.location, self.feed)
        messages_df = extract_messages(batch_df)
        # Caching evaluates the batch and commits the state store, which is required even when replaying a committed batch.
        with cached(batch_df):
            if Snapshot(spark, self._ledger).has_batch(batch_id) or batch_df.isEmpty():
                self.on_accepted(layers.bronze.read(batch_id), batch_id)
                return
            # The ledger commits after all other writes and marks the batch as complete.
            with commit(spark, self._ledger, batch_id=batch_id) as ledger:
                run_concurrently(
                    spark,
                    lambda: self._accept(batch_df, batch_id, layers, ledger),
                    lambda: layers.land_raw(messages_df, batch_id),
                    lambda: layers.land_quarantine(messages_df, batch_id),
                )

    def _accept(
        self,
        batch_df: DataFrame,
        batch_id: int,
        layers: LandingLayers,
        ledger: StagedSnapshot,
    ) -> None:
        deduped_df = extract_first_deliveries(
            batch_df, [*ARRIVAL_ORDER, "ingestion_date", *self.feed.body]
        )
        if layers.bronze.has_batch(RECOVERY_BATCH_ID):
            deduped_df = deduped_df.join(
                layers.bronze.read(RECOVERY_BATCH_ID), "event_id", "left_anti"
            )
        layers.bronze.land(
            layers.bronze.gathered(deduped_df).withColumn(
                "processed_time", current_timestamp_iso()
            ),
            batch_id,
        )
        accepted_df = layers.bronze.read(batch_id)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.on_accepted(accepted_df, batch_id),
            lambda: _record_batch(
                extract_messages(batch_df), accepted_df, batch_id, layers, ledger
            ),
        )
