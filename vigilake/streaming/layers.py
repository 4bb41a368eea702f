"""Landing tables for log messages.

raw         every message that parses as JSON, partitioned by ingestion date and log partition
quarantine  every rejected message, with its reason and original content, partitioned by ingestion date
bronze      the first valid message per event, partitioned by ingestion date; duplicates stay in RAW only
arrivals    the lateness flag and delay for each of those first messages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.schemas import typed_schema
from vigilake.sources.partitions import LandingTable
from vigilake.streaming.feeds import ARRIVAL_ORDER, Feed

_LOG_METADATA_TYPES = {
    "log_partition": "integer",
    "log_offset": "long",
    "received_at": "timestamp",
    "ingestion_date": "date",
}
_LATENESS_TYPES = {
    "event_id": "string",
    "event_time": "timestamp",
    "newest_before": "timestamp",
    "is_late": "boolean",
    "seconds_late": "long",
}


class LandingLayers:
    """The landing tables for one feed, stored under a common base path."""

    def __init__(self, spark: SparkSession, location: str, feed: Feed) -> None:
        def build_table(
            name: str, partition_cols: list[str], **column_types: str
        ) -> LandingTable:
            return LandingTable(
                spark,
                f"{location}/{name}",
                typed_schema(**_LOG_METADATA_TYPES, **column_types),
                partition_cols,
                ARRIVAL_ORDER,
            )

        body_types = dict.fromkeys(feed.body, "string")
        self.location = location
        self.raw = build_table("raw", ["ingestion_date", "log_partition"], **body_types)
        self.quarantine = build_table(
            "quarantine",
            ["ingestion_date"],
            **body_types,
            reason="string",
            parsed="boolean",
        )
        self.bronze = build_table(
            "bronze", ["ingestion_date"], **body_types, processed_time="string"
        )
        self.arrivals = build_table("arrivals", ["ingestion_date"], **_LATENESS_TYPES)

    def land_raw(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Write the inspected messages that parsed successfully to RAW."""
        self.raw.land(self.raw.gathered(messages.filter("parsed")), batch_id)

    def land_quarantine(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Write the inspected messages that failed validation to quarantine."""
        self.quarantine.land(
            self.quarantine.gathered(messages.filter("reason IS NOT NULL")), batch_id
        )

    def outcomes(self) -> DataFrame:
        """Return one row per consumed message, deriving its `outcome` from the layers that contain it."""
        join_keys = list(ARRIVAL_ORDER)
        rejected = self.quarantine.read().drop("parsed")
        valid = self.raw.read().join(rejected.select(join_keys), join_keys, "left_anti")
        accepted = self.bronze.read().select(
            *join_keys, F.lit("accepted").alias("outcome")
        )
        classified = valid.join(accepted, join_keys, "left").fillna(
            "duplicate", "outcome"
        )
        return classified.unionByName(
            rejected.withColumn("outcome", F.lit("quarantined")),
            allowMissingColumns=True,
        )

    def raw_folders(self) -> DataFrame:
        """Return the record count, offset range, missing offset count and enqueue time range per RAW partition."""
        min_offset = F.min("log_offset")
        max_offset = F.max("log_offset")
        by_partition = self.raw.read().groupBy(*self.raw.folders)
        return by_partition.agg(
            F.count("*").alias("records"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset + 1 - F.count("*")).alias("absent_offsets"),
            F.min("received_at").alias("first_enqueued"),
            F.max("received_at").alias("last_enqueued"),
        )
