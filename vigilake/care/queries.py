"""Batch queries over the care feed extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.care.events import compute_delivery_lag_percentiles
from vigilake.care.raw_files import register_raw_view, replay_raw
from vigilake.sources.extracts import get_extract_location, read_extract
from vigilake.sources.tables import read_table
from vigilake.sources.workspace import new_scratch_location
from vigilake.streaming.feeds import CARE_FEED


def raw_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the Bronze care events from the retained RAW files."""
    bronze_path = new_scratch_location(spark, "care")
    replay_raw(spark, get_extract_location(data_dir, "care_raw_files"), bronze_path)
    return read_table(spark, bronze_path, "events")


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the event and log fields of each RAW file in place through a SQL view."""
    return register_raw_view(spark, get_extract_location(data_dir, "care_raw_files"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delivery latency of accepted care events by day and region."""
    return compute_delivery_lag_percentiles(
        CARE_FEED.accepted(read_extract(spark, data_dir, "care_events"))
    )
