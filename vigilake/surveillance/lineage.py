"""Trace each Gold fact back to its source Bronze files and log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.parsing import null_field_names
from vigilake.jobs import Summary, job
from vigilake.operators.dedup import keep_first
from vigilake.operators.shaping import union_all
from vigilake.schemas import EVENT_LOG_SCHEMA, LOG_POSITION_FIELDS
from vigilake.sources.extracts import read_parquet, repartition_if_needed
from vigilake.sources.json_files import read_json_files
from vigilake.sources.tables import publish_tables
from vigilake.sources.workspace import materialize
from vigilake.streaming.feeds import ARRIVAL_ORDER, WEEKLY_FEED
from vigilake.surveillance.gold import GRAIN, build_period_facts
from vigilake.surveillance.silver import REQUIRED_COLUMNS, parse_envelopes

DELIVERY_KEY = ["delivery_kind", "delivery_ref"]


def _parse_deliveries(files: DataFrame, log: DataFrame) -> DataFrame:
    """Parse Bronze files and valid log messages into Silver columns, dropping those without an event ID."""
    file_events = parse_envelopes(files, "json_content", keep=["file_path"])
    valid_messages = WEEKLY_FEED.inspect(log).filter("reason IS NULL")
    message_events = parse_envelopes(valid_messages, "raw_payload", keep=ARRIVAL_ORDER)
    deliveries = union_all([file_events, message_events]).filter("event_id IS NOT NULL")
    return deliveries.withColumns(
        {
            "delivery_kind": F.expr("nvl2(file_path, 'file', 'message')"),
            "delivery_ref": F.coalesce(
                "file_path", F.concat_ws(":", *LOG_POSITION_FIELDS)
            ),
            "complete": null_field_names(*REQUIRED_COLUMNS) == "",
        }
    )


def build_delivery_lineage(files: DataFrame, log: DataFrame) -> DataFrame:
    """Return every delivery of each Silver event, with the event's Gold fact and an `is_counted` flag.

    The counted delivery is the event's first file, or its first message if that file is missing or incomplete.
    """
    deliveries = materialize(_parse_deliveries(files, log))
    candidates = keep_first(
        deliveries, ["event_id", "delivery_kind"], ["file_path", *ARRIVAL_ORDER]
    ).filter("complete")
    counted_deliveries = materialize(
        keep_first(candidates, ["event_id"], ["delivery_kind"])
    )
    gold_facts = build_period_facts(counted_deliveries).select(
        *GRAIN, F.col("new_cases").alias("gold_new_cases")
    )
    events = counted_deliveries.select(
        "event_id", *GRAIN, F.struct(*DELIVERY_KEY).alias("counted")
    ).join(gold_facts, GRAIN)
    delivered_cases = deliveries.select(
        *DELIVERY_KEY, "event_id", F.col("new_cases").alias("delivered_new_cases")
    )
    is_counted = (F.struct(*DELIVERY_KEY) == F.col("counted")).alias("is_counted")
    lineage = delivered_cases.join(events, "event_id")
    return lineage.select(
        *DELIVERY_KEY,
        "event_id",
        *GRAIN,
        is_counted,
        "delivered_new_cases",
        "gold_new_cases",
    )


@job
def build_lineage(spark: SparkSession, bronze: str, log: str, output: str) -> Summary:
    """Rebuild the `lineage` table, which lists the counted and uncounted deliveries for each Gold fact."""
    messages = repartition_if_needed(read_parquet(spark, log, EVENT_LOG_SCHEMA), log)
    return publish_tables(
        spark,
        output,
        {"lineage": build_delivery_lineage(read_json_files(spark, bronze), messages)},
    )
