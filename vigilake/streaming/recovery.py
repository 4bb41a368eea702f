"""Recover quarantined surveillance events that are missing only their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.clock import current_timestamp_iso
from vigilake.functions.strict_json import variant_to_map, parse_json_variant
from vigilake.operators.dedup import keep_first
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import LOG_POSITION_FIELDS
from vigilake.sources.workspace import materialize
from vigilake.streaming.consumer import RECOVERY_BATCH_ID
from vigilake.streaming.feeds import ARRIVAL_ORDER
from vigilake.streaming.layers import LandingLayers
from vigilake.surveillance.validation import check_envelopes


def repair_messages(quarantine: DataFrame) -> DataFrame:
    """Set `event_time` to the payload's `date_updated` and return the quarantined envelopes that are now valid."""
    parsed = with_columns_evaluated_once(
        quarantine.filter("parsed"), envelope=parse_json_variant("raw_payload")
    )
    other_fields = F.map_filter(
        variant_to_map("envelope"), lambda name, _: name != "event_time"
    )
    date_updated = F.try_variant_get("envelope", "$.payload.date_updated", "variant")
    repaired_json = F.to_json(
        F.map_concat(other_fields, F.create_map(F.lit("event_time"), date_updated))
    )
    candidates = parsed.select(
        *ARRIVAL_ORDER,
        "ingestion_date",
        repaired_json.cast("binary").alias("msg_value"),
    )
    return check_envelopes(candidates).filter("reason IS NULL").drop("reason", "parsed")


def reprocess_quarantine(layers: LandingLayers) -> DataFrame:
    """Add repairable events to Bronze, and return the `resolution` of every quarantined message.

    Run this only while the group's consumer is stopped. Recovered events go into a dedicated Bronze batch, so
    reruns are idempotent and the consumer treats later deliveries of those events as duplicates. The quarantine
    table is not modified.
    """
    quarantine = layers.quarantine.read()
    repaired = materialize(repair_messages(quarantine))
    deduplicated = keep_first(repaired, ["event_id"], ARRIVAL_ORDER)
    existing_ids = (
        layers.bronze.read()
        .select("event_id")
        .join(deduplicated.select("event_id"), "event_id", "left_semi")
    )
    new_events = deduplicated.join(existing_ids, "event_id", "left_anti")
    layers.bronze.land(
        new_events.withColumn("processed_time", current_timestamp_iso()),
        RECOVERY_BATCH_ID,
    )

    join_keys = list(LOG_POSITION_FIELDS)
    recovered = layers.bronze.read(RECOVERY_BATCH_ID).select(
        *join_keys, F.lit("recovered").alias("resolution")
    )
    resolved = (
        quarantine.select(*join_keys, "reason")
        .join(recovered, join_keys, "left")
        .join(repaired.select(*join_keys, "event_id", "event_time"), join_keys, "left")
    )
    fallback_resolution = F.when(F.isnull("event_id"), "unrepairable").otherwise(
        "duplicate"
    )
    return resolved.withColumn(
        "resolution", F.coalesce("resolution", fallback_resolution)
    )
