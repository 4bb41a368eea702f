"""Wrap weekly source records in event envelopes for the message log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import MICROS_PER_SECOND, current_timestamp_iso
from vigilake.functions.parsing import null_field_names, read_time
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_equal
from vigilake.operators.ordered import with_row_number
from vigilake.schemas import ENVELOPE_SCHEMA, PAYLOAD_FIELDS, PERIOD_FIELDS
from vigilake.sources.tables import commit, publish_tables
from vigilake.surveillance.weekly_extract import read_weekly_records

# Lineage metadata that consumers expect on every published event.
SOURCE = "cdc_historical_replay"
SOURCE_DATASET_ID = "pwn4-m3yp"

NUM_LOG_PARTITIONS = 4


def event_id(
    state: Column | str, start_date: Column | str, end_date: Column | str
) -> Column:
    """Return the SHA-256 of the raw `state|start_date|end_date` values, so a restated record keeps its ID.

    The result is null if any input is null; skipping nulls could give different periods the same ID.
    """
    return F.sha2(F.concat(state, F.lit("|"), start_date, F.lit("|"), end_date), 256)


def wrap_envelopes(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build one envelope per record with a non-null state and period, nesting the record as `payload`."""
    return records.dropna(subset=PERIOD_FIELDS).select(
        event_id(*PERIOD_FIELDS).alias("event_id"),
        F.col("date_updated").alias("event_time"),
        current_timestamp_iso(now).alias("ingestion_time"),
        F.lit(SOURCE).alias("source"),
        F.lit(SOURCE_DATASET_ID).alias("source_dataset_id"),
        F.struct(*PAYLOAD_FIELDS).alias("payload"),
    )


def serialize_message_value(*fields: Column | str) -> Column:
    """Serialize the fields as UTF-8 JSON. Nulls are included, since consumers distinguish null from missing."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def to_messages(envelopes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Serialize envelopes as log messages, keyed by event ID so that duplicates go to the same partition."""
    key = F.col("event_id").cast("binary")
    return envelopes.select(
        key.alias("msg_key"),
        serialize_message_value(*ENVELOPE_SCHEMA.names).alias("msg_value"),
        *extra_cols,
    )


def from_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Deserialize messages produced by `to_messages` into envelopes."""
    return messages.select(
        *extra_cols,
        F.inline(
            F.array(F.from_json(F.col("msg_value").cast("string"), ENVELOPE_SCHEMA))
        ),
    )


def _find_records_with_null_keys(records: DataFrame) -> DataFrame:
    return records.withColumn("null_fields", null_field_names(*PERIOD_FIELDS)).filter(
        "null_fields != ''"
    )


@job
def publish_events(spark: SparkSession, source: str, output: str) -> Summary:
    """Write each weekly record as a JSON message, routing records with a null state or period to `rejects`.

    The source is either Parquet or files that each contain a JSON array.
    """
    records = read_weekly_records(spark, source)
    return publish_tables(
        spark,
        output,
        {
            "messages": to_messages(wrap_envelopes(records)),
            "rejects": _find_records_with_null_keys(records),
        },
    )


@job
def append_to_log(
    spark: SparkSession, source: str, log: str, partitions: int = NUM_LOG_PARTITIONS
) -> Summary:
    """Append the weekly records to the folder log at `<log>/messages`, in source publication order.

    Records without a parseable time sort last, and ties are broken by the payload's string values. The append is atomic.
    """
    records = read_weekly_records(spark, source)
    order_by = [
        F.asc_nulls_last(col)
        for col in (
            read_time("event_time"),
            *(f"payload.{name}" for name in PAYLOAD_FIELDS),
        )
    ]
    numbered = with_row_number(wrap_envelopes(records), order_by, "number")
    with commit(spark, log) as txn:
        base_offset = txn.notes.get("last_offset", 0)
        base_micros = max(
            txn.notes.get("last_micros", 0),
            int(datetime.now(timezone.utc).timestamp() * MICROS_PER_SECOND),
        )
        messages = to_messages(
            numbered,
            F.pmod(F.hash("event_id"), F.lit(partitions)).alias("log_partition"),
            (F.col("number") + base_offset).alias("log_offset"),
            F.timestamp_micros(F.col("number") + base_micros).alias("enqueued_at"),
        )
        sent_count = txn.append("messages", messages)
        rejected_count = txn.append("rejects", _find_records_with_null_keys(records))
        require_equal(
            sent_count + rejected_count,
            records.count(),
            "Source records sent or set aside",
        )
        txn.notes |= {
            "last_offset": base_offset + sent_count,
            "last_micros": base_micros + sent_count,
        }
    return {"messages": sent_count, "rejects": rejected_count}
