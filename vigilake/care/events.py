"""Validation and delivery lag metrics for admission, transfer and discharge events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.clock import seconds_between, utc_date
from vigilake.functions.parsing import null_field_names, read_time
from vigilake.functions.strict_json import parse_json_variant, read_json
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import CARE_FIELDS, string_schema

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def check_care_events(events: DataFrame) -> DataFrame:
    """Validate events and add a rejection `reason`, null for valid rows. Null fields count as missing."""
    missing_fields = null_field_names(*CARE_FIELDS)
    reason = (
        F.when(
            missing_fields != "",
            F.concat(F.lit("Missing event fields: "), missing_fields),
        )
        .when(F.col("event_id") == "", "event_id is empty")
        .when(F.col("event_time") == "", "event_time is empty")
    )
    return events.withColumns({"reason": reason, "parsed": F.lit(True)})


def check_care_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each `msg_value` as a JSON care event, preserving the full text in `raw_payload`."""
    payload = F.col("msg_value").cast("string")
    parsed_df = with_columns_evaluated_once(
        messages,
        event=read_json(F.try_validate_utf8(payload), string_schema(CARE_FIELDS)),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        is_json=F.isnotnull("event")
        | F.isnotnull(parse_json_variant(F.try_validate_utf8(payload))),
    )
    parse_error = F.when(~F.col("is_json"), "Invalid JSON").when(
        F.isnull("event"), "event is not an object"
    )
    validation_cols = {
        "reason": F.coalesce(parse_error, "reason"),
        "parsed": F.col("is_json"),
        "raw_payload": F.make_valid_utf8(payload),
    }
    return (
        check_care_events(parsed_df.select("*", "event.*"))
        .withColumns(validation_cols)
        .drop("event", "is_json")
    )


def compute_delivery_lag_percentiles(accepted_df: DataFrame) -> DataFrame:
    """Summarize event-to-receipt lag in seconds by day and region. Percentiles are approximate (fixed-size sketch)."""
    lags_df = accepted_df.select(
        utc_date("received_at").alias("received_date"),
        "region",
        seconds_between(read_time("event_time"), "received_at").alias("lag"),
    )
    summary_df = lags_df.groupBy("received_date", "region").agg(
        F.count("lag").alias("events"),
        F.percentile_approx("lag", list(LAG_QUANTILES.values())).alias("quantiles"),
        F.max("lag").alias("max_lag"),
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(LAG_QUANTILES)
    )
    return summary_df.filter("events > 0").select(
        "received_date", "region", "events", *quantile_cols, "max_lag"
    )
