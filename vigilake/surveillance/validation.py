"""Validate log messages before accepting them as surveillance events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.parsing import is_blank, null_field_names
from vigilake.functions.strict_json import (
    parse_json_strict,
    parse_json_variant,
    variant_to_struct,
    extract_variant_string,
)
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import (
    ENVELOPE_SCHEMA,
    ENVELOPE_FIELDS,
    ENVELOPE_STRING_FIELDS,
    PAYLOAD_FIELDS,
)

# Matches non-empty strings that cannot have been coerced from a JSON number, boolean, object or array.
_UNAMBIGUOUS_STRING_PATTERN = (
    r"\A(?!(?:-?[\d.]++(?:[eE][+-]?\d++)?|true|false)\z)[^\[{\x22]"
)

_FAST_PATH_CONDITION = " AND ".join(
    [
        *(f"_texts.{name} IS NOT NULL" for name in ENVELOPE_STRING_FIELDS),
        *(f"_texts.payload.{name} IS NOT NULL" for name in PAYLOAD_FIELDS),
        *(
            f"_texts.{name} RLIKE r'{_UNAMBIGUOUS_STRING_PATTERN}'"
            for name in ("event_id", "event_time")
        ),
    ]
)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages with an all-string schema, a fast path that validates typical messages at half the cost.

    The fast path cannot distinguish null from missing fields, or numbers from strings, so only the messages
    it cannot validate are reparsed as variants to preserve their types.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parsed = with_columns_evaluated_once(
        messages, _texts=parse_json_strict(text, ENVELOPE_SCHEMA)
    ).withColumn("_ordinary", F.expr(_FAST_PATH_CONDITION))
    parsed = with_columns_evaluated_once(
        parsed, _value=F.when(~F.col("_ordinary"), parse_json_variant(text))
    )
    return with_columns_evaluated_once(
        parsed,
        _envelope=variant_to_struct("_value", ENVELOPE_FIELDS),
        _payload=variant_to_struct(
            F.try_variant_get("_value", "$.payload", "variant"), PAYLOAD_FIELDS
        ),
    )


def check_envelopes(messages: DataFrame) -> DataFrame:
    """Validate each row's `msg_value` and report the first rule it fails.

    Adds `reason` (null for a valid message), `parsed` (whether it is valid JSON), `event_id` and
    `event_time` (when they are strings), and the full message text as `raw_payload`. A field with an explicit
    null counts as present; non-null constraints are enforced in Silver.
    """
    text = F.col("msg_value").cast("string")
    is_fast_path = F.col("_ordinary")
    string_columns = {
        name: F.when(is_fast_path, F.col(f"_texts.{name}")).otherwise(
            extract_variant_string(f"_envelope.{name}")
        )
        for name in ("event_id", "event_time")
    }
    missing_envelope_fields = null_field_names(
        *(f"_envelope.{name}" for name in ENVELOPE_FIELDS)
    )
    missing_payload_fields = null_field_names(
        *(f"_payload.{name}" for name in PAYLOAD_FIELDS)
    )
    reason = (
        F.when(is_fast_path, None)
        .when(~F.is_valid_utf8(text), "Invalid UTF-8")
        .when(F.isnull("_value"), "Invalid JSON")
        .when(F.isnull("_envelope"), "event is not an object")
        .when(
            missing_envelope_fields != "",
            F.concat(F.lit("Missing event fields: "), missing_envelope_fields),
        )
        .when(is_blank("event_id"), "event_id is empty")
        .when(is_blank("event_time"), "event_time is empty")
        .when(F.isnull("_payload"), "payload is not an object")
        .when(
            missing_payload_fields != "",
            F.concat(F.lit("Missing payload fields: "), missing_payload_fields),
        )
    )
    parsed = _parse_messages(messages).withColumns(string_columns)
    return parsed.select(
        *(name for name in messages.columns if name not in ("msg_key", "msg_value")),
        *string_columns,
        F.make_valid_utf8(text).alias("raw_payload"),
        (is_fast_path | F.isnotnull("_value")).alias("parsed"),
        reason.alias("reason"),
    )
