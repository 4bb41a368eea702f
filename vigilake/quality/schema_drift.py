"""Profile incoming JSON to detect schema drift: new fields, misspelled names and type changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from vigilake.functions.strict_json import variant_to_map, json_type, parse_json_variant
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.reports.pages import parse_pages
from vigilake.schemas import ENVELOPE_STRING_FIELDS, PAYLOAD_FIELDS

FIELD_KEY = ("scope", "member_name", "json_type")


def _objects_at(variant_col: str, path: str) -> Column:
    return F.try_variant_get(variant_col, path, "array<variant>")


def _object_at(variant_col: str, path: str) -> Column:
    return F.try_variant_get(variant_col, path, "variant")


def _explode_by_scope(scope_cols: Mapping[str, Column]) -> Column:
    return F.explode(
        F.map_from_arrays(F.lit(list(scope_cols)), F.array(*scope_cols.values()))
    ).alias("scope", "part")


def profile_envelope_fields(log_df: DataFrame) -> DataFrame:
    """Profile field names and types in envelopes and payloads and check them against the expected schema."""
    messages_df = with_columns_evaluated_once(
        log_df,
        envelope=parse_json_variant(
            F.try_validate_utf8(F.col("msg_value").cast("string"))
        ),
    )
    exploded_scopes = _explode_by_scope(
        {"envelope": F.col("envelope"), "payload": _object_at("envelope", "$.payload")}
    )
    fields_df = (
        messages_df.select("enqueued_at", exploded_scopes)
        .select(
            "enqueued_at",
            "scope",
            F.explode(variant_to_map("part")).alias("member_name", "value"),
        )
        .withColumn("json_type", json_type("value"))
    )
    profile_df = fields_df.groupBy(*FIELD_KEY).agg(
        F.count("*").alias("messages"),
        F.min("enqueued_at").alias("first_seen"),
        F.max("enqueued_at").alias("last_seen"),
    )
    field_name = F.col("member_name")
    expected_type = (
        F.when(
            F.col("scope") == "payload",
            F.when(field_name.isin(*PAYLOAD_FIELDS), "string"),
        )
        .when(field_name.isin(*ENVELOPE_STRING_FIELDS), "string")
        .when(field_name == "payload", "object")
    )
    return profile_df.withColumn(
        "expected", F.col("json_type").eqNullSafe(expected_type)
    )


def profile_report_fields(pages_df: DataFrame) -> DataFrame:
    """Profile field names and types in fetched reports, including nested objects, reactions and drugs.

    Fields are deduplicated within each report's row, so counting reports requires no extra shuffle.
    """
    parsed_df = parse_pages(pages_df, VariantType(), number_mark=None)
    reports_df = parsed_df.select("fetched_at", F.explode("results").alias("report"))
    paths = {
        "report": "$",
        **{name: f"$.{name}" for name in ("primarysource", "sender", "patient")},
    }
    scope_cols = {
        scope: F.array(_object_at("report", path)) for scope, path in paths.items()
    }
    scope_cols |= {
        scope: _objects_at("report", f"$.patient.{scope}")
        for scope in ("reaction", "drug")
    }

    def extract_typed_names(variant: Column) -> Column:
        typed_names = F.transform_values(
            variant_to_map(variant),
            lambda name, value: F.concat_ws(":", json_type(value), name),
        )
        return F.coalesce(F.map_values(typed_names), F.array())

    scoped_df = reports_df.select("fetched_at", _explode_by_scope(scope_cols))
    field_arrays_df = with_columns_evaluated_once(
        scoped_df, found=F.flatten(F.transform("part", extract_typed_names))
    )
    # Append the distinct fields to the full list so one explode yields both occurrence and report counts.
    exploded_fields = F.posexplode(F.concat("found", F.array_distinct("found"))).alias(
        "place", "typed_name"
    )
    fields_df = field_arrays_df.withColumn("listed", F.size("found")).select(
        "fetched_at", "scope", "listed", exploded_fields
    )
    profile_df = fields_df.groupBy("scope", "typed_name").agg(
        F.expr("count_if(place < listed) AS occurrences"),
        F.expr("count_if(place >= listed) AS reports"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    type_and_name = F.split("typed_name", ":", 2)
    result_df = profile_df.withColumns(
        {"json_type": type_and_name[0], "member_name": type_and_name[1]}
    )
    return result_df.select(
        *FIELD_KEY, "occurrences", "reports", "first_seen", "last_seen"
    )
