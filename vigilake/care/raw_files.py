"""Query the care feed's retained RAW files in place or replay them into Bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.care.events import check_care_events
from vigilake.functions.parsing import read_time
from vigilake.functions.strict_json import (
    parse_json_variant,
    read_json,
    extract_variant_string,
)
from vigilake.jobs import Summary, job
from vigilake.operators.dedup import keep_first
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import CARE_FIELDS, string_schema
from vigilake.sources.json_files import read_json_files
from vigilake.sources.tables import publish_tables
from vigilake.sources.workspace import cached

RECEIPT_FIELDS = ("event_hub_partition", "event_hub_offset", "received_at")
RAW_RECORD_SCHEMA = string_schema(RECEIPT_FIELDS).add(
    "event", string_schema(CARE_FIELDS)
)
RAW_VIEW = "vw_care_raw"


def _parse_records(files_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        files_df, record=read_json("json_content", RAW_RECORD_SCHEMA)
    )


def extract_raw_fields(files_df: DataFrame) -> DataFrame:
    """Extract each file's event and log fields as strings. Missing values, objects and arrays become null."""
    field_paths = {name: f"event.{name}" for name in CARE_FIELDS if name != "source"}
    field_paths |= {name: name for name in RECEIPT_FIELDS}

    def looks_nested(path: str) -> Column:
        return F.col(f"record.{path}").substr(1, 1).isin("{", "[")

    def extract_scalar(path: str) -> Column:
        string_value = extract_variant_string(
            F.try_variant_get("typed", f"$.{path}", "variant")
        )
        return F.when(looks_nested(path), string_value).otherwise(
            F.col(f"record.{path}")
        )

    # A string schema cannot tell nested JSON from a string containing JSON. Reparse only those files as VARIANT.
    is_ambiguous = F.greatest(*map(looks_nested, field_paths.values()))
    records_df = with_columns_evaluated_once(
        _parse_records(files_df),
        typed=F.when(is_ambiguous, parse_json_variant("json_content")),
    )
    return records_df.select(
        "file_path",
        *(extract_scalar(path).alias(name) for name, path in field_paths.items()),
    )


def register_raw_view(
    spark: SparkSession, raw: str, view_name: str = RAW_VIEW
) -> DataFrame:
    """Register the RAW files under `raw` as a temporary view without loading them into a table."""
    extract_raw_fields(read_json_files(spark, raw)).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def validate_raw_files(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file's event. Only rejected rows have a `reason` and retain the file content."""
    events_df = _parse_records(files_df).select(
        "record.event.*",
        read_time("record.received_at").alias("received_at"),
        "file_path",
        "json_content",
        F.when(F.col("record").isNull(), "file is not a JSON object")
        .when(F.col("record.event").isNull(), "event is not an object")
        .alias("damage"),
    )
    validated_df = check_care_events(events_df).withColumn(
        "reason", F.coalesce("damage", "reason")
    )
    rejected_content = F.when(F.col("reason").isNotNull(), F.col("json_content"))
    return validated_df.withColumn("json_content", rejected_content).drop(
        "damage", "parsed"
    )


def deduplicate_valid_events(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid events by `event_id`, keeping the earliest `received_at` (nulls last)."""
    valid_df = validated_df.filter("reason IS NULL").select(
        *CARE_FIELDS, "received_at", "file_path"
    )
    return keep_first(
        valid_df, ["event_id"], [F.isnull("received_at"), "received_at", "file_path"]
    )


@job
def replay_raw(spark: SparkSession, raw: str, bronze: str) -> Summary:
    """Rebuild the Bronze care `events` table from RAW files and write invalid files to `quarantine`."""
    with cached(validate_raw_files(read_json_files(spark, raw))) as validated_df:
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "file_path", "reason", "json_content"
        )
        return publish_tables(
            spark,
            bronze,
            {
                "events": deduplicate_valid_events(validated_df),
                "quarantine": rejected_df,
            },
        )
