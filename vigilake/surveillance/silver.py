"""Parse and deduplicate Bronze envelopes into the typed Silver table, with one row per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.parsing import (
    null_field_names,
    read_number,
    read_time,
    read_written_date,
)
from vigilake.functions.strict_json import read_json
from vigilake.jobs import Summary, job
from vigilake.operators.dedup import keep_first
from vigilake.operators.guards import require_non_empty, require_no_rejects
from vigilake.operators.profiling import observe_counts
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import (
    COUNT_FIELDS,
    ENVELOPE_STRING_FIELDS,
    PERIOD_FIELDS,
    string_schema,
)
from vigilake.sources.json_files import read_json_files
from vigilake.sources.tables import commit
from vigilake.sources.workspace import materialize

BRONZE_ENVELOPE_SCHEMA = string_schema((*ENVELOPE_STRING_FIELDS, "processed_time")).add(
    "payload", string_schema((*PERIOD_FIELDS, *COUNT_FIELDS))
)
REQUIRED_COLUMNS = (*ENVELOPE_STRING_FIELDS, *PERIOD_FIELDS)
TIME_COLUMNS = ("event_time", "ingestion_time", "processed_time")
SILVER_COLUMNS = (
    "event_id",
    *TIME_COLUMNS,
    "source",
    "source_dataset_id",
    *PERIOD_FIELDS,
    *COUNT_FIELDS,
)


def parse_envelopes(
    df: DataFrame, json_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the envelope in `json_column` into Silver columns, with `readable` flagging valid JSON objects.

    Missing and unparseable values become null, never 0.
    """
    return with_columns_evaluated_once(
        df, _envelope=read_json(json_column, BRONZE_ENVELOPE_SCHEMA)
    ).select(
        *keep,
        F.isnotnull("_envelope").alias("readable"),
        "_envelope.event_id",
        *(read_time(f"_envelope.{name}").alias(name) for name in TIME_COLUMNS),
        "_envelope.source",
        "_envelope.source_dataset_id",
        "_envelope.payload.state",
        *(
            read_written_date(f"_envelope.payload.{name}").alias(name)
            for name in ("start_date", "end_date")
        ),
        *(
            read_number(f"_envelope.payload.{name}").alias(name)
            for name in COUNT_FIELDS
        ),
    )


def filter_complete_events(parsed: DataFrame) -> DataFrame:
    """Drop events with a null in any required column and select the Silver columns."""
    return parsed.dropna(subset=REQUIRED_COLUMNS).select(*SILVER_COLUMNS)


def build_silver_events(files: DataFrame) -> DataFrame:
    """Build Silver rows from the first Bronze file per event ID, with no fallback if that file is incomplete."""
    parsed = parse_envelopes(files, "json_content", keep=["file_path"])
    return filter_complete_events(keep_first(parsed, ["event_id"], ["file_path"]))


def _parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files into the requested Silver columns and `null_fields`, materializing them to avoid reparsing."""
    parsed = parse_envelopes(files, "json_content", keep=["file_path"])
    null_fields = null_field_names(*REQUIRED_COLUMNS).alias("null_fields")
    return materialize(parsed.select("file_path", "readable", null_fields, *columns))


def _classify_parsed_files(parsed: DataFrame) -> DataFrame:
    """Assign rejection reasons, joining on the unique file path to avoid skew from heavily duplicated event IDs."""
    first_files = parsed.groupBy("event_id").agg(F.min("file_path").alias("file_path"))
    flagged = parsed.join(
        first_files.selectExpr("file_path", "true AS is_first"), "file_path", "left"
    )
    reason_expr = """CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN event_id IS NOT NULL AND is_first IS NULL THEN 'duplicate'
        WHEN null_fields != '' THEN 'required'
    END"""
    null_fields_expr = "IF(reason = 'required', null_fields, NULL) AS null_fields"
    return flagged.withColumn("reason", F.expr(reason_expr)).selectExpr(
        "file_path", "event_id", "reason", null_fields_expr
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Return every Bronze file with its rejection `reason`, which is null for accepted files.

    The reasons are `unreadable`, `duplicate` and `required`. For `required`, `null_fields` lists the null columns.
    """
    return _classify_parsed_files(_parse_files(files, ["event_id"]))


def filter_rejected_files(classified: DataFrame) -> DataFrame:
    """Return the classified files that were rejected from Silver."""
    return classified.filter("reason IS NOT NULL")


@job
def build_silver(
    spark: SparkSession, bronze: str, silver: str, strict: bool = False
) -> Summary:
    """Rebuild the Silver `events` table from Bronze files and record rejected files in `rejects`.

    In strict mode, an unreadable or incomplete file fails the job and nothing is written. Duplicates are expected
    with at-least-once delivery and never fail the job.
    """
    parsed = _parse_files(read_json_files(spark, bronze), SILVER_COLUMNS)
    rejects = filter_rejected_files(_classify_parsed_files(parsed))
    if strict:
        invalid_count = rejects.filter("reason != 'duplicate'").count()
        require_no_rejects(
            invalid_count, "Bronze files are unreadable or lack a required value"
        )
    rejects, observation = observe_counts(rejects, duplicates="reason = 'duplicate'")
    with commit(spark, silver) as txn:
        rejected_count = txn.replace("rejects", rejects)
        events = parsed.join(txn.read("rejects"), "file_path", "left_anti").select(
            *SILVER_COLUMNS
        )
        silver_rows = txn.replace("events", events)
        require_non_empty(silver_rows + rejected_count, f"Bronze at {bronze}")
    return {
        "input_files": silver_rows + rejected_count,
        "duplicates": observation.get["duplicates"],
        "rejected": rejected_count - observation.get["duplicates"],
        "silver_rows": silver_rows,
    }
