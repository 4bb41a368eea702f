"""Flatten nested reports into the Bronze CSV: one row of strings per report, with reactions and drugs as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from vigilake.errors import EmptyInputError
from vigilake.functions.parsing import or_empty
from vigilake.functions.strict_json import NUMBER_MARKER, unquote_numbers
from vigilake.jobs import Summary, job
from vigilake.operators.dedup import keep_last
from vigilake.operators.guards import require_unique, verify_written
from vigilake.reports.pages import parse_pages, read_pages
from vigilake.schemas import (
    REPORT_BRONZE_FIELDS,
    REPORT_FIELDS,
    REPORT_ID,
    string_schema,
)
from vigilake.sources.extracts import repartition_if_needed
from vigilake.sources.json_files import contains_parquet
from vigilake.sources.tables import Snapshot, commit
from vigilake.sources.text_csv import read_external_csv
from vigilake.sources.workspace import cached, run_concurrently

# Source paths of the Bronze columns that are not top-level report fields.
NESTED_FIELDS = {
    "reportercountry": "primarysource.reportercountry",
    "reporterqualification": "primarysource.qualification",
    "senderorganization": "sender.senderorganization",
    "patientonsetage": "patient.patientonsetage",
    "patientonsetageunit": "patient.patientonsetageunit",
    "patientsex": "patient.patientsex",
    "patientdeathdate": "patient.patientdeath.patientdeathdate",
}

_PATIENT_SCHEMA = (
    string_schema(["patientonsetage", "patientonsetageunit", "patientsex"])
    .add("patientdeath", string_schema(["patientdeathdate"]))
    .add("reaction", VariantType())
    .add("drug", VariantType())
)
REPORT_SCHEMA = (
    string_schema(name for name in REPORT_FIELDS if name not in NESTED_FIELDS)
    .add("primarysource", string_schema(["reportercountry", "qualification"]))
    .add("sender", string_schema(["senderorganization"]))
    .add("patient", _PATIENT_SCHEMA)
)
FETCH_ORDER = ("fetched_at", "page_id", "position")


def _list_to_json(value: Column) -> Column:
    return F.when(value.isNull() | F.is_variant_null(value), "[]").otherwise(
        unquote_numbers(F.to_json(value))
    )


def fetched_reports(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per report, with its Bronze columns, page and `position` within the page.

    A page without reports yields one row with a null position. If the page is not `readable`, that row
    holds the raw content in `damaged_page`.
    """
    is_readable = F.col("results").isNotNull()
    parsed = parse_pages(pages, REPORT_SCHEMA, NUMBER_MARKER).select(
        "page_id",
        "fetched_at",
        is_readable.alias("readable"),
        F.when(~is_readable, F.col("page_json")).alias("damaged_page"),
        "results",
    )
    reports = parsed.select(
        "*", F.posexplode_outer("results").alias("position", "report")
    ).drop("results")
    paths = {name: f"report.{NESTED_FIELDS.get(name, name)}" for name in REPORT_FIELDS}
    columns = {
        name: F.replace(or_empty(path), F.lit(NUMBER_MARKER))
        for name, path in paths.items()
    }
    columns["reactions_json"] = _list_to_json(F.col("report.patient.reaction"))
    columns["drugs_json"] = _list_to_json(F.col("report.patient.drug"))
    return reports.withColumns(columns).drop("report")


def get_latest_versions(fetched: DataFrame) -> DataFrame:
    """Return the latest fetched version of each report as a Bronze row, dropping reports without an id."""
    reports_with_id = fetched.filter(F.col(REPORT_ID) != "").select(
        *REPORT_BRONZE_FIELDS, *FETCH_ORDER
    )
    return keep_last(reports_with_id, [REPORT_ID], FETCH_ORDER).drop(*FETCH_ORDER)


def extract_bronze_reports(pages: DataFrame) -> DataFrame:
    """Extract deduplicated Bronze rows from fetched pages."""
    return get_latest_versions(fetched_reports(pages))


def get_rejected_records(fetched: DataFrame) -> DataFrame:
    """Return malformed pages and reports without an id, with their content and rejection reason."""
    is_missing_id = F.col("position").isNotNull() & (F.col(REPORT_ID) == "")
    return fetched.filter(~F.col("readable") | is_missing_id).select(
        *FETCH_ORDER,
        F.when(is_missing_id, "report without an id")
        .otherwise("unreadable page")
        .alias("reason"),
        F.when(is_missing_id, F.to_json(F.struct(*REPORT_BRONZE_FIELDS)))
        .otherwise(F.col("damaged_page"))
        .alias("content"),
    )


@job
def build_bronze(
    spark: SparkSession, pages: str, bronze: str, strict: bool = False
) -> Summary:
    """Rebuild the Bronze `reports` CSV from fetched pages, and write invalid input to `rejects`.

    In strict mode, a missing or duplicate report id fails the job and nothing is written.
    """
    raw = Snapshot(spark, pages)
    with cached(
        fetched_reports(
            raw.read("pages") if "pages" in raw else read_pages(spark, pages)
        )
    ) as fetched:
        reports = fetched.filter("position IS NOT NULL")
        input_count, missing_id_count = reports.agg(
            F.count("*"), F.count_if(F.col(REPORT_ID) == "")
        ).first()
        if not input_count:
            raise EmptyInputError(f"The pages at {pages} hold no report")
        if strict:
            require_unique(reports, REPORT_ID, "The fetched input")
        with commit(spark, bronze, made_from=None) as txn:
            written_count, rejected_count = run_concurrently(
                spark,
                lambda: txn.replace("reports", get_latest_versions(fetched), "csv"),
                lambda: txn.replace("rejects", get_rejected_records(fetched)),
            )
    return {
        "input_reports": input_count,
        "without_id": missing_id_count,
        "superseded": input_count - missing_id_count - written_count,
        "unreadable_pages": rejected_count - missing_id_count,
        "output_rows": written_count,
        "unique_ids": written_count,
    }


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Read Bronze reports from `build_bronze` output or from CSV or Parquet files, without enforcing a schema."""
    snapshot = Snapshot(spark, bronze)
    if "reports" in snapshot:
        return snapshot.read("reports")
    return (
        spark.read.parquet(bronze)
        if contains_parquet(spark, bronze)
        else read_external_csv(spark, bronze)
    )


@job
def export_csv(spark: SparkSession, bronze: str, output: str) -> Summary:
    """Export Bronze reports to CSV, committing only if they read back with the same row count and columns."""
    reports = read_bronze(spark, bronze)
    with commit(spark, output) as txn:
        row_count = txn.replace(
            "reports", repartition_if_needed(reports, bronze), "csv"
        )
        verify_written(
            txn.read("reports"), reports.columns, row_count, "the Bronze CSV"
        )
    return {"rows": row_count}
