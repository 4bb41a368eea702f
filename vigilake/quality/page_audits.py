"""Audits of paginated fetches: missing pages, missing IDs and duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.measures import total
from vigilake.functions.parsing import or_empty
from vigilake.reports.pages import parse_pages
from vigilake.schemas import REPORT_ID, string_schema


def _explode_report_ids(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per report, replacing missing IDs with an empty string.

    A page with no reports produces one row with a null position.
    """
    parsed_df = parse_pages(pages_df, string_schema([REPORT_ID])).withColumn(
        "readable", F.col("results").isNotNull()
    )
    reports_df = parsed_df.select(
        "*", F.posexplode_outer(f"results.{REPORT_ID}").alias("position", REPORT_ID)
    )
    return reports_df.withColumn(REPORT_ID, or_empty(REPORT_ID)).drop(
        "page_json", "results"
    )


def check_run_completeness(pages_df: DataFrame) -> DataFrame:
    """Summarize each fetch run and check its distinct ID count against the total reported by the API."""
    is_first_in_page = F.coalesce("position", F.lit(0)) == 0
    sort_key = F.struct("page_skip", "page_id", "position")
    reports_df = _explode_report_ids(pages_df)
    id_stats_df = reports_df.groupBy("run_id", REPORT_ID).agg(
        F.count_if(is_first_in_page).alias("pages"),
        F.count_if(is_first_in_page & F.col("readable")).alias("readable_pages"),
        F.count("position").alias("reports"),
        F.min(sort_key).alias("first_place"),
        F.max(sort_key).alias("last_place"),
        F.max("declared_total").alias("declared_total"),
    )
    has_id = F.col(REPORT_ID) != ""
    run_stats_df = id_stats_df.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in ("pages", "readable_pages", "reports")),
        total(F.when(~has_id, F.col("reports"))).alias("missing_ids"),
        F.count_if(has_id).alias("unique_ids"),
        total(F.when(has_id, F.col("reports") - 1)).alias("duplicate_ids"),
        F.min_by(REPORT_ID, F.when(has_id, F.col("first_place"))).alias("first_id"),
        F.max_by(REPORT_ID, F.when(has_id, F.col("last_place"))).alias("last_id"),
        F.max("declared_total").alias("declared_total"),
    )
    return run_stats_df.withColumn(
        "is_complete", F.col("unique_ids").eqNullSafe(F.col("declared_total"))
    )


def find_invalid_report_ids(pages_df: DataFrame) -> DataFrame:
    """Return occurrence statistics for each duplicate report ID, plus one row covering any missing IDs."""
    reports_df = _explode_report_ids(pages_df).filter("position IS NOT NULL")
    id_stats_df = reports_df.groupBy(REPORT_ID).agg(
        F.when(F.col(REPORT_ID) == "", "missing")
        .otherwise("duplicate")
        .alias("problem"),
        F.count("*").alias("occurrences"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("run_id").alias("runs"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return id_stats_df.filter("problem = 'missing' OR occurrences > 1")
