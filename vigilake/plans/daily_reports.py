"""The scheduled report load: fetched pages to RAW, Bronze, Silver and Gold."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vigilake.functions.measures import total
from vigilake.jobs import Summary
from vigilake.operators.guards import require_equal
from vigilake.plans.stages import Stage, run_stages
from vigilake.reports.bronze import get_latest_versions
from vigilake.reports.gold import TOTAL_REPORTS_COLUMN
from vigilake.reports.incremental import extend_bronze, refresh_gold, upsert_into_silver
from vigilake.reports.pages import keep_raw_pages
from vigilake.reports.silver import build_silver
from vigilake.sources.lake import Lake
from vigilake.sources.tables import Snapshot


def follow_bronze(spark: SparkSession, bronze: str, silver: str) -> Summary:
    """Upsert changed Bronze reports into Silver, or fully rebuild Silver if Bronze is new or was replaced."""
    bronze_snapshot = Snapshot(spark, bronze)
    last_synced_version = bronze_snapshot.version_at(
        Snapshot(spark, silver).notes.get("made_from")
    )
    if bronze_snapshot.replaced_since("reports", last_synced_version):
        return build_silver(spark, bronze, silver)
    changes_df = get_latest_versions(
        bronze_snapshot.added_since("changes", last_synced_version)
    )
    return upsert_into_silver(changes_df, silver, made_from=bronze_snapshot.bookmark)


def build_report_load_stages(pages: str, lake: Lake) -> list[Stage]:
    """Return the load stages in order. Each processes only the data added by the previous stage."""
    return [
        Stage("report_raw", keep_raw_pages, [pages], lake.report_raw),
        Stage("report_bronze", extend_bronze, [lake.report_raw], lake.report_bronze),
        Stage("report_silver", follow_bronze, [lake.report_bronze], lake.report_silver),
        Stage("report_gold", refresh_gold, [lake.report_silver], lake.report_gold),
    ]


def load_reports(spark: SparkSession, pages: str, root: str) -> Summary:
    """Run or resume the report load, and fail if report counts do not reconcile across layers."""
    lake = Lake(root)
    summaries = run_stages(spark, build_report_load_stages(pages, lake), lake.progress)
    silver_count = Snapshot(spark, lake.report_silver).read("events").count()
    gold_snapshot = Snapshot(spark, lake.report_gold)
    gold_count = gold_snapshot.read("facts").agg(total(TOTAL_REPORTS_COLUMN)).first()[0]
    require_equal(
        silver_count, summaries["report_bronze"]["stored_reports"], "Reports in Silver"
    )
    require_equal(
        gold_count,
        silver_count - gold_snapshot.notes["undated_reports"],
        "Reports in Gold",
    )
    return summaries
