"""Queries that run the safety-report jobs end to end on a data directory and return their output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from vigilake.reports.bronze import extract_bronze_reports, build_bronze, export_csv
from vigilake.reports.gold import GRAIN, build_gold, aggregate_daily_facts
from vigilake.reports.incremental import refresh_gold, upsert_into_silver
from vigilake.reports.silver import (
    TABLES,
    build_silver,
    report_events,
    with_child_counts,
)
from vigilake.schemas import REPORT_ID
from vigilake.sources.extracts import (
    get_extract_location,
    read_json_extract,
    read_extract,
)
from vigilake.sources.lake import Lake, create_temp_lake
from vigilake.sources.tables import Snapshot, read_table


def archived_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold facts from the archived reports without writing any layer."""
    return aggregate_daily_facts(
        report_events(read_extract(spark, data_dir, "report_archive"))
    )


def fetched_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bronze rows from the fetched pages without writing them."""
    return extract_bronze_reports(read_json_extract(spark, data_dir, "report_pages"))


def lake_with_silver(
    spark: SparkSession, data_dir: str, tables: Collection[str] = TABLES
) -> Lake:
    """Create a temporary lake with Silver tables built from the archived reports."""
    lake = create_temp_lake(spark)
    build_silver(
        spark,
        get_extract_location(data_dir, "report_archive"),
        lake.report_silver,
        tables=tables,
    )
    return lake


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bronze CSV and read back the latest fetched version of each report."""
    bronze = create_temp_lake(spark).report_bronze
    build_bronze(spark, get_extract_location(data_dir, "report_pages"), bronze)
    return read_table(spark, bronze, "reports")


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived reports as CSV and read them back."""
    bronze = create_temp_lake(spark).report_bronze
    export_csv(spark, get_extract_location(data_dir, "report_archive"), bronze)
    return read_table(spark, bronze, "reports")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three Silver tables from the archived reports and return the typed events."""
    return read_table(spark, lake_with_silver(spark, data_dir).report_silver, "events")


def silver_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reaction listed in an archived report."""
    return read_table(
        spark,
        lake_with_silver(spark, data_dir, ["reactions"]).report_silver,
        "reactions",
    )


def silver_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug listed in an archived report."""
    return read_table(
        spark, lake_with_silver(spark, data_dir, ["drugs"]).report_silver, "drugs"
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the stored Silver events and return the facts per country and transmission date."""
    lake = lake_with_silver(spark, data_dir, ["events"])
    build_gold(spark, lake.report_silver, lake.report_gold)
    return read_table(spark, lake.report_gold, "facts")


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched reports and return every Silver report with its change type and child row counts."""
    location = lake_with_silver(spark, data_dir).report_silver
    upsert_into_silver(fetched_bronze(spark, data_dir), location)
    silver = Snapshot(spark, location)
    events = (
        silver.read("events")
        .join(silver.read("changes"), REPORT_ID, "left")
        .fillna("kept", "row_change")
    )
    return with_child_counts(
        events.select(
            REPORT_ID, "row_change", "transmissiondate", "reportercountry", "serious"
        ),
        {"reaction_rows": silver.read("reactions"), "drug_rows": silver.read("drugs")},
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold after a Silver upsert and return the facts with their change type, including deleted rows."""
    lake = lake_with_silver(spark, data_dir, ["events"])
    build_gold(spark, lake.report_silver, lake.report_gold)
    upsert_into_silver(fetched_bronze(spark, data_dir), lake.report_silver)
    refresh_gold(spark, lake.report_silver, lake.report_gold)
    gold = Snapshot(spark, lake.report_gold)
    changes = gold.read("changes")
    facts = gold.read("facts").join(changes.select(*GRAIN, "row_change"), GRAIN, "left")
    return facts.fillna("kept", "row_change").unionByName(
        changes.filter("row_change = 'deleted'")
    )
