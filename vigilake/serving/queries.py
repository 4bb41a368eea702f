"""Dimension and dashboard queries over the archives in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.ml.anomalies import detect_anomalies
from vigilake.ml.queries import archived_holdout
from vigilake.reports import queries as reports
from vigilake.serving import model_dashboard, report_dashboard, surveillance_dashboard
from vigilake.serving.dimensions import build_date_dimension, build_geography_dimensions
from vigilake.serving.slicer import NO_FILTER, Slicer
from vigilake.sources.extracts import read_extract
from vigilake.sources.lake import create_temp_lake
from vigilake.sources.tables import publish_tables, read_table, write_table
from vigilake.sources.workspace import run_concurrently
from vigilake.surveillance import queries as surveillance


def _load_fact_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return surveillance.archived_facts(spark, data_dir), reports.archived_facts(
        spark, data_dir
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the contiguous date dimension shared by both Gold fact tables."""
    return write_table(
        build_date_dimension(*_load_fact_tables(spark, data_dir)),
        create_temp_lake(spark).dimensions,
        "dates",
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state and country dimension tables and return their union."""
    location = create_temp_lake(spark).dimensions
    publish_tables(
        spark, location, build_geography_dimensions(*_load_fact_tables(spark, data_dir))
    )
    return read_table(spark, location, "states").unionByName(
        read_table(spark, location, "countries")
    )


def surveillance_kpis(
    spark: SparkSession, data_dir: str, slicer: Slicer = NO_FILTER
) -> DataFrame:
    """Return the surveillance dashboard KPIs, overall and per quarter."""
    return surveillance_dashboard.headline_figures(
        surveillance.archived_facts(spark, data_dir), slicer
    )


def surveillance_trend(
    spark: SparkSession, data_dir: str, slicer: Slicer = NO_FILTER
) -> DataFrame:
    """Return cases and deaths over time, forward-filling each state's totals across missing weeks."""
    return surveillance_dashboard.trend(
        surveillance.archived_facts(spark, data_dir), slicer
    )


def surveillance_by_state(
    spark: SparkSession, data_dir: str, slicer: Slicer = NO_FILTER
) -> DataFrame:
    """Return per-state metrics, ranked by cases and by deaths."""
    return surveillance_dashboard.rank_states(
        surveillance.archived_facts(spark, data_dir), slicer
    )


def report_kpis(
    spark: SparkSession, data_dir: str, slicer: Slicer = NO_FILTER
) -> DataFrame:
    """Return the report dashboard's summary counts and percentages, overall and per year."""
    return report_dashboard.compute_summary_metrics(
        reports.archived_facts(spark, data_dir), slicer
    )


def get_report_volume_breakdown(
    spark: SparkSession, data_dir: str, slicer: Slicer = NO_FILTER
) -> DataFrame:
    """Return report volume and seriousness by country and month, with subtotals."""
    return report_dashboard.compute_volume_breakdown(
        reports.archived_facts(spark, data_dir), slicer
    )


def get_flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged reports with their main features, ranked most anomalous first."""
    holdout = archived_holdout(spark, data_dir)
    location = create_temp_lake(spark).anomalies
    model_dashboard.publish_review(detect_anomalies(holdout), holdout.rows, location)
    return read_table(spark, location, "review_queue")
