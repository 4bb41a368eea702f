"""Queries that run the multi-stage pipelines from a data directory into a new lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from vigilake.plans.daily_reports import load_reports
from vigilake.plans.live_surveillance import create_gold_consumer
from vigilake.plans.stages import run_branches
from vigilake.reports import incremental as report_loads
from vigilake.serving.selections import get_selection_metrics
from vigilake.serving.slicer import Slicer
from vigilake.serving.views import (
    REPORT_VIEW,
    SURVEILLANCE_VIEW,
    define_views,
    register_views,
    profile_views,
)
from vigilake.sources.extracts import get_extract_location
from vigilake.sources.lake import create_temp_lake
from vigilake.sources.tables import commit, read_table
from vigilake.sources.workspace import new_scratch_location, run_concurrently
from vigilake.streaming.feeds import WEEKLY_FEED
from vigilake.streaming.logs import FolderLog
from vigilake.streaming.queries import create_backlog
from vigilake.surveillance import incremental as surveillance_loads
from vigilake.surveillance.queries import read_accepted_messages

REPORTING_YEAR = Slicer(first_date=date(2021, 7, 1), last_date=date(2022, 6, 30))


def stream_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log through Bronze and Silver and return the Gold surveillance facts."""
    backlog = create_backlog(spark, data_dir, WEEKLY_FEED)
    lake = create_temp_lake(spark)
    backlog.drain(create_gold_consumer(spark, FolderLog(backlog.location), lake).run)
    return read_table(spark, lake.surveillance_gold, "facts")


def daily_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched pages through RAW, Bronze and Silver and return the Gold report facts."""
    lake = create_temp_lake(spark)
    load_reports(spark, get_extract_location(data_dir, "report_pages"), lake.root)
    return read_table(spark, lake.report_gold, "facts")
