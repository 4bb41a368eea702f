"""Analytics queries over the archives in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics.drug_safety import (
    get_top_drugs_and_reactions,
    get_top_reactions_per_drug,
)
from vigilake.analytics.growth import acceleration, backtest_trend, forecast_trend
from vigilake.analytics.outliers import score_monthly_outliers, score_weekly_outliers
from vigilake.reports import queries as reports
from vigilake.reports.silver import events_with_names
from vigilake.sources.extracts import read_json_extract
from vigilake.sources.lake import create_temp_lake
from vigilake.sources.tables import write_table
from vigilake.surveillance import queries as surveillance
from vigilake.surveillance.gold import select_weekly_cases


def _load_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_weekly_cases(surveillance.archived_facts(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_with_names(read_json_extract(spark, data_dir, "report_archive"))


def top_drugs_and_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 drugs and top 20 reactions by report count."""
    return get_top_drugs_and_reactions(_reports(spark, data_dir))


def top_reactions_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently reported reactions for each drug."""
    return get_top_reactions_per_drug(_reports(spark, data_dir))


def region_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly growth and acceleration of new cases per state, ranked within each week."""
    return acceleration(_load_weekly_cases(spark, data_dir))


def region_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of cases from each state's recent trend and write the result to a table."""
    return write_table(
        forecast_trend(_load_weekly_cases(spark, data_dir)),
        create_temp_lake(spark).forecasts,
        "trend",
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each state's trend forecast against a naive previous-week baseline."""
    return backtest_trend(_load_weekly_cases(spark, data_dir))


def unusual_state_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each state's weekly cases against its previous eight reported weeks."""
    return score_weekly_outliers(_load_weekly_cases(spark, data_dir))


def unusual_report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's monthly report volume against its previous twelve months."""
    return score_monthly_outliers(reports.archived_facts(spark, data_dir))
