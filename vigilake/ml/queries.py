"""Queries that run the feature, model and evaluation jobs on the reports in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.ml import attribution, baselines, feature_audits, metrics
from vigilake.ml.anomalies import screen_anomalies
from vigilake.ml.case_forecast import backtest_pooled_forecast, pooled_forecast
from vigilake.ml.features import (
    TARGET,
    build_features,
    features_from_bronze,
    filter_labelled,
    target,
)
from vigilake.ml.jobs import train_classifier, write_importance, write_scores
from vigilake.ml.preprocessing import compute_fill_values, build_long_matrix
from vigilake.ml.split import Holdout, split_holdout
from vigilake.reports.queries import fetched_bronze, lake_with_silver
from vigilake.reports.silver import report_events
from vigilake.schemas import REPORT_ID
from vigilake.sources.extracts import (
    get_extract_location,
    read_json_extract,
    read_extract,
)
from vigilake.sources.lake import Lake, create_temp_lake
from vigilake.sources.tables import commit, read_table, write_table
from vigilake.sources.workspace import get_application_folder, materialize
from vigilake.surveillance.gold import build_period_facts, select_weekly_cases
from vigilake.surveillance.queries import all_events

logger = logging.getLogger(__name__)


def archived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the labelled archived reports without writing any layer."""
    return filter_labelled(
        features_from_bronze(read_json_extract(spark, data_dir, "report_archive"))
    )


def archived_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the archived report features into training and test sets."""
    return split_holdout(materialize(archived_features(spark, data_dir)))


def _build_lake_with_features(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_temp_lake(spark)
    write_table(archived_features(spark, data_dir), lake.features, "features")
    return lake


def report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leakage-safe feature table from the three persisted Silver tables."""
    lake = lake_with_silver(spark, data_dir)
    build_features(spark, lake.report_silver, lake.features)
    return read_table(spark, lake.features, "features")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, role and missing values of each feature column."""
    return feature_audits.profile_columns(archived_features(spark, data_dir))


def feature_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feature table for duplicate IDs, rows and input patterns."""
    return feature_audits.repeats(archived_holdout(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model input between the archived and fetched reports."""
    fetched_df = filter_labelled(features_from_bronze(fetched_bronze(spark, data_dir)))
    return feature_audits.compute_input_drift(
        archived_features(spark, data_dir), fetched_df
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled report to the `train` or `test` split."""
    events_df = report_events(read_extract(spark, data_dir, "report_archive"))
    holdout = split_holdout(
        filter_labelled(events_df.select(REPORT_ID, target().alias(TARGET)))
    )
    logger.info("Holdout: %s", holdout.sizes)
    return holdout.rows


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value for each model input from the training set."""
    return compute_fill_values(archived_holdout(spark, data_dir).train)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed and one-hot encoded inputs of all reports in long format."""
    return build_long_matrix(archived_holdout(spark, data_dir))


def anomaly_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation forest score and anomaly flag for each test report."""
    lake = _build_lake_with_features(spark, data_dir)
    screen_anomalies(spark, lake.features, lake.anomalies)
    return read_table(spark, lake.anomalies, "anomalies")


def rate_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test report with its group's rate of serious reports in the training set."""
    features_df = archived_features(spark, data_dir).select(
        REPORT_ID, TARGET, *baselines.RATE_GROUP_COLUMNS
    )
    return baselines.predict_group_rate(split_holdout(materialize(features_df)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC-AUC and average precision for the rate baseline."""
    return metrics.summary_metrics(rate_baseline_predictions(spark, data_dir)).drop(
        "serious"
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall, F1 and support for the rate baseline."""
    return metrics.per_class_report(rate_baseline_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate actual against predicted seriousness for the rate baseline."""
    return metrics.confusion_table(rate_baseline_predictions(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rate baseline's probabilities into ten bins, each with its observed rate of serious reports."""
    return metrics.calibration_histogram(rate_baseline_predictions(spark, data_dir))


def _load_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_weekly_cases(build_period_facts(all_events(spark, data_dir)))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of cases per state, with 80% and 95% prediction intervals, using one pooled model."""
    return write_table(
        pooled_forecast(_load_weekly_history(spark, data_dir)),
        create_temp_lake(spark).forecasts,
        "pooled",
    )


def case_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pooled model on the latest weeks, reporting error and interval coverage per horizon."""
    return backtest_pooled_forecast(_load_weekly_history(spark, data_dir))
