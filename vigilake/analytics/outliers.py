"""Outlier detection using z-scores against each region's rolling baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.reports.gold import TOTAL_REPORTS_COLUMN
from vigilake.sources.workspace import materialize

Z_SCORE_THRESHOLD = 3
BASELINE_WEEKS = 8
BASELINE_MONTHS = 12


def _score_against_baseline(
    df: DataFrame, region_col: str, time_col: str, value_col: str, window_size: int
) -> DataFrame:
    """Score each row against the preceding `window_size` rows. Assumes at most one row per region per day."""
    baseline_window = (
        Window.partitionBy(region_col).orderBy(time_col).rowsBetween(-window_size, -1)
    )
    baseline_min = F.min(value_col).over(baseline_window)
    is_constant = baseline_min == F.max(value_col).over(baseline_window)
    mean = F.avg(value_col).over(baseline_window)
    stddev = F.stddev_samp(value_col).over(baseline_window)
    z_score = F.when(~is_constant, F.try_divide(F.col(value_col) - mean, stddev))
    scored_df = df.select(
        region_col,
        time_col,
        value_col,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        z_score.alias("z_score"),
        F.coalesce(
            F.abs(z_score) > Z_SCORE_THRESHOLD, F.col(value_col) != baseline_min
        ).alias("is_unusual"),
        F.count("*").over(baseline_window).alias("baseline_points"),
    )
    return scored_df.filter(F.col("baseline_points") == window_size).drop(
        "baseline_points"
    )


def score_weekly_outliers(weekly_df: DataFrame) -> DataFrame:
    """Score each week from `select_weekly_cases` against the state's previous eight reported weeks."""
    return _score_against_baseline(
        weekly_df, "state", "end_date", "new_cases", BASELINE_WEEKS
    )


def score_monthly_outliers(facts_df: DataFrame) -> DataFrame:
    """Score each country's monthly report count against its previous twelve months. Missing months count as 0."""
    month = F.trunc("transmission_date", "month").alias("reported_month")
    monthly_df = materialize(
        facts_df.groupBy("reporter_country", month).agg(
            F.sum(TOTAL_REPORTS_COLUMN).alias("reports")
        )
    )
    end_month_exclusive = monthly_df.agg(
        F.add_months(F.max("reported_month"), 1)
    ).scalar()
    next_reported = F.lead("reported_month").over(
        Window.partitionBy("reporter_country").orderBy("reported_month")
    )
    months_to_next = F.months_between(
        F.coalesce(next_reported, end_month_exclusive), "reported_month"
    ).cast("int")
    # Gap filling can explode a few rows into many, so set the partition count instead of relying on input size.
    partitioned_df = monthly_df.repartition(
        monthly_df.sparkSession.sparkContext.defaultParallelism, "reporter_country"
    )
    gaps_df = partitioned_df.withColumn("silent_months", months_to_next - 1)
    filled_df = gaps_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "silent_months"))
    ).select(
        "reporter_country",
        F.add_months("reported_month", "step").alias("month_start"),
        F.when(F.col("step") == 0, F.col("reports")).otherwise(0).alias("reports"),
    )
    return _score_against_baseline(
        filled_df, "reporter_country", "month_start", "reports", BASELINE_MONTHS
    )
