"""Weekly case growth and linear trend forecasts, computed from the output of `select_weekly_cases`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.measures import percent
from vigilake.operators.ordered import top_n_per_group, with_ranks

TREND_WEEKS = 8
HORIZONS = [1, 2, 3, 4]


def value_at_week_offset(column: str, weeks: int) -> Column:
    """Return the state's value exactly `weeks` weeks later (earlier if negative), or null if that week is missing."""
    offset = f"{7 * abs(weeks)} {'PRECEDING' if weeks < 0 else 'FOLLOWING'}"
    return F.expr(
        f"first({column}) OVER (PARTITION BY state ORDER BY end_date RANGE BETWEEN {offset} AND {offset})"
    )


def acceleration(weekly_df: DataFrame) -> DataFrame:
    """Add week-over-week case growth and acceleration, and rank states by acceleration within each week."""
    previous_cases = value_at_week_offset("new_cases", -1)
    growth = F.col("new_cases") - previous_cases
    growth_df = weekly_df.withColumns(
        {"growth": growth, "growth_pct": percent(growth, previous_cases)}
    )
    acceleration_df = growth_df.withColumn(
        "acceleration", F.col("growth") - value_at_week_offset("growth", -1)
    )
    return with_ranks(
        acceleration_df, ["end_date"], {"acceleration_rank": "acceleration"}
    )


def forecast_trend(weekly_df: DataFrame) -> DataFrame:
    """Forecast four weeks of cases from a least-squares fit to each state's latest weeks, clipped at 0."""
    recent_df = top_n_per_group(
        weekly_df, ["state"], [F.desc("end_date")], TREND_WEEKS, "recency"
    )
    week = F.unix_date("end_date") / 7
    slope = F.regr_slope("new_cases", week)
    trends_df = recent_df.groupBy("state").agg(
        F.max("end_date").alias("latest_end"),
        (F.avg("new_cases") + slope * (F.max(week) - F.avg(week))).alias(
            "latest_level"
        ),
        slope.alias("weekly_slope"),
        F.count("*").cast("int").alias("weeks_used"),
    )
    horizons_df = trends_df.filter("weeks_used >= 2").withColumn(
        "horizon", F.explode(F.lit(HORIZONS))
    )
    return horizons_df.select(
        "state",
        "horizon",
        F.date_add("latest_end", 7 * F.col("horizon")).alias("forecast_end_date"),
        F.greatest(F.expr("latest_level + weekly_slope * horizon"), F.lit(0.0)).alias(
            "forecast_cases"
        ),
        "weekly_slope",
        "weeks_used",
    )


def backtest_trend(weekly_df: DataFrame) -> DataFrame:
    """Compute one-week-ahead errors per state for the trend forecast and a naive previous-week baseline."""
    window = (
        Window.partitionBy("state").orderBy("end_date").rowsBetween(-TREND_WEEKS, -1)
    )
    day = F.unix_date("end_date")
    actual = F.col("new_cases")
    predicted = F.avg(actual).over(window) + F.regr_slope(actual, day).over(window) * (
        day - F.avg(day).over(window)
    )
    errors_df = weekly_df.select(
        "state",
        F.count("*").over(window).alias("history"),
        (F.greatest(predicted, F.lit(0.0)) - actual).alias("trend_error"),
        (value_at_week_offset("new_cases", -1) - actual).alias("naive_error"),
    )
    eligible_df = errors_df.filter(
        (F.col("history") == TREND_WEEKS) & F.col("naive_error").isNotNull()
    )
    return eligible_df.groupBy("state").agg(
        F.count("*").alias("tested_weeks"),
        F.avg(F.abs("trend_error")).alias("trend_mae"),
        F.avg(F.abs("naive_error")).alias("naive_mae"),
        F.avg("trend_error").alias("trend_bias"),
    )
