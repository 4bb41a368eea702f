"""Surveillance dashboard metrics, computed from the Gold fact table.

New counts are additive across periods. Cumulative totals are not, so each state contributes its latest non-null total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.clock import format_year
from vigilake.functions.measures import zero_if_null, percent, total
from vigilake.operators.ordered import with_ranks
from vigilake.serving.slicer import NO_FILTER, Slicer, with_date_ranges

NEW_COUNT_COLUMNS = ("new_cases", "new_deaths")
CUMULATIVE_COLUMNS = ("total_cases", "total_deaths")


def _build_state_aggregations() -> list[Column]:
    """Build per-state aggregations that sum new counts and take the latest non-null cumulative totals."""
    period = F.struct("end_date", "start_date")
    return [
        *(F.sum(name).alias(name) for name in NEW_COUNT_COLUMNS),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), period)).alias(name)
            for name in CUMULATIVE_COLUMNS
        ),
    ]


def headline_figures(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute the state count, cumulative totals and new counts, overall and per quarter."""
    filtered = slicer.by_date(slicer.by_region(facts, "state"), "end_date")
    quarter = F.concat(
        format_year("end_date"), F.lit("-Q"), F.quarter("end_date").cast("string")
    )
    state_metrics = (
        with_date_ranges(filtered, quarter)
        .groupBy("date_range", "state")
        .agg(*_build_state_aggregations())
    )
    return state_metrics.groupBy("date_range").agg(
        F.count("state").alias("states_covered"),
        *(
            total(name).alias(name)
            for name in (*CUMULATIVE_COLUMNS, *NEW_COUNT_COLUMNS)
        ),
    )


def compute_state_metrics(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute KPIs for each selected state, replacing null totals with 0."""
    filtered = slicer.by_date(slicer.by_region(facts, "state"), "end_date")
    state_metrics = filtered.groupBy("state").agg(
        F.count("*").alias("fact_rows"), *_build_state_aggregations()
    )
    return state_metrics.select(
        "state",
        "fact_rows",
        *(
            zero_if_null(name).alias(name)
            for name in (*CUMULATIVE_COLUMNS, *NEW_COUNT_COLUMNS)
        ),
    )


def _split_decimal_and_overflow(column: str) -> dict[str, Column]:
    """Split a total into decimal and overflow components so that subtracting it later leaves no rounding error."""
    decimal_expr = f"try_cast({column} AS DECIMAL(27, 9))"
    return {
        f"{column}_exact": F.expr(
            f"IF({column} IS NOT NULL, coalesce({decimal_expr}, 0), NULL)"
        ),
        f"{column}_excess": F.expr(f"IF({decimal_expr} IS NULL, {column}, 0)"),
    }


def trend(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute new counts and totals per period end, forward-filling state totals even from before the date range.

    To avoid a state-by-date cross join, each report is converted to a delta from its state's previous total,
    and the deltas are accumulated with a running sum. Both windows contain one row per day.
    """
    state_reports = (
        slicer.by_region(facts, "state")
        .groupBy("state", "end_date")
        .agg(*_build_state_aggregations())
    )
    preceding_window = (
        Window.partitionBy("state")
        .orderBy("end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    components = {
        name: _split_decimal_and_overflow(name) for name in CUMULATIVE_COLUMNS
    }
    deltas = {
        component: value
        - zero_if_null(F.last(value, ignorenulls=True).over(preceding_window))
        for name in CUMULATIVE_COLUMNS
        for component, value in components[name].items()
    }
    running_totals = {
        component: F.sum(total(component))
        .over(Window.orderBy("end_date"))
        .cast("double")
        for component in deltas
    }
    by_end_date = state_reports.withColumns(deltas).groupBy("end_date")
    daily_metrics = by_end_date.agg(
        F.count("*").alias("states_reporting"),
        *(total(name).alias(name) for name in NEW_COUNT_COLUMNS),
        *(
            sum(running_totals[component] for component in components[name]).alias(name)
            for name in CUMULATIVE_COLUMNS
        ),
    )
    return slicer.by_date(daily_metrics, "end_date")


def rank_states(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute each state's new counts and latest totals, ranked by total cases and by total deaths."""
    filtered = slicer.by_date(slicer.by_region(facts, "state"), "end_date")
    state_metrics = filtered.groupBy("state").agg(
        F.count("*").alias("periods"), *_build_state_aggregations()
    )
    state_metrics = state_metrics.withColumn(
        "death_case_ratio_pct", percent(F.col("total_deaths"), F.col("total_cases"))
    )
    return with_ranks(
        state_metrics, [], {"case_rank": "total_cases", "death_rank": "total_deaths"}
    )
