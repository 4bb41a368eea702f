"""Report dashboard metrics. Percentages are computed from summed counts, never by averaging percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.clock import format_year_month, format_year
from vigilake.functions.measures import zero_if_null, total
from vigilake.reports.gold import (
    TOTAL_REPORTS_COLUMN,
    COUNT_COLUMNS,
    percentage_columns,
)
from vigilake.serving.slicer import NO_FILTER, Slicer, with_date_ranges

# Grain labels, indexed by Spark's grouping ID over country and month.
GRAINS = ["country_month", "country", "month", "total"]


def _apply_filters(facts: DataFrame, slicer: Slicer) -> DataFrame:
    return slicer.by_date(
        slicer.by_region(facts, "reporter_country"), "transmission_date"
    )


def compute_summary_metrics(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute report counts, distinct country counts and percentages, overall and per year."""
    facts_with_ranges = with_date_ranges(
        _apply_filters(facts, slicer), format_year("transmission_date")
    )
    totals = facts_with_ranges.groupBy("date_range").agg(
        *(total(name).alias(name) for name in COUNT_COLUMNS),
        F.count_distinct("reporter_country").alias("countries"),
    )
    return totals.select(
        "date_range",
        F.col(TOTAL_REPORTS_COLUMN).alias("total_reports"),
        "serious_reports",
        (F.col(TOTAL_REPORTS_COLUMN) - F.col("serious_reports")).alias(
            "non_serious_reports"
        ),
        "death_reports",
        "expedited_reports",
        "countries",
        *(
            zero_if_null(percentage).alias(name)
            for name, percentage in percentage_columns().items()
        ),
    )


def compute_country_metrics(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute total reports and the count and percentage of serious reports for each selected country."""
    by_country = _apply_filters(facts, slicer).groupBy("reporter_country")
    totals = by_country.agg(
        F.count("*").alias("fact_rows"),
        *(total(name).alias(name) for name in COUNT_COLUMNS),
    )
    total_reports = F.col(TOTAL_REPORTS_COLUMN).alias("total_reports")
    pct_column = "serious_report_pct"
    return totals.select(
        "reporter_country",
        "fact_rows",
        total_reports,
        "serious_reports",
        percentage_columns()[pct_column].alias(pct_column),
    )


def compute_volume_breakdown(facts: DataFrame, slicer: Slicer = NO_FILTER) -> DataFrame:
    """Compute counts and percentages by country and month with all subtotals. Rolled-up dimensions are set to `ALL`."""
    dimensions = ("reporter_country", "report_month")
    facts_with_month = _apply_filters(facts, slicer).withColumn(
        "report_month", format_year_month("transmission_date")
    )
    cube = facts_with_month.cube(*dimensions).agg(
        F.lit(GRAINS)[F.grouping_id()].alias("grain"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return (
        cube.fillna("ALL", dimensions)
        .select("grain", *dimensions, *COUNT_COLUMNS)
        .withColumns(percentage_columns())
    )
