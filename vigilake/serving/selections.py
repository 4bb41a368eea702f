"""Metrics for a dashboard filter selection, queried from the views over the published Gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, percent, total
from vigilake.jobs import Summary, job
from vigilake.operators.shaping import union_all
from vigilake.serving.report_dashboard import compute_country_metrics
from vigilake.serving.slicer import NO_FILTER, Slicer
from vigilake.serving.surveillance_dashboard import (
    NEW_COUNT_COLUMNS,
    CUMULATIVE_COLUMNS,
    compute_state_metrics,
)
from vigilake.serving.views import REPORT_VIEW, SURVEILLANCE_VIEW, load_views
from vigilake.sources.tables import write_table


def get_selection_metrics(
    spark: SparkSession,
    root: str,
    states: Slicer = NO_FILTER,
    countries: Slicer = NO_FILTER,
) -> DataFrame:
    """Return one row per selected state or country, keyed by (`dimension`, `member_code`), using only saved views."""
    load_views(spark, root)
    metrics_by_dimension = {
        "state": compute_state_metrics(spark.table(SURVEILLANCE_VIEW), states),
        "country": compute_country_metrics(spark.table(REPORT_VIEW), countries),
    }
    return union_all(
        df.select(
            F.lit(dimension).alias("dimension"),
            df[0].alias("member_code"),
            *df.columns[1:],
        )
        for dimension, df in metrics_by_dimension.items()
    )


@job
def answer_selection(
    spark: SparkSession,
    root: str,
    states: list[str] | None = None,
    countries: list[str] | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    output: str | None = None,
) -> Summary:
    """Return KPIs for the selected states, countries and dates; if `output` is set, write per-region `figures`."""
    metrics = get_selection_metrics(
        spark,
        root,
        *(Slicer(regions, first_date, last_date) for regions in (states, countries)),
    )
    if output:
        metrics = write_table(metrics, output, "figures")
    kpis = metrics.agg(
        F.count_if(F.col("dimension") == "state").alias("states_covered"),
        F.count_if(F.col("dimension") == "country").alias("countries"),
        *(
            total(name).alias(name)
            for name in (
                *CUMULATIVE_COLUMNS,
                *NEW_COUNT_COLUMNS,
                "total_reports",
                "serious_reports",
            )
        ),
        zero_if_null(percent(F.sum("serious_reports"), F.sum("total_reports"))).alias(
            "serious_report_pct"
        ),
    )
    return kpis.first().asDict()
