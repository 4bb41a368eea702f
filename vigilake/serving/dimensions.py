"""Date, state and country dimensions shared by the Gold fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import format_year_month
from vigilake.jobs import Summary, job
from vigilake.sources.tables import publish_tables, read_table


def build_date_dimension(
    surveillance_facts: DataFrame, report_facts: DataFrame
) -> DataFrame:
    """Build one row per calendar day from the earliest to the latest fact date, with no gaps."""
    period_dates = surveillance_facts.select(
        F.explode(F.array("start_date", "end_date")).alias("day")
    )
    fact_dates = period_dates.union(report_facts.select("transmission_date"))
    date_bounds = fact_dates.agg(
        F.min(F.unix_date("day")).alias("first"),
        F.max(F.unix_date("day")).alias("last"),
    )
    calendar_date = F.date_from_unix_date("number")
    return date_bounds.select(
        F.explode(F.sequence("first", "last")).alias("number")
    ).select(
        calendar_date.alias("calendar_date"),
        F.year(calendar_date).alias("calendar_year"),
        F.quarter(calendar_date).alias("calendar_quarter"),
        F.month(calendar_date).alias("calendar_month"),
        F.dayofmonth(calendar_date).alias("day_of_month"),
        (F.weekday(calendar_date) + 1).alias("iso_weekday"),
        format_year_month(calendar_date).alias("year_month"),
    )


def _aggregate_dimension_members(
    facts: DataFrame, dimension: str, code_column: str, date_column: str
) -> DataFrame:
    return facts.groupBy(
        F.lit(dimension).alias("dimension"), F.col(code_column).alias("member_code")
    ).agg(
        F.count("*").alias("fact_rows"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )


def build_geography_dimensions(
    surveillance_facts: DataFrame, report_facts: DataFrame
) -> dict[str, DataFrame]:
    """Build the `states` and `countries` tables: one row per code, with its fact row count and date range."""
    return {
        "states": _aggregate_dimension_members(
            surveillance_facts, "state", "state", "end_date"
        ),
        "countries": _aggregate_dimension_members(
            report_facts, "country", "reporter_country", "transmission_date"
        ),
    }


@job
def build_dimensions(
    spark: SparkSession, surveillance_gold: str, report_gold: str, output: str
) -> Summary:
    """Rebuild the `dates`, `states` and `countries` tables from the published Gold fact tables."""
    facts = read_table(spark, surveillance_gold, "facts"), read_table(
        spark, report_gold, "facts"
    )
    return publish_tables(
        spark,
        output,
        {"dates": build_date_dimension(*facts), **build_geography_dimensions(*facts)},
    )
