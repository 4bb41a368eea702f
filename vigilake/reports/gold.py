"""Gold report facts: counts and percentages per reporter country and transmission date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import format_year_month
from vigilake.functions.measures import percent
from vigilake.functions.parsing import read_day
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_non_empty, require_columns
from vigilake.schemas import REPORT_ID
from vigilake.sources.tables import MONTH, Snapshot, commit
from vigilake.sources.workspace import run_concurrently

GRAIN = ["reporter_country", "transmission_date"]
TOTAL_REPORTS_COLUMN = "adverse_event_reports"

# Maps each report category counted in Gold to the Silver field that flags it with a 1.
REPORT_FLAG_FIELDS = {
    "serious": "serious",
    "death": "seriousnessdeath",
    "expedited": "fulfillexpeditecriteria",
}
FACT_INPUT_FIELDS = (
    REPORT_ID,
    "transmissiondate",
    "reportercountry",
    *REPORT_FLAG_FIELDS.values(),
)
COUNT_COLUMNS = (
    TOTAL_REPORTS_COLUMN,
    *(f"{category}_reports" for category in REPORT_FLAG_FIELDS),
)
PERCENTAGE_COLUMNS = tuple(f"{category}_report_pct" for category in REPORT_FLAG_FIELDS)


def reporter_country() -> Column:
    """Return a Silver event's reporter country unchanged, or `UNKNOWN` if it is null or empty."""
    return F.expr(
        "coalesce(nullif(reportercountry, ''), 'UNKNOWN') AS reporter_country"
    )


def percentage_columns() -> dict[str, Column]:
    """Derive the percentage columns from each row's counts, since percentages are not additive."""
    return {
        pct: percent(F.col(count), F.col(TOTAL_REPORTS_COLUMN))
        for pct, count in zip(PERCENTAGE_COLUMNS, COUNT_COLUMNS[1:])
    }


def aggregate_daily_facts(events: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Aggregate Silver events by country and date, excluding reports without a valid transmission date.

    Report ids are unique in Silver, so a plain count avoids shuffling them. Pass `unique_ids=False`
    if the input may contain duplicate ids.
    """
    grouped = events.groupBy(
        reporter_country(), read_day("transmissiondate").alias("transmission_date")
    )
    counts = grouped.agg(
        (F.count(REPORT_ID) if unique_ids else F.count_distinct(REPORT_ID)).alias(
            TOTAL_REPORTS_COLUMN
        ),
        *(
            F.count_if(F.col(flag) == 1).alias(f"{category}_reports")
            for category, flag in REPORT_FLAG_FIELDS.items()
        ),
    )
    return counts.filter("transmission_date IS NOT NULL").withColumns(
        percentage_columns()
    )


def with_month(facts: DataFrame) -> DataFrame:
    """Add the month partition column, derived from the transmission date."""
    return facts.withColumn(MONTH, format_year_month("transmission_date"))


@job
def build_gold(spark: SparkSession, silver: str, gold: str) -> Summary:
    """Rebuild the Gold `facts` table from the Silver events, sorted by date and country."""
    source = Snapshot(spark, silver)
    events = source.read("events")
    require_columns(events, FACT_INPUT_FIELDS, "Silver events")
    facts = with_month(
        aggregate_daily_facts(events, unique_ids=source.version > 0)
    ).orderBy(MONTH, *GRAIN[::-1])
    counts = events.agg(F.count("*"), F.count(read_day("transmissiondate")))
    with commit(spark, gold, made_from=source.bookmark) as txn:
        gold_rows, (silver_rows, dated_rows) = run_concurrently(
            spark, lambda: txn.replace("facts", facts, by=MONTH), counts.first
        )
        require_non_empty(silver_rows, "Silver events table")
        txn.notes["undated_reports"] = silver_rows - dated_rows
    return {
        "silver_rows": silver_rows,
        "undated_reports": silver_rows - dated_rows,
        "gold_rows": gold_rows,
    }
