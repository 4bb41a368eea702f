"""Build the Gold surveillance fact table, with one row per state and reporting period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.clock import format_year_month
from vigilake.functions.measures import percent, total
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_non_empty, require_columns
from vigilake.schemas import COUNT_FIELDS, PERIOD_FIELDS
from vigilake.sources.tables import MONTH, Snapshot, commit

GRAIN = list(PERIOD_FIELDS)
MEASURES = (
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "historic_cases",
    "historic_deaths",
    "source_event_count",
)
RATIO = "cumulative_death_case_ratio_pct"

_GOLD_COLUMN_MAPPING = {
    "tot_cases": "total_cases",
    "tot_deaths": "total_deaths",
    "new_historic_cases": "historic_cases",
    "new_historic_deaths": "historic_deaths",
}


def build_period_facts(events: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Aggregate Silver events by state and period, taking the max of cumulative totals and summing new counts.

    Event IDs are unique in Silver, so events are counted without the shuffle of a distinct count. Pass
    `unique_ids=False` if the input may contain duplicate IDs.
    """
    event_count = F.count("event_id") if unique_ids else F.count_distinct("event_id")
    return _aggregate_facts(
        events.withColumnsRenamed(_GOLD_COLUMN_MAPPING), event_count
    )


def merge_period_facts(existing_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge new facts with matching existing facts, returning only the periods in `new_facts`.

    The inputs must be built from disjoint sets of events. `row_change` marks each period as `inserted` or `updated`.
    """
    combined = new_facts.unionByName(
        existing_facts.join(new_facts.select(GRAIN), GRAIN, "left_semi")
    )
    row_change = (
        F.when(F.count("*") > 1, "updated").otherwise("inserted").alias("row_change")
    )
    return _aggregate_facts(combined, F.sum("source_event_count"), row_change)


def _aggregate_facts(
    df: DataFrame, event_count: Column, *extra_aggs: Column
) -> DataFrame:
    facts = df.groupBy(GRAIN).agg(
        F.max("total_cases").alias("total_cases"),
        total("new_cases").alias("new_cases"),
        F.max("total_deaths").alias("total_deaths"),
        total("new_deaths").alias("new_deaths"),
        total("historic_cases").alias("historic_cases"),
        total("historic_deaths").alias("historic_deaths"),
        event_count.alias("source_event_count"),
        *extra_aggs,
    )
    return facts.withColumn(RATIO, percent(F.col("total_deaths"), F.col("total_cases")))


def with_month_partition(facts: DataFrame) -> DataFrame:
    """Add the month partition column, derived from each period's end date."""
    return facts.withColumn(MONTH, format_year_month("end_date"))


def select_weekly_cases(facts: DataFrame) -> DataFrame:
    """Select new case counts for periods that are exactly one week long.

    Each state has at most one such row per calendar day regardless of event volume, so the size of a window
    partitioned by state is bounded by the date range.
    """
    return facts.filter(F.datediff("end_date", "start_date") == 6).select(
        "state", "end_date", "new_cases"
    )


@job
def build_gold(spark: SparkSession, silver: str, gold: str) -> Summary:
    """Rebuild the Gold `facts` table from Silver events, partitioned by month and sorted by state and period."""
    silver_snapshot = Snapshot(spark, silver)
    events = silver_snapshot.read("events")
    require_columns(
        events, ("event_id", *GRAIN, *COUNT_FIELDS), "Silver surveillance table"
    )
    facts = with_month_partition(
        build_period_facts(events, unique_ids=silver_snapshot.version > 0)
    ).orderBy(MONTH, *GRAIN)
    with commit(spark, gold, made_from=silver_snapshot.bookmark) as txn:
        gold_rows = txn.replace("facts", facts, by=MONTH)
        require_non_empty(gold_rows, "Silver surveillance table")
        state_count, silver_rows = (
            txn.read("facts")
            .agg(F.count_distinct("state"), total("source_event_count"))
            .first()
        )
        txn.notes["counted_events"] = silver_rows
    return {"silver_rows": silver_rows, "gold_rows": gold_rows, "states": state_count}
