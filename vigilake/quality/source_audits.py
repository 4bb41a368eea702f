"""Source data quality audits: cast failures, restatements, delivery gaps and freshness."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.measures import total
from vigilake.functions.parsing import (
    is_blank,
    read_day,
    read_number,
    read_time,
    read_written_date,
)
from vigilake.jobs import Summary, job
from vigilake.operators.shaping import union_all
from vigilake.schemas import (
    COUNT_FIELDS,
    PAYLOAD_FIELDS,
    PERIOD_FIELDS,
    REPORT_DATE_FIELDS,
    REPORT_NUMERIC_FIELDS,
    string_schema,
)
from vigilake.sources.tables import publish_tables
from vigilake.sources.workspace import create_literal_df, materialize
from vigilake.surveillance.envelopes import event_id

ColumnParser = Callable[[str], Column]

COLUMN_PARSERS = {
    "weekly_counts": {
        **dict.fromkeys(("date_updated", "start_date", "end_date"), read_time),
        **dict.fromkeys(COUNT_FIELDS, read_number),
    },
    "report_archive": {
        **dict.fromkeys(REPORT_DATE_FIELDS, read_day),
        **dict.fromkeys(REPORT_NUMERIC_FIELDS, read_number),
    },
}
REPORTING_PERIOD_DAYS = 7


def count_cast_failures(
    df: DataFrame, table_name: str, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Count missing, valid and invalid values per column, and report the most frequent invalid value."""

    def classify(name: str, parser: ColumnParser) -> Column:
        invalid_value = F.when(F.isnull(parser(name)), F.nullif(name, F.lit("")))
        return F.struct(F.lit(name), is_blank(name), invalid_value)

    classified = F.array(*(classify(name, parser) for name, parser in parsers.items()))
    values = df.select(F.inline(classified).alias("column_name", "missing", "bad_text"))
    all_columns = create_literal_df(
        df.sparkSession, ([name] for name in parsers), string_schema(["column_name"])
    )
    counts = union_all([values.groupBy(values.columns).count(), all_columns])

    count = F.col("count")
    is_invalid = F.col("bad_text").isNotNull()
    return counts.groupBy(F.lit(table_name).alias("table_name"), "column_name").agg(
        total(F.when(F.col("missing"), count)).alias("missing"),
        total(F.when(~F.col("missing") & ~is_invalid, count)).alias("readable"),
        total(F.when(is_invalid, count)).alias("unreadable"),
        F.min_by("bad_text", F.when(is_invalid, F.struct(-count, "bad_text"))).alias(
            "commonest_bad"
        ),
    )


def find_restated_periods(records: DataFrame) -> DataFrame:
    """Return periods with multiple published versions, along with their first and latest new case counts."""
    versions = records.dropna(subset=PERIOD_FIELDS).select(*PAYLOAD_FIELDS).distinct()
    updates = versions.groupBy(
        *PERIOD_FIELDS, read_time("date_updated").alias("updated")
    ).agg(
        F.count("*").alias("versions"),
        F.max(read_number("new_cases")).alias("new_cases"),
    )
    dated_updates = updates.filter("updated IS NOT NULL")
    periods = dated_updates.groupBy(*PERIOD_FIELDS).agg(
        F.sum("versions").alias("versions"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
        F.min_by("new_cases", "updated").alias("first_new_cases"),
        F.max_by("new_cases", "updated").alias("last_new_cases"),
    )
    change = F.col("last_new_cases") - F.col("first_new_cases")
    return periods.filter("versions > 1").withColumn("new_cases_change", change)


def get_delivery_status(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each distinct source period with its event id and whether Bronze has accepted that id."""
    periods = (
        records.select(*PERIOD_FIELDS)
        .dropna()
        .distinct()
        .withColumn("event_id", event_id(*PERIOD_FIELDS))
    )
    delivered = accepted.select("event_id", F.lit(True).alias("delivered"))
    return periods.join(delivered, "event_id", "left").fillna(False, "delivered")


def summarize_delivery_gaps(status: DataFrame) -> DataFrame:
    """Count delivered and pending source periods per state, with the date range of the pending ones."""
    is_pending = ~F.col("delivered")
    pending_end = F.when(is_pending, read_written_date("end_date"))
    return status.groupBy("state").agg(
        F.count("*").alias("source_events"),
        F.count_if("delivered").alias("delivered"),
        F.count_if(is_pending).alias("pending"),
        F.min(pending_end).alias("first_pending_end"),
        F.max(pending_end).alias("last_pending_end"),
    )


@job
def publish_delivery_gaps(
    records: DataFrame, accepted: DataFrame, output: str
) -> Summary:
    """Write the `pending` event ids that the producer must send next, and the `gaps` summary per state."""
    status = materialize(get_delivery_status(records, accepted))
    tables = {
        "gaps": summarize_delivery_gaps(status),
        "pending": status.filter("NOT delivered").drop("delivered"),
    }
    return publish_tables(records.sparkSession, output, tables)


def compute_freshness(events: DataFrame) -> DataFrame:
    """Compute each state's lag behind the latest period across all states, and its longest reporting gap.

    Events are first aggregated to one row per state and day, which bounds the size of each window partition.
    """
    daily = events.groupBy("state", "end_date").agg(
        F.max("ingestion_time").alias("ingestion_time")
    )
    previous_end = F.lag("end_date").over(
        Window.partitionBy("state").orderBy("end_date")
    )
    gaps = daily.withColumn("gap", F.datediff("end_date", previous_end))
    state_stats = gaps.groupBy("state").agg(
        F.min("end_date").alias("first_period_end"),
        F.max("end_date").alias("last_period_end"),
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.count("*").alias("periods"),
        F.max("gap").alias("longest_gap_days"),
    )
    state_stats = materialize(state_stats)
    latest_period_end = state_stats.agg(F.max("last_period_end")).scalar()
    freshness = state_stats.withColumn(
        "days_behind", F.datediff(latest_period_end, "last_period_end")
    )
    return freshness.withColumn(
        "is_stale", F.col("days_behind") > REPORTING_PERIOD_DAYS
    )
