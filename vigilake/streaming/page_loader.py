"""Load report pages incrementally and maintain a daily ledger of new and known report IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.functions.clock import utc_date
from vigilake.functions.measures import total
from vigilake.functions.parsing import read_day
from vigilake.operators.shaping import union_all
from vigilake.reports.bronze import (
    FETCH_ORDER,
    fetched_reports,
    read_bronze,
    get_rejected_records,
)
from vigilake.reports.pages import parse_pages
from vigilake.schemas import (
    REPORT_BRONZE_FIELDS,
    REPORT_ID,
    REPORT_PAGES_SCHEMA,
    string_schema,
)
from vigilake.sources.tables import TableLayout, Snapshot, commit, publish_tables
from vigilake.sources.workspace import cached, run_concurrently
from vigilake.streaming.logs import stream_parquet
from vigilake.streaming.runner import run_batches

REPORT_ID_SCHEMA = string_schema([REPORT_ID])
LEDGER_COUNT_COLUMNS = ("pages", "unreadable_pages", "reports", "new_ids", "known_ids")


def _count_pages(fetched: DataFrame) -> DataFrame:
    has_id = F.col(REPORT_ID) != ""
    return fetched.groupBy("fetch_date").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("pages"),
        F.count_if(~F.col("readable")).alias("unreadable_pages"),
        F.count_if(has_id).alias("reports"),
        F.max(F.when(has_id, read_day("transmissiondate"))).alias(
            "newest_transmission"
        ),
    )


def _count_id_occurrences(pages: DataFrame, archived_ids: DataFrame) -> DataFrame:
    """Return running `sightings` counts per ID and `fetch_date`. A null date holds the total, including the archive."""
    date_keys = F.explode(F.array(utc_date("fetched_at"), F.lit(None)))
    parsed = parse_pages(pages, REPORT_ID_SCHEMA).withColumn("fetch_date", date_keys)
    fetched_ids = parsed.select(
        "fetch_date", F.explode(f"results.{REPORT_ID}").alias(REPORT_ID)
    )
    valid_ids = union_all([fetched_ids, archived_ids]).filter(F.col(REPORT_ID) != "")
    return valid_ids.groupBy(REPORT_ID, "fetch_date").agg(
        F.count("*").alias("sightings")
    )


def _count_new_and_known_ids(batch: DataFrame) -> DataFrame:
    """Count new and known IDs per day, excluding IDs that a previous batch already counted for that day.

    An ID is unseen, for a given day or overall, if and only if all its occurrences so far are in this batch. The
    window holds one row per ID and day, regardless of how often the ID was fetched.
    """
    daily = batch.filter(F.col(REPORT_ID) != "").groupBy(REPORT_ID, "fetch_date")
    daily = daily.agg(
        F.count("position").alias("in_batch"), F.max("sightings").alias("sightings")
    )
    id_window = Window.partitionBy(REPORT_ID)
    is_unseen = F.sum("in_batch").over(id_window) == F.max("sightings").over(id_window)
    flagged = daily.withColumn(
        "is_new",
        is_unseen & (F.col("fetch_date") == F.min("fetch_date").over(id_window)),
    )
    uncounted = flagged.filter("in_batch = sightings").groupBy("fetch_date")
    return uncounted.agg(
        F.count_if("is_new").alias("new_ids"),
        F.count_if(~F.col("is_new")).alias("known_ids"),
    )


def _aggregate_ledger_entries(entries: list[DataFrame]) -> DataFrame:
    """Sum ledger entries per day, with a running maximum transmission date. The window holds one row per day."""
    running_max = F.max(F.max("newest_transmission")).over(Window.orderBy("fetch_date"))
    daily = union_all(entries).groupBy("fetch_date")
    return daily.agg(
        *(total(name).alias(name) for name in LEDGER_COUNT_COLUMNS),
        running_max.alias("newest_transmission"),
    )


def load_pages(
    spark: SparkSession, pages: str, archive: str, output: str, every: str | None = None
) -> None:
    """Append incoming reports to `fetched_reports`, partitioned by fetch date, and maintain the `ledger` table.

    An ID is new on the first day it is fetched, unless it was in the Bronze `archive` when the stream started.
    Seen IDs are kept in the state store, which the first batch seeds from the archive, so no batch rescans
    previously written reports. Each batch commits its reports, rejects and ledger entries atomically, so a restart
    causes neither data loss nor duplicates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Caching evaluates the batch and commits the state store, which a retry must do even if it writes nothing.
        with cached(batch):
            if Snapshot(session, output).has_batch(batch_id):
                return
            fetched = batch.filter("sightings IS NULL")
            reports = fetched.filter(F.col(REPORT_ID) != "").select(
                "fetch_date", *FETCH_ORDER, *REPORT_BRONZE_FIELDS
            )
            with commit(session, output, batch_id=batch_id) as txn:
                existing_entries = [txn.read("ledger")] if "ledger" in txn else []
                run_concurrently(
                    session,
                    lambda: txn.append("rejects", get_rejected_records(fetched)),
                    lambda: txn.append(
                        "fetched_reports", reports, TableLayout(["fetch_date"])
                    ),
                    lambda: txn.replace(
                        "ledger",
                        _aggregate_ledger_entries(
                            [
                                *existing_entries,
                                _count_pages(fetched),
                                _count_new_and_known_ids(batch),
                            ]
                        ),
                    ),
                )

    seed_dir = f"{output}/archive"
    if "ids" not in Snapshot(spark, seed_dir):
        publish_tables(
            spark, seed_dir, {"ids": read_bronze(spark, archive).select(REPORT_ID)}
        )
    page_stream = stream_parquet(spark, pages, REPORT_PAGES_SCHEMA)
    archived_ids = stream_parquet(spark, f"{seed_dir}/ids", REPORT_ID_SCHEMA)
    report_stream = fetched_reports(page_stream).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    run_batches(
        union_all([report_stream, _count_id_occurrences(page_stream, archived_ids)]),
        "update",
        process_batch,
        f"{output}/progress",
        every,
    )
