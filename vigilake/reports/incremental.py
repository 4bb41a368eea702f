"""Incrementally load newly fetched reports into the existing Bronze, Silver and Gold tables.

Reports are partitioned by month of first receipt, which is normally stable across versions, and facts by month
of transmission. A load scans only the id column to find its reports, then reads and rewrites the affected partitions.
Each layer records its changes in a `changes` table, which the next layer consumes.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null
from vigilake.functions.parsing import read_day
from vigilake.jobs import Summary, job
from vigilake.operators.dedup import keep_last
from vigilake.operators.guards import require_non_empty, require_equal
from vigilake.operators.profiling import duplicate_count
from vigilake.reports.bronze import (
    FETCH_ORDER,
    extract_bronze_reports,
    fetched_reports,
    get_rejected_records,
)
from vigilake.reports.gold import (
    TOTAL_REPORTS_COLUMN,
    FACT_INPUT_FIELDS,
    COUNT_COLUMNS,
    GRAIN,
    build_gold,
    aggregate_daily_facts,
    percentage_columns,
    with_month,
)
from vigilake.reports.pages import read_pages
from vigilake.reports.silver import (
    materialize_parsed_reports,
    receipt_month,
    split_silver_tables,
)
from vigilake.schemas import REPORT_BRONZE_FIELDS, REPORT_ID
from vigilake.sources.tables import (
    MONTH,
    TableLayout,
    Snapshot,
    commit,
    get_partition_values,
)
from vigilake.sources.workspace import cached, materialize, run_concurrently

MONTHLY_LAYOUT = TableLayout([MONTH])


def _count_changes(changes: DataFrame, *change_types: str) -> dict[str, int]:
    return (
        changes.agg(
            *(
                F.count_if(F.col("row_change") == name).alias(name)
                for name in change_types
            )
        )
        .first()
        .asDict()
    )


def _get_newer_versions(fetched: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return each report's latest fetched version if it is new or newer than the stored one, with `stored_month`."""
    incoming = fetched.filter(F.col(REPORT_ID) != "").select(
        *REPORT_BRONZE_FIELDS, *FETCH_ORDER, receipt_month()
    )
    history = (
        incoming.limit(0)
        if history is None
        else history.join(incoming.select(REPORT_ID), REPORT_ID, "semi")
    )
    order = F.struct(*FETCH_ORDER)
    stored = history.groupBy(REPORT_ID).agg(
        F.max(order).alias("stored"), F.max_by(MONTH, order).alias("stored_month")
    )
    latest = keep_last(incoming, [REPORT_ID], FETCH_ORDER).join(
        stored, REPORT_ID, "left"
    )
    return latest.filter(F.col("stored").isNull() | (order > F.col("stored"))).drop(
        "stored"
    )


@job
def extend_bronze(spark: SparkSession, raw: str, bronze: str) -> Summary:
    """Incrementally update the Bronze CSV, parsing only the RAW pages added since the last load."""
    source = Snapshot(spark, raw)
    target = Snapshot(spark, bronze)
    since_version = source.version_at(target.notes.get("made_from"))
    new_reports = fetched_reports(source.added_since("pages", since_version))
    with cached(new_reports) as fetched, commit(
        spark, bronze, made_from=source.bookmark
    ) as txn:
        write = txn.append if since_version else txn.replace
        changed_count, rejected_count = run_concurrently(
            spark,
            lambda: write(
                "changes",
                _get_newer_versions(
                    fetched, target.read("changes") if since_version else None
                ),
            ),
            lambda: write("rejects", get_rejected_records(fetched)),
        )
        changes = txn.added_since("changes", target.version)
        reports = changes.select(*REPORT_BRONZE_FIELDS, MONTH)
        replaced = changes.filter("stored_month IS NOT NULL")
        if since_version:
            months = get_partition_values(changes) | get_partition_values(
                replaced, "stored_month"
            )
            txn.upsert(
                "reports", reports, replaced.select(REPORT_ID), months, MONTHLY_LAYOUT
            )
            txn.notes["reports"] += changed_count - replaced.count()
        else:
            txn.notes["reports"] = txn.replace(
                "reports", MONTHLY_LAYOUT.arrange(reports), "csv", MONTH
            )
        require_non_empty(
            txn.notes["reports"], f"The set of reports in the pages at {raw}"
        )
    return {
        "changed_reports": changed_count,
        "rejected": rejected_count,
        "stored_reports": txn.notes["reports"],
    }


@job
def upsert_into_silver(incoming: DataFrame, silver: str, **notes: Any) -> Summary:
    """Upsert Bronze rows into Silver by report id, replacing each matched report and all its child rows.

    All tables are updated in one commit. Each id is appended to `changes` with the `before` and `after` values
    of the fields that Gold aggregates. Fails without changing anything if the input contains duplicate ids.
    """
    spark = incoming.sparkSession
    with commit(spark, silver, **notes) as txn:
        stored = txn.read_folders("events")
        parsed = materialize_parsed_reports(incoming, txn.tables)
        ids = parsed.select(REPORT_ID)
        fact_inputs = F.struct(*FACT_INPUT_FIELDS)
        old_months, new_months, (duplicate_id_count,) = run_concurrently(
            spark,
            lambda: get_partition_values(stored.join(ids, REPORT_ID, "left_semi")),
            lambda: get_partition_values(parsed),
            ids.agg(duplicate_count([REPORT_ID])).first,
        )
        require_equal(duplicate_id_count, 0, "Repeated ids among the incoming reports")
        replaced = txn.read_folders("events", old_months).join(
            ids, REPORT_ID, "left_semi"
        )
        changes = parsed.select(REPORT_ID, fact_inputs.alias("after"))
        changes = changes.join(
            replaced.select(REPORT_ID, fact_inputs.alias("before")), REPORT_ID, "left"
        )
        changes = changes.withColumn(
            "row_change", F.expr("IF(before IS NULL, 'inserted', 'updated')")
        )
        upsert = partial(
            txn.upsert, keys=ids, folders=old_months | new_months, layout=MONTHLY_LAYOUT
        )
        writes = (
            partial(upsert, name, df)
            for name, df in split_silver_tables(parsed).items()
        )
        run_concurrently(spark, lambda: txn.append("changes", changes), *writes)
    return _count_changes(
        txn.added_since("changes", txn.version - 1), "inserted", "updated"
    )


def upsert_pages(spark: SparkSession, pages: str, silver: str) -> Summary:
    """Upsert the latest version of each report in the fetched pages into the Silver tables."""
    return upsert_into_silver(extract_bronze_reports(read_pages(spark, pages)), silver)


def _compute_count_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute the net change in each Gold count per country and date, omitting unchanged groups."""
    deltas = aggregate_daily_facts(added).select(*GRAIN, *COUNT_COLUMNS)
    deltas = deltas.union(
        aggregate_daily_facts(removed).select(
            *GRAIN, *(-F.col(name) for name in COUNT_COLUMNS)
        )
    )
    net_deltas = deltas.groupBy(GRAIN).agg(
        *(F.sum(name).alias(f"net_{name}") for name in COUNT_COLUMNS)
    )
    return net_deltas.filter(
        F.greatest(*(F.abs(f"net_{name}") for name in COUNT_COLUMNS)) > 0
    )


@job
def refresh_gold(spark: SparkSession, silver: str, gold: str) -> Summary:
    """Apply the Silver changes since the last refresh to Gold, or rebuild Gold if Silver was rebuilt.

    For an updated report, the old version is subtracted from its group and the new version is added to its own.
    The `changes` table holds the rows inserted, updated and deleted by this refresh.
    """
    source = Snapshot(spark, silver)
    since_version = source.version_at(Snapshot(spark, gold).notes.get("made_from"))
    if not since_version or source.replaced_since("events", since_version):
        return build_gold(spark, silver, gold)
    if since_version == source.version:
        return {"inserted": 0, "updated": 0, "deleted": 0}

    silver_changes = source.added_since("changes", since_version)
    added = silver_changes.select("after.*")
    removed = silver_changes.filter("before IS NOT NULL").select("before.*")
    deltas = materialize(with_month(_compute_count_deltas(added, removed)))
    months = get_partition_values(deltas)
    new_counts = {
        name: zero_if_null(name) + F.col(f"net_{name}") for name in COUNT_COLUMNS
    }
    row_change = (
        F.when(F.col(TOTAL_REPORTS_COLUMN).isNull(), "inserted")
        .when(new_counts[TOTAL_REPORTS_COLUMN] == 0, "deleted")
        .otherwise("updated")
    )
    with commit(spark, gold, made_from=source.bookmark) as txn:
        stored = txn.read_folders("facts", months).drop(MONTH)
        merged = deltas.join(stored, GRAIN, "left").withColumns(
            {**new_counts, "row_change": row_change}
        )
        txn.replace(
            "changes",
            merged.withColumns(percentage_columns()).select(
                *stored.columns, "row_change"
            ),
        )
        changes = txn.read("changes")
        upserts = with_month(
            changes.filter("row_change != 'deleted'").drop("row_change")
        )
        txn.upsert(
            "facts",
            upserts,
            changes.select(GRAIN),
            months,
            TableLayout([MONTH], GRAIN[::-1]),
        )
        is_undated = read_day("transmissiondate").isNull()
        txn.notes["undated_reports"] += (
            added.filter(is_undated).count() - removed.filter(is_undated).count()
        )
    return _count_changes(txn.read("changes"), "inserted", "updated", "deleted")
