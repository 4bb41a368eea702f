"""Incrementally load newly accepted events into the existing Silver and Gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import total
from vigilake.functions.parsing import null_field_names, read_time
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_equal
from vigilake.schemas import LOG_POSITION_FIELDS
from vigilake.session import get_current_stream_id
from vigilake.sources.tables import (
    MONTH,
    TableLayout,
    Snapshot,
    commit,
    get_partition_values,
)
from vigilake.sources.workspace import cached, materialize, run_concurrently
from vigilake.surveillance.gold import (
    GRAIN,
    build_gold,
    merge_period_facts,
    build_period_facts,
    with_month_partition,
)
from vigilake.surveillance.silver import (
    REQUIRED_COLUMNS,
    filter_complete_events,
    parse_envelopes,
)


def parse_accepted_messages(accepted: DataFrame) -> DataFrame:
    """Parse accepted messages into typed columns, keeping the log consumer's `event_id` and `processed_time`."""
    renames = {"event_id": "accepted_id", "processed_time": "accepted_at"}
    parsed = parse_envelopes(
        accepted.withColumnsRenamed(renames),
        "raw_payload",
        keep=[*LOG_POSITION_FIELDS, *renames.values()],
    )
    consumer_columns = {
        "event_id": F.col("accepted_id"),
        "processed_time": read_time("accepted_at"),
    }
    return parsed.withColumns(consumer_columns).drop(*renames.values())


def incomplete_events(parsed: DataFrame) -> DataFrame:
    """Return accepted events that Silver rejects, with their log position and null required fields."""
    null_fields = null_field_names(*REQUIRED_COLUMNS).alias("null_fields")
    return parsed.select("event_id", *LOG_POSITION_FIELDS, null_fields).filter(
        "null_fields != ''"
    )


def preview_silver_merge(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the rows Silver would contain after `merge_into_silver`, without writing anything."""
    incoming = filter_complete_events(parse_accepted_messages(accepted))
    joined = existing.alias("old").join(
        incoming.alias("new"), F.expr("old.event_id = new.event_id"), "full"
    )
    return joined.selectExpr(
        *(
            f"nvl2(old.event_id, old.{name}, new.{name}) AS {name}"
            for name in existing.columns
        )
    )


@job
def merge_into_silver(accepted: DataFrame, silver: str) -> Summary:
    """Insert accepted events whose ID is not yet in Silver. Existing rows are kept, so reruns are idempotent."""
    spark = accepted.sparkSession
    parsed = materialize(parse_accepted_messages(accepted))
    with commit(spark, silver) as txn:
        incoming_count, inserted_count, rejected_count = run_concurrently(
            spark,
            filter_complete_events(parsed).count,
            lambda: txn.insert_new(
                "events", filter_complete_events(parsed), ["event_id"]
            ),
            lambda: txn.insert_new(
                "incomplete_events", incomplete_events(parsed), ["event_id"]
            ),
        )
    return {
        "inserted": inserted_count,
        "skipped": incoming_count - inserted_count,
        "rejected": rejected_count,
    }


def append_to_silver(accepted: DataFrame, silver: str, batch_id: int) -> None:
    """Append a consumer micro-batch to Silver, skipping it if already committed.

    The consumer deduplicates by ID, so existing IDs are read only if another job has written to Silver. A consumer
    with a new checkpoint restarts its batch IDs at 0, so the previous consumer is treated as another job.
    """
    spark = accepted.sparkSession
    snapshot = Snapshot(spark, silver)
    stream_id = get_current_stream_id(spark)
    is_same_stream = snapshot.notes.get("stream") == stream_id
    if is_same_stream and snapshot.has_batch(batch_id):
        return
    stream_commits = snapshot.notes.get("stream_commits", 0) if is_same_stream else 0
    metadata = {
        "stream": stream_id,
        "batch_id": batch_id,
        "stream_commits": stream_commits + 1,
    }
    is_only_writer = stream_commits == snapshot.version and not snapshot.has_foreign(
        "events"
    )
    with cached(parse_accepted_messages(accepted)) as parsed, commit(
        spark, silver, **metadata
    ) as txn:
        write_rows = (
            txn.append if is_only_writer else partial(txn.insert_new, key=["event_id"])
        )
        run_concurrently(
            spark,
            lambda: write_rows("events", filter_complete_events(parsed)),
            lambda: write_rows("incomplete_events", incomplete_events(parsed)),
        )


def _sum_source_event_counts(facts: DataFrame) -> int:
    return facts.agg(total("source_event_count")).first()[0]


@job
def refresh_gold(spark: SparkSession, silver: str, gold: str) -> Summary:
    """Aggregate the events added to Silver since the last refresh and upsert the affected Gold periods.

    Only the affected month partitions are read and rewritten. Gold records the last processed Silver version to
    prevent double counting, and a running event count that must match Silver's. The `changes` table holds the periods
    changed by this refresh. If Silver was rebuilt, Gold is rebuilt too, because a max aggregate cannot be retracted.
    """
    silver_snapshot = Snapshot(spark, silver)
    gold_snapshot = Snapshot(spark, gold)
    last_version = silver_snapshot.version_at(gold_snapshot.notes.get("made_from"))
    if silver_snapshot.replaced_since("events", last_version) and (
        "facts" in gold_snapshot or gold_snapshot.has_foreign("facts")
    ):
        return build_gold(spark, silver, gold)
    if last_version == silver_snapshot.version:
        return {"changed_periods": 0}

    new_facts = materialize(
        build_period_facts(silver_snapshot.added_since("events", last_version))
    )
    months = get_partition_values(with_month_partition(new_facts))
    silver_rows = silver_snapshot.rows_written("events")
    existing_facts = (
        gold_snapshot.read_folders("facts", months).drop(MONTH)
        if last_version
        else new_facts.limit(0)
    )
    with commit(
        spark, gold, made_from=silver_snapshot.bookmark, counted_events=silver_rows
    ) as txn:
        changed_count = txn.replace(
            "changes", merge_period_facts(existing_facts, new_facts)
        )
        facts = with_month_partition(txn.read("changes").drop("row_change"))
        txn.upsert(
            "facts", facts, facts.select(GRAIN), months, TableLayout([MONTH], GRAIN)
        )
        added_count = _sum_source_event_counts(
            txn.read_folders("facts", months)
        ) - _sum_source_event_counts(existing_facts)
        require_equal(
            gold_snapshot.notes.get("counted_events", 0) + added_count,
            silver_rows,
            "Events counted in Gold",
        )
    return {"changed_periods": changed_count, "silver_rows": silver_rows}
