import json
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    ABSENT,
    make_bronze_report,
    make_care_event,
    make_care_message,
    envelope,
    make_dataframe,
    make_message,
    make_nested_report,
    make_page,
    weekly_record,
    write_parquet,
)
from tests.fault_drill import inject_faults
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
    unreadable,
)
from vigilake.errors import ReconciliationError
from vigilake.plans.duckdb_sql import STREAMED_FACTS
from vigilake.plans.live_surveillance import create_gold_consumer
from vigilake.quality.duckdb_sql import LAYER_COUNTS
from vigilake.quality.ingestion import reconcile_layers, require_reconciled
from vigilake.schemas import (
    CARE_EVENTS_SCHEMA,
    EVENT_LOG_SCHEMA,
    REPORT_BRONZE_SCHEMA,
    REPORT_PAGES_SCHEMA,
    WEEKLY_COUNTS_SCHEMA,
)
from vigilake.sources.extracts import read_extract
from vigilake.sources.lake import Lake
from vigilake.sources.tables import Snapshot, publish_tables, read_table
from vigilake.sources.workspace import cached
from vigilake.streaming import duckdb_sql, queries
from vigilake.streaming.bounded_dedup import pass_unique_events
from vigilake.streaming.consumer import Consumer
from vigilake.streaming.feeds import CARE_FEED, CARE_MESSAGE_FEED, WEEKLY_FEED
from vigilake.streaming.jobs import consume_log, recover_events
from vigilake.streaming.logs import FolderLog, KafkaLog, from_kafka, open_log
from vigilake.streaming.monitors import monitor_quarantine, summarise_care_events
from vigilake.streaming.page_loader import load_pages
from vigilake.surveillance.envelopes import wrap_envelopes

# Synthetic messages, mostly malformed on purpose, paired with their expected rejection reason.
REJECTION_CASES = [
    (envelope("a"), None),
    (envelope("123", source=None, event_time="true"), None),
    (envelope("[a]", payload=weekly_record(state=None)), None),
    (b"\xc3(", "Invalid UTF-8"),
    (None, "Invalid JSON"),
    (json.dumps(envelope("a")) + "}", "Invalid JSON"),
    (json.dumps(envelope("a", extra=float("nan"))), "Invalid JSON"),
    (json.dumps(envelope("a"))[:-1] + ",}", "Invalid JSON"),
    ("null", "event is not an object"),
    ([envelope("a")], "event is not an object"),
    (
        envelope("", source=ABSENT, event_time=ABSENT),
        "Missing event fields: event_time, source",
    ),
    *((envelope(value, event_time=""), "event_id is empty") for value in ("", None)),
    *(
        (envelope(value), "event_id is empty")
        for value in (7, -1.5e300, True, ["a"], {"a": 1})
    ),
    (json.dumps(envelope(0)).replace("0", "1e999", 1), "event_id is empty"),
    (envelope("a", event_time=20210114), "event_time is empty"),
    (envelope("a", payload=[weekly_record()]), "payload is not an object"),
    (
        envelope("a", payload=weekly_record(new_cases=ABSENT, state=ABSENT)),
        "Missing payload fields: state, new_cases",
    ),
]


class SegmentedLogWriter:
    """Test helper that appends Parquet segments to a log directory."""

    def __init__(self, base_dir, schema=EVENT_LOG_SCHEMA):
        self.folder = base_dir / "log"
        self.schema = schema
        self.segments = 0
        self.log = FolderLog(str(self.folder))

    def add(self, *records):
        self.segments += 1
        write_parquet(self.folder / f"{self.segments}.parquet", records, self.schema)


def outcomes(consumer):
    return [
        outcome
        for _, outcome in sorted(
            collect_sorted_rows(consumer.layers.outcomes(), "log_offset", "outcome")
        )
    ]


def test_rejection_reason_comes_from_first_failed_rule(spark):
    log_df = make_dataframe(
        spark,
        (
            make_message(offset, value)
            for offset, (value, _) in enumerate(REJECTION_CASES)
        ),
        EVENT_LOG_SCHEMA,
    )
    assert_rows_equal(
        WEEKLY_FEED.inspect(log_df).select("log_offset", "reason"),
        enumerate(reason for _, reason in REJECTION_CASES),
    )


def test_utf8_decoding_matches_python_decoder(spark):
    # Random byte sequences built from UTF-8 boundary values.
    rng = random.Random(8)
    boundary_bytes = (
        b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xf5\xff"
    )
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    log_df = make_dataframe(
        spark,
        (make_message(*offset_and_value) for offset_and_value in enumerate(values)),
        EVENT_LOG_SCHEMA,
    )
    decoded_values = (value.decode(errors="replace") for value in values)
    expected = (
        (offset, text, "\ufffd" in text) for offset, text in enumerate(decoded_values)
    )
    assert_rows_equal(
        WEEKLY_FEED.inspect(log_df).selectExpr(
            "log_offset", "raw_payload", "reason = 'Invalid UTF-8'"
        ),
        expected,
    )


def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, data_dir, tmp_path
):
    backlog = queries.create_backlog(spark, data_dir, WEEKLY_FEED, min_slices=3)
    lake = Lake(str(tmp_path))
    backlog.drain(
        lambda: create_gold_consumer(spark, FolderLog(backlog.location), lake).run()
    )
    consumer = create_gold_consumer(spark, FolderLog(backlog.location), lake)
    consumer.run()

    assert_matches_sql(
        consumer.counters("ingestion_date"), duckdb_sql.DAILY_COUNTERS, data_dir
    )
    arrivals_df = consumer.layers.arrivals.read().drop("received_at", "ingestion_date")
    assert_matches_sql(arrivals_df, duckdb_sql.LATE_EVENTS, data_dir)
    assert_matches_sql(
        read_table(spark, lake.surveillance_gold, "facts"), STREAMED_FACTS, data_dir
    )
    log_df = read_extract(spark, data_dir, "event_log")
    silver = Snapshot(spark, lake.surveillance_silver)
    assert_matches_sql(
        reconcile_layers(log_df, consumer, silver), LAYER_COUNTS, data_dir
    )
    publish_tables(
        spark,
        str(tmp_path / "behind"),
        {name: silver.added_since(name, 1) for name in silver.tables},
    )
    with pytest.raises(ReconciliationError):
        require_reconciled(
            reconcile_layers(
                log_df, consumer, Snapshot(spark, str(tmp_path / "behind"))
            )
        )


def test_bronze_contains_each_accepted_event_once_after_restart(spark, data_dir):
    bronze_df = queries.ingest_with_restart(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("processed_time"), duckdb_sql.ACCEPTED_EVENTS, data_dir
    )
    assert all(
        datetime.fromisoformat(timestamp).tzinfo
        for (timestamp,) in collect_sorted_rows(bronze_df, "processed_time")
    )


def test_batch_retry_after_landing_writes_is_idempotent(spark, tmp_path):
    def fail_batch(*_):
        raise OSError("lost the cluster")

    source = SegmentedLogWriter(tmp_path)
    source.add(
        make_message(0, envelope("a", 2)),
        make_message(1, envelope("a")),
        make_message(2, "{"),
        make_message(3, envelope("b")),
    )
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        Consumer(
            spark, source.log, WEEKLY_FEED, str(tmp_path), on_accepted=fail_batch
        ).run()
    consumer = Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path))
    assert collect_sorted_rows(consumer.counters()) == [(0,) * 6]
    consumer.run()
    assert outcomes(consumer) == ["accepted", "duplicate", "quarantined", "accepted"]
    assert collect_sorted_rows(consumer.counters()) == [(4, 3, 2, 1, 1, 1)]


def test_losing_cached_blocks_does_not_double_count_batch(spark, tmp_path, monkeypatch):
    @contextmanager
    def cache_and_evict(df):
        with cached(df):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                spark._jsc.sc().env().blockManager().master().removeRdd(rdd.id(), True)
            yield df

    monkeypatch.setattr("vigilake.streaming.consumer.cached", cache_and_evict)
    source = SegmentedLogWriter(tmp_path)
    consumer = Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path))
    for start_offset, event_ids in ((0, "aba"), (3, "bc")):
        source.add(
            *(
                make_message(offset, envelope(event_id))
                for offset, event_id in enumerate(event_ids, start_offset)
            )
        )
        consumer.run()
    assert outcomes(consumer) == [
        "accepted",
        "accepted",
        "duplicate",
        "duplicate",
        "accepted",
    ]


def test_running_consumer_reads_new_segments_and_checkpoints_state(spark, tmp_path):
    source = SegmentedLogWriter(tmp_path)
    batch_seen = threading.Event()
    source.add(make_message(0, envelope("a")))
    consumer = Consumer(
        spark,
        source.log,
        WEEKLY_FEED,
        str(tmp_path),
        on_accepted=lambda *_: batch_seen.set(),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(consumer.run, every="1 second")
        try:
            assert batch_seen.wait(120)
            source.add(make_message(1, envelope("a")), make_message(2, envelope("b")))
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert outcomes(consumer) == ["accepted", "duplicate", "accepted"]
    assert any(tmp_path.rglob("state/**/*.changelog"))


def test_consumer_groups_use_starting_offsets_then_resume_from_checkpoint(
    spark, tmp_path
):
    source = SegmentedLogWriter(tmp_path)
    source.add(make_message(0, envelope("a")))
    Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path), "newcomer", "latest").run()
    source.add(make_message(1, envelope("a")))
    restarted_consumer = Consumer(
        spark, source.log, WEEKLY_FEED, str(tmp_path), "newcomer", "latest"
    )
    earliest_consumer = Consumer(
        spark, source.log, WEEKLY_FEED, str(tmp_path), "veteran"
    )
    restarted_consumer.run()
    earliest_consumer.run()
    assert collect_sorted_rows(
        restarted_consumer.layers.outcomes(), "log_offset", "outcome"
    ) == [(1, "accepted")]
    assert outcomes(earliest_consumer) == ["accepted", "duplicate"]
    with pytest.raises(ValueError):
        Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path), start="middle")


def test_latest_start_reads_new_messages_regardless_of_timestamp_or_partition(
    spark, tmp_path
):
    source = SegmentedLogWriter(tmp_path)
    source.add(
        make_message(5, envelope("a"), partition=0, minute=9),
        make_message(2**40, envelope("b"), partition=1, minute=9),
    )
    consumer = Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path), start="latest")
    consumer.run()
    source.add(
        make_message(6, envelope("tied"), 0, 9),
        make_message(7, envelope("early"), 0, 1),
        make_message(1, envelope("new"), 2, 1),
    )
    consumer.run()
    assert collect_sorted_rows(consumer.layers.outcomes(), "event_id") == [
        ("early",),
        ("new",),
        ("tied",),
    ]


def test_backlog_splits_evenly_with_tied_and_outlier_timestamps(spark, tmp_path):
    outlier = make_message(0, "") | {
        "enqueued_at": datetime(1970, 1, 1, tzinfo=timezone.utc)
    }
    write_parquet(
        tmp_path / "event_log.parquet",
        [*(make_message(offset, "", minute=0) for offset in range(1, 900)), outlier],
        EVENT_LOG_SCHEMA,
    )
    backlog = queries.create_backlog(spark, str(tmp_path), WEEKLY_FEED, min_slices=3)
    delivered_offsets = []
    backlog.drain(
        lambda: delivered_offsets.append(
            collect_sorted_rows(
                spark.read.parquet(f"{backlog.location}/*"), "log_offset"
            )
        )
    )
    assert [len(offsets) for offsets in delivered_offsets] == pytest.approx(
        [300, 600, 900], abs=50
    )
    assert all(max(offsets) == (len(offsets) - 1,) for offsets in delivered_offsets)


def test_counters_reflect_injected_faults(spark, tmp_path):
    records_df = make_dataframe(
        spark, (weekly_record(week) for week in range(60)), WEEKLY_COUNTS_SCHEMA
    )
    messages = sorted(
        collect_sorted_rows(
            inject_faults(wrap_envelopes(records_df), 0.15),
            "wave",
            "event_time",
            "kind",
            "msg_value",
        )
    )
    delayed_event_times = [
        event_time for _, event_time, kind, _ in messages if kind == "late"
    ]
    latest_on_time = max(
        event_time for _, event_time, kind, _ in messages if kind == "on_time"
    )
    malformed_count = sum(kind == "malformed" for _, _, kind, _ in messages)
    assert delayed_event_times and malformed_count

    source = SegmentedLogWriter(tmp_path)
    source.add(
        *(make_message(offset, message[-1]) for offset, message in enumerate(messages))
    )
    assert consume_log(spark, source.log, WEEKLY_FEED, str(tmp_path)) == {
        "messages": len(messages),
        "raw_count": 60 + len(delayed_event_times) + malformed_count,
        "accepted_count": 60,
        "duplicate_count": len(delayed_event_times),
        "quarantine_count": malformed_count,
        "late_count": sum(
            event_time < latest_on_time for event_time in delayed_event_times
        ),
    }


def test_quarantine_preserves_full_message(spark, data_dir):
    rejected_rows = fetch_sql_rows(duckdb_sql.REJECTED_MESSAGES, data_dir)
    expected = [
        (*row, None if value is None else value.decode(errors="replace"))
        for *row, value in rejected_rows
    ]
    assert_rows_equal(queries.get_quarantine_records(spark, data_dir), expected)


def test_event_recovery_is_idempotent_and_redelivery_is_deduplicated(spark, tmp_path):
    source = SegmentedLogWriter(tmp_path)
    consumer = Consumer(spark, source.log, WEEKLY_FEED, str(tmp_path))
    source.add(
        make_message(0, envelope("a", event_time=ABSENT)),
        make_message(1, envelope("a", event_time="")),
        make_message(2, "1"),
    )
    consumer.run()
    for _ in range(2):
        assert recover_events(spark, str(tmp_path)) == {
            "recovered": 1,
            "duplicate": 1,
            "unrepairable": 1,
        }
    source.add(make_message(3, envelope("a")))
    consumer.run()
    [(offset, raw_payload)] = collect_sorted_rows(
        consumer.layers.bronze.read(), "log_offset", "raw_payload"
    )
    assert (offset, json.loads(raw_payload)) == (0, envelope("a"))


def test_monitors_resume_after_restart(spark, data_dir, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    summary_path = str(tmp_path / "summary")
    weekly_backlog, care_backlog = (
        queries.create_backlog(spark, data_dir, feed, min_slices=3)
        for feed in (WEEKLY_FEED, CARE_FEED)
    )
    weekly_backlog.drain(
        lambda: monitor_quarantine(
            spark, FolderLog(weekly_backlog.location), WEEKLY_FEED, rejects_path
        )
    )
    care_backlog.drain(
        lambda: summarise_care_events(
            spark, FolderLog(care_backlog.location), summary_path
        )
    )
    assert_matches_sql(
        read_table(spark, rejects_path, "hourly_rejects"),
        duckdb_sql.HOURLY_REJECTS,
        data_dir,
    )
    assert_matches_sql(
        read_table(spark, summary_path, "summary"), duckdb_sql.CARE_SUMMARY, data_dir
    )


def test_bounded_dedup_drops_duplicates_for_one_day_then_expires_state(spark, tmp_path):
    source = SegmentedLogWriter(tmp_path, CARE_EVENTS_SCHEMA)
    minutes_per_day = 24 * 60
    batches = [
        [make_care_message(0, "a", event_time="unreadable"), make_care_message(1, "a")],
        [
            make_care_message(2, "a", minute=minutes_per_day - 1),
            make_care_message(
                3, "b", minute=5 * minutes_per_day, event_time="1999-01-01"
            ),
        ],
        [
            make_care_message(4, "a", minute=5 * minutes_per_day + 1),
            make_care_message(5, "b", minute=5 * minutes_per_day + 2),
        ],
    ]
    for batch in batches:
        source.add(*batch)
        pass_unique_events(spark, source.log, CARE_FEED, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "events")), "event_id"
    ) == [("a",), ("a",), ("b",)]


def test_bounded_dedup_keeps_messages_with_epoch_zero_broker_timestamp(spark, tmp_path):
    source = SegmentedLogWriter(tmp_path, CARE_EVENTS_SCHEMA)
    source.add(
        make_care_message(0, "a")
        | {"received_at": datetime(1970, 1, 1, tzinfo=timezone.utc)}
    )
    pass_unique_events(spark, source.log, CARE_FEED, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "events")), "event_id"
    ) == [("a",)]


def test_bounded_dedup_emits_every_event_at_least_once(spark, data_dir):
    audit_df = queries.audit_bounded_care_dedup(spark, data_dir)
    assert_matches_sql(audit_df.drop("passed"), duckdb_sql.CARE_DELIVERIES, data_dir)
    assert all(
        1 <= emitted <= min(deliveries, 1 + span_seconds / 86_400)
        for _, deliveries, span_seconds, emitted in collect_sorted_rows(audit_df)
    )


def test_ledger_counts_id_as_new_only_once_across_batches(spark, tmp_path):
    archive_path = write_parquet(
        tmp_path / "archive.parquet", [make_bronze_report("old")], REPORT_BRONZE_SCHEMA
    )
    source = SegmentedLogWriter(tmp_path, REPORT_PAGES_SCHEMA)
    output_path = str(tmp_path / "loaded")
    batches = [
        [make_page(1, [make_nested_report("old"), make_nested_report("a")])],
        [
            make_page(2, [make_nested_report("a"), make_nested_report("b")]),
            make_page(3, None, day=1),
        ],
        [
            make_page(
                4,
                [
                    make_nested_report("b", transmissiondate="20200101"),
                    make_nested_report(None),
                ],
                day=2,
            )
        ],
    ]
    source.add(*batches[0])
    load_pages(spark, source.log.location, archive_path, output_path)
    with unreadable(str(tmp_path), "archive.parquet"), unreadable(
        output_path, "[af]*/**/*.parquet"
    ):
        for batch in batches[1:]:
            source.add(*batch)
            load_pages(spark, source.log.location, archive_path, output_path)
    assert collect_sorted_rows(read_table(spark, output_path, "ledger")) == [
        (date(2025, 3, 3), 2, 0, 4, 2, 1, date(2024, 3, 1)),
        (date(2025, 3, 4), 1, 1, 0, 0, 0, date(2024, 3, 1)),
        (date(2025, 3, 5), 1, 0, 1, 0, 1, date(2024, 3, 1)),
    ]
    assert read_table(spark, output_path, "fetched_reports").count() == 5


def test_consumer_ingests_care_events_as_json_messages(spark, tmp_path):
    # Synthetic messages, mostly malformed on purpose.
    cases = [
        (make_care_event(7, ward="extra"), "accepted", None),
        (json.dumps(make_care_event("7"), indent=1), "duplicate", None),
        (None, "quarantined", "Invalid JSON"),
        (b"\xff", "quarantined", "Invalid JSON"),
        ("null", "quarantined", "event is not an object"),
        (
            make_care_event("", region=None, source=ABSENT),
            "quarantined",
            "Missing event fields: source, region",
        ),
        (make_care_event("a", event_time=""), "quarantined", "event_time is empty"),
    ]
    source = SegmentedLogWriter(tmp_path)
    source.add(*(make_message(offset, case[0]) for offset, case in enumerate(cases)))
    consumer = Consumer(spark, source.log, CARE_MESSAGE_FEED, str(tmp_path))
    consumer.run()
    outcomes_df = consumer.layers.outcomes().select("log_offset", "outcome", "reason")
    assert_rows_equal(
        outcomes_df, ((offset, *case[1:]) for offset, case in enumerate(cases))
    )
    [(patient_id, raw_payload)] = collect_sorted_rows(
        consumer.layers.bronze.read(), "patient_id", "raw_payload"
    )
    assert (
        patient_id,
        json.loads(raw_payload),
        consumer.layers.raw.read().count(),
    ) == ("P1", cases[0][0], 5)
    with pytest.raises(ValueError, match="undecoded"):
        KafkaLog("a:9093", "care").stream(spark, CARE_FEED, "earliest", str(tmp_path))


def test_parses_kafka_url_and_maps_records_to_event_log_schema(spark):
    log = open_log("kafka://a:9093,b:9093/weekly?maxOffsetsPerTrigger=5")
    assert log == KafkaLog("a:9093,b:9093", "weekly", {"maxOffsetsPerTrigger": "5"})
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    assert (
        from_kafka(spark.createDataFrame([], kafka_schema)).schema == EVENT_LOG_SCHEMA
    )


def test_consumer_with_new_checkpoint_appends_to_existing_silver(
    spark, data_dir, tmp_path
):
    lake = Lake(str(tmp_path / "lake"))
    log_df = read_extract(spark, data_dir, "event_log")
    log_df.filter("log_offset % 2 = 0").write.parquet(str(tmp_path / "part"))
    log_df.write.parquet(str(tmp_path / "whole"))
    first_consumer = create_gold_consumer(
        spark, FolderLog(str(tmp_path / "part")), lake
    )
    first_consumer.run()
    full_log = FolderLog(str(tmp_path / "whole"))
    landing_path = str(tmp_path / "new_landing")
    second_consumer = Consumer(
        spark,
        full_log,
        WEEKLY_FEED,
        landing_path,
        on_accepted=first_consumer.on_accepted,
    )
    second_consumer.run()

    silver = Snapshot(spark, lake.surveillance_silver)
    accepted_ids_df = second_consumer.layers.bronze.read().select("event_id")
    silver_ids_df = (
        silver.read("events")
        .select("event_id")
        .union(silver.read("incomplete_events").select("event_id"))
    )
    assert accepted_ids_df.count() > first_consumer.layers.bronze.read().count()
    assert set(silver_ids_df.collect()) == set(accepted_ids_df.collect())
    gold_event_count = (
        read_table(spark, lake.surveillance_gold, "facts")
        .selectExpr("sum(source_event_count)")
        .first()[0]
    )
    assert (
        gold_event_count == silver.read("events").select("event_id").distinct().count()
    )


def test_batch_retry_after_silver_write_is_idempotent(spark, tmp_path):
    source = SegmentedLogWriter(tmp_path)
    lake = Lake(str(tmp_path / "lake"))
    source.add(make_message(0, envelope("a")), make_message(1, envelope("b")))
    consumer = create_gold_consumer(spark, source.log, lake)

    def write_then_fail(accepted_df, batch_id):
        consumer.on_accepted(accepted_df, batch_id)
        raise OSError("lost the cluster")

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        Consumer(
            spark,
            source.log,
            WEEKLY_FEED,
            lake.surveillance_landing,
            on_accepted=write_then_fail,
        ).run()
    consumer.run()
    silver = Snapshot(spark, lake.surveillance_silver)
    assert silver.version == 1
    assert_rows_equal(silver.read("events").select("event_id"), [("a",), ("b",)])
