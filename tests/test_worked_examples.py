"""Small test cases with hand-calculated results. All rows are synthetic, and some are malformed on purpose."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    ABSENT,
    make_bronze_file,
    make_bronze_report,
    make_care_event,
    make_care_file,
    make_care_message,
    drugs,
    envelope,
    make_message,
    make_nested_report,
    make_page,
    reactions,
    week_end,
    weekly_record,
    write_parquet,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.analytics import queries as analytics
from vigilake.ml import queries as ml
from vigilake.quality import queries as quality
from vigilake.serving import queries as serving
from vigilake.serving.model_dashboard import REVIEW_FEATURES, publish_review
from vigilake.sources.extracts import EXTRACT_SCHEMAS
from vigilake.sources.tables import read_table
from vigilake.streaming import queries as streaming
from vigilake.surveillance import queries as surveillance

MINUTES_PER_DAY = 24 * 60


def at(minutes):
    """Return the test builders' base UTC timestamp plus `minutes`."""
    return datetime(2025, 3, 3) + timedelta(minutes=minutes)


def make_weekly_files(state, new_cases_by_week, **payload_overrides):
    """Build one Bronze file record for each week in `new_cases_by_week`."""
    records = {
        week: weekly_record(
            week, state=state, new_cases=str(cases), **payload_overrides
        )
        for week, cases in new_cases_by_week.items()
    }
    return [
        make_bronze_file(f"{state}{week}", envelope(f"{state}{week}", payload=record))
        for week, record in records.items()
    ]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        for name, records in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", records, EXTRACT_SCHEMAS[name])
        return query(spark, str(tmp_path))

    return run_query


def test_child_rows_of_unlabelled_report_have_no_parent_in_features(answer):
    reports = [
        make_bronze_report("1", reactions_json=reactions("A", "B"), drugs_json="[{"),
        make_bronze_report(
            "2",
            serious="",
            reactions_json=reactions("A", "A", "C"),
            drugs_json=drugs("X"),
        ),
    ]
    expected = [
        ("reactions", "events", 5, 2, 0, 0, 0, 3),
        ("reactions", "features", 5, 1, 3, 1, 0, 2),
        ("drugs", "events", 1, 2, 0, 0, 1, 1),
        ("drugs", "features", 1, 1, 1, 1, 1, 0),
    ]
    assert_rows_equal(answer(quality.child_integrity, report_archive=reports), expected)


def test_quarantined_message_does_not_count_as_delivered(answer):
    records = [
        *map(weekly_record, range(3)),
        weekly_record(0, new_cases="5"),
        weekly_record(end_date="soon"),
    ]
    published_df = answer(surveillance.published_envelopes, weekly_counts=records)
    (_, first_id), (_, second_id), *_ = sorted(
        set(collect_sorted_rows(published_df, "end_date", "event_id"))
    )
    log = [
        make_message(0, envelope(first_id)),
        make_message(1, envelope(second_id, event_time="")),
    ]
    assert_rows_equal(
        answer(quality.delivery_gaps, event_log=log),
        [("ZA", 4, 1, 3, week_end(1), week_end(2))],
    )


def test_latency_preserves_fractional_seconds_and_ignores_null_lags(answer):
    timestamps = [
        ("09:59:59.5", "10:00:03"),
        ("09:59:50", None),
        ("10:00:02", "10:00:01"),
        ("11:59:56+02:00", "late"),
    ]
    files = [
        make_bronze_file(
            str(n),
            envelope(
                str(n),
                event_time=f"2025-03-03T{event_time}",
                ingestion_time="2025-03-03T10:00:00",
                processed_time=processed_time and f"2025-03-03T{processed_time}",
            ),
        )
        for n, (event_time, processed_time) in enumerate(timestamps)
    ]
    expected = [(date(2025, 3, 3), "replay", 4, 2, 3.125, 2.25, 10.0, 2.0, 2.0, 3.0)]
    assert_rows_equal(answer(quality.ingest_latency, event_archive=files), expected)


def test_duplicate_ids_are_counted_per_layer(answer):
    raw_files = [
        make_care_file(n, make_care_event(event_id))
        for n, event_id in enumerate(["", "", "a", None, None])
    ]
    bronze_files = [
        make_bronze_file("a", envelope("a"), f"2025-02-1{n}") for n in range(3)
    ] + [make_bronze_file("b", "[]")]
    expected = [
        ("raw", "", 2, raw_files[0]["file_path"], raw_files[1]["file_path"]),
        ("bronze", "a", 3, bronze_files[0]["file_path"], bronze_files[2]["file_path"]),
    ]
    assert_rows_equal(
        answer(
            quality.duplicate_deliveries,
            care_raw_files=raw_files,
            event_archive=bronze_files,
        ),
        expected,
    )


def test_reject_rate_is_compared_with_previous_available_date(answer):
    files = [
        make_bronze_file("a", envelope("a"), "2025-02-01"),
        make_bronze_file("cut", "{", "2025-02-01"),
    ]
    later_events = {
        "a": envelope("a"),
        "b": envelope("b"),
        "c": envelope("c"),
        "d": envelope("d", source=None),
    }
    files += [
        make_bronze_file(*name_and_event, "2025-02-09")
        for name_and_event in later_events.items()
    ] + [make_bronze_file("e", "{", "2025-02-30")]
    expected = [
        (date(2025, 2, 1), 2, 1, 0, 0, 1, 50.0, None),
        (date(2025, 2, 9), 4, 0, 1, 1, 2, 25.0, 50.0),
    ]
    assert_rows_equal(answer(quality.quality_trend, event_archive=files), expected)


def test_state_is_stale_only_when_more_than_one_period_behind(answer):
    files = (
        make_weekly_files("ZA", {0: 1, 1: 1})
        + make_weekly_files("ZB", {3: 1})
        + make_weekly_files("ZC", {2: 1})
    )
    log = [make_message(0, envelope("again", 1)), make_message(1, envelope("new", 4))]
    expected = [
        ("ZA", week_end(0), week_end(4), 3, 21, 0, False),
        ("ZB", week_end(3), week_end(3), 1, None, 7, False),
        ("ZC", week_end(2), week_end(2), 1, None, 14, True),
    ]
    freshness_df = answer(quality.source_freshness, event_archive=files, event_log=log)
    assert_rows_equal(freshness_df.drop("last_ingestion_time"), expected)


def test_revisions_ignore_duplicates_and_break_ties_by_max_count(answer):
    revised_records = [
        weekly_record(date_updated="2021-02-01", new_cases=cases)
        for cases in ("4", "7", "many")
    ]
    records = [
        weekly_record(),
        weekly_record(),
        *revised_records,
        weekly_record(1),
        weekly_record(1, date_updated="soon"),
    ]
    revisions_df = answer(quality.surveillance_revisions, weekly_counts=records).drop(
        "start_date", "end_date"
    )
    assert_rows_equal(
        revisions_df,
        [("ZA", 4, datetime(2021, 1, 14), datetime(2021, 2, 1), 10.0, 7.0, -3.0)],
    )


def test_cast_failures_are_distinguished_from_missing_values(answer):
    records = [
        weekly_record(new_cases=cases)
        for cases in (None, "", " 1e3 ", " ", "NaN", "NaN", "1,2", "1,2")
    ]
    reports = [make_bronze_report("1", receivedate="20230229")]
    audit_rows = collect_sorted_rows(
        answer(
            quality.cast_failure_audit, weekly_counts=records, report_archive=reports
        )
    )
    assert len(audit_rows) == 19
    assert [row for row in audit_rows if row[4]] == [
        ("report_archive", "receivedate", 0, 0, 1, "20230229"),
        ("weekly_counts", "new_cases", 2, 1, 5, "1,2"),
    ]


def test_event_schema_drift_detects_new_fields_misspellings_and_type_changes(answer):
    values = [
        {"source": "a", "payload": {"state": 1}},
        {"source": "b", "Source": None, "payload": [{"x": 1}]},
        "[1]",
    ]
    expected = [
        ("envelope", "source", "string", 2, at(0), at(1), True),
        ("envelope", "Source", "null", 1, at(1), at(1), False),
        ("envelope", "payload", "object", 1, at(0), at(0), True),
        ("envelope", "payload", "array", 1, at(1), at(1), False),
        ("payload", "state", "number", 1, at(0), at(0), False),
    ]
    assert_rows_equal(
        answer(
            quality.event_schema_drift,
            event_log=[
                make_message(*offset_and_value)
                for offset_and_value in enumerate(values)
            ],
        ),
        expected,
    )


def test_report_schema_drift_counts_fields_by_object_and_by_report(answer):
    first_report = {"patient": {"drug": [{"dose": 2.5}, {"dose": 1}, 7]}}
    second_report = {"patient": {"drug": [{"dose": 3}]}}
    expected = [
        ("report", "patient", "object", 2, 2, at(0), at(MINUTES_PER_DAY)),
        ("report", "sender", "boolean", 1, 1, at(MINUTES_PER_DAY), at(MINUTES_PER_DAY)),
        ("patient", "drug", "array", 2, 2, at(0), at(MINUTES_PER_DAY)),
        ("drug", "dose", "number", 3, 2, at(0), at(MINUTES_PER_DAY)),
    ]
    pages = [
        make_page(1, [first_report]),
        make_page(2, [second_report | {"sender": True}], day=1),
    ]
    assert_rows_equal(answer(quality.report_schema_drift, report_pages=pages), expected)


def test_missing_and_duplicate_ids_are_reported_per_run_and_per_id(answer):
    pages = [
        make_page(
            1,
            [
                make_nested_report(report_id)
                for report_id in (None, "9", "07", "9", "7")
            ],
        ),
        make_page(2, "cut {"),
        make_page(3, [make_nested_report("9")], day=1, run_id=2),
    ]
    expected_runs = [
        (1, 2, 1, 5, 1, 3, 1, "9", "7", 5, False),
        (2, 1, 1, 1, 0, 1, 0, "9", "9", 1, True),
    ]
    assert_rows_equal(
        answer(quality.page_completeness, report_pages=pages), expected_runs
    )
    expected_issues = [
        ("", "missing", 1, 1, 1, at(0), at(0)),
        ("9", "duplicate", 3, 2, 2, at(0), at(MINUTES_PER_DAY)),
    ]
    assert_rows_equal(answer(quality.report_id_audit), expected_issues)


def test_bronze_values_are_counted_as_stored(answer):
    reports = [
        make_bronze_report("1", receivedate=None, receiptdate=" "),
        make_bronze_report("2", serious="1.0", receivedate="", reportercountry=None),
        make_bronze_report(
            "3", serious="2", transmissiondate="soon", reportercountry=""
        ),
        make_bronze_report("4", serious="yes"),
    ]
    assert_rows_equal(
        answer(quality.report_bronze_validation, report_archive=reports),
        [(4, 4, 0, 0, 0, 2, 3)],
    )
    expected_distribution = [
        ("serious", value, 1, 25.0) for value in ("1", "1.0", "2", "yes")
    ]
    expected_distribution += [
        ("reportercountry", "", 2, 50.0),
        ("reportercountry", "ZA", 2, 50.0),
    ]
    expected_distribution += [
        ("target_serious", "1", 2, 200 / 3),
        ("target_serious", "0", 1, 100 / 3),
    ]
    assert_rows_equal(answer(quality.report_value_distribution), expected_distribution)


def test_duplicate_cases_list_every_report_id(answer):
    reports = [
        make_bronze_report(report_id, transmissiondate=report_id) for report_id in "cab"
    ] + [make_bronze_report("d", patientsex="1")]
    reports += [make_bronze_report(report_id, receivedate="") for report_id in "ef"]
    assert_rows_equal(
        answer(quality.refiled_cases, report_archive=reports),
        [("a", report_id, 3, "20240220", "ZA") for report_id in "abc"],
    )


def test_identical_features_with_different_labels_count_as_one_conflict(answer):
    reports = [make_bronze_report(str(n), serious="12"[n % 2]) for n in range(4)] + [
        make_bronze_report("x", serious="")
    ]
    assert_rows_equal(
        answer(ml.feature_duplicate_audit, report_archive=reports), [(4, 0, 0, 3, 1, 2)]
    )


def test_rate_baseline_is_fitted_on_training_rows_only(answer):
    reports = [make_bronze_report(report_id) for report_id in "abc"] + [
        make_bronze_report("lone", serious="2", reportercountry="ZB")
    ]
    predictions_df = answer(ml.rate_baseline_predictions, report_archive=reports)
    assert_rows_equal(predictions_df.drop("safetyreportid"), [(0, 1, 1.0), (1, 1, 1.0)])


def test_rate_baseline_predicts_not_serious_at_exact_threshold(answer):
    reports = [make_bronze_report(str(n), serious="12"[n % 2]) for n in range(6)]
    predictions_df = answer(ml.rate_baseline_predictions, report_archive=reports)
    assert_rows_equal(predictions_df.drop("safetyreportid"), [(0, 0, 0.5), (1, 0, 0.5)])


def test_reports_raw_partition_layout_and_hourly_rejects(answer):
    log = [
        make_message(10, envelope("a"), minute=0),
        make_message(11, "{", minute=1),
        make_message(12, envelope("a", source=ABSENT), minute=2),
        make_message(15, envelope("a", event_time=ABSENT), minute=59),
        make_message(3, "[]", partition=1, minute=MINUTES_PER_DAY),
    ]
    expected_partitions = [
        (date(2025, 3, 3), 0, 3, 10, 15, 3, at(0), at(59)),
        (date(2025, 3, 4), 1, 1, 3, 3, 0, at(MINUTES_PER_DAY), at(MINUTES_PER_DAY)),
    ]
    assert_rows_equal(
        answer(streaming.raw_landing_layout, event_log=log), expected_partitions
    )
    expected_rejects = [
        (at(0), "Invalid JSON", 1, 4, 25.0),
        (at(0), "Missing event fields", 2, 4, 50.0),
    ]
    assert_rows_equal(
        answer(streaming.quarantine_monitor),
        [
            *expected_rejects,
            (at(MINUTES_PER_DAY), "event is not an object", 1, 1, 100.0),
        ],
    )


def test_care_deduplication_keeps_first_valid_message(answer):
    log = [
        make_care_message(0, "a", region=None, status=None),
        make_care_message(1, "a", partition=1, minute=5, status="second"),
        make_care_message(2, "a", minute=5, region="", event_time=" "),
        make_care_message(3, ""),
        make_care_message(4, "A"),
    ]
    expected_outcomes = [
        (0, 0, "a", None, "quarantined", "Missing event fields: region, status"),
        (1, 1, "a", "second", "duplicate", None),
        (0, 2, "a", "active", "accepted", None),
        (0, 3, "", "active", "quarantined", "event_id is empty"),
        (0, 4, "A", "active", "accepted", None),
    ]
    assert_rows_equal(answer(streaming.care_ingest, care_events=log), expected_outcomes)
    assert_rows_equal(
        answer(streaming.care_summary), [("admission", "", 1), ("admission", "ZA", 1)]
    )


def test_dim_geography_allows_same_code_for_state_and_country(answer):
    reports = [
        make_bronze_report("1"),
        make_bronze_report("2"),
        make_bronze_report("3", reportercountry=""),
    ]
    report_date = date(2024, 3, 1)
    expected = [
        ("state", "ZA", 2, week_end(0), week_end(5)),
        ("country", "ZA", 1, report_date, report_date),
        ("country", "UNKNOWN", 1, report_date, report_date),
    ]
    files = make_weekly_files("ZA", {0: 1, 5: 1})
    assert_rows_equal(
        answer(serving.dim_geography, event_archive=files, report_archive=reports),
        expected,
    )


def test_states_are_ranked_by_latest_non_null_totals(answer):
    files = make_weekly_files("ZA", {0: 1}, tot_cases="900") + make_weekly_files(
        "ZA", {1: 2}, tot_deaths=None
    )
    files += make_weekly_files("ZB", {0: 5}, tot_deaths="9") + make_weekly_files(
        "ZC", {0: 0}, tot_cases=None
    )
    expected = [
        ("ZA", 2, 3.0, 2.0, 100.0, 4.0, 4.0, 1, 2),
        ("ZB", 1, 5.0, 1.0, 100.0, 9.0, 9.0, 1, 1),
        ("ZC", 1, 0.0, 1.0, None, 4.0, None, None, 2),
    ]
    assert_rows_equal(
        answer(serving.surveillance_by_state, event_archive=files), expected
    )


def test_backtest_and_anomaly_detection_use_previous_eight_weeks(answer):
    files = make_weekly_files(
        "rising", {**{week: 2 * week for week in range(8)}, 8: 13}
    )
    files += make_weekly_files("flat", {**dict.fromkeys(range(8), 5), 9: 6})
    assert_rows_equal(
        answer(analytics.forecast_backtest, event_archive=files),
        [("rising", 1, 3.0, 1.0, 3.0)],
    )
    expected_rising = (
        "rising",
        week_end(8),
        13.0,
        7.0,
        math.sqrt(24),
        6 / math.sqrt(24),
        False,
    )
    assert_rows_equal(
        answer(analytics.unusual_state_weeks),
        [expected_rising, ("flat", week_end(9), 6.0, 5.0, 0.0, None, True)],
    )


def test_month_without_reports_is_anomalous_after_year_of_constant_volume(answer):
    reports = [
        make_bronze_report(str(month), transmissiondate=f"2023{month:02d}10")
        for month in range(1, 13)
    ]
    reports += [
        make_bronze_report(day, transmissiondate=day, reportercountry="ZB")
        for day in ("20230101", "20240131")
    ]
    month = date(2024, 1, 1)
    stddev = math.sqrt(1 / 12)
    expected = [
        ("ZA", month, 0, 1.0, 0.0, None, True),
        ("ZB", month, 1, 1 / 12, stddev, 11 / 12 / stddev, True),
    ]
    assert_rows_equal(
        answer(analytics.unusual_report_volume, report_archive=reports), expected
    )


def test_lineage_counts_log_message_when_first_archived_file_is_incomplete(answer):
    files = [
        make_bronze_file("a", envelope("a", source=None)),
        make_bronze_file("a", envelope("a"), "2025-02-18"),
    ]
    files += [
        make_bronze_file("b", envelope("b")),
        make_bronze_file("c", envelope("c", source=None)),
    ]
    log = [
        make_message(n, envelope(event_id, payload=weekly_record(new_cases=str(n))))
        for n, event_id in enumerate("aab", 1)
    ]
    expected_deliveries = [(files[n]["file_path"], n == 2, 10.0) for n in range(3)] + [
        (f"0:{n}", n == 1, n) for n in (1, 2, 3)
    ]
    lineage_df = answer(surveillance.lineage, event_archive=files, event_log=log)
    columns = ("delivery_ref", "is_counted", "delivered_new_cases", "gold_new_cases")
    assert_rows_equal(
        lineage_df.select(*columns),
        ((*delivery, 11.0) for delivery in expected_deliveries),
    )


def test_short_list_contains_twenty_lowest_scores_regardless_of_anomaly_flag(
    spark, tmp_path
):
    scores = [
        (f"{n:02d}", (n // 3 - 2) / 10, -1 if n < 6 else 1, n < 6)
        for n in reversed(range(30))
    ]
    anomalies_df = spark.createDataFrame(
        scores, ["safetyreportid", "anomaly_score", "anomaly_prediction", "is_anomaly"]
    )
    features_df = anomalies_df.selectExpr(
        "safetyreportid", *(f"0 AS {name}" for name in REVIEW_FEATURES)
    )
    assert publish_review(anomalies_df, features_df, str(tmp_path)) == {
        "review_queue": 6,
        "short_list": 20,
    }
    short_list_df = read_table(spark, str(tmp_path), "short_list")
    assert collect_sorted_rows(short_list_df, "safetyreportid") == [
        (f"{n:02d}",) for n in range(20)
    ]
