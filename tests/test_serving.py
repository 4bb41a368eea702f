from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_file,
    make_bronze_report,
    envelope,
    make_dataframe,
    week_end,
    weekly_record,
)
from tests.support import collect_sorted_rows
from vigilake.errors import MissingInputError
from vigilake.reports.gold import aggregate_daily_facts
from vigilake.reports.silver import report_events
from vigilake.schemas import (
    FEATURE_LABELS_SCHEMA,
    JSON_FILES_SCHEMA,
    REPORT_BRONZE_SCHEMA,
)
from vigilake.serving import model_dashboard, report_dashboard, surveillance_dashboard
from vigilake.serving.dimensions import build_date_dimension
from vigilake.serving.slicer import Slicer
from vigilake.serving.views import register_views
from vigilake.sources.workspace import materialize
from vigilake.surveillance.gold import build_period_facts
from vigilake.surveillance.silver import build_silver_events

TOTALS = [("A", 0, "100"), ("A", 1, None), ("A", 2, "90"), ("B", 0, "5"), ("B", 2, "8")]


@pytest.fixture(scope="module")
def periods(spark):
    payloads = (
        weekly_record(week, state=state, tot_cases=cases)
        for state, week, cases in TOTALS
    )
    files = (
        make_bronze_file(name, envelope(name, payload=payload))
        for name, payload in zip("abcde", payloads)
    )
    return materialize(
        build_period_facts(
            build_silver_events(make_dataframe(spark, files, JSON_FILES_SCHEMA))
        )
    )


@pytest.fixture(scope="module")
def report_days(spark):
    non_serious_reports = (
        make_bronze_report(str(report_id), serious="2", transmissiondate="20230105")
        for report_id in range(3)
    )
    reports = [
        *non_serious_reports,
        make_bronze_report("serious"),
        make_bronze_report("abroad", reportercountry="ZB"),
    ]
    return materialize(
        aggregate_daily_facts(
            report_events(make_dataframe(spark, reports, REPORT_BRONZE_SCHEMA))
        )
    )


def test_totals_are_forward_filled_with_and_without_filters(periods):
    def collect_totals(slicer):
        return [
            cases
            for _, cases in collect_sorted_rows(
                surveillance_dashboard.trend(periods, slicer), "end_date", "total_cases"
            )
        ]

    assert collect_totals(Slicer()) == [105, 105, 98]
    assert collect_totals(Slicer(regions=["A"], first_date=week_end(1))) == [100, 90]


def test_kpi_totals_use_latest_non_null_value_per_state(periods):
    kpis_df = surveillance_dashboard.headline_figures(
        periods, Slicer(last_date=week_end(1))
    )
    assert collect_sorted_rows(kpis_df, "date_range", "total_cases", "new_cases") == [
        ("2021-Q1", 105, 30),
        ("all", 105, 30),
    ]


def test_percentages_are_ratios_of_sums(report_days):
    metrics_df = report_dashboard.compute_summary_metrics(
        report_days, Slicer(["ZA"], date(2023, 1, 5), date(2024, 3, 1))
    )
    assert collect_sorted_rows(metrics_df, "date_range", "serious_report_pct") == [
        ("2023", 0),
        ("2024", 100),
        ("all", 25),
    ]


def test_empty_selection_returns_zero_valued_kpis(periods, report_days):
    empty_slicer = Slicer(regions=[])
    assert collect_sorted_rows(
        surveillance_dashboard.headline_figures(periods, empty_slicer)
    ) == [("all", *[0] * 5)]
    assert collect_sorted_rows(
        report_dashboard.compute_summary_metrics(report_days, empty_slicer)
    ) == [("all", *[0] * 9)]
    assert (
        report_dashboard.compute_volume_breakdown(report_days, empty_slicer).count()
        == 0
    )
    assert build_date_dimension(periods.limit(0), report_days.limit(0)).count() == 0


def test_feature_labels_affect_only_display_names(spark):
    importance_df = spark.createDataFrame(
        [("b", 0.4), ("a", 0.4), ("c", 0.15), ("d", 0.05)], ["feature", "importance"]
    )
    labels_df = spark.createDataFrame(
        [("a", ""), ("b", "Bee"), ("C", "Other case"), ("d", "Dee")],
        FEATURE_LABELS_SCHEMA,
    )
    top_features_df = model_dashboard.get_top_features(
        importance_df, labels_df, limit=3
    )
    assert collect_sorted_rows(top_features_df) == [
        ("a", 1, "a", 0.4),
        ("b", 2, "Bee", 0.4),
        ("c", 3, "c", 0.15),
    ]


def test_register_views_raises_when_tables_are_missing(spark, tmp_path):
    with pytest.raises(MissingInputError):
        register_views(spark, str(tmp_path))


@pytest.mark.parametrize("typo", [1e15, 1e300])
def test_corrected_outlier_does_not_affect_later_totals(periods, typo):
    is_outlier_row = (periods.state == "A") & (periods.end_date == week_end(0))
    facts_df = periods.withColumn(
        "total_cases", F.when(is_outlier_row, typo).otherwise(periods.total_cases + 0.1)
    )
    assert collect_sorted_rows(
        surveillance_dashboard.trend(facts_df), "end_date", "total_cases"
    )[-1] == (week_end(2), 98.2)
