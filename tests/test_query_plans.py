"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from vigilake.analytics import queries as analytics
from vigilake.ml import queries as ml
from vigilake.quality import queries as quality
from vigilake.reports import queries as reports
from vigilake.reports.silver import (
    parse_reports,
    materialize_parsed_reports,
    split_silver_tables,
)
from vigilake.serving import queries as serving
from vigilake.sources.extracts import read_extract
from vigilake.surveillance import queries as surveillance


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query):
        result_df = query(spark, data_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_facts_prune_json_columns_and_shuffle_once(plan_of):
    plan = plan_of(reports.archived_facts)
    assert "_json" not in plan and "companynumb" not in plan
    assert extract_operators(plan).count("Exchange") == 1


def test_features_parse_each_array_once_without_a_shuffle(plan_of):
    plan = plan_of(ml.archived_features)
    assert plan.count("from_json") == 2
    assert "Exchange" not in extract_operators(plan)


def test_silver_scans_bronze_once_and_parses_each_array_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: parse_reports(
            read_extract(spark, data_dir, "report_archive")
        )
    )
    assert (plan.count("from_json"), extract_operators(plan).count("Scan")) == (2, 1)
    for table in ("events", "reactions", "damaged_drugs"):
        plan = plan_of(
            lambda *args: split_silver_tables(
                materialize_parsed_reports(read_extract(*args, "report_archive"))
            )[table]
        )
        assert "from_json" not in plan and "report_archive" not in plan


def test_number_regex_runs_once_per_document(plan_of):
    silver_plan = plan_of(
        lambda spark, data_dir: parse_reports(
            read_extract(spark, data_dir, "report_archive")
        )
    )
    plans = [
        silver_plan,
        plan_of(ml.archived_features),
        plan_of(surveillance.archived_facts),
    ]
    assert [plan.count("regexp_replace") for plan in plans] == [2, 2, 1]


def test_event_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(surveillance.archived_facts)
    assert plan.count("from_json") == 1
    assert plan.index("partial_min_by") < plan.index("hashpartitioning(event_id")
    assert "StringEndsWith(file_path,.json)" in plan


def test_merging_archive_and_log_reuses_their_partitioning(plan_of):
    assert extract_operators(plan_of(surveillance.all_events)).count("Exchange") == 2


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of(analytics.top_drugs_and_reactions)
    assert "row_number(), 20, Partial" in plan
    assert plan.count("from_json") == 2


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_reactions_per_drug,
        analytics.unusual_report_volume,
        ml.rate_baseline_predictions,
        quality.report_value_distribution,
        quality.source_freshness,
        serving.surveillance_trend,
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(plan_of, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        extract_operators(plan_of(query))
    )
