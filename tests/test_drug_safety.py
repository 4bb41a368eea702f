import random
from collections import Counter

import pytest

from tests.builders import make_bronze_report, drugs, make_dataframe, reactions
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows
from vigilake.analytics.drug_safety import (
    get_top_drugs_and_reactions,
    get_top_reactions_per_drug,
)
from vigilake.quality.duckdb_sql import EXACT_CARDINALITY
from vigilake.quality.queries import report_cardinality_estimates
from vigilake.quality.report_audits import estimate_cardinality
from vigilake.reports.silver import events_with_names
from vigilake.schemas import REPORT_BRONZE_SCHEMA


def build_reports(spark, reports):
    return events_with_names(make_dataframe(spark, reports, REPORT_BRONZE_SCHEMA))


def test_tiling_counts_each_drug_reaction_pair_once_per_report(spark):
    rng = random.Random(4)
    names_per_report = [
        [rng.choices("ABCDEFGHIJ", k=rng.randint(0, 9)) for _ in range(2)]
        for _ in range(60)
    ]
    reports = (
        make_bronze_report(
            str(i),
            drugs_json=drugs(*drug_names),
            reactions_json=reactions(*reaction_names),
        )
        for i, (drug_names, reaction_names) in enumerate(names_per_report)
    )
    expected = Counter(
        (drug, reaction)
        for drug_names, reaction_names in names_per_report
        for drug in set(drug_names)
        for reaction in set(reaction_names)
    )
    pair_counts_df = get_top_reactions_per_drug(
        build_reports(spark, reports), limit=10, tile_names=3
    )
    assert_rows_equal(
        pair_counts_df.select("drug_name", "reaction_name", "pair_reports"),
        ((*pair, count) for pair, count in expected.items()),
    )


def test_name_normalization_only_uppercases_and_trims_spaces(spark):
    report = make_bronze_report(
        "1",
        drugs_json=drugs(" straße", "STRASSE", "é", "E", "\tE", " "),
        reactions_json=[],
    )
    name_counts = collect_sorted_rows(
        get_top_drugs_and_reactions(build_reports(spark, [report])),
        "item_name",
        "reports",
    )
    assert name_counts == [("\tE", 1), ("E", 1), ("STRASSE", 1), ("É", 1)]


def test_cardinality_estimates_are_within_tolerance_and_count_shared_values_once(spark):
    overlapping_reports = (
        make_bronze_report(
            f"{country}{start}",
            reportercountry=country,
            drugs_json=drugs(*range(start, start + 100)),
        )
        for country, drug_count in (("ZA", 30_000), ("ZB", 10_000))
        for start in range(0, drug_count, 100)
    )
    blank_report = make_bronze_report(
        "nameless", reportercountry="", drugs_json=drugs("", None), reactions_json=""
    )
    estimates = collect_sorted_rows(
        estimate_cardinality(build_reports(spark, [*overlapping_reports, blank_report]))
    )
    assert estimates == [
        ("country", "UNKNOWN", 1, 0, 0, 0),
        ("country", "ZA", 300, pytest.approx(30_000, rel=0.03), 1, 0),
        ("country", "ZB", 100, pytest.approx(10_000, rel=0.03), 1, 0),
        ("total", "ALL", 401, pytest.approx(30_000, rel=0.03), 1, 0),
    ]
    assert collect_sorted_rows(estimate_cardinality(build_reports(spark, []))) == [
        ("total", "ALL", 0, 0, 0, 0)
    ]


def test_cardinality_estimates_approximate_exact_counts_on_sample_data(spark, data_dir):
    exact_counts = sorted(fetch_sql_rows(EXACT_CARDINALITY, data_dir))
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in exact_counts
    ]
    assert (
        collect_sorted_rows(report_cardinality_estimates(spark, data_dir)) == expected
    )
