import csv
import json
from pathlib import Path

import pytest

from tests.builders import (
    make_bronze_report,
    drugs,
    make_dataframe,
    make_nested_report,
    make_page,
    reactions,
    write_parquet,
)
from tests.support import collect_sorted_rows, fetch_sql_rows, unreadable
from vigilake.errors import (
    ReconciliationError,
    EmptyInputError,
    MissingColumnsError,
    RejectedRowsError,
)
from vigilake.plans import daily_reports
from vigilake.plans.stages import run_stages
from vigilake.reports import queries
from vigilake.reports.bronze import build_bronze
from vigilake.reports.duckdb_sql import FETCHED_BRONZE
from vigilake.reports.gold import build_gold, aggregate_daily_facts
from vigilake.reports.incremental import refresh_gold, upsert_into_silver
from vigilake.reports.silver import TABLES, build_silver
from vigilake.schemas import (
    REPORT_BRONZE_SCHEMA,
    REPORT_BRONZE_FIELDS,
    REPORT_PAGES_SCHEMA,
    string_schema,
)
from vigilake.sources.lake import Lake
from vigilake.sources.tables import StagedSnapshot, Snapshot, read_table

PAGES = [
    make_page(
        1, [make_nested_report("1"), make_nested_report("2"), make_nested_report(None)]
    ),
    make_page(
        2,
        [make_nested_report("2", "ZB"), make_nested_report("3", transmissiondate="")],
        day=1,
        run_id=2,
    ),
    make_page(3, {"error": "made up for the test"}, day=1, run_id=2),
]
# Synthetic data; the second report deliberately contains malformed JSON.
EXISTING_REPORTS = [
    make_bronze_report("1", drugs_json=drugs("A", "B", "A")),
    make_bronze_report("2", reportercountry="ZB", reactions_json="[{"),
    make_bronze_report("3", serious="2"),
]
INCOMING_REPORTS = [
    make_bronze_report("1", serious="2", drugs_json=[]),
    make_bronze_report("2", reportercountry=""),
    make_bronze_report("4"),
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def stored_silver(spark, tmp_path, lake):
    build_silver(
        spark,
        write_parquet(
            tmp_path / "bronze.parquet", EXISTING_REPORTS, REPORT_BRONZE_SCHEMA
        ),
        lake.report_silver,
    )
    return lake.report_silver


def collect_silver_tables(spark, silver_path):
    return [
        collect_sorted_rows(read_table(spark, silver_path, name)) for name in TABLES
    ]


def test_bronze_rows_match_fetched_reports(spark, data_dir):
    def normalize_rows(rows):
        return {
            row[0]: (*row[:-2], json.loads(row[-2]), json.loads(row[-1]))
            for row in rows
        }

    assert normalize_rows(
        collect_sorted_rows(queries.raw_to_bronze(spark, data_dir))
    ) == normalize_rows(fetch_sql_rows(FETCHED_BRONZE, data_dir))


def test_bronze_writes_plain_csv_and_preserves_unknown_fields(spark, tmp_path, lake):
    drug_entries = [
        {"medicinalproduct": 'É "1",\n', "active": {"names": [None, 2.5, True]}}
    ]
    pages = [
        *PAGES,
        make_page(4, [make_nested_report("4", patient={"drug": drug_entries})]),
    ]
    summary = build_bronze(
        spark,
        write_parquet(tmp_path / "pages.parquet", pages, REPORT_PAGES_SCHEMA),
        lake.report_bronze,
    )
    assert summary == {
        "input_reports": 6,
        "without_id": 1,
        "superseded": 1,
        "unreadable_pages": 1,
        "output_rows": 4,
        "unique_ids": 4,
    }
    rows_by_id = {}
    for path in Path(lake.report_bronze).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows_by_id |= {
                row["safetyreportid"]: row for row in csv.DictReader(csv_file)
            }
    assert tuple(rows_by_id["4"]) == REPORT_BRONZE_FIELDS
    assert (
        json.loads(rows_by_id["4"]["drugs_json"]),
        rows_by_id["4"]["reactions_json"],
    ) == (drug_entries, "[]")


@pytest.mark.parametrize(
    ("pages", "failure"),
    [(PAGES, RejectedRowsError), (PAGES[2:], EmptyInputError), ([], EmptyInputError)],
)
def test_strict_bronze_publishes_nothing_from_invalid_pages(
    spark, tmp_path, lake, pages, failure
):
    with pytest.raises(failure):
        build_bronze(
            spark,
            write_parquet(tmp_path / "p.parquet", pages, REPORT_PAGES_SCHEMA),
            lake.report_bronze,
            strict=True,
        )
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize(
    ("reports", "columns", "failure", "words"),
    [
        ([], REPORT_BRONZE_FIELDS, EmptyInputError, "empty"),
        (
            EXISTING_REPORTS,
            REPORT_BRONZE_FIELDS[:-1],
            MissingColumnsError,
            "drugs_json",
        ),
        (
            [make_bronze_report("1"), make_bronze_report("1")],
            REPORT_BRONZE_FIELDS,
            RejectedRowsError,
            "1 repeated",
        ),
        (
            [make_bronze_report("")],
            REPORT_BRONZE_FIELDS,
            RejectedRowsError,
            "1 missing",
        ),
        (EXISTING_REPORTS, REPORT_BRONZE_FIELDS, RejectedRowsError, "1 JSON cells"),
    ],
)
def test_silver_publishes_nothing_from_invalid_bronze(
    spark, tmp_path, lake, reports, columns, failure, words
):
    bronze_path = write_parquet(
        tmp_path / "bronze.parquet", reports, string_schema(columns)
    )
    with pytest.raises(failure, match=words):
        build_silver(spark, bronze_path, lake.report_silver, strict=True)
    assert Snapshot(spark, lake.report_silver).version == 0


def test_malformed_json_is_quarantined_with_report_id(spark, stored_silver):
    assert collect_sorted_rows(
        read_table(spark, stored_silver, "damaged_reactions")
    ) == [("2", "[{")]
    assert collect_sorted_rows(read_table(spark, stored_silver, "damaged_drugs")) == []


def test_rebuilding_one_table_rebuilds_existing_sibling_tables(
    spark, tmp_path, stored_silver
):
    other_bronze_path = write_parquet(
        tmp_path / "other.parquet",
        [make_bronze_report("9", reactions_json=reactions())],
        REPORT_BRONZE_SCHEMA,
    )
    build_silver(spark, other_bronze_path, stored_silver, tables=["events"])
    assert [len(rows) for rows in collect_silver_tables(spark, stored_silver)] == [
        1,
        0,
        1,
    ]


def test_upsert_replaces_child_rows_and_gold_refresh_matches_rebuild(
    spark, lake, stored_silver
):
    build_gold(spark, stored_silver, lake.report_gold)
    incoming_df = make_dataframe(spark, INCOMING_REPORTS, REPORT_BRONZE_SCHEMA)
    assert upsert_into_silver(incoming_df, stored_silver) == {
        "inserted": 1,
        "updated": 2,
    }
    assert collect_sorted_rows(
        read_table(spark, stored_silver, "drugs"), "safetyreportid"
    ) == [("2",), ("3",), ("4",)]
    assert refresh_gold(spark, stored_silver, lake.report_gold) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
    }

    after_first_upsert = collect_silver_tables(spark, stored_silver)
    assert upsert_into_silver(incoming_df, stored_silver) == {
        "inserted": 0,
        "updated": 3,
    }
    assert collect_silver_tables(spark, stored_silver) == after_first_upsert
    assert refresh_gold(spark, stored_silver, lake.report_gold) == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }
    rebuilt_df = aggregate_daily_facts(read_table(spark, stored_silver, "events"))
    assert collect_sorted_rows(
        read_table(spark, lake.report_gold, "facts")
    ) == collect_sorted_rows(rebuilt_df)


def test_gold_refresh_detects_different_silver_source_with_same_version(
    spark, tmp_path, lake, stored_silver
):
    build_gold(spark, stored_silver, lake.report_gold)
    other_silver_path = str(tmp_path / "other silver")
    build_silver(
        spark,
        write_parquet(
            tmp_path / "other.parquet", INCOMING_REPORTS, REPORT_BRONZE_SCHEMA
        ),
        other_silver_path,
        tables=["events"],
    )
    refresh_gold(spark, other_silver_path, lake.report_gold)
    expected = collect_sorted_rows(
        aggregate_daily_facts(read_table(spark, other_silver_path, "events"))
    )
    assert collect_sorted_rows(read_table(spark, lake.report_gold, "facts")) == expected


def test_upsert_rejects_duplicate_ids_and_accepts_empty_input(spark, stored_silver):
    with pytest.raises(ReconciliationError, match="Repeated ids"):
        upsert_into_silver(
            make_dataframe(spark, INCOMING_REPORTS * 2, REPORT_BRONZE_SCHEMA),
            stored_silver,
        )
    assert Snapshot(spark, stored_silver).version == 1
    assert upsert_into_silver(
        make_dataframe(spark, [], REPORT_BRONZE_SCHEMA), stored_silver
    ) == {"inserted": 0, "updated": 0}


def test_interrupted_upsert_leaves_all_tables_unchanged(
    spark, stored_silver, monkeypatch
):
    tables_before = collect_silver_tables(spark, stored_silver)
    original_upsert = StagedSnapshot.upsert

    def fail_on_drugs_table(staged, table, *args, **kwargs):
        if table == "drugs":
            raise OSError("lost the cluster")
        original_upsert(staged, table, *args, **kwargs)

    monkeypatch.setattr(StagedSnapshot, "upsert", fail_on_drugs_table)
    with pytest.raises(OSError):
        upsert_into_silver(
            make_dataframe(spark, INCOMING_REPORTS, REPORT_BRONZE_SCHEMA), stored_silver
        )
    assert collect_silver_tables(spark, stored_silver) == tables_before


def test_daily_load_resumes_after_failure_and_ingests_only_new_pages(
    spark, tmp_path, lake, monkeypatch
):
    def get_layer_versions():
        layers = (
            lake.report_raw,
            lake.report_bronze,
            lake.report_silver,
            lake.report_gold,
        )
        return [Snapshot(spark, location).version for location in layers]

    def fail_build(*_):
        raise OSError("lost the cluster")

    inbox = str(tmp_path / "inbox")
    write_parquet(tmp_path / "inbox/first.parquet", PAGES, REPORT_PAGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_reports, "build_silver", fail_build)
        daily_reports.load_reports(spark, inbox, lake.root)
    assert get_layer_versions() == [1, 1, 0, 0]
    assert daily_reports.load_reports(
        spark, inbox, lake.root
    ) == daily_reports.load_reports(spark, inbox, lake.root)
    assert get_layer_versions() == [1, 1, 1, 1]

    write_parquet(
        tmp_path / "inbox/second.parquet",
        [make_page(4, [make_nested_report("1", "ZB")], 2, 3)],
        REPORT_PAGES_SCHEMA,
    )
    assert daily_reports.load_reports(spark, inbox, lake.root)["report_raw"] == {
        "new_pages": 1
    }
    facts_df = read_table(spark, lake.report_gold, "facts")
    assert collect_sorted_rows(
        facts_df, "reporter_country", "adverse_event_reports"
    ) == [("ZB", 2)]


def test_incremental_load_rewrites_only_affected_months_and_matches_rebuild(
    spark, tmp_path, lake
):
    def make_report(report_id, month, **overrides):
        dates = {
            "receivedate": f"2024{month:02d}01",
            "transmissiondate": f"2024{month:02d}15",
        }
        return make_nested_report(str(report_id), **dates | overrides)

    inbox = str(tmp_path / "inbox")
    rebuilt_lake = Lake(str(tmp_path / "rebuilt"))
    first_batch = [
        make_page(1, [make_report(month, month) for month in range(1, 10)], day=5)
    ]
    write_parquet(tmp_path / "inbox/first.parquet", first_batch, REPORT_PAGES_SCHEMA)
    daily_reports.load_reports(spark, inbox, lake.root)
    changed_reports = [
        make_report(1, 2, patient={}),
        make_report(2, 2, transmissiondate=""),
        make_report(10, 12),
    ]
    second_batch = [
        make_page(2, changed_reports, day=6),
        make_page(3, [make_report(5, 5, serious="2")], day=1),
    ]
    write_parquet(tmp_path / "inbox/second.parquet", second_batch, REPORT_PAGES_SCHEMA)
    # Silver event partitions for other months are scanned for the incoming IDs but must not be rewritten.
    unaffected_event_files = set(
        Path(lake.report_silver).glob("events/month=2024-0[3-9]/part-*")
    )
    with unreadable(lake.root, "*/reports/[dfr]*/month=2024-0[3-9]/part-*"):
        assert run_stages(
            spark, daily_reports.build_report_load_stages(inbox, lake), lake.progress
        ) == {
            "report_raw": {"new_pages": 2},
            "report_bronze": {
                "changed_reports": 3,
                "rejected": 0,
                "stored_reports": 10,
            },
            "report_silver": {"inserted": 1, "updated": 2},
            "report_gold": {"inserted": 1, "updated": 0, "deleted": 1},
        }
    assert len(unaffected_event_files) == 7 and all(
        path.exists() for path in unaffected_event_files
    )
    daily_reports.load_reports(spark, inbox, lake.root)

    build_bronze(spark, inbox, rebuilt_lake.report_bronze)
    build_silver(spark, rebuilt_lake.report_bronze, rebuilt_lake.report_silver)
    build_gold(spark, rebuilt_lake.report_silver, rebuilt_lake.report_gold)
    assert collect_silver_tables(spark, lake.report_silver) == collect_silver_tables(
        spark, rebuilt_lake.report_silver
    )
    for layer, table in (("report_bronze", "reports"), ("report_gold", "facts")):
        actual, expected = (
            collect_sorted_rows(read_table(spark, getattr(source_lake, layer), table))
            for source_lake in (lake, rebuilt_lake)
        )
        assert actual == expected
