import json
from datetime import datetime, timedelta, timezone

import pytest

from tests.builders import (
    make_bronze_file,
    envelope,
    make_dataframe,
    make_message,
    weekly_record,
    write_parquet,
)
from tests.support import assert_matches_sql, collect_sorted_rows, unreadable
from vigilake.errors import (
    EmptyInputError,
    MissingColumnsError,
    MissingInputError,
    RejectedRowsError,
)
from vigilake.schemas import EVENT_LOG_SCHEMA, JSON_FILES_SCHEMA, WEEKLY_COUNTS_SCHEMA
from vigilake.sources.lake import Lake
from vigilake.sources.tables import read_table
from vigilake.streaming.feeds import WEEKLY_FEED
from vigilake.surveillance import queries
from vigilake.surveillance.compaction import compact_bronze
from vigilake.surveillance.duckdb_sql import ENVELOPES
from vigilake.surveillance.envelopes import publish_events, wrap_envelopes
from vigilake.surveillance.gold import build_gold, build_period_facts
from vigilake.surveillance.incremental import merge_into_silver, refresh_gold
from vigilake.surveillance.silver import build_silver

FILES = [
    make_bronze_file("a", envelope("a", 1)),
    make_bronze_file("a", envelope("a", 5), day="2025-02-18"),
    make_bronze_file("b", envelope("b", 0)),
    make_bronze_file("c", envelope("c", payload=weekly_record(state="YA"))),
]
# Synthetic files, malformed on purpose.
MALFORMED_FILES = [
    make_bronze_file("cut", '{"event_id": "cu'),
    make_bronze_file("d", envelope("d", source=None)),
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


def write_bronze_files(tmp_path, files, name="bronze"):
    return write_parquet(tmp_path / f"{name}.parquet", files, JSON_FILES_SCHEMA)


def accepted(spark, *envelopes):
    return WEEKLY_FEED.accepted(
        make_dataframe(
            spark,
            (
                make_message(*offset_and_value)
                for offset_and_value in enumerate(envelopes)
            ),
            EVENT_LOG_SCHEMA,
        )
    )


def test_event_id_depends_only_on_state_and_period(spark):
    period_key = {
        "state": "DC",
        "start_date": "2020-04-16T00:00:00.000",
        "end_date": "2020-04-22T00:00:00.000",
    }
    records_df = make_dataframe(
        spark,
        [weekly_record(**period_key), weekly_record(9, new_cases="1", **period_key)],
        WEEKLY_COUNTS_SCHEMA,
    )
    expected_digest = "003cf978ff7aa18d7e9410b8df890638cbe4a9ac9af6f0de5a241ed3492971b6"
    assert (
        collect_sorted_rows(wrap_envelopes(records_df), "event_id")
        == [(expected_digest,)] * 2
    )


def test_messages_are_keyed_by_event_id_and_preserve_null_fields(spark, tmp_path):
    record = weekly_record(date_updated=None)
    source_path = write_parquet(
        tmp_path / "source.parquet",
        [record, weekly_record(state=None)],
        WEEKLY_COUNTS_SCHEMA,
    )
    assert publish_events(spark, source_path, str(tmp_path / "outbox")) == {
        "messages": 1,
        "rejects": 1,
    }
    [(key, value)] = collect_sorted_rows(
        read_table(spark, str(tmp_path / "outbox"), "messages")
    )
    event = json.loads(value)
    assert (event["event_id"], event["event_time"], event["payload"]) == (
        key.decode(),
        None,
        record,
    )


def test_published_envelopes_include_records_and_ingestion_metadata(spark, data_dir):
    published_df = queries.published_envelopes(spark, data_dir)
    metadata_columns = ("ingestion_time", "source", "source_dataset_id")
    assert_matches_sql(published_df.drop(*metadata_columns), ENVELOPES, data_dir)
    [(ingestion_time, *lineage)] = set(
        collect_sorted_rows(published_df, *metadata_columns)
    )
    assert lineage == ["cdc_historical_replay", "pwn4-m3yp"]
    assert abs(
        datetime.now(timezone.utc) - datetime.fromisoformat(ingestion_time)
    ) < timedelta(minutes=10)


def test_silver_and_gold_builds_report_counts_and_are_idempotent(spark, tmp_path, lake):
    bronze_path = write_bronze_files(tmp_path, FILES + MALFORMED_FILES)
    for _ in range(2):
        silver_summary = build_silver(spark, bronze_path, lake.surveillance_silver)
        gold_summary = build_gold(
            spark, lake.surveillance_silver, lake.surveillance_gold
        )
        assert silver_summary == {
            "input_files": 6,
            "duplicates": 1,
            "rejected": 2,
            "silver_rows": 3,
        }
        assert gold_summary == {"silver_rows": 3, "gold_rows": 3, "states": 2}
    stored_rows = (
        read_table(spark, lake.surveillance_gold, "facts")
        .select("state", "start_date")
        .collect()
    )
    assert stored_rows == sorted(stored_rows)


def test_strict_silver_allows_duplicates_but_fails_on_malformed_files(
    spark, tmp_path, lake
):
    with pytest.raises(RejectedRowsError, match="2 Bronze files"):
        build_silver(
            spark,
            write_bronze_files(tmp_path, FILES + MALFORMED_FILES),
            lake.surveillance_silver,
            strict=True,
        )
    assert not (tmp_path / "lake").exists()
    summary = build_silver(
        spark,
        write_bronze_files(tmp_path, FILES, "sound"),
        lake.surveillance_silver,
        strict=True,
    )
    assert summary["silver_rows"] == 3


def test_jobs_fail_on_missing_input_empty_input_and_missing_columns(
    spark, tmp_path, lake
):
    with pytest.raises(MissingInputError):
        build_silver(spark, str(tmp_path / "nowhere"), lake.surveillance_silver)
    with pytest.raises(EmptyInputError):
        build_silver(spark, write_bronze_files(tmp_path, []), lake.surveillance_silver)
    with pytest.raises(MissingInputError):
        build_gold(spark, lake.surveillance_silver, lake.surveillance_gold)
    build_silver(
        spark,
        write_bronze_files(tmp_path, MALFORMED_FILES, "damaged"),
        lake.surveillance_silver,
    )
    with pytest.raises(EmptyInputError):
        build_gold(spark, lake.surveillance_silver, lake.surveillance_gold)
    read_table(spark, lake.surveillance_silver, "events").drop(
        "new_deaths"
    ).write.parquet(f"{tmp_path}/events.parquet")
    with pytest.raises(MissingColumnsError, match="new_deaths"):
        build_gold(spark, str(tmp_path), lake.surveillance_gold)


def test_silver_merge_and_gold_refresh_do_not_double_count(spark, tmp_path, lake):
    silver_path = lake.surveillance_silver
    gold_path = lake.surveillance_gold
    build_silver(
        spark, write_bronze_files(tmp_path, FILES + MALFORMED_FILES), silver_path
    )
    build_gold(spark, silver_path, gold_path)
    incoming_df = accepted(
        spark,
        envelope("a", 9),
        envelope("d", 0),
        envelope("e", 2),
        envelope("f", source=None),
    )

    assert merge_into_silver(incoming_df, silver_path) == {
        "inserted": 2,
        "skipped": 1,
        "rejected": 1,
    }
    assert refresh_gold(spark, silver_path, gold_path) == {
        "changed_periods": 2,
        "silver_rows": 5,
    }
    assert merge_into_silver(incoming_df, silver_path) == {
        "inserted": 0,
        "skipped": 3,
        "rejected": 0,
    }
    assert refresh_gold(spark, silver_path, gold_path)["changed_periods"] == 0
    assert collect_sorted_rows(
        read_table(spark, gold_path, "facts")
    ) == collect_sorted_rows(
        build_period_facts(read_table(spark, silver_path, "events"))
    )

    build_silver(spark, write_bronze_files(tmp_path, FILES[:1], "fewer"), silver_path)
    assert refresh_gold(spark, silver_path, gold_path)["gold_rows"] == 1


def test_merge_preserves_rows_in_externally_written_table(spark, tmp_path, lake):
    build_silver(spark, write_bronze_files(tmp_path, FILES), lake.surveillance_silver)
    external_path = str(tmp_path / "foreign")
    read_table(spark, lake.surveillance_silver, "events").write.parquet(
        f"{external_path}/events.parquet"
    )
    assert (
        merge_into_silver(accepted(spark, envelope("a"), envelope("d")), external_path)[
            "inserted"
        ]
        == 1
    )
    assert collect_sorted_rows(
        read_table(spark, external_path, "events"), "event_id"
    ) == [("a",), ("b",), ("c",), ("d",)]


def test_gold_refresh_skips_old_events_and_unaffected_partitions(spark, tmp_path, lake):
    silver_path = lake.surveillance_silver
    gold_path = lake.surveillance_gold
    build_silver(
        spark,
        write_bronze_files(
            tmp_path,
            [make_bronze_file(f"w{n}", envelope(f"w{n}", n)) for n in range(30)],
        ),
        silver_path,
    )
    build_gold(spark, silver_path, gold_path)
    merge_into_silver(accepted(spark, envelope("late", 4)), silver_path)
    with unreadable(silver_path, "events/load=1/*.parquet"), unreadable(
        gold_path, "facts/month=2021-0[!2]/*.parquet"
    ):
        assert refresh_gold(spark, silver_path, gold_path) == {
            "changed_periods": 1,
            "silver_rows": 31,
        }
    assert collect_sorted_rows(
        read_table(spark, gold_path, "facts")
    ) == collect_sorted_rows(
        build_period_facts(read_table(spark, silver_path, "events"))
    )


def test_recompacting_one_date_leaves_other_partitions_unchanged(spark, tmp_path):
    compacted_path = str(tmp_path / "packed")
    compact_bronze(
        spark, write_bronze_files(tmp_path, FILES + MALFORMED_FILES), compacted_path
    )
    before_df = read_table(spark, compacted_path, "files")
    rows_before = collect_sorted_rows(before_df)
    assert compact_bronze(
        spark, write_bronze_files(tmp_path, FILES[1:2], "one_day"), compacted_path
    ) == {"stored_files": 6}
    after_df = read_table(spark, compacted_path, "files")
    assert collect_sorted_rows(after_df) == rows_before
    [unchanged_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "ingestion_date=2025-02-17" in unchanged_file


def test_directory_input_includes_empty_and_hidden_files(spark, tmp_path, lake):
    partition_dir = tmp_path / "bronze files" / "ingestion_date=2025-02-17"
    partition_dir.mkdir(parents=True)
    contents = {
        "a b%20.json": json.dumps(envelope("a")),
        "_b.json": json.dumps(envelope("_b")),
        ".c.json": "{",
        "d.json": "",
    }
    for name, content in contents.items():
        (partition_dir / name).write_text(content)
    summary = build_silver(spark, str(partition_dir.parent), lake.surveillance_silver)
    assert summary == {
        "input_files": 4,
        "duplicates": 0,
        "rejected": 2,
        "silver_rows": 2,
    }
    compact_bronze(
        spark,
        f"{partition_dir.parent}/ingestion_date={{2024,2025}}-0[1-3]-??/*.json",
        str(tmp_path / "packed"),
    )
    stored_rows = collect_sorted_rows(
        read_table(spark, str(tmp_path / "packed"), "files"),
        "file_path",
        "json_content",
    )
    assert stored_rows == sorted(
        (f"file:{partition_dir}/{name}", content) for name, content in contents.items()
    )


def test_silver_reads_compacted_bronze(spark, tmp_path, lake):
    compact_bronze(spark, write_bronze_files(tmp_path, FILES), str(tmp_path / "packed"))
    compact_bronze(spark, write_bronze_files(tmp_path, FILES), str(tmp_path / "packed"))
    assert build_silver(spark, str(tmp_path / "packed"), lake.surveillance_silver)[
        "input_files"
    ] == len(FILES)
