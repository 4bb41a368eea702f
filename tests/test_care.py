import math
from collections import defaultdict

from tests.builders import make_care_event, make_care_file, write_parquet
from tests.support import collect_sorted_rows, fetch_sql_rows
from vigilake.care import queries
from vigilake.care.duckdb_sql import DELIVERY_LAGS
from vigilake.care.raw_files import RAW_VIEW, register_raw_view, replay_raw
from vigilake.schemas import JSON_FILES_SCHEMA
from vigilake.sources.tables import read_table

# Synthetic data; some files are intentionally malformed.
FILES = [
    make_care_file(1, make_care_event("a", status=None)),
    make_care_file(2, make_care_event("a")),
    make_care_file(3, make_care_event("a", status="closed")),
    make_care_file(4, []),
    {"file_path": "raw/empty.json", "json_content": ""},
]


def test_replay_quarantines_invalid_files_and_is_idempotent(spark, tmp_path):
    raw_path = write_parquet(tmp_path / "raw.parquet", FILES, JSON_FILES_SCHEMA)
    bronze_path = str(tmp_path / "bronze")
    for _ in range(2):
        assert replay_raw(spark, raw_path, bronze_path) == {
            "events": 1,
            "quarantine": 3,
        }
    assert collect_sorted_rows(
        read_table(spark, bronze_path, "events"), "event_id", "status"
    ) == [("a", "active")]
    assert collect_sorted_rows(
        read_table(spark, bronze_path, "quarantine"), "reason", "json_content"
    ) == [
        ("Missing event fields: status", FILES[0]["json_content"]),
        ("event is not an object", FILES[3]["json_content"]),
        ("file is not a JSON object", ""),
    ]


def test_raw_files_can_be_queried_in_place(spark, tmp_path):
    for record in FILES[:3]:
        path = tmp_path / record["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(record["json_content"])
    register_raw_view(spark, str(tmp_path))
    event_counts_df = spark.sql(
        f"SELECT event_id, count(*), max(event_hub_offset) FROM {RAW_VIEW} GROUP BY event_id"
    )
    assert collect_sorted_rows(event_counts_df) == [("a", 3, "3")]


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = defaultdict(list)
    for day, region, lag in sorted(fetch_sql_rows(DELIVERY_LAGS, data_dir)):
        lags[day, region].append(lag)
    results = collect_sorted_rows(queries.latency_percentiles(spark, data_dir))
    assert len(results) == len(lags)
    for day, region, event_count, *estimates, max_lag in results:
        sorted_lags = lags[day, region]
        assert (event_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * event_count)
            max_rank = math.ceil((quantile + 0.005) * event_count) + 1
            assert (
                sorted_lags[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_lags[min(max_rank, event_count) - 1]
            )
