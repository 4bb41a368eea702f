import json
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import make_nested_report, make_page
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.errors import DataError, MissingInputError
from vigilake.reports.bronze import extract_bronze_reports
from vigilake.reports.pages import read_pages
from vigilake.schemas import typed_schema
from vigilake.sources import publishing
from vigilake.sources.json_files import extract_ingestion_date, read_json_files
from vigilake.sources.partitions import LandingTable
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.tables import (
    TableLayout,
    Snapshot,
    commit,
    publish_tables,
    read_table,
)
from vigilake.sources.text_csv import read_csv, read_external_csv, write_csv
from vigilake.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
)

CELL_STRATEGY = st.text(
    st.sampled_from(',"\\\r\n\t #é\0\ufeff') | st.characters(codec="utf-8"), max_size=8
)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def test_multi_table_publish_is_atomic(spark, tmp_path):
    location = str(tmp_path)
    publish_tables(spark, location, {"parent": spark.range(2), "child": spark.range(3)})
    failing_df = spark.sql("SELECT int(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        publish_tables(spark, location, {"parent": spark.range(9), "child": failing_df})
    assert [
        read_table(spark, location, name).count() for name in ("parent", "child")
    ] == [2, 3]


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert publish_tables(spark, str(tmp_path), {"rows": df}) == {"rows": 100}
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "rows")
    ) == collect_sorted_rows(spark.range(100))


def test_concurrent_commit_of_same_version_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), commit(spark, str(tmp_path)) as slow_writer:
        slow_writer.replace("rows", spark.range(5))
        publish_tables(spark, str(tmp_path), {"rows": spark.range(1)})
    assert read_table(spark, str(tmp_path), "rows").count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    location = str(tmp_path / "a folder")
    schema = "id int, day string, value string"
    existing_rows = [
        (1, "mon", "old"),
        (2, "mon", "old"),
        (3, "tue", "old"),
        (4, None, "old"),
        (5, "fri", "old"),
    ]
    with commit(spark, location) as staged:
        staged.replace(
            "rows", spark.createDataFrame(existing_rows, schema).coalesce(1), by="day"
        )
    files_before = set(staged.read("rows").inputFiles())
    expected = [existing_rows[0], (2, "wed", "new"), *existing_rows[2:4]]
    with commit(spark, location) as staged:
        incoming_df = spark.createDataFrame([(2, "wed", "new")], schema)
        keys_df = spark.range(2, 6, 3)
        staged.upsert(
            "rows", incoming_df, keys_df, {"mon", "wed", "fri"}, TableLayout(["day"])
        )
        assert_rows_equal(staged.read_folders("rows"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{location}/rows").select("id", "day", "value"), expected
    )
    assert len(files_before & set(staged.read("rows").inputFiles())) == 2


def test_bookmark_resolves_only_within_its_own_snapshot_history(spark, tmp_path):
    def commit_next_version(name):
        with commit(spark, str(tmp_path / name)):
            pass
        return Snapshot(spark, str(tmp_path / name))

    first = commit_next_version("own")
    second = commit_next_version("own")
    other = commit_next_version("other")
    assert [
        second.version_at(bookmark)
        for bookmark in (first.bookmark, second.bookmark, other.bookmark, None)
    ] == [1, 2, 0, 0]
    assert first.version_at(second.bookmark) == 0


def test_direct_parquet_read_has_no_duplicates_after_rerun(spark, tmp_path):
    for _ in range(2):
        publish_tables(spark, str(tmp_path), {"rows": spark.range(3)})
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "rows")), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert {path.name for path in tmp_path.iterdir() if path.is_dir()} == {
        "rows",
        "_superseded",
    }


@pytest.mark.parametrize("moves_made", range(7))
def test_crash_between_commit_moves_leaves_tables_consistent(
    spark, tmp_path, monkeypatch, moves_made
):
    location = str(tmp_path)
    original_move = commit_staged_folders.move_to
    allowed_moves = iter(range(moves_made))
    publish_tables(spark, location, {"parent": spark.range(1), "child": spark.range(1)})

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("lost the cluster")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(commit_staged_folders, "move_to", move_or_fail)
        publish_tables(
            spark, location, {"parent": spark.range(2), "child": spark.range(2)}
        )
    assert {
        read_table(spark, location, name).count() for name in ("parent", "child")
    } == {2 if moves_made else 1}


def test_reader_waits_for_timeout_before_recovering_commit_of_another_process(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(publishing, "_PROCESS", "another")
        patch.setattr(publishing, "_finish", lambda root: None)
        publish_tables(spark, str(tmp_path), {"rows": spark.range(2)})
    commit_started_at = json.loads((tmp_path / publishing.NEXT_STATE).read_text())[
        "time"
    ]
    monkeypatch.setattr(publishing, "PATIENCE_SECONDS", 2)
    assert (
        publishing.current_state(commit_staged_folders(spark, str(tmp_path)))["version"]
        == 1
    )
    assert time.time() >= commit_started_at + 2


def test_handles_empty_plain_parquet_and_missing_tables(spark, tmp_path):
    assert publish_tables(spark, str(tmp_path), {"none": spark.range(0)}) == {"none": 0}
    assert read_table(spark, str(tmp_path), "none").dtypes == [("id", "bigint")]
    spark.range(4).write.parquet(str(tmp_path / "plain.parquet"))
    assert read_table(spark, str(tmp_path), "plain").count() == 4
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "other")
    with pytest.raises(DataError, match="rebuild"), commit(
        spark, str(tmp_path)
    ) as staged:
        staged.append("plain", spark.range(1))


def test_batch_retry_writes_only_missing_rows(spark, tmp_path):
    table = LandingTable(
        spark,
        str(tmp_path / "raw"),
        typed_schema(id="long", part="long"),
        ["part"],
        ["id"],
    )
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    assert table.read().count() == 0
    table.land(df.filter("id < 2"), batch=0)
    initial_files = list_parquet_files(tmp_path)
    # Simulate a crash by leaving the output of a finished task whose job never committed.
    shutil.copytree(
        tmp_path / "raw/part=0",
        tmp_path / "raw/_temporary/0/task_1_0001_m_000000/part=9",
    )

    table.land(df, batch=0)
    table.land(df, batch=0)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert initial_files < list_parquet_files(tmp_path)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=40, max_size=80))
@example(
    [
        ("NaN", "null"),
        (" 007 ", '[{"a":"b\\"c"}]'),
        ('"\0', "\r\n"),
        ("\\", "x" * 100_000),
        (None, "\r"),
    ]
)
def test_csv_round_trip_preserves_all_characters(spark, tmp_path_factory, cells):
    location = str(tmp_path_factory.mktemp("csv") / "cells")
    write_csv(spark.createDataFrame(cells, "a string, b string").coalesce(2), location)
    assert_rows_equal(
        read_csv(spark, [location], ["a", "b"]), [(a or "", b) for a, b in cells]
    )


def test_csv_file_size_is_bounded_regardless_of_partition_size(spark, tmp_path):
    max_file_sizes = set()
    for row_count in (6_000, 24_000):
        df = spark.range(row_count, numPartitions=1).select(
            F.format_string("%05d,\n", "id").alias("a")
        )
        output_dir = tmp_path / str(row_count)
        write_csv(df, str(output_dir))
        assert collect_sorted_rows(
            read_csv(spark, [str(output_dir)], ["a"])
        ) == collect_sorted_rows(df)
        max_file_sizes.add(
            max(path.stat().st_size for path in output_dir.glob("*.csv"))
        )
    assert len(max_file_sizes) == 1


def test_reads_external_csv(spark, tmp_path):
    write_text(
        tmp_path / "reports.csv", 'id,cell\r\n007,"[{""a"":""x,\\""y""}]"\r\n8,\r\n'
    )
    assert collect_sorted_rows(read_external_csv(spark, str(tmp_path))) == [
        ("007", '[{"a":"x,\\"y"}]'),
        ("8", ""),
    ]


def test_reads_whole_json_files_recursively(spark, tmp_path):
    write_text(
        tmp_path / "ingestion_date=2025-02-03/partition=1/a.json", '{\n  "n": 1\n}'
    )
    write_text(tmp_path / "ingestion_date=2025-02-04/b.json", "[]")
    write_text(tmp_path / "ingestion_date=2025-02-04/c.json.tmp", "{")
    files_df = read_json_files(spark, str(tmp_path)).select(
        extract_ingestion_date("file_path").cast("string"), "json_content"
    )
    assert collect_sorted_rows(files_df) == [
        ("2025-02-03", '{\n  "n": 1\n}'),
        ("2025-02-04", "[]"),
    ]
    assert read_json_files(spark, f"{tmp_path}/ingestion_date=*-04").count() == 1
    with pytest.raises(MissingInputError):
        read_json_files(spark, str(tmp_path / "nowhere"))


def test_reads_page_files_with_single_or_multiple_responses(spark, tmp_path):
    multiline_json = "\ufeff" + json.dumps(
        {"results": [make_nested_report("1"), make_nested_report("2")]}, indent=0
    )
    json_lines = [
        make_page(0, [make_nested_report("3", country)])["page_json"]
        for country in ("first", "last")
    ]
    write_text(tmp_path / "run=1/page.json", multiline_json)
    write_text(tmp_path / "run=2/pages.json", "\r\n".join(json_lines) + "\r\n")
    write_text(
        tmp_path / "run=2/array.json",
        json.dumps([{"results": []}, {"results": [make_nested_report("4")]}]),
    )
    pages_df = read_pages(spark, str(tmp_path))
    assert sorted(
        count for _, count in collect_sorted_rows(pages_df.groupBy("run_id").count())
    ) == [1, 4]
    reports = collect_sorted_rows(
        extract_bronze_reports(pages_df), "safetyreportid", "reportercountry"
    )
    assert reports == [("1", "ZA"), ("2", "ZA"), ("3", "last"), ("4", "ZA")]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert scoped_df.count() == 2
    assert not any(
        commit_staged_folders(spark, path).exists() for path in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
