import math
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.llm import queries
from vigilake.llm.sharding import assign_shards, write_shards

POINTS_SCHEMA = "doc_id long, text string, x double, y double"


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_query_produces_24_balanced_shards(spark, corpus_dir, corpus_texts):
    result = queries.document_shards(spark, str(corpus_dir))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus_texts.items()
    ]
    assert_rows_equal(result.drop("shard", "slot"), expected)
    assignments = result.toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    assert assignments.groupby("text_crc32")["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_partitions_grid_into_quadrants_and_writes_assigned_shards(spark, tmp_path):
    docs = table(
        spark,
        [(i, f"{i:02d}", i % 10, 1000 * (i // 10)) for i in range(100)],
        POINTS_SCHEMA,
    )
    assignments = assign_shards(docs, ["x", "y"], target_bytes=250)
    bounding_boxes = (
        assignments.groupBy("shard")
        .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
        .drop("shard")
    )
    assert_rows_equal(
        bounding_boxes,
        [(x, x + 4, y, y + 4000) for x in (0.0, 5.0) for y in (0.0, 5000.0)],
    )
    write_shards(docs, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written, "doc_id", "shard") == collect_sorted_rows(
        assignments, "doc_id", "shard"
    )


def test_median_is_weighted_by_bytes(spark):
    docs = table(
        spark,
        [(0, "a" * 82, 0, 0), *((i, f"{i:02d}", i, 0) for i in range(1, 10))],
        POINTS_SCHEMA,
    )
    assignments = assign_shards(docs, ["y", "x"], shards=2)
    assert collect_sorted_rows(assignments, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        *((i, 1, i - 1) for i in range(1, 10)),
    ]


def test_splits_large_duplicate_group_with_identical_metadata_across_shards(spark):
    docs = table(
        spark,
        [(i, "copy" if i % 2 else f"{i:04d}", 1, 1) for i in range(3000)],
        POINTS_SCHEMA,
    )
    sizes = [
        count
        for _, count in collect_sorted_rows(
            assign_shards(docs, ["x", "y"], shards=5).groupBy("shard").count()
        )
    ]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 30


def test_handles_nulls_duplicates_large_text_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, "", math.nan),
        (1, "", math.nan),
        (2, "é" * 10**6, math.inf),
        (3, "c", -1e308),
    ]
    schema = "doc_id long, text string, x double, shard string, row string, keys string"
    docs = table(
        spark, [(*row, "s", "r", "k") for row in [*rows, (4, "d", 1e308)]], schema
    )
    assignments = assign_shards(docs, ["x", "shard"], shards=4).toPandas()
    assert sorted(assignments["size"]) == [8, 8, 8, 9, 9, 2 * 10**6 + 8]
    assert assignments["shard"].between(0, 3).all() and set(
        assignments["row"] + assignments["keys"]
    ) == {"rk"}
    assert_contiguous_slots(assignments)


def test_empty_table(spark):
    assert assign_shards(table(spark, [], POINTS_SCHEMA), ["x"], shards=3).count() == 0


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError):
        assign_shards(table(spark, [], POINTS_SCHEMA), ["x"], shards=3, target_bytes=5)
