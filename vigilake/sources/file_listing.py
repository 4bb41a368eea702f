"""Distributed listing and reading of small files on the executors.

Spark's built-in readers hold every path on the driver and silently skip files that are empty or whose names start
with `_` or `.`. Both are unsuitable for directories with one file per event, where every file must be accounted for.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.operators.shaping import union_all
from vigilake.schemas import string_schema
from vigilake.session import register_module_by_value
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.workspace import create_literal_df, materialize

register_module_by_value(__name__)

BYTES_PER_TASK = 2**26
FILE_OPEN_COST_BYTES = 2**14

_ENTRY_SCHEMA = (
    "path string, name string, is_folder boolean, size long, modified_micros long"
)
_GLOB_REGEX_TOKENS = {"*": ".*", "?": ".", "{": "(?:", ",": "|", "}": ")"}


def resolve_arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _glob_to_regex(glob_pattern: str) -> str:
    tokens = re.findall(r"\[[^\]]+\]|.", glob_pattern, re.DOTALL)
    pattern = "".join(
        token if len(token) > 1 else _GLOB_REGEX_TOKENS.get(token, re.escape(token))
        for token in tokens
    )
    return rf"(?s)\A{pattern}\z"


def _list_entries(folders: DataFrame, root: str) -> DataFrame:
    """List the direct children of each `path` relative to the root. A file path yields its own entry."""

    def list_partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_location(root)
        for path in (
            base_path + path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_info = filesystem.get_file_info(path)
            entries = (
                [file_info]
                if file_info.is_file
                else filesystem.get_file_info(fs.FileSelector(path))
            )
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [entry.path.removeprefix(base_path) for entry in entries],
                        pa.string(),
                    ),
                    "name": pa.array(
                        [entry.base_name for entry in entries], pa.string()
                    ),
                    "is_folder": pa.array(
                        [entry.type == fs.FileType.Directory for entry in entries],
                        pa.bool_(),
                    ),
                    "size": pa.array([entry.size for entry in entries], pa.int64()),
                    "modified_micros": pa.array(
                        [(entry.mtime_ns or 0) // 1000 for entry in entries], pa.int64()
                    ),
                }
            )

    num_partitions = folders.sparkSession.sparkContext.defaultParallelism
    return materialize(
        folders.select("path")
        .repartition(num_partitions)
        .mapInArrow(list_partition_entries, _ENTRY_SCHEMA)
    )


def _list_files(spark: SparkSession, root: str, glob_segments: list[str]) -> DataFrame:
    """List all files under the root breadth-first. The leading path segments must match `glob_segments`."""
    folders = create_literal_df(spark, [[""]], string_schema(["path"]))
    files_by_depth = []
    for depth in count(1):
        entries = _list_entries(folders, root)
        if depth <= len(glob_segments):
            entries = entries.filter(
                F.col("name").rlike(_glob_to_regex(glob_segments[depth - 1]))
            )
        files_by_depth.append(
            entries.filter(~F.col("is_folder") & F.lit(depth >= len(glob_segments)))
        )
        folders = entries.filter("is_folder")
        if folders.isEmpty():
            return union_all(files_by_depth)


def read_whole_files(spark: SparkSession, location: str, suffix: str) -> DataFrame:
    """Return `file_path`, `size`, `modified_at` and text `content` for each file with the suffix under a path or glob.

    Files are opened only if the `content` column is used.
    """
    root, glob_pattern = re.fullmatch(
        r"(.*?)(?:/([^/]*[*?\[{].*))?",
        commit_staged_folders(spark, location).qualified(),
    ).groups()
    listing = _list_files(
        spark, root, glob_pattern.split("/") if glob_pattern else []
    ).filter(F.col("name").endswith(suffix))
    read_cost_bytes = (
        listing.agg(F.sum(F.col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(read_cost_bytes / BYTES_PER_TASK),
    )

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        (filesystem, base_path), contents = resolve_arrow_location(root), []
        for path in paths.to_pylist():
            with filesystem.open_input_stream(base_path + path) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    return listing.repartition(num_partitions).select(
        F.concat(F.lit(root), "path").alias("file_path"),
        "size",
        F.timestamp_micros("modified_micros").alias("modified_at"),
        read_content("path").cast("string").alias("content"),
    )
