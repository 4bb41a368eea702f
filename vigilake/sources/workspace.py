"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilake.sources.storage import commit_staged_folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vigilake-"))
    return configured_dir or sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        _application_folders[key] = (
            commit_staged_folders(spark, shared_dir)
            .child_until_exit("vigilake")
            .location
        )
    return _application_folders[key]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active `scratch_scope`, or under the application directory if there is none."""
    return (
        f"{_scope.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in a long-running stream."""
    with commit_staged_folders(spark, get_application_folder(spark)).child_for_a_while(
        "scope"
    ) as scratch_dir:
        token = _scope.set(scratch_dir.location)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer accurate size
    statistics for choosing broadcast joins.
    """
    location = new_scratch_location(rows.sparkSession, "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
