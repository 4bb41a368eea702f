"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each fetched page is a multi-megabyte value; the default batch of 4,096 rows can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Tables are partitioned by month. For a few years of partitions, listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "vigilake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_current_stream_id(spark: SparkSession) -> str | None:
    """Return the streaming query ID for this thread's micro-batch. The ID is stable for the checkpoint's lifetime."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
