"""Run streaming queries with checkpointing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vigilake.session import using_settings
from vigilake.sources.workspace import is_local, scratch_scope

# State has a row per event ID, so keep it on disk in RocksDB and checkpoint changelogs instead of full snapshots.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count. It is fixed once checkpointed, so allow headroom for cluster growth."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(2 * cores, 200)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_dir: str,
    every: str | None = None,
) -> None:
    """Process all available data and stop, or run until stopped if `every` is a trigger interval like `1 minute`.

    Settings explicitly configured on the session take precedence over the defaults.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        **LARGE_STATE_CONF,
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
    }
    missing_conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with using_settings(spark, missing_conf):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{progress_dir}/checkpoint")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    output_mode: str,
    batch_handler: Callable[[DataFrame, int], None],
    progress_dir: str,
    every: str | None = None,
) -> None:
    """Call `batch_handler` on each micro-batch. It must be idempotent, as a batch commits only after it returns."""

    def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Spark disables adaptive query execution (AQE) for the stream; re-enable it to handle skew in batch work.
        with using_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope(spark):
            batch_handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_aqe
    )
    run_stream(stream.sparkSession, writer, progress_dir, every)
