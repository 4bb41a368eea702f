"""Replay a stored table into a streaming job in arrival order.

A table's files are unordered, so a stream cannot simply read a few per trigger. Instead, the table is
range-partitioned by arrival order into roughly equal slices, which are moved into a log directory one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.sources.extracts import read_parquet
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.workspace import new_scratch_location

# Each micro-batch is cached on the executors while it is written, so batch size scales with the cluster.
BATCH_BYTES_PER_CORE = 512 * 2**20


class Backlog:
    """A queue of staged slices to be delivered to the log directory at `location`."""

    def __init__(self, rows: DataFrame, slice_id: Column, num_slices: int) -> None:
        """Stage the rows in slices numbered from 0 to `num_slices - 1`."""
        root = commit_staged_folders(
            rows.sparkSession, new_scratch_location(rows.sparkSession, "backlog")
        )
        log_dir = root / "log"
        staging_dir = root / "staged"
        log_dir.make_folder()
        rows.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
            staging_dir.location
        )
        self.location = log_dir.location
        self._waiting = [
            (index, staging_dir / f"slice={index}") for index in range(num_slices)
        ]

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        order_by: Sequence[str],
        min_slices: int = 1,
    ) -> Backlog:
        """Range-partition a table on `order_by` into at least `min_slices` slices, scaling with the table size."""
        df = read_parquet(spark, location, schema)
        num_cores = spark.sparkContext.defaultParallelism
        num_slices = max(
            min_slices,
            math.ceil(
                commit_staged_folders(spark, location).size()
                / (BATCH_BYTES_PER_CORE * num_cores)
            ),
        )
        return cls(
            df.repartitionByRange(num_slices * num_cores, *order_by),
            F.floor(F.spark_partition_id() / num_cores),
            num_slices,
        )

    def deliver(self) -> None:
        """Atomically move the next slice into the log directory."""
        slice_id, slice_dir = self._waiting.pop(0)
        if slice_dir.exists():
            slice_dir.move_to(
                commit_staged_folders(
                    slice_dir.spark, f"{self.location}/slice-{slice_id:06d}"
                )
            )

    def drain(self, consume: Callable[[], None]) -> None:
        """Deliver the remaining slices one at a time, calling `consume` after each."""
        while self._waiting:
            self.deliver()
            consume()
