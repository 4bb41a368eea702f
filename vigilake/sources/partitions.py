"""Append-only Parquet tables with Hive-style `column=value` partitions, where the innermost partition is the batch."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.workspace import create_literal_df

# Hadoop stages all writes to a directory under this attempt ID. If the ID were reused, a write would also commit
# the completed task output left behind by a crashed attempt.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class LandingTable:
    """A landing table compatible with any Parquet reader. `key` uniquely identifies a row within its batch."""

    spark: SparkSession
    location: str
    schema: StructType
    folders: Sequence[str]
    key: Sequence[str]

    def _batch_folders(self, batch: int | str) -> str:
        return "/".join(
            [self.location, *(f"{name}=*" for name in self.folders), f"batch={batch}"]
        )

    def _begun_marker(self, batch: int | str) -> commit_staged_folders:
        return commit_staged_folders(self.spark, f"{self.location}/_begun/{batch}")

    def has_batch(self, batch: int | str) -> bool:
        """Return whether a write of the batch was ever started, using a marker to avoid listing all partitions."""
        return self._begun_marker(batch).exists()

    def read(self, batch: int | str | None = None) -> DataFrame:
        """Read the whole table or a single batch. Return an empty DataFrame if nothing has been written yet."""
        path = self.location if batch is None else self._batch_folders(batch)
        if not commit_staged_folders(self.spark, path).exists():
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(path).select(*self.schema.names)

    def land(self, df: DataFrame, batch: int | str) -> None:
        """Append a batch idempotently. A retry writes only the rows that earlier attempts did not."""
        if self.has_batch(batch):
            df = df.join(
                self.read(batch).select(*self.key), list(self.key), "left_anti"
            )
        self._begun_marker(batch).make_folder()
        writer = df.select(*self.schema.names, F.lit(str(batch)).alias("batch")).write
        writer.option(_ATTEMPT_OPTION, secrets.randbelow(2**31))
        writer.parquet(
            self.location, mode="append", partitionBy=[*self.folders, "batch"]
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
        return df.hint("rebalance", *self.folders)
