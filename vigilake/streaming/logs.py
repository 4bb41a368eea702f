"""Message log sources: a Kafka topic, or a directory that receives Parquet segments in arrival order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.schemas import EVENT_LOG_SCHEMA
from vigilake.sources.extracts import repartition_if_needed
from vigilake.sources.storage import commit_staged_folders
from vigilake.streaming.feeds import Feed

START_POSITIONS = ("earliest", "latest")


class Log(Protocol):
    """A partitioned message log."""

    def stream(
        self, spark: SparkSession, feed: Feed, start: str, progress_dir: str
    ) -> DataFrame:
        """Read the messages as a stream. `start` applies only if `progress_dir` has no saved progress."""


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a location, reading each file once."""
    path = commit_staged_folders(spark, location)
    path.require()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so convert a single file's path to a glob matching only it.
    return repartition_if_needed(
        reader.parquet(
            f"{location[:-1]}[{location[-1]}]" if path.is_file() else location
        ),
        location,
    )


@dataclass(frozen=True)
class FolderLog:
    """A log stored as Parquet files. Set `files_per_batch` only if files are written in arrival order."""

    location: str
    files_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, feed: Feed, start: str, progress_dir: str
    ) -> DataFrame:
        messages = stream_parquet(
            spark, self.location, feed.schema, self.files_per_batch
        )
        start_file = commit_staged_folders(spark, f"{progress_dir}/start.json")
        if not start_file.exists():
            start_file.create_json(self._ends(spark, feed) if start == "latest" else [])
        start_positions = start_file.read_json()
        if not start_positions:
            return messages
        partitions, offsets, arrivals = (
            F.lit(list(values)) for values in zip(*start_positions)
        )
        offset, arrival = (
            F.map_from_arrays(partitions, maxima)[F.col("log_partition")]
            for maxima in (offsets, arrivals)
        )
        return messages.filter(
            offset.isNull()
            | (F.col("log_offset") > offset)
            | (_build_arrival_key(feed) > arrival)
        )

    def _ends(self, spark: SparkSession, feed: Feed) -> list[Row]:
        """Return the maximum offset and maximum arrival key for each log partition."""
        messages = spark.read.schema(feed.schema).parquet(
            self.location, recursiveFileLookup=True
        )
        return (
            messages.groupBy("log_partition")
            .agg(F.max("log_offset"), F.max(_build_arrival_key(feed)))
            .collect()
        )


def _build_arrival_key(feed: Feed) -> Column:
    return F.array(F.unix_micros(feed.arrival), "log_offset")


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the event log schema."""
    return records.select("key", "value", "partition", "offset", "timestamp").toDF(
        *EVENT_LOG_SCHEMA.names
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic of JSON messages. Requires Spark's Kafka connector; `options` are passed to it unchanged."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_url(cls, url: str) -> KafkaLog:
        """Create a log from a `kafka://servers/topic?option=value` URL."""
        parts = urlsplit(url)
        return cls(parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query)))

    def send(self, messages: DataFrame) -> None:
        """Write `msg_key` and `msg_value` rows to the topic. Delivery is at-least-once; consumers deduplicate."""
        writer = messages.selectExpr(
            "msg_key AS key", "msg_value AS value"
        ).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).options(
            topic=self.topic, **self.options
        ).save()

    def stream(
        self, spark: SparkSession, feed: Feed, start: str, progress_dir: str
    ) -> DataFrame:
        if feed.schema != EVENT_LOG_SCHEMA:
            raise ValueError(
                f"A topic holds undecoded messages, which the feed {feed.name} does not take"
            )
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka(
            reader.options(
                subscribe=self.topic, startingOffsets=start, **self.options
            ).load()
        )


def open_log(location: str) -> Log:
    """Return the log for a `kafka://` URL or a directory path."""
    return (
        KafkaLog.from_url(location)
        if location.startswith("kafka://")
        else FolderLog(location)
    )
