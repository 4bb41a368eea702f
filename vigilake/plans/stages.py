"""Pipeline runner that executes stages in order and skips those that are up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vigilake.jobs import Summary
from vigilake.sources.file_listing import read_whole_files
from vigilake.sources.storage import commit_staged_folders
from vigilake.sources.tables import Snapshot, commit
from vigilake.sources.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage whose job is called with the Spark session, input locations and output location."""

    name: str
    job: Callable[..., Summary]
    inputs: Sequence[str]
    output: str


def _state(spark: SparkSession, location: str) -> str:
    """Fingerprint a location by its current commit or, for external data, a hash of its file listing."""
    snapshot = Snapshot(spark, location)
    if snapshot.version:
        return f"{location}:{snapshot.bookmark}"
    path = commit_staged_folders(spark, location)
    path.require()
    if path.first_suffix((".parquet", ".json", ".csv")) == ".json":
        files_df = read_whole_files(spark, location, ".json")
    else:
        files_df = spark.read.load(
            location, format="binaryFile", recursiveFileLookup=True
        )
    return f"{location}#{files_df.drop('content').agg(F.bit_xor(F.xxhash64('*'))).first()[0]}"


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], progress: str
) -> dict[str, Summary]:
    """Run each stage unless it has already completed on the same inputs, and return all stage summaries.

    A failed run therefore resumes at the failed stage, and new input reruns only the downstream stages.
    """
    summaries = {}
    for stage in stages:
        input_fingerprints = [_state(spark, location) for location in stage.inputs]
        checkpoint = Snapshot(spark, f"{progress}/{stage.name}").notes
        if (
            checkpoint.get("inputs") == input_fingerprints
            and checkpoint.get("output") == Snapshot(spark, stage.output).bookmark
        ):
            logger.info("Stage %s is up to date", stage.name)
        else:
            summary = stage.job(spark, *stage.inputs, stage.output)
            checkpoint = {
                "inputs": input_fingerprints,
                "output": Snapshot(spark, stage.output).bookmark,
                "summary": summary,
            }
            with commit(spark, f"{progress}/{stage.name}", **checkpoint):
                logger.info("Stage %s finished: %s", stage.name, summary)
        summaries[stage.name] = checkpoint["summary"]
    return summaries


def run_branches(
    spark: SparkSession, branches: Iterable[Sequence[Stage]], progress: str
) -> dict[str, Summary]:
    """Run independent sequences of stages concurrently."""
    results = run_concurrently(
        spark, *(partial(run_stages, spark, stages, progress) for stages in branches)
    )
    return {
        name: summary for summaries in results for name, summary in summaries.items()
    }
