"""Standard data quality checks for the published Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import total
from vigilake.jobs import Summary, job
from vigilake.operators.profiling import measure, null_count, duplicate_count
from vigilake.operators.shaping import union_all
from vigilake.reports import gold as report_gold
from vigilake.reports.silver import CHILD_LISTS
from vigilake.schemas import REPORT_ID
from vigilake.sources.lake import Lake
from vigilake.sources.tables import commit, read_table
from vigilake.surveillance import gold as surveillance_gold
from vigilake.surveillance.silver import REQUIRED_COLUMNS


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for a dataset.

    For Gold datasets, the `counter` column must sum to the row count of the `source` dataset.
    """

    key: Sequence[str]
    region: str
    required: Sequence[str]
    source: str | None = None
    counter: str | None = None


EXPECTATIONS = {
    "surveillance_silver": Expectations(["event_id"], "state", REQUIRED_COLUMNS),
    "surveillance_gold": Expectations(
        key=surveillance_gold.GRAIN,
        region="state",
        required=[*surveillance_gold.GRAIN, *surveillance_gold.MEASURES],
        source="surveillance_silver",
        counter="source_event_count",
    ),
    "report_events": Expectations([REPORT_ID], "reportercountry", [REPORT_ID]),
    "report_gold": Expectations(
        key=report_gold.GRAIN,
        region="reporter_country",
        required=[
            *report_gold.GRAIN,
            *report_gold.COUNT_COLUMNS,
            *report_gold.PERCENTAGE_COLUMNS,
        ],
        source="report_events",
        counter=report_gold.TOTAL_REPORTS_COLUMN,
    ),
}


def read_published(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Read the published datasets, keyed by the names used in checks and rules. Raise if any is missing."""
    return {
        "surveillance_silver": read_table(spark, lake.surveillance_silver, "events"),
        "surveillance_gold": read_table(spark, lake.surveillance_gold, "facts"),
        "report_events": read_table(spark, lake.report_silver, "events"),
        "report_gold": read_table(spark, lake.report_gold, "facts"),
    }


def run_checks(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run the standard checks and return one row per dataset and check.

    Row and region counts must be positive, and violation counts must be zero. Failed checks do not raise.
    """
    result_dfs = []
    for name, expectations in EXPECTATIONS.items():
        checks = {
            "rows": F.count("*"),
            "regions": F.count_distinct(expectations.region),
            "duplicate_keys": duplicate_count(expectations.key),
            "null_cells": null_count(*expectations.required),
        }
        if expectations.source:
            checks["unreconciled"] = datasets[expectations.source].agg(
                F.count("*")
            ).scalar() - total(expectations.counter)
        metric_specs = (
            {"dataset": name, "check_name": check, "observed": expr}
            for check, expr in checks.items()
        )
        result_dfs.append(measure(datasets[name], metric_specs))
    is_size_check = F.col("check_name").isin("rows", "regions")
    passed = F.when(is_size_check, F.col("observed") > 0).otherwise(
        F.col("observed") == 0
    )
    return union_all(result_dfs).withColumn("passed", passed)


@job
def validate_lake(spark: SparkSession, root: str) -> Summary:
    """Validate the Silver and Gold tables of both domains and write the results to the `validation` table."""
    lake = Lake(root)
    child_dfs = {
        child.table: read_table(spark, lake.report_silver, child.table)
        for child in CHILD_LISTS
    }
    with commit(spark, lake.quality) as txn:
        txn.replace("validation", run_checks(read_published(spark, lake)))
    failures = txn.read("validation").filter("NOT passed").collect()
    return {
        "passed": not failures,
        "failed_checks": {
            f"{row.dataset}.{row.check_name}": row.observed for row in failures
        },
        "child_rows": {name: df.count() for name, df in child_dfs.items()},
    }
