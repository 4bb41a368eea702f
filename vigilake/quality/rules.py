"""Evaluate the published datasets against threshold rules that data owners configure in a table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, percent
from vigilake.jobs import Summary, job
from vigilake.operators.profiling import measure, null_count
from vigilake.operators.shaping import union_all
from vigilake.quality.published import read_published
from vigilake.schemas import QUALITY_RULES_SCHEMA, typed_schema
from vigilake.sources.extracts import read_parquet
from vigilake.sources.lake import Lake
from vigilake.sources.tables import commit
from vigilake.sources.workspace import create_literal_df

WHOLE_TABLE = "*"
METRICS: dict[str, Callable[[str], Column]] = {
    "row_count": lambda _: F.count("*"),
    "null_count": null_count,
    "null_pct": lambda column: zero_if_null(percent(null_count(column), F.count("*"))),
    "distinct_count": F.count_distinct,
    "duplicate_count": lambda column: F.count(column) - F.count_distinct(column),
}
STATUSES = ("PASS", "WARN", "FAIL", "ERROR")

_METRIC_KEY = ["dataset", "subject", "metric"]
_OBSERVATION_SCHEMA = typed_schema(
    **dict.fromkeys(_METRIC_KEY, "string"), observed="double"
)


def _compute_rule_metrics(
    rules: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the metrics referenced by the rules in a single pass per dataset.

    Only valid (dataset, column, metric) combinations are collected to the driver, so the schemas bound their number.
    """
    is_table_metric = F.col("metric") == "row_count"
    has_valid_target = F.lit(False)
    for name, df in datasets.items():
        has_valid_target |= (F.col("dataset") == name) & (
            is_table_metric | F.col("subject").isin(df.columns)
        )
    metric_keys = (
        rules.filter(has_valid_target & F.col("metric").isin(*METRICS))
        .select(_METRIC_KEY)
        .distinct()
        .collect()
    )

    specs_by_dataset: dict[str, list[dict[str, Any]]] = {}
    for key in metric_keys:
        observed = METRICS[key.metric](key.subject).cast("double")
        specs_by_dataset.setdefault(key.dataset, []).append(
            {**key.asDict(), "observed": observed}
        )
    metric_dfs = (
        measure(datasets[name], metric_specs)
        for name, metric_specs in specs_by_dataset.items()
    )
    return union_all(
        [create_literal_df(rules.sparkSession, [], _OBSERVATION_SCHEMA), *metric_dfs]
    )


def evaluate_rules(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the observed value and status of each rule.

    A violation is a `FAIL` for hard rules and a `WARN` otherwise. An unknown dataset, column or metric is an `ERROR`.
    """
    target_col = F.when(F.col("metric") == "row_count", WHOLE_TABLE).otherwise(
        F.col("column_name")
    )
    rules = rules.withColumn("subject", target_col)
    observed = F.col("observed")
    status = (
        F.when(observed.isNull(), "ERROR")
        .when(
            observed.between(
                F.coalesce("min_value", observed), F.coalesce("max_value", observed)
            ),
            "PASS",
        )
        .when(F.col("severity") == "hard", "FAIL")
        .otherwise("WARN")
    )
    evaluated_df = rules.join(
        _compute_rule_metrics(rules, datasets), _METRIC_KEY, "left"
    ).withColumn("status", status)
    return evaluated_df.select(
        "rule_id", "dataset", "column_name", "metric", "severity", "observed", "status"
    )


@job
def record_results(
    results: DataFrame, output: str, run_id: str | None = None
) -> Summary:
    """Append a run's results to the `rule_results` table. `passed` is true unless a hard rule failed."""
    run_id = run_id or uuid.uuid4().hex
    with_metadata_df = results.withColumns(
        {"run_id": F.lit(run_id), "checked_at": F.current_timestamp()}
    )
    with commit(results.sparkSession, output) as txn:
        txn.insert_new("rule_results", with_metadata_df, ["run_id", "rule_id"])
    current_run_df = txn.read("rule_results").filter(F.col("run_id") == run_id)
    counts = current_run_df.agg(
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES)
    ).first()
    return {"run_id": run_id, "passed": counts["FAIL"] == 0, **counts.asDict()}


def check_rules(spark: SparkSession, rules: str, root: str) -> Summary:
    """Evaluate a rules table against the published Silver and Gold tables and record the results."""
    lake = Lake(root)
    results_df = evaluate_rules(
        read_parquet(spark, rules, QUALITY_RULES_SCHEMA), read_published(spark, lake)
    )
    return record_results(results_df, lake.quality)
