"""Jobs that train the classifier, publish its predictions and score new reports."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.jobs import Summary, job
from vigilake.ml.classifier import (
    IMPORTANCE,
    STANDARD_SETTINGS,
    BoostingSettings,
    SeriousnessModel,
)
from vigilake.ml.experiments import RUN_NAME, log_run
from vigilake.ml.features import features_from_bronze
from vigilake.ml.metrics import confusion_table, per_class_report
from vigilake.ml.registry import ModelRegistry
from vigilake.ml.split import split_holdout
from vigilake.operators.guards import verify_written
from vigilake.reports.bronze import extract_bronze_reports
from vigilake.reports.pages import read_pages
from vigilake.schemas import REPORT_ID
from vigilake.sources.tables import (
    MONTH,
    StagedSnapshot,
    TableLayout,
    Snapshot,
    commit,
    get_partition_values,
    read_table,
)
from vigilake.sources.workspace import materialize


def write_importance(model: SeriousnessModel, staged: StagedSnapshot) -> None:
    """Overwrite the `importance` table, sorted by descending feature importance, and verify the write."""
    staged.replace("importance", model.importance())
    feature_count = model.preprocessing.feature_list().count()
    verify_written(
        staged.read("importance"),
        IMPORTANCE.names,
        feature_count,
        "the importance table",
    )


def _lines(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in df.collect()]


@job
def train_classifier(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    reuse: bool = False,
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> Summary:
    """Fit and save the classifier, then overwrite its holdout `predictions` and feature `importance` tables.

    With `reuse`, skip training if a saved model has identical training rows and settings.
    """
    holdout = split_holdout(read_table(spark, features, "features"))
    registry = ModelRegistry(spark, models)
    model = (registry.model_for if reuse else registry.train)(holdout.train, settings)
    with commit(spark, output, model=model.location, run_id=uuid.uuid4().hex) as staged:
        scored_count = staged.replace("predictions", model.predict(holdout.test))
        write_importance(model, staged)
    predictions = staged.read("predictions")
    return {
        "model": model.location,
        "scored": scored_count,
        "classes": _lines(per_class_report(predictions)),
        "confusion": _lines(confusion_table(predictions)),
    }


@job
def record_training(
    spark: SparkSession, classifier: str, output: str, run_name: str = RUN_NAME
) -> Summary:
    """Log the latest `train_classifier` run to the run table. Idempotent for a given run."""
    snapshot = Snapshot(spark, classifier)
    predictions = snapshot.read("predictions")
    model = SeriousnessModel.load(spark, snapshot.notes["model"])
    return {
        "run_id": log_run(
            predictions, model.settings, output, run_name, snapshot.notes["run_id"]
        )
    }


def score_reports(spark: SparkSession, pages: str, models: str, output: str) -> Summary:
    """Score fetched reports with the current saved model and upsert the results by report ID."""
    return write_scores(
        ModelRegistry(spark, models).current(), read_pages(spark, pages), output
    )


@job
def write_scores(model: SeriousnessModel, pages: DataFrame, output: str) -> Summary:
    """Upsert the model's prediction for each report in the pages, labelled or not, into `scores`."""
    month = F.concat_ws(
        "-",
        F.coalesce("transmission_year", F.lit(0)),
        F.lpad("transmission_month", 2, "0"),
    )
    scores = materialize(
        model.predict(
            features_from_bronze(extract_bronze_reports(pages)).withColumn(
                MONTH, month
            ),
            MONTH,
        )
    )
    report_ids = scores.select(REPORT_ID)
    affected_months = get_partition_values(scores)
    with commit(pages.sparkSession, output, model=model.location) as staged:
        if "scores" in staged:
            affected_months |= get_partition_values(
                staged.read_folders("scores").join(report_ids, REPORT_ID, "left_semi")
            )
        staged.upsert(
            "scores", scores, report_ids, affected_months, TableLayout([MONTH])
        )
    return {"model": model.location, "scored": scores.count()}
