"""Baseline predictors for benchmarking the classifier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.ml.features import TARGET
from vigilake.ml.metrics import to_predictions, summary_metrics
from vigilake.ml.split import Holdout
from vigilake.operators.shaping import join_lookup, union_all
from vigilake.sources.workspace import materialize

RATE_GROUP_COLUMNS = ["reportercountry", "reporterqualification", "number_of_reactions"]


def _train_serious_rate(holdout: Holdout) -> Column:
    return F.lit(holdout.sizes["train_serious"] / max(holdout.sizes["train_rows"], 1))


def predict_majority_class(holdout: Holdout) -> DataFrame:
    """Predict the majority training class for every test report. The probability is null as there is no ranking."""
    predictions = to_predictions(holdout.test, _train_serious_rate(holdout))
    return predictions.withColumn("predicted_probability", F.lit(None).cast("double"))


def predict_group_rate(holdout: Holdout) -> DataFrame:
    """Predict each group's rate of serious training reports, falling back to the overall rate for unseen groups."""
    group_rates = holdout.train.groupBy(RATE_GROUP_COLUMNS).agg(
        F.avg(TARGET).alias("rate")
    )
    test_with_rates = join_lookup(
        holdout.test, materialize(group_rates), RATE_GROUP_COLUMNS
    )
    return to_predictions(
        test_with_rates, F.coalesce("rate", _train_serious_rate(holdout))
    )


def compare_models(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of metrics per model, given predictions keyed by model name."""
    all_predictions = union_all(
        df.withColumn("model_name", F.lit(name)) for name, df in predictions.items()
    )
    return (
        summary_metrics(all_predictions, ["model_name"])
        .withColumnRenamed("scored", "test_rows")
        .drop("serious")
    )
