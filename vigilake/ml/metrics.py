"""Evaluation metrics for binary classification.

The metrics accept any DataFrame with `actual_serious`, `predicted_serious` and `predicted_probability` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, ratio, total
from vigilake.ml.features import TARGET
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.operators.profiling import measure
from vigilake.schemas import REPORT_ID

CLASS_LABELS = ("Not Serious", "Serious")
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
HISTOGRAM_BINS = 10

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}


def to_predictions(
    features: DataFrame, probability: Column, *extra_columns: str
) -> DataFrame:
    """Convert feature rows to a prediction table, classifying a report as serious if its probability exceeds 0.5."""
    return features.select(
        REPORT_ID,
        F.col(TARGET).alias("actual_serious"),
        (probability > 0.5).cast("int").alias("predicted_serious"),
        probability.alias("predicted_probability"),
        *extra_columns,
    )


def _count_confusion_cell(actual: int, predicted: int) -> Column:
    return F.count_if(
        (F.col("actual_serious") == actual) & (F.col("predicted_serious") == predicted)
    )


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    return [
        _count_confusion_cell(*classes).alias(name)
        for name, classes in CONFUSION_CELLS.items()
    ]


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": zero_if_null(ratio(tp, tp + fp)),
        "recall_score": zero_if_null(ratio(tp, tp + fn)),
        "f1_score": zero_if_null(ratio(2 * tp, 2 * tp + fp + fn)),
    }


def summary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC-AUC and average precision, overall or per group.

    Both AUC metrics are exact: every distinct probability is a threshold, whereas MLlib's evaluator bins them and
    interpolates. They are null unless both classes are present with non-null probabilities.
    """
    probability = F.col("predicted_probability")
    threshold_counts = predictions.groupBy(*by, probability).agg(
        *confusion_counts(),
        F.count_if(probability.isNotNull() & (F.col("actual_serious") == 1))
        .cast("double")
        .alias("positives"),
        F.count_if(probability.isNotNull() & (F.col("actual_serious") == 0))
        .cast("double")
        .alias("negatives"),
    )
    preceding_sums = {"positives_above": "positives", "negatives_above": "negatives"}
    curve = with_preceding_aggregates(
        threshold_counts, by, [probability.desc()], sums=preceding_sums
    )

    cumulative_tp = F.expr("positives_above + positives")
    cumulative_fp = F.expr("negatives_above + negatives")
    total_pairs = F.sum("positives") * F.sum("negatives")
    concordant_pairs = F.sum(F.expr("negatives * (positives_above + positives / 2)"))
    precision_sum = F.sum(
        F.col("positives") * ratio(cumulative_tp, cumulative_tp + cumulative_fp)
    )
    tn, fp, fn, tp = (total(name) for name in CONFUSION_CELLS)
    scored_count = tn + fp + fn + tp
    return curve.groupBy(*by).agg(
        scored_count.alias("scored"),
        (tp + fn).alias("serious"),
        zero_if_null(ratio(tp + tn, scored_count)).alias("accuracy"),
        *(
            score.alias(name)
            for name, score in _precision_recall_f1(tp, fp, fn).items()
        ),
        ratio(concordant_pairs, total_pairs).alias("roc_auc"),
        F.when(total_pairs > 0, ratio(precision_sum, F.sum("positives"))).alias(
            "pr_auc"
        ),
    )


def per_class_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each class, plus macro and weighted averages."""
    scores = [
        _precision_recall_f1(
            _count_confusion_cell(label, label),
            _count_confusion_cell(1 - label, label),
            _count_confusion_cell(label, 1 - label),
        )
        for label in (0, 1)
    ]
    support = [
        _count_confusion_cell(label, 0) + _count_confusion_cell(label, 1)
        for label in (0, 1)
    ]
    total_support = support[0] + support[1]
    macro_avg = {
        name: (scores[0][name] + scores[1][name]) / 2 for name in SCORE_COLUMNS
    }
    weighted_avg = {
        name: zero_if_null(
            ratio(
                scores[0][name] * support[0] + scores[1][name] * support[1],
                total_support,
            )
        )
        for name in SCORE_COLUMNS
    }
    rows = [
        *zip(CLASS_LABELS, scores, support),
        ("macro avg", macro_avg, total_support),
        ("weighted avg", weighted_avg, total_support),
    ]
    return measure(
        predictions,
        (
            {"class_label": label, **metrics, "support": count}
            for label, metrics, count in rows
        ),
    )


def confusion_table(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix, with one row per actual class and one column per predicted class."""
    rows = (
        {
            "actual_label": f"Actual {label}",
            "predicted_not_serious": _count_confusion_cell(actual, 0),
            "predicted_serious": _count_confusion_cell(actual, 1),
        }
        for actual, label in enumerate(CLASS_LABELS)
    )
    return measure(predictions, rows)


def calibration_histogram(
    predictions: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the prediction count and observed rate of serious reports per probability bin, including empty bins.

    Probabilities are compared directly with the bin edges, since floating-point error from multiplying by the bin
    count could push a value into the next bin.
    """
    probability = F.col("predicted_probability")
    bin_index = sum(
        ((probability >= index / num_bins).cast("int") for index in range(1, num_bins)),
        F.lit(0),
    )
    bin_stats = predictions.groupBy(bin_index.alias("bin_index")).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("actual_serious") == 1).alias("serious_reports"),
        F.avg(probability).alias("mean_probability"),
    )
    index = F.col("id")
    all_bins = predictions.sparkSession.range(0, num_bins, numPartitions=1).select(
        index.cast("int").alias("bin_index"),
        (index / num_bins).alias("bin_low"),
        ((index + 1) / num_bins).alias("bin_high"),
    )
    histogram = all_bins.join(bin_stats, "bin_index", "left").fillna(
        0, ["reports", "serious_reports"]
    )
    return histogram.withColumn(
        "serious_share", ratio(F.col("serious_reports"), F.col("reports"))
    )
