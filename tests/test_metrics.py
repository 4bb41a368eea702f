import random

import pytest

from tests.support import assert_rows_equal, collect_records, collect_sorted_rows
from vigilake.ml.metrics import (
    calibration_histogram,
    confusion_table,
    per_class_report,
    summary_metrics,
)


def build_predictions(spark, scored):
    rows = [
        (actual, int(probability > 0.5), probability) for actual, probability in scored
    ]
    return spark.createDataFrame(
        rows, "actual_serious int, predicted_serious int, predicted_probability double"
    )


def test_roc_and_pr_auc_match_definitions_with_tied_scores(spark):
    rng = random.Random(3)
    scored = [
        (actual, round(rng.betavariate(2 + actual, 2), 2))
        for actual in rng.choices([0, 1], k=400)
    ]
    positives, negatives = (
        [score for actual, score in scored if actual == label] for label in (1, 0)
    )
    concordances = [
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    ]
    precisions = [
        sum(score >= threshold for score in positives)
        / sum(score >= threshold for _, score in scored)
        for threshold in positives
    ]
    auc_df = summary_metrics(build_predictions(spark, scored)).select(
        "roc_auc", "pr_auc"
    )
    assert_rows_equal(
        auc_df,
        [(sum(concordances) / len(concordances), sum(precisions) / len(precisions))],
    )


def test_metrics_match_known_confusion_matrix(spark):
    predictions_df = build_predictions(
        spark, [(0, 0.5)] * 91 + [(0, 0.9)] * 18 + [(1, 0.1)] * 26 + [(1, 0.6)] * 65
    )
    assert collect_sorted_rows(confusion_table(predictions_df)) == [
        ("Actual Not Serious", 91, 18),
        ("Actual Serious", 26, 65),
    ]
    [metrics] = collect_sorted_rows(
        summary_metrics(predictions_df),
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
    )
    assert metrics == pytest.approx((0.78, 0.7831, 0.7143, 0.7471), abs=1e-4)
    assert (
        dict(
            collect_sorted_rows(
                per_class_report(predictions_df), "class_label", "recall_score"
            )
        )["weighted avg"]
        == 0.78
    )


@pytest.mark.parametrize("scored", [[], [(0, 0.2)], [(1, 0.2)]])
def test_undefined_metrics(spark, scored):
    [metrics] = collect_records(summary_metrics(build_predictions(spark, scored)))
    assert [
        metrics[name] for name in ("precision_score", "f1_score", "roc_auc", "pr_auc")
    ] == [0, 0, None, None]
    assert per_class_report(build_predictions(spark, scored)).count() == 4


def test_calibration_bins_include_lower_bound(spark):
    histogram_df = calibration_histogram(
        build_predictions(
            spark, [(0, 0.0), (1, 0.3), (0, 0.8999999999999999), (1, 1.0)]
        )
    )
    assert [
        count for _, count in collect_sorted_rows(histogram_df, "bin_index", "reports")
    ] == [1, 0, 0, 1, 0, 0, 0, 0, 1, 1]
