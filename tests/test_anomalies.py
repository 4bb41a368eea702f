import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.builders import make_bronze_report, drugs, make_dataframe
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.ml import queries
from vigilake.ml.anomalies import (
    ForestSettings,
    expected_depth,
    fit_forest,
    detect_anomalies,
    sample_rows_per_tree,
)
from vigilake.ml.features import NUMERIC_INPUTS, features_from_bronze
from vigilake.ml.preprocessing import Preprocessing
from vigilake.ml.split import Holdout, split_holdout
from vigilake.schemas import REPORT_BRONZE_SCHEMA
from vigilake.serving.queries import get_flagged_anomalies
from vigilake.sources.workspace import materialize

SMALL_FOREST_SETTINGS = ForestSettings(trees=30, sample_size=64)


def build_features(spark, reports):
    return materialize(
        features_from_bronze(make_dataframe(spark, reports, REPORT_BRONZE_SCHEMA))
    )


@pytest.fixture(scope="module")
def holdout(spark):
    rng = random.Random(2)
    reports = (
        make_bronze_report(
            str(i),
            patientonsetage=str(round(rng.gauss(50, 5))),
            reportercountry=rng.choice(["ZA", "ZB"]),
            drugs_json=drugs(*range(1 + int(rng.expovariate(1)))),
        )
        for i in range(500)
    )
    return split_holdout(build_features(spark, reports))


@pytest.mark.parametrize("row_count", [3, 700, 40_000])
def test_samples_rows_per_tree_without_replacement(spark, row_count):
    df = spark.range(row_count).selectExpr(
        "string(id) AS safetyreportid", "id AS inputs"
    )
    samples = defaultdict(list)
    for tree, row in collect_sorted_rows(
        sample_rows_per_tree(df, row_count, SMALL_FOREST_SETTINGS), "tree", "inputs"
    ):
        samples[tree].append(row)
    size = min(row_count, SMALL_FOREST_SETTINGS.sample_size)
    assert [(len(sample), len(set(sample))) for sample in samples.values()] == [
        (size, size)
    ] * SMALL_FOREST_SETTINGS.trees
    assert len({frozenset(sample) for sample in samples.values()}) == (
        SMALL_FOREST_SETTINGS.trees if size < row_count else 1
    )


def test_scores_match_recursive_tree_traversal(holdout):
    preprocessing = Preprocessing.fit(holdout.train)
    forest = fit_forest(holdout, preprocessing, SMALL_FOREST_SETTINGS)

    def get_path_length(node, features):
        left, right = forest.children[node]
        if left == node:
            return forest.value[node]
        threshold = (
            forest.above[node] if forest.feature[node] < len(NUMERIC_INPUTS) else 0.5
        )
        return get_path_length(
            right if features[forest.feature[node]] > threshold else left, features
        )

    def compute_scores(df):
        encoded_df = preprocessing.with_vectors(
            df, preprocessing.feature_list().count()
        )
        vectors_df = encoded_df.select("safetyreportid", vector_to_array("features"))
        return {
            report_id: 2
            ** (
                -np.mean([get_path_length(root, features) for root in forest.roots])
                / expected_depth(SMALL_FOREST_SETTINGS.sample_size)
            )
            for report_id, features in collect_sorted_rows(vectors_df)
        }

    threshold = np.quantile(list(compute_scores(holdout.train).values()), 0.95)
    expected = (
        (report_id, float(threshold - score))
        for report_id, score in compute_scores(holdout.test).items()
    )
    assert_rows_equal(
        detect_anomalies(holdout, SMALL_FOREST_SETTINGS).select(
            "safetyreportid", "anomaly_score"
        ),
        expected,
    )


@pytest.mark.parametrize("sample_size", [1, 64, 4096])
def test_columnar_and_row_wise_traversal_reach_same_leaves(holdout, sample_size):
    replicated_df = holdout.rows.selectExpr("*", "explode(sequence(1, 12)) AS copy")
    hashed_columns = {
        name: F.pmod(F.xxhash64("safetyreportid", "copy", F.lit(name)), F.lit(500))
        for name in NUMERIC_INPUTS
    }
    features_df = replicated_df.withColumns(
        {**hashed_columns, "safetyreportid": F.concat_ws("-", "safetyreportid", "copy")}
    )
    large_holdout = split_holdout(materialize(features_df.drop("copy", "split_name")))
    preprocessing = Preprocessing.fit(large_holdout.train)
    forest = fit_forest(
        large_holdout, preprocessing, ForestSettings(trees=3, sample_size=sample_size)
    )
    assert sample_size < 4096 or np.diff(forest.roots).max() > 256

    inputs = np.array(
        [
            values
            for (values,) in collect_sorted_rows(
                preprocessing.with_inputs(large_holdout.test), "inputs"
            )
        ]
    )
    inputs[:3] = [[-1], [np.inf], [np.nan]]
    *_, expected_leaves = forest.levels(inputs)
    assert np.array_equal(forest.leaves(inputs), expected_leaves)


def test_flags_outlier_without_changing_other_scores(spark, holdout):
    outlier_df = build_features(
        spark,
        [
            make_bronze_report(
                "outlier", patientonsetage="900", drugs_json=drugs(*range(80))
            )
        ],
    )
    combined_df = holdout.rows.unionByName(
        outlier_df.selectExpr("*", "'test' AS split_name")
    ).repartition(3)
    *other_rows, (_, prediction, _, is_anomaly) = collect_sorted_rows(
        detect_anomalies(Holdout(combined_df, holdout.sizes), SMALL_FOREST_SETTINGS)
    )
    assert (prediction, is_anomaly) == (-1, True)
    assert other_rows == collect_sorted_rows(
        detect_anomalies(holdout, SMALL_FOREST_SETTINGS)
    )


def test_identical_reports_are_not_anomalies(spark):
    holdout = split_holdout(
        build_features(spark, (make_bronze_report(str(i)) for i in range(5)))
    )
    assert collect_sorted_rows(
        detect_anomalies(holdout, SMALL_FOREST_SETTINGS), "anomaly_score", "is_anomaly"
    ) == [(0, False)]


def test_flags_small_fraction_of_sample_reports_for_review(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scores = sorted(
        collect_sorted_rows(
            queries.anomaly_screening(spark, data_dir),
            "anomaly_score",
            "safetyreportid",
        )
    )
    flagged = [(rank, *row) for rank, row in enumerate(scores, 1) if row[0] < 0]
    assert 0.02 <= len(flagged) / len(scores) <= 0.09
    assert_rows_equal(
        get_flagged_anomalies(spark, data_dir).select(
            "review_rank", "anomaly_score", "safetyreportid"
        ),
        flagged,
    )
