"""Anomaly detection for reports using an isolation forest (Liu, Ting and Zhou, 2008).

Each tree is fitted in a task on its own small subsample. All rows are scored in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.jobs import Summary, job
from vigilake.ml.features import NUMERIC_INPUTS
from vigilake.ml.forest import SCAN_BATCH_SIZE, Forest, apply_to_inputs
from vigilake.ml.preprocessing import Preprocessing
from vigilake.ml.split import SEED, Holdout, split_holdout
from vigilake.operators.guards import require_equal, verify_written
from vigilake.operators.ordered import top_n_per_group
from vigilake.operators.quantiles import exact_quantile
from vigilake.schemas import REPORT_ID
from vigilake.session import register_module_by_value
from vigilake.sources.tables import commit, read_table
from vigilake.sources.workspace import materialize, run_concurrently

register_module_by_value(__name__)

_OVERSAMPLE_MARGIN = 100
_NODE_SCHEMA = "tree int, node int, left int, right int, feature long, place int, threshold double, value double"
_NODE_FIELDS = [field.split()[0] for field in _NODE_SCHEMA.split(", ")]


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. `contamination` is the fraction of training rows the threshold would flag."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = SEED


DEFAULT_FOREST_SETTINGS = ForestSettings()


def expected_depth(row_count: int) -> float:
    """Return the average path length needed to isolate one of `row_count` rows in a random tree."""
    if row_count <= 2:
        return max(row_count - 1.0, 0.0)
    return (
        2 * (math.log(row_count - 1) + np.euler_gamma) - 2 * (row_count - 1) / row_count
    )


def _one_hot_encode(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-hot encode a sample's categorical inputs, returning the matrix and each feature's (code, input index).

    Categories absent from the sample are omitted because they cannot isolate any row.
    """
    n_numeric = len(NUMERIC_INPUTS)
    categories = [
        (int(code), index)
        for index in range(n_numeric, inputs.shape[1])
        for code in np.unique(inputs[:, index])
    ]
    columns = [
        inputs[:, :n_numeric],
        *(inputs[:, index] == code for code, index in categories),
    ]
    return np.column_stack(columns), np.array(
        [*((index, index) for index in range(n_numeric)), *categories]
    )


def _grow_tree(
    tree_id: int, inputs: np.ndarray, max_depth: int, rng: np.random.Generator
) -> pd.DataFrame:
    """Split the sample at random until each leaf has a single row, has only identical rows, or reaches `max_depth`."""
    matrix, feature_mapping = _one_hot_encode(inputs)
    nodes, queue = [], [(matrix, 0)]
    for node_id, (rows, depth) in enumerate(queue):
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        split = (-1, -1, -1, -1, 0.0)
        if depth < max_depth and len(splittable_features):
            feature = splittable_features[rng.integers(len(splittable_features))]
            fraction = rng.random()
            candidate = low[feature] * (1 - fraction) + high[feature] * fraction
            threshold = (
                candidate if low[feature] <= candidate < high[feature] else low[feature]
            )
            right_mask = rows[:, feature] > threshold
            split = (len(queue), len(queue) + 1, *feature_mapping[feature], threshold)
            queue += [(rows[~right_mask], depth + 1), (rows[right_mask], depth + 1)]
        nodes.append((tree_id, node_id, *split, depth + expected_depth(len(rows))))
    return pd.DataFrame(nodes, columns=_NODE_FIELDS)


def _candidate_tree_ids(row_count: int, settings: ForestSettings) -> Column:
    """Return the ids of the trees for which a row is a sampling candidate, based only on its report id.

    Each tree is oversampled by a little over 2x. Rows are hashed into buckets; the first `settings.trees` buckets
    map to trees and the rest are discarded.
    """
    trees_per_row = (
        settings.trees * (2 * settings.sample_size + _OVERSAMPLE_MARGIN) / row_count
    )
    if trees_per_row > settings.trees / 2:
        return F.sequence(F.lit(0), F.lit(settings.trees - 1))
    n_draws = math.ceil(trees_per_row)
    bucket_expr = f"pmod(xxhash64({REPORT_ID}, {settings.seed}, -draw), {int(settings.trees * n_draws / trees_per_row)})"
    buckets = F.array_distinct(
        F.expr(f"transform(sequence(1, {n_draws}), draw -> {bucket_expr})")
    )
    return F.filter(buckets, lambda bucket: bucket < settings.trees).cast("array<int>")


def sample_rows_per_tree(
    train: DataFrame, row_count: int, settings: ForestSettings
) -> DataFrame:
    """Draw a random sample of `inputs` for each `tree`, shuffling only candidate rows instead of the full table."""
    candidates = train.select(
        REPORT_ID,
        "inputs",
        F.explode(_candidate_tree_ids(row_count, settings)).alias("tree"),
    )
    partitioned = candidates.repartition(
        min(settings.trees, train.sparkSession.sparkContext.defaultParallelism), "tree"
    )
    random_order = [F.xxhash64(REPORT_ID, F.lit(settings.seed), "tree"), REPORT_ID]
    return top_n_per_group(
        partitioned, ["tree"], random_order, settings.sample_size, "seat"
    ).select("tree", "inputs")


def fit_forest(
    holdout: Holdout,
    preprocessing: Preprocessing,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Forest:
    """Fit the trees in parallel on the training rows, collecting fewer than `2 * sample_size` nodes per tree."""
    row_count = holdout.sizes["train_rows"]
    max_depth = math.ceil(math.log2(min(settings.sample_size, row_count)))

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iat[0])
        inputs = np.stack(sample["inputs"])
        return _grow_tree(
            tree_id, inputs, max_depth, np.random.default_rng([settings.seed, tree_id])
        )

    samples = sample_rows_per_tree(
        preprocessing.with_inputs(holdout.train), row_count, settings
    )
    return Forest.from_nodes(
        samples.groupBy("tree")
        .applyInPandas(fit_tree, _NODE_SCHEMA)
        .toArrow()
        .to_pandas(),
        max_depth,
    )


def detect_anomalies(
    holdout: Holdout, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Score the test reports against a threshold fitted on the training rows. Negative scores are anomalies."""
    preprocessing = Preprocessing.fit(holdout.train)
    forest = fit_forest(holdout, preprocessing, settings)
    avg_path_length = (
        expected_depth(min(settings.sample_size, holdout.sizes["train_rows"])) or 1.0
    )

    def compute_isolation_score(inputs: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row. Shorter paths give higher scores."""
        return 2.0 ** (
            -forest.value.take(forest.leaves(inputs)).mean(axis=1, keepdims=True)
            / avg_path_length
        )

    isolation_score = apply_to_inputs(compute_isolation_score, SCAN_BATCH_SIZE)[
        0
    ].alias("isolation")
    scores = preprocessing.with_inputs(holdout.rows).select(
        REPORT_ID, "split_name", isolation_score
    )
    scored = Holdout(materialize(scores), holdout.sizes)
    margin = exact_quantile(
        scored.train, "isolation", 1 - settings.contamination
    ) - F.col("isolation")
    return scored.test.select(
        REPORT_ID,
        F.when(margin < 0, -1).otherwise(1).alias("anomaly_prediction"),
        margin.alias("anomaly_score"),
        (margin < 0).alias("is_anomaly"),
    )


@job
def screen_anomalies(spark: SparkSession, features: str, output: str) -> Summary:
    """Overwrite the `anomalies` table with the scored holdout reports, committing only after read-back validation."""
    anomalies = detect_anomalies(split_holdout(read_table(spark, features, "features")))
    with commit(spark, output) as transaction:
        screened_count, flagged_count = run_concurrently(
            spark,
            lambda: transaction.replace("anomalies", anomalies),
            anomalies.where("is_anomaly").count,
        )
        written = transaction.read("anomalies")
        verify_written(
            written, anomalies.columns, screened_count, "the anomalies table"
        )
        require_equal(
            written.where("is_anomaly").count(), flagged_count, "Flagged reports"
        )
    return {"screened": screened_count, "flagged": flagged_count}
