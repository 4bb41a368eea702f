"""Feature attribution: decompose a prediction's log-odds into a base value plus one contribution per feature."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.ml.classifier import SeriousnessModel
from vigilake.ml.forest import Forest, apply_to_inputs
from vigilake.operators.ordered import with_row_number
from vigilake.schemas import REPORT_ID
from vigilake.session import register_module_by_value
from vigilake.sources.workspace import materialize

register_module_by_value(__name__)


def extract_boosted_forest(model: SeriousnessModel) -> Forest:
    """Load the model's saved MLlib trees into a `Forest`, with node values scaled to log-odds."""
    tree_data = model.spark.read.parquet(f"{model.location}/trees/data").select(
        "treeID", "nodeData.*"
    )
    nodes = tree_data.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        (
            2 * F.col("prediction") * F.lit(model.trees.treeWeights)[F.col("treeID")]
        ).alias("value"),
    )
    input_positions = model.preprocessing.feature_list().select(
        F.col("code").alias("feature"), "place"
    )
    return Forest.from_nodes(
        nodes.join(input_positions, "feature", "left").toArrow().to_pandas(),
        model.settings.max_depth,
    )


def _compute_path_contributions(
    forest: Forest, columns: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Attribute the change in expected value at each split on a row's decision path to its feature (Saabas, 2014).

    `columns` maps each node to the output column index of its split feature.
    """
    contributions = np.zeros((len(inputs), columns.max() + 1))
    row_offsets = np.arange(len(inputs))[:, None] * contributions.shape[1]
    for parents, children in pairwise(forest.levels(inputs)):
        deltas = forest.value.take(children) - forest.value.take(parents)
        contributions.flat += np.bincount(
            (row_offsets + columns.take(parents)).ravel(),
            deltas.ravel(),
            contributions.size,
        )
    return contributions


def compute_feature_contributions(
    model: SeriousnessModel, features: DataFrame
) -> DataFrame:
    """Return one row per report and model feature, with its signed contribution in log-odds.

    Contributions are computed only for features used by at least one tree; the rest are padded with zeros.
    """
    forest = extract_boosted_forest(model)
    feature_list = model.preprocessing.feature_list()
    used_codes, columns = np.unique(forest.feature, return_inverse=True)
    flagged_features = feature_list.withColumn(
        "unused", ~F.col("code").isin(used_codes.tolist())
    )
    feature_names = materialize(
        with_row_number(flagged_features, ["unused", "code"], "index").selectExpr(
            "index - 1 AS index", "feature"
        )
    )
    zero_padding = F.array_repeat(F.lit(0.0), feature_names.count() - len(used_codes))
    contributions = F.concat(
        apply_to_inputs(partial(_compute_path_contributions, forest, columns)),
        zero_padding,
    )
    exploded = model.predict(features, "inputs").select(
        REPORT_ID,
        "predicted_probability",
        F.posexplode(contributions).alias("index", "contribution"),
    )
    return exploded.join(feature_names, "index").select(
        REPORT_ID,
        "feature",
        "contribution",
        F.lit(float(forest.value[forest.roots].sum())).alias("base_value"),
        "predicted_probability",
    )


def rank_features_by_contribution(contributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution."""
    feature_stats = contributions.groupBy("feature").agg(
        F.count("*").alias("reports"),
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.avg("contribution").alias("mean_contribution"),
    )
    ranked = with_row_number(
        feature_stats, [F.desc("mean_abs_contribution"), "feature"], "feature_rank"
    )
    return ranked.withColumn("feature_rank", F.col("feature_rank").cast("int"))
