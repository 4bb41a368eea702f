"""KPIs and ranked lists for the model dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, percent
from vigilake.jobs import Summary, job
from vigilake.ml.metrics import confusion_counts
from vigilake.operators.ordered import top_n_per_group, with_row_number
from vigilake.operators.shaping import union_all
from vigilake.schemas import REPORT_ID
from vigilake.sources.tables import publish_tables

DEFAULT_TOP_N = 20
REVIEW_ORDER = ("anomaly_score", REPORT_ID)
REVIEW_FEATURES = (
    "reportercountry",
    "patientonsetage",
    "patientonsetageunit",
    "number_of_reactions",
    "number_of_drugs",
    "reporting_delay_days",
)


def compute_model_kpis(predictions: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute a single row of model KPIs. `predicted_serious` includes both true and false positives."""
    scored_count = F.count("predicted_serious")
    predicted_serious_count = F.count_if(F.col("predicted_serious") == 1)
    return union_all([predictions, anomalies]).agg(
        scored_count.alias("total_scored"),
        F.count_if(F.col("actual_serious") == 1).alias("actual_serious"),
        predicted_serious_count.alias("predicted_serious"),
        zero_if_null(percent(predicted_serious_count, scored_count)).alias(
            "predicted_serious_pct"
        ),
        *confusion_counts(),
        F.count_if("is_anomaly").alias("anomalous_reports"),
    )


def get_top_features(
    importance: DataFrame, labels: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most important features with their display labels, falling back to the feature name."""
    top_features = top_n_per_group(
        importance, [], [F.desc("importance"), "feature"], limit, "feature_rank"
    )
    display_label = F.coalesce(F.nullif("display_label", F.lit("")), "feature").alias(
        "display_label"
    )
    return top_features.join(labels, "feature", "left").select(
        "feature", "feature_rank", display_label, "importance"
    )


def review_queue(anomalies: DataFrame, features: DataFrame) -> DataFrame:
    """Rank all flagged reports, most anomalous first, and join their pre-imputation features."""
    ranked = with_row_number(
        anomalies.filter("is_anomaly"), REVIEW_ORDER, "review_rank"
    )
    enriched = ranked.join(features, REPORT_ID)
    return enriched.select(
        REPORT_ID,
        "review_rank",
        "anomaly_score",
        "anomaly_prediction",
        *REVIEW_FEATURES,
    )


@job
def publish_review(anomalies: DataFrame, features: DataFrame, output: str) -> Summary:
    """Publish the `review_queue` table and a `short_list` of the lowest-scoring reports."""
    tables = {
        "review_queue": review_queue(anomalies, features),
        "short_list": anomalies.orderBy(*REVIEW_ORDER).limit(DEFAULT_TOP_N),
    }
    return publish_tables(anomalies.sparkSession, output, tables)
