"""Audits of the feature table: missing values, duplicates, and drift between stored and new reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, ratio, total
from vigilake.ml.features import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS, TARGET
from vigilake.ml.preprocessing import unpivot_categorical_inputs, unpivot_numeric_inputs
from vigilake.ml.split import Holdout
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.operators.profiling import measure, null_count
from vigilake.operators.shaping import union_all
from vigilake.schemas import REPORT_ID, string_schema
from vigilake.sources.workspace import create_literal_df, materialize

COLUMN_ROLES = {
    REPORT_ID: "identifier",
    TARGET: "target",
    **dict.fromkeys(CATEGORICAL_INPUTS, "categorical"),
    **dict.fromkeys(NUMERIC_INPUTS, "numeric"),
}
DRIFT_SIDES = ("old", "new")


def _rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to two decimals, using integer arithmetic so that ties round correctly."""
    basis_points = F.when(
        denominator > 0,
        F.call_function("div", 20_000 * numerator + denominator, 2 * denominator),
    )
    return zero_if_null(basis_points) / 100


def profile_columns(features: DataFrame) -> DataFrame:
    """Return each column's data type, role, null count and empty-string count."""
    row_count = F.count("*")
    column_profiles = (
        {
            "column_name": name,
            "data_type": data_type,
            "feature_role": COLUMN_ROLES[name],
            "total_rows": row_count,
            "missing": null_count(name),
            "blank": (
                F.count_if(F.col(name) == "")
                if data_type == "string"
                else F.lit(0).cast("long")
            ),
            "missing_pct": _rounded_percent(null_count(name), row_count),
        }
        for name, data_type in features.dtypes
    )
    return measure(features, column_profiles)


def repeats(holdout: Holdout) -> DataFrame:
    """Return one row counting duplicate IDs, rows and input patterns, and test rows whose inputs occur in training."""
    row_count = F.col("copies")
    test_count = F.col("in_test")
    distinct_rows = holdout.rows.groupBy(REPORT_ID, TARGET, *INPUTS).agg(
        F.count("*").alias("copies")
    )
    row_stats = distinct_rows.agg(
        total(row_count).alias("total_rows"),
        (total(row_count) - F.count_distinct(REPORT_ID)).alias("duplicate_ids"),
        total(row_count - 1).alias("duplicate_rows"),
    )
    patterns = holdout.rows.groupBy(*INPUTS).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("split_name") == "test").alias("in_test"),
        (F.min(TARGET) != F.max(TARGET)).alias("conflicting"),
    )
    pattern_stats = patterns.agg(
        total(row_count - 1).alias("duplicate_patterns"),
        F.count_if("conflicting").alias("conflicting_patterns"),
        total(F.when(test_count < row_count, test_count)).alias(
            "test_rows_seen_in_train"
        ),
    )
    combined_stats = union_all([row_stats, pattern_stats])
    return combined_stats.agg(
        *(F.max(name).alias(name) for name in combined_stats.columns)
    )


def _value_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each `number` or `category` per input in the old and new data. Both are null for a missing value."""
    combined = union_all(
        df.select(*INPUTS, F.lit(side).alias("side"))
        for side, df in zip(DRIFT_SIDES, (old_df, new_df))
    )
    combined = materialize(combined)
    unpivoted = union_all(
        [
            unpivot_numeric_inputs(combined, "side").withColumnRenamed(
                "value", "number"
            ),
            unpivot_categorical_inputs(combined, "side").withColumnRenamed(
                "value", "category"
            ),
        ]
    )
    by_value = unpivoted.groupBy("column_name", "number", "category")
    return by_value.agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in DRIFT_SIDES)
    )


def compute_input_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the distance, from 0 to 1, between the old and new distributions of each input.

    Uses the exact Kolmogorov-Smirnov statistic for numeric inputs and the exact total variation distance for
    categorical ones. Rows are aggregated to value counts first, then cumulative sums are computed in parallel blocks.
    """
    counts = materialize(_value_counts(old_df, new_df))
    has_value = F.col("number").isNotNull() | F.col("category").isNotNull()
    input_names = create_literal_df(
        old_df.sparkSession, ([name] for name in INPUTS), string_schema(["column_name"])
    )
    by_input = union_all([counts, input_names]).groupBy("column_name")
    input_totals = by_input.agg(
        *(
            total(F.when(has_value, F.col(side))).alias(f"{side}_values")
            for side in DRIFT_SIDES
        ),
        *(
            total(F.when(~has_value, F.col(side))).alias(f"{side}_nulls")
            for side in DRIFT_SIDES
        ),
    )
    preceding_sums = {f"{side}_below": side for side in DRIFT_SIDES}
    cumulative_counts = with_preceding_aggregates(
        counts.filter(has_value),
        ["column_name"],
        ["number", "category"],
        sums=preceding_sums,
    )

    def abs_proportion_diff(old_expr: str, new_expr: str) -> Column:
        return F.abs(
            ratio(F.expr(old_expr), F.col("old_values"))
            - ratio(F.expr(new_expr), F.col("new_values"))
        )

    ks_statistic = F.max(abs_proportion_diff("old_below + old", "new_below + new"))
    total_variation = F.sum(abs_proportion_diff("old", "new")) / 2
    distance = F.when(
        F.col("column_name").isin(*NUMERIC_INPUTS), ks_statistic
    ).otherwise(total_variation)
    counts_with_totals = cumulative_counts.join(
        F.broadcast(input_totals), "column_name"
    )
    return input_totals.join(
        counts_with_totals.groupBy("column_name").agg(distance.alias("distance")),
        "column_name",
        "left",
    )
