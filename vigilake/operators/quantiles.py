"""Exact quantiles that, unlike Spark's `percentile`, avoid holding a whole group in one task.

An approximate sketch first bounds the quantile. Only the counts of values outside the bounds matter, so they
are aggregated map-side, and only the narrow range within the bounds is shuffled and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.operators.shaping import join_lookup
from vigilake.sources.workspace import materialize

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probability: float,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the linearly interpolated `quantile` for each group with at least one non-null value.

    Nulls are ignored; values must be finite. The input is scanned twice.
    """
    values_df = df.select(
        *by, F.col(value_column).cast("double").alias("_value")
    ).dropna(subset="_value")
    bounds_df = values_df.groupBy(*by).agg(
        _bracket(probability, accuracy).alias("_bracket")
    )
    return _interpolate_quantile(
        join_lookup(values_df, materialize(bounds_df), by), by, probability
    )


def exact_quantile(
    df: DataFrame,
    value_column: str,
    probability: float,
    accuracy: int = SKETCH_ACCURACY,
) -> float | None:
    """Return a whole column's quantile as defined by `exact_quantiles`, or None if it has no non-null values."""
    values_df = df.select(F.col(value_column).cast("double").alias("_value")).dropna()
    bounds = values_df.agg(_bracket(probability, accuracy)).first()[0]
    return _interpolate_quantile(
        values_df.withColumn("_bracket", F.lit(bounds)), [], probability
    ).first()["quantile"]


def _bracket(probability: float, accuracy: int) -> Column:
    """Return lower and upper bounds on the quantile. The margin covers the sketch error plus one rank per side."""
    margin = 3 / accuracy
    bounds = F.percentile_approx(
        "_value",
        [max(probability - margin, 0.0), min(probability + margin, 1.0)],
        accuracy,
    )
    return F.when(F.count("*") >= accuracy, bounds).otherwise(
        F.lit([-math.inf, math.inf])
    )


def _interpolate_quantile(
    values_df: DataFrame, by: Sequence[str], probability: float
) -> DataFrame:
    value, bounds = F.col("_value"), F.col("_bracket")
    collapsed_value = (
        F.when(value < bounds[0], -math.inf)
        .when(value > bounds[1], math.inf)
        .otherwise(value)
    )
    counts_df = values_df.groupBy(*by, collapsed_value.alias("_value")).count()

    group_window = Window.partitionBy(*by)
    cumulative_df = counts_df.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy("_value")),
            "_position": (F.sum("count").over(group_window) - 1) * probability,
        }
    )
    lower = F.min(F.when(F.col("_through") > F.floor("_position"), value))
    upper = F.min(F.when(F.col("_through") > F.ceil("_position"), value))
    weight = F.max("_position") % 1
    quantile = F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
    return cumulative_df.groupBy(*by).agg(quantile.alias("quantile"))
