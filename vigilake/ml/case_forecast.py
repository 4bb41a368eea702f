"""Short-term forecast of weekly cases, pooled across states, with prediction intervals.

States differ in size by orders of magnitude but follow similar trends. Each week is therefore expressed on a log
scale relative to the state's current level, and a single ridge regression is fitted on the lagged values.
Prediction intervals come from residual quantiles on the latest weeks, which are held out from training (split
conformal prediction; Lei et al., 2018). The input is the output of `select_weekly_cases`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.analytics.growth import HORIZONS, value_at_week_offset
from vigilake.sources.workspace import materialize

HISTORY_WEEKS = 8
NUM_COEFFICIENTS = HISTORY_WEEKS + 1
RIDGE_PENALTY = 1.0
IRLS_ITERATIONS = 3
CALIBRATION_FRACTION = 0.25
BACKTEST_FRACTION = 0.1

# On the log scale. Changes and residuals well beyond these are mostly reporting artefacts, such as a backlog. They
# are damped smoothly, so every week contributes but outliers do not dominate.
TYPICAL_WEEKLY_CHANGE = 0.7
TYPICAL_ERROR = 0.7

# Relative variance of a large state. Small states have additional Poisson noise.
RELATIVE_VARIANCE = 0.1

# Residual quantiles that bound the 80% and 95% prediction intervals.
INTERVAL_QUANTILES = {
    "lower_95": 0.025,
    "lower_80": 0.1,
    "upper_80": 0.9,
    "upper_95": 0.975,
}


def _signed_log(column: str) -> Column:
    return F.signum(column) * F.log1p(F.abs(column))


def build_forecast_examples(weekly_cases: DataFrame) -> DataFrame:
    """Build one row per reported week and horizon, with lag features (`history`) and the target (`outcome`), if known.

    The level is the median of the last three weeks, which is robust to a single spike or negative correction.
    Missing weeks are backward-filled from the following week.
    """
    log_cases = weekly_cases.withColumn("logged", _signed_log("new_cases"))
    lag_columns = [f"lag_{weeks}" for weeks in range(HISTORY_WEEKS)]
    origins = log_cases.select(
        "state",
        "end_date",
        "new_cases",
        F.isnull(
            F.lead("end_date").over(Window.partitionBy("state").orderBy("end_date"))
        ).alias("is_latest"),
        *(
            value_at_week_offset("logged", -weeks).alias(name)
            for weeks, name in enumerate(lag_columns)
        ),
        F.array(
            *(value_at_week_offset("new_cases", weeks) for weeks in HORIZONS)
        ).alias("later_cases"),
    )
    filled = origins.withColumns(
        {
            name: F.coalesce(*lag_columns[weeks::-1])
            for weeks, name in enumerate(lag_columns)
        }
    )
    level = F.sort_array(F.array(*lag_columns[:3]))[1]
    scales = (TYPICAL_WEEKLY_CHANGE * weeks for weeks in range(1, HISTORY_WEEKS + 1))
    lag_features = (
        scale * F.tanh((F.col(name) - F.col("level")) / scale)
        for name, scale in zip(lag_columns, scales)
    )
    features = filled.withColumn("level", level).withColumn(
        "history", F.array(F.lit(1.0), *lag_features)
    )
    exploded = materialize(features.drop(*lag_columns)).select(
        "*", F.posexplode("later_cases").alias("step", "actual_cases")
    )
    horizon = F.get(F.lit(HORIZONS), "step")
    return exploded.withColumns(
        {
            "horizon": horizon,
            "forecast_end_date": F.date_add("end_date", 7 * horizon),
            "outcome": _signed_log("actual_cases") - F.col("level"),
        }
    )


def _split_by_time(
    examples: DataFrame, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split labelled examples chronologically into training and holdout sets. Collects daily counts to the driver."""
    labelled = examples.filter("outcome IS NOT NULL")
    day = F.unix_date("forecast_end_date")
    daily_counts = sorted(labelled.groupBy(day).count().collect())
    rows_needed = holdout_fraction * sum(count for _, count in daily_counts)
    cutoff_day = 0
    while rows_needed > 0:
        cutoff_day, count = daily_counts.pop()
        rows_needed -= count
    return labelled.filter(day < cutoff_day), labelled.filter(day >= cutoff_day)


def _fit_weights(examples: DataFrame) -> list[list[float]]:
    """Fit ridge regression weights per horizon with a Cauchy loss, using iteratively reweighted least squares.

    Each iteration collects only the normal equations. With few examples the weights stay near 0, so the forecast
    stays near the current level.
    """
    weights = np.zeros((len(HORIZONS), NUM_COEFFICIENTS))
    weighted_feature = F.col("move") / (1 + (F.col("error") / TYPICAL_ERROR) ** 2)
    factors = [
        *(F.col("history")[term] for term in range(NUM_COEFFICIENTS)),
        F.col("outcome"),
    ]
    for _ in range(IRLS_ITERATIONS):
        terms = _with_estimate(examples, weights.tolist()).select(
            "*", F.posexplode("history").alias("term", "move")
        )
        cross_products = terms.groupBy("step", "term").agg(
            *(F.sum(weighted_feature * factor) for factor in factors)
        )
        equations = np.zeros((len(HORIZONS), NUM_COEFFICIENTS, NUM_COEFFICIENTS + 1))
        for step, term, *sums in cross_products.collect():
            equations[step, term] = sums
        weights = np.linalg.solve(
            equations[..., :NUM_COEFFICIENTS]
            + RIDGE_PENALTY * np.eye(NUM_COEFFICIENTS),
            equations[..., NUM_COEFFICIENTS:],
        )[..., 0]
    return weights.tolist()


def _with_estimate(examples: DataFrame, weights: list[list[float]]) -> DataFrame:
    """Add the log-scale prediction (`estimate`), its residual if known (`error`) and the residual scale (`noise`)."""
    terms = F.zip_with(
        "history",
        F.get(F.lit(weights), "step"),
        lambda feature, weight: feature * weight,
    )
    estimated = examples.withColumn(
        "estimate", F.aggregate(terms, F.col("level"), lambda acc, term: acc + term)
    )
    residual_scale = F.sqrt(RELATIVE_VARIANCE + F.exp(-F.abs("estimate")))
    return estimated.withColumns(
        {"noise": residual_scale, "error": F.expr("level + outcome - estimate")}
    )


@dataclass(frozen=True)
class CaseForecaster:
    """Regression weights and scaled residual quantiles per horizon. Quantiles are None without calibration data."""

    weights: list[list[float]]
    error_quantiles: list[list[float] | None]

    @classmethod
    def fit(cls, examples: DataFrame) -> CaseForecaster:
        """Fit the weights on the earlier examples and calibrate the prediction intervals on the later ones."""
        train, calibration = _split_by_time(examples, CALIBRATION_FRACTION)
        weights = _fit_weights(train)
        quantiles = F.percentile_approx(
            F.col("error") / F.col("noise"), list(INTERVAL_QUANTILES.values())
        )
        quantiles_by_horizon = dict(
            _with_estimate(calibration, weights)
            .groupBy("horizon")
            .agg(quantiles)
            .collect()
        )
        return cls(weights, [quantiles_by_horizon.get(weeks) for weeks in HORIZONS])

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `forecast_cases` and its prediction intervals, which contain the forecast and are clipped at 0."""

        def to_case_count(scaled_error: Column | float) -> Column:
            return F.greatest(
                F.expm1(F.col("estimate") + F.col("noise") * scaled_error), F.lit(0.0)
            )

        columns = {"forecast_cases": to_case_count(0.0)}
        quantiles = F.get(
            F.lit(self.error_quantiles).cast("array<array<double>>"), "step"
        )
        for index, (name, quantile_level) in enumerate(INTERVAL_QUANTILES.items()):
            clamp = F.least if quantile_level < 0.5 else F.greatest
            columns[name] = F.when(
                quantiles.isNotNull(),
                to_case_count(clamp(quantiles[index], F.lit(0.0))),
            )
        return _with_estimate(examples, self.weights).withColumns(columns)


def pooled_forecast(weekly_cases: DataFrame) -> DataFrame:
    """Forecast cases, with prediction intervals, for the four weeks after each state's last reported week."""
    examples = build_forecast_examples(weekly_cases)
    forecast = CaseForecaster.fit(examples).predict(examples.filter("is_latest"))
    return forecast.select(
        "state", "horizon", "forecast_end_date", "forecast_cases", *INTERVAL_QUANTILES
    )


def backtest_pooled_forecast(weekly_cases: DataFrame) -> DataFrame:
    """Train a forecaster on the earlier weeks and evaluate it per horizon on the held-out latest weeks.

    Returns the model's MAE, the MAE of a naive last-value forecast, and the coverage of each prediction interval.
    """
    train, test = _split_by_time(
        build_forecast_examples(weekly_cases), BACKTEST_FRACTION
    )
    predictions_by_horizon = CaseForecaster.fit(train).predict(test).groupBy("horizon")
    return predictions_by_horizon.agg(
        F.count("*").alias("tested_weeks"),
        F.expr("avg(abs(forecast_cases - actual_cases)) AS model_mae"),
        F.expr("avg(abs(new_cases - actual_cases)) AS naive_mae"),
        F.expr("avg(int(actual_cases BETWEEN lower_80 AND upper_80)) AS coverage_80"),
        F.expr("avg(int(actual_cases BETWEEN lower_95 AND upper_95)) AS coverage_95"),
    )
