import pytest

from tests.builders import week_end
from tests.support import assert_rows_equal, collect_records, collect_sorted_rows
from vigilake.analytics.growth import acceleration, forecast_trend
from vigilake.ml import queries
from vigilake.ml.case_forecast import pooled_forecast

FORECAST_INTERVAL_COLUMNS = (
    "lower_95",
    "lower_80",
    "forecast_cases",
    "upper_80",
    "upper_95",
)


def weekly(spark, series):
    rows = [
        (state, week_end(week), float(cases))
        for state, weeks in series.items()
        for week, cases in weeks.items()
    ]
    return spark.createDataFrame(rows, "state string, end_date date, new_cases double")


def test_trend_forecast_accounts_for_gaps_and_clips_at_zero(spark):
    series = {
        "falling": {0: 50, 3: 20},
        "flat": dict.fromkeys(range(12), 7),
        "lone": {0: 1},
    }
    forecast_df = forecast_trend(weekly(spark, series)).select(
        "state", "horizon", "forecast_cases", "weeks_used"
    )
    expected_falling = [
        ("falling", horizon, cases, 2)
        for horizon, cases in enumerate([10.0, 0.0, 0.0, 0.0], 1)
    ]
    assert_rows_equal(
        forecast_df,
        [*expected_falling, *(("flat", horizon, 7.0, 8) for horizon in range(1, 5))],
    )


def test_growth_is_null_after_missing_week(spark):
    growth_df = acceleration(weekly(spark, {"ZA": {0: 1, 1: 3, 2: 9, 4: 20}}))
    assert [row[3:] for row in collect_sorted_rows(growth_df)] == [
        (None,) * 4,
        (2, 200, None, None),
        (6, 200, 4, 1),
        (None,) * 4,
    ]


def test_pooled_model_learns_growth_rates_across_state_sizes(spark):
    growth_params = {f"S{i}": (10 ** (3 + i % 3), 0.96 + i / 100) for i in range(10)}
    series = {
        state: {week: initial_cases * rate**week for week in range(60)}
        for state, (initial_cases, rate) in growth_params.items()
    }
    forecasts = collect_records(pooled_forecast(weekly(spark, series)))
    assert len(forecasts) == 4 * len(growth_params)
    for forecast in forecasts:
        initial_cases, rate = growth_params[forecast["state"]]
        assert forecast["forecast_end_date"] == week_end(59 + forecast["horizon"])
        assert forecast["forecast_cases"] == pytest.approx(
            initial_cases * rate ** (59 + forecast["horizon"]), rel=0.02
        )


def test_pooled_model_without_history_returns_naive_forecast_with_null_intervals(spark):
    forecast_df = pooled_forecast(weekly(spark, {"ZA": {0: 12}, "corrected": {0: -5}}))
    assert_rows_equal(
        forecast_df.select(*FORECAST_INTERVAL_COLUMNS),
        [(None, None, 12.0, None, None), (None, None, 0.0, None, None)] * 4,
    )
    assert pooled_forecast(weekly(spark, {})).count() == 0


def test_pooled_model_handles_short_history_and_trailing_negative_correction(spark):
    series = {
        "rising": {week: 1000 * 1.2**week for week in range(16)},
        "corrected": {0: 50, 1: 50, 2: -400},
    }
    forecast_df = pooled_forecast(weekly(spark, series)).filter("horizon = 1")
    corrected, rising = collect_sorted_rows(
        forecast_df, "state", "forecast_end_date", "forecast_cases"
    )
    assert corrected[1] == week_end(3) and 20 < corrected[2] < 90
    assert rising[2] == pytest.approx(1000 * 1.2**16, rel=0.1)


def test_pooled_prediction_interval_bounds_are_ordered(spark, data_dir):
    intervals = collect_sorted_rows(
        queries.case_forecast(spark, data_dir), *FORECAST_INTERVAL_COLUMNS
    )
    assert intervals and all(
        [0, *values] == sorted([0, *values]) for values in intervals
    )


def test_pooled_model_beats_naive_baseline_in_backtest(spark, sample_data):
    horizon_metrics = collect_records(
        queries.case_forecast_backtest(spark, str(sample_data / "sf0.01"))
    )
    assert len(horizon_metrics) == 4
    assert sum(row["model_mae"] for row in horizon_metrics) < sum(
        row["naive_mae"] for row in horizon_metrics
    )
    assert all(
        0.7 < row["coverage_80"] < 0.92 and row["coverage_95"] > 0.9
        for row in horizon_metrics
    )
