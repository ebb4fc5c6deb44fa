from fractions import Fraction

import numpy as np
import pytest

from morrowcast import SettingsError
from morrowcast.functions.quantiles import interval_levels
from morrowcast.operators import samples
from morrowcast.operators.metrics import (
    METRICS,
    SCORED_LEVELS,
    pool_scores,
    score_forecasts,
    seasonal_error,
)
from morrowcast.operators.series import valid_series
from tests.builders import INF, NAN, SALES, day, make_df, make_sales_df

SCHEMA = "name string, held_out array<double>, mean array<double>, quantiles array<array<double>>, seasonal_error double"


def reference_metrics(
    actual: np.ndarray, mean: np.ndarray, quantiles: np.ndarray, scale: float
) -> dict:
    lower = quantiles[:, 0]
    median = quantiles[:, 5]
    upper = quantiles[:, 10]
    abs_error = np.abs(actual - median)
    abs_target_sum = np.abs(actual).sum()
    interval_penalty = (lower - actual) * (actual < lower) + (actual - upper) * (
        actual > upper
    )
    quantile_losses = [
        2
        * np.sum((actual - quantile) * (level - (actual <= quantile)))
        / abs_target_sum
        for level, quantile in zip(SCORED_LEVELS[1:-1], quantiles.T[1:-1])
    ]
    return {
        "mse": np.mean((actual - mean) ** 2),
        "mase": abs_error.mean() / scale,
        "mape": np.mean(abs_error[actual != 0] / np.abs(actual[actual != 0])),
        "smape": np.mean(2 * abs_error / (np.abs(actual) + np.abs(median))),
        "msis": np.mean(upper - lower + 2 / 0.05 * interval_penalty) / scale,
        "rmse": np.sqrt(np.mean((actual - mean) ** 2)),
        "nd": abs_error.sum() / abs_target_sum,
        "mean_wquantileloss": np.mean(quantile_losses),
    }


def test_per_series_and_pooled_metrics_match_reference(spark):
    rng = np.random.default_rng(2)
    cases = {
        name: (
            rng.integers(-3, 4, 20) * scale,
            rng.normal(size=20),
            np.sort(rng.normal(size=(20, 11))),
            scale,
        )
        for name, scale in (("small", 1.0), ("large", 30.0))
    }
    rows = [
        (name, *(np.asarray(field).tolist() for field in case))
        for name, case in cases.items()
    ]
    scores_df = score_forecasts(make_df(spark, SCHEMA, rows))
    expected = {name: reference_metrics(*case) for name, case in cases.items()}
    for row in scores_df.collect():
        assert {metric: row[metric] for metric in METRICS} == pytest.approx(
            expected[row.name]
        )

    combined = reference_metrics(
        *map(np.concatenate, list(zip(*cases.values()))[:3]), scale=1
    )
    overall = {
        metric: np.mean(
            [series_metrics[metric] for series_metrics in expected.values()]
        )
        for metric in METRICS
    }
    overall |= {"rmse": overall["mse"] ** 0.5} | {
        metric: combined[metric] for metric in ("nd", "mean_wquantileloss")
    }
    assert pool_scores(scores_df, []).select(
        *METRICS
    ).first().asDict() == pytest.approx(overall)


def test_division_by_zero_returns_null(spark):
    (row,) = (
        score_forecasts(make_df(spark, SCHEMA, [("zeros", [0], [0], [[0] * 11], 0)]))
        .select(*METRICS)
        .collect()
    )
    assert row.asDict() == dict.fromkeys(METRICS) | {"mse": 0, "rmse": 0}


def test_seasonal_error_falls_back_to_lag_one(spark):
    errors_df = spark.sql("SELECT array(1D, 2D, 4D, 8D) AS y").selectExpr(
        seasonal_error("y", 3), seasonal_error("y", 4)
    )
    assert list(errors_df.first()) == [7, 7 / 3]


def test_interval_levels():
    assert (interval_levels(), interval_levels(80)) == (
        (0.025, 0.5, 0.975),
        (0.1, 0.5, 0.9),
    )
    for percent in (0, 100, 9.5):
        with pytest.raises(SettingsError):
            interval_levels(percent)


def test_sample_quantiles_use_nearest_rank_with_ties_to_even(spark):
    rows = [
        (count, [NAN, *reversed(range(count)), None, INF]) for count in range(130)
    ] + [(0, None)]
    bounds_df = samples.with_sample_bounds(
        make_df(spark, "size int, samples array<double>", rows), interval_levels()
    )
    for row in bounds_df.collect():
        ranks = [
            round((row.size - 1) * Fraction(numerator, 40)) if row.size else None
            for numerator in (1, 20, 39)
        ]
        assert [row.forecast_lower, row.forecast, row.forecast_upper] == ranks


def test_only_complete_samples_with_matching_actuals_are_scored(spark):
    samples_by_day = {
        3: [1, 2, 9],
        4: [1, NAN, 3],
        5: [1, None, 3],
        6: [1, 2],
        7: [7, 5, 6],
        8: [1, 2, 3],
        -1: [1, 2, 3],
    }
    schema = (
        "shop string, target_name string, model string, day date, samples array<double>"
    )
    forecasts_df = make_df(
        spark,
        schema,
        [
            ("a", "sold", "m", day(offset), draws)
            for offset, draws in samples_by_day.items()
        ],
    )
    series_df = valid_series(
        make_sales_df(spark, {"a": [0, 1, 4, 9, 16, 25, 36, 49]}), SALES
    )
    (row,) = samples.join_samples_with_actuals(
        forecasts_df, series_df, SALES, "day", season=2, sample_count=3
    ).collect()
    assert (sorted(zip(row.held_out, row.mean)), row.seasonal_error) == (
        [(9, 4), (49, 6)],
        4,
    )


def test_levels_snap_to_nearest_valid_quantile(spark):
    point_lists = [
        [(0.6, 6), (0.4, 4), (0.02, NAN), (1.5, 9), (0.9, 3)],
        [(0.5, None)],
        [],
        None,
    ]
    df = make_df(
        spark,
        "points array<struct<prob: double, estimate: double>>",
        [(points,) for points in point_lists],
    )
    (snapped,) = samples.snap_to_levels(df, interval_levels()).collect()
    assert tuple(snapped) == (0.4, 0.6, 0.9, 4, 6, 3, 50, False)
