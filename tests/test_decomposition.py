import numpy as np
import pytest

from morrowcast.models import SeasonalTrend
from morrowcast.operators import decomposition
from morrowcast.operators.stationarity import (
    LagSelection,
    difference_until_stationary,
    kpss_test,
    ocsb_test,
)
from tests.builders import (
    collect_by_shop,
    make_df,
    make_model_inputs,
    make_weekly_series,
)
from tests.plain import reference_stl


@pytest.mark.parametrize(
    ("season", "model"),
    [
        (7, SeasonalTrend(seasonal=7, seasonal_deg=1)),
        (4, SeasonalTrend()),
        (3, SeasonalTrend(robust=True)),
    ],
)
def test_loess_decomposition_matches_reference_stl(spark, season, model):
    rng = np.random.default_rng(3)
    settings = model.loess_settings(season)
    lengths = (40, 45) if model.robust else (2 * season, 23, 56, 61)
    series = {
        str(length): make_weekly_series(rng, length) + np.arange(length)
        for length in lengths
    }
    for shop, row in collect_by_shop(
        decomposition.loess_decomposition(
            make_model_inputs(spark, series).coalesce(1), settings
        )
    ).items():
        trend, seasonal = reference_stl(series[shop], settings)
        assert row.trend == pytest.approx(trend, abs=1e-6)
        assert row.seasonal == pytest.approx(seasonal, abs=1e-6)


def test_loess_decomposition_handles_constant_and_short_series(spark):
    series = {"constant": [0.1] * 30, "short": [1, 5, 2]}
    results = collect_by_shop(
        decomposition.loess_decomposition(
            make_model_inputs(spark, series), SeasonalTrend().loess_settings(7)
        )
    )
    assert (results["constant"].trend, results["constant"].seasonal) == (
        series["constant"],
        [0] * 30,
    )
    assert (results["short"].trend, results["short"].seasonal) == (None, None)


@pytest.mark.parametrize("pattern", [[3, -1, -2], [3, -1, -4, 2]])
def test_classical_decomposition_recovers_linear_trend_and_seasonality(spark, pattern):
    season = len(pattern)
    rows = [("long", t, 2 * t + pattern[t % season]) for t in range(-5, 30) if t != 12]
    rows += [("short", t, 1) for t in range(season + 1)]
    df = make_df(spark, "series string, position bigint, value double", rows)
    for row in decomposition.classical_decomposition(df, season).collect():
        if row.series == "short":
            assert row.seasonal is None
            continue
        has_full_window = (
            min(
                abs(row.position - missing_position)
                for missing_position in (-6, 12, 30)
            )
            > season // 2
        )
        assert row.seasonal == pytest.approx(pattern[row.position % season])
        assert row.trend == (
            pytest.approx(2 * row.position) if has_full_window else None
        )


@pytest.mark.parametrize("season", [4, 7])
def test_seasonal_strength(spark, season):
    noise = np.random.default_rng(4).normal(size=300)
    series = {
        "pure": np.resize(range(season), 40) + np.arange(40),
        "noise": noise,
        "raised": noise + 1e6,
    }
    series |= {"flat": [5] * 20, "short": range(2 * season - 1)}
    results = collect_by_shop(
        decomposition.seasonal_strength(make_model_inputs(spark, series), season)
    )
    assert (results["pure"].strength, results["pure"].needs_differencing) == (
        pytest.approx(1),
        True,
    )
    assert results["raised"].strength == pytest.approx(
        results["noise"].strength, abs=1e-9
    )
    assert 0 == results["flat"].strength < results["noise"].strength < 0.1
    assert (results["short"].season_ok, results["short"].strength) == (False, None)


def reference_ocsb(y: np.ndarray, lags: int, max_lag: int) -> tuple[float, float]:
    """Return the AIC and t-statistic of the OCSB regression with a season length of 7."""
    t = np.arange(8 + max_lag, len(y))[:, None] - np.arange(lags + 1)
    response, lagged = np.hsplit(y[t] - y[t - 1] - y[t - 7] + y[t - 8], [1])
    ar_filter = np.append(1, -np.linalg.lstsq(lagged, response)[0])
    design = np.column_stack(
        [lagged, (y[t - 1] - y[t - 8]) @ ar_filter, (y[t - 7] - y[t - 8]) @ ar_filter]
    )
    coefficients, (sse,), *_ = np.linalg.lstsq(design, response[:, 0])
    std_error = np.sqrt(
        sse / (len(t) - lags - 2) * np.linalg.inv(design.T @ design)[-1, -1]
    )
    return len(t) * np.log(sse) + 2 * lags, coefficients[-1] / std_error


@pytest.mark.parametrize(
    ("choice", "orders"),
    [
        (LagSelection(0), [0]),
        (LagSelection(2, "fixed"), [2]),
        (LagSelection(), range(4)),
    ],
)
def test_ocsb_matches_reference_and_detects_seasonal_unit_roots(spark, choice, orders):
    rng = np.random.default_rng(5)
    walk = rng.normal(size=(60, 7)).cumsum(axis=0).ravel()
    stable = make_weekly_series(rng, 200, noise=0.3)
    edge_cases = {
        "repeating": np.resize([1, 5, 2, 8, 3, 3, 9], 40),
        "flat": [2] * 40,
        "line": range(40),
        "short": range(13),
    }
    results = collect_by_shop(
        ocsb_test(
            make_model_inputs(spark, {"walk": walk, "stable": stable} | edge_cases),
            "target_values",
            7,
            choice,
        )
    )

    for shop, y in (("walk", walk), ("stable", stable)):
        assert results[shop].ocsb_statistic == pytest.approx(
            min(reference_ocsb(y, lags, choice.max_lag) for lags in orders)[1]
        )
    assert {shop for shop, row in results.items() if row.has_seasonal_root} == {
        "walk",
        "repeating",
    }
    assert {shop for shop, row in results.items() if not row.season_ok} == {"short"}


def test_kpss_statistic_and_differencing_order(spark):
    noise = np.random.default_rng(6).normal(size=100)
    series = {
        "noise": noise,
        "walk": (noise + 1).cumsum(),
        "curve": np.arange(100) ** 2 + noise,
        "flat": [0.1] * 9,
    }
    centred = noise - noise.mean()
    long_run_sum = centred @ centred + sum(
        2 * (1 - lag / 5) * centred[lag:] @ centred[:-lag] for lag in range(1, 5)
    )
    kpss_results = collect_by_shop(
        kpss_test(make_model_inputs(spark, series), "target_values")
    )
    assert kpss_results["noise"].kpss_statistic == pytest.approx(
        np.sum(centred.cumsum() ** 2) / (100 * long_run_sum)
    )

    results = collect_by_shop(
        difference_until_stationary(
            make_model_inputs(spark, series), "target_values", 2
        )
    )
    assert {shop: row.differences for shop, row in results.items()} == {
        "noise": 0,
        "walk": 1,
        "curve": 2,
        "flat": 0,
    }
    assert results["walk"].target_values == pytest.approx(noise[1:] + 1)
