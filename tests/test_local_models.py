import numpy as np
import pytest
from pyspark.errors import PySparkException

from morrowcast import SettingsError
from morrowcast.functions.quantiles import interval_levels
from morrowcast.models import (
    NPTS,
    AutoARIMA,
    SeasonalNaive,
    SeasonalTrend,
    Task,
    TrivialIdentity,
    make_model,
)
from morrowcast.models.autoregression import forecast_ar1
from morrowcast.models.base import RECORD_KEY
from morrowcast.models.seasonal_trend import TrendSmoothing
from morrowcast.operators.frames import derive
from morrowcast.operators.stationarity import CanovaHansen
from tests.builders import (
    fit_arma_locally,
    collect_by_shop,
    make_model_inputs,
    make_weekly_series,
)
from tests.plain import (
    check_fit_and_get_aicc_gap,
    min_grid_search_error,
    min_root_modulus,
    reference_multiplicative_smoothing,
    reference_smoothing,
    reference_canova_hansen,
)

LEVELS = interval_levels()
WEEKLY_TASK = Task(horizon=9, season=7)
WEEKLY_PATTERN = np.array([1.0, 5, 2, 8, 3, 3, 9])


def forecasts(model, df, task=WEEKLY_TASK) -> dict:
    return collect_by_shop(model.forecast(df, model.fit(df, task), task, LEVELS))


def widths(row) -> np.ndarray:
    return np.ptp(row.quantiles, axis=1)


def test_baselines(spark):
    df = make_model_inputs(spark, {"long": [1, 2, 3, 4, 5, 6], "short": [1, 5]})
    task = Task(horizon=4, season=3)
    assert forecasts(TrivialIdentity(), df.filter("series.shop = 'long'"), task)[
        "long"
    ].mean == [3, 4, 5, 6]
    assert collect_by_shop(TrivialIdentity(num_samples=2).sample(df, task))[
        "long"
    ].samples == [[3, 3], [4, 4], [5, 5], [6, 6]]
    naive_forecasts = forecasts(SeasonalNaive(), df, task)
    assert naive_forecasts["long"].quantiles == [[value] * 3 for value in (4, 5, 6, 4)]
    assert naive_forecasts["short"].mean == [3] * 4


@pytest.mark.parametrize(
    "model", [NPTS(), NPTS(False, exp_kernel_weights=5), NPTS(kernel_type="uniform")]
)
def test_npts_quantiles_and_samples_match_kernel_weights(spark, model):
    values = np.random.default_rng(7).integers(0, 15, 45).astype(float)
    df = make_model_inputs(spark, {"a": values, "one_season": [4] * 7})
    results = forecasts(model, df)
    samples = collect_by_shop(model.sample(df, WEEKLY_TASK, 2_000))["a"].samples
    assert results["one_season"].quantiles == [[4] * 3] * 9
    for step in range(9):
        decay_rate = model.exp_kernel_weights * (model.kernel_type == "exponential")
        weights = np.exp(decay_rate * np.arange(45) / (45 + 9))
        weights *= (
            (np.arange(45) - 45 - step) % 7 == 0 if model.use_seasonal_model else 1
        )
        cdf = {
            value: weights[values <= value].sum() / weights.sum() for value in values
        }
        expected = [
            min(value for value, probability in cdf.items() if probability >= level)
            for level in LEVELS
        ]
        assert results["a"].quantiles[step] == expected
        assert results["a"].mean[step] == pytest.approx(
            np.average(values, weights=weights)
        )
        assert {
            value: np.mean(samples[step] <= value) for value in values
        } == pytest.approx(cdf, abs=0.05)


def test_npts_samples_do_not_depend_on_other_series(spark):
    def draw_samples(series: dict) -> list:
        return collect_by_shop(
            NPTS().sample(make_model_inputs(spark, series), WEEKLY_TASK)
        )["a"].samples

    assert draw_samples({"a": range(30)}) == draw_samples(
        {"b": range(50), "a": range(30)}
    )


@pytest.mark.parametrize(
    "model",
    [TrendSmoothing(), TrendSmoothing(damped_trend=True), TrendSmoothing(trend=None)],
)
def test_smoothing_state_and_forecast_match_reference(spark, model):
    rng = np.random.default_rng(8)
    series = {
        str(length): rng.normal(size=length).cumsum().cumsum() + 50
        for length in (12, 40, 90)
    }
    df = make_model_inputs(spark, series).coalesce(1)
    for shop, fit in collect_by_shop(
        model.with_paths(df.join(model.fit(df, WEEKLY_TASK), RECORD_KEY), WEEKLY_TASK)
    ).items():
        initial_level = series[shop][:10].mean()
        level, slope, sse = reference_smoothing(
            series[shop], initial_level, fit.alpha, fit.beta, fit.damping
        )
        damping_sums = np.cumsum(fit.damping ** np.arange(1, 10))
        impulse_response = np.append(1, fit.alpha * (1 + fit.beta * damping_sums[:-1]))
        assert (fit.final_level, fit.final_slope, fit.sse) == pytest.approx(
            (level, slope, sse)
        )
        assert fit.mean == pytest.approx(level + slope * damping_sums)
        assert fit.deviation == pytest.approx(
            np.sqrt(sse / (len(series[shop]) - 2) * np.cumsum(impulse_response**2))
        )
        if model == TrendSmoothing():
            assert sse <= min_grid_search_error(series[shop], initial_level) + 1e-9
        assert (fit.damping < 1, model.trend is None and slope != 0) == (
            model.damped_trend,
            False,
        )


@pytest.mark.parametrize(
    "model", [SeasonalTrend(), SeasonalTrend(model="ARIMA"), AutoARIMA()], ids=repr
)
def test_forecast_extrapolates_trend_and_seasonality_and_handles_edge_cases(
    spark, model
):
    signal = np.resize(10 * WEEKLY_PATTERN, 129) + 2.0 * np.arange(129)
    noisy = signal[:120] + np.random.default_rng(9).normal(0, 0.5, 120)
    edge_cases = {
        "flat": [0.1] * 30,
        "zeros": [0] * 30,
        "spike": [0] * 29 + [1e9],
        "brief": range(model.min_length(WEEKLY_TASK)),
    }
    results = forecasts(
        model, make_model_inputs(spark, {"seasonal": noisy} | edge_cases)
    )
    assert results["seasonal"].mean == pytest.approx(signal[120:], abs=4)
    assert np.array(results["flat"].quantiles) == pytest.approx(0.1, abs=1e-12)
    for row in results.values():
        assert np.isfinite(row.quantiles).all()
        assert np.mean(row.quantiles, axis=1) == pytest.approx(row.mean, abs=1e-6)
        assert (np.diff(widths(row)) >= -1e-6).all()


@pytest.mark.parametrize(
    "model", [SeasonalTrend(), AutoARIMA(), NPTS()], ids=lambda model: model.label
)
def test_short_series_raises_instead_of_dropping_seasonality(spark, model):
    with pytest.raises(
        PySparkException, match=f"{model.label} needs [0-9]+ periods.*brief"
    ):
        forecasts(
            model,
            make_model_inputs(
                spark, {"brief": range(model.min_length(WEEKLY_TASK) - 1)}
            ),
        )


def simulate_arma(rng, length: int, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Simulate the ARMA process ``ar(B) y = ma(B) e``. Both polynomials include the lag-zero coefficient."""
    ma_terms = np.convolve(rng.normal(size=length), ma)[:length]
    values = np.zeros(length + len(ar))
    for t in range(length):
        values[t + len(ar)] = ma_terms[t] - ar[:0:-1] @ values[t + 1 : t + len(ar)]
    return values[len(ar) :]


def test_arma_fit_recovers_coefficients():
    rng = np.random.default_rng(10)
    ar_series = simulate_arma(
        rng, 4_000, np.convolve([1, -0.5, 0.3], [1, 0, 0, 0, -0.6]), np.ones(1)
    )
    arma_series = simulate_arma(
        rng, 3_000, np.array([1, -0.7]), np.convolve([1, 0.4], [1, 0, 0, 0, -0.5])
    )
    candidates = np.array([[2, 0, 1, 0, 0], [1, 1, 0, 1, 0]])
    fits, initial_fits = (
        fit_arma_locally(
            [ar_series, arma_series], candidates, season=4, max_iterations=limit
        )
        for limit in (100, 0)
    )
    assert fits.converged.all() and not initial_fits.converged.any()
    expected = np.array([[-0.5, 0.3, 0, -0.6, 0], [-0.7, 0, 0.4, 0, -0.5]])
    assert np.concatenate(fits.polynomials).T == pytest.approx(expected, abs=0.05)
    assert np.concatenate(initial_fits.polynomials).T == pytest.approx(
        expected, abs=0.2
    )
    assert fits.sse / [4_000, 3_000] == pytest.approx([1, 1], abs=0.06)


def test_arima_rejects_near_unit_root_fit_unless_order_is_fixed(spark):
    df = make_model_inputs(
        spark,
        {
            "a": simulate_arma(
                np.random.default_rng(25), 150, np.array([1, -1.03]), np.ones(1)
            )
        },
    )
    fixed_fit = (
        AutoARIMA(order=(1, 0, 1), with_intercept=False).fit(df, Task(4)).first()
    )
    auto_fit = (
        AutoARIMA(d=0, max_p=1, max_q=0, with_intercept=False).fit(df, Task(4)).first()
    )
    assert 1.001 <= min_root_modulus(fixed_fit, 1) < 1.002 and not fixed_fit.converged
    assert (auto_fit.arima_orders, auto_fit.models_tried, auto_fit.converged) == (
        [0] * 6,
        2,
        True,
    )


def test_arima_jointly_fits_effects_and_errors_and_drops_collinear_features(spark):
    rng = np.random.default_rng(26)
    promo = (rng.random(400) < 0.2).astype(float)
    price = rng.normal(size=400).cumsum()
    values = (
        50
        + 3 * promo
        - 2 * price
        + simulate_arma(rng, 400, np.array([1, -0.9]), np.array([1, 0.5]))
    )
    features = [promo, np.zeros(400), 5 - promo, price, price + 2 * promo]
    df = make_model_inputs(
        spark, {"a": values}, {"a": [feature.tolist() for feature in features]}
    )
    fit = derive(
        AutoARIMA(d=0, seasonal=False).fit(df, Task(4, feature_count=5)),
        aicc="criterion",
    ).first()
    assert fit.feature_effects == pytest.approx([3, None, None, -2, None], abs=0.15)
    assert (
        fit.converged
        and check_fit_and_get_aicc_gap(fit, values, features, fit.feature_effects)
        < 0.01
    )


@pytest.mark.parametrize("season", [2, 7, 12])
def test_canova_hansen_statistic_matches_reference(spark, season):
    rng = np.random.default_rng(27)
    series = {
        str(length): rng.normal(size=length).cumsum()
        for length in (1, 2 * season + 4, 2 * season + 5, 300)
    }
    series |= {
        "flat": np.full(60, 0.1),
        "exact": np.arange(60.0) % season,
        "huge": 1e150 * series["300"],
    }
    series["patterned"] = series["300"] + np.arange(300) % season
    results = collect_by_shop(
        CanovaHansen().apply(
            make_model_inputs(spark, series).coalesce(1), "target_values", season
        )
    )
    assert {shop: row.ch_statistic for shop, row in results.items()} == pytest.approx(
        {
            shop: reference_canova_hansen(values, season)
            for shop, values in series.items()
        }
    )
    assert results["patterned"].ch_statistic == pytest.approx(
        results["300"].ch_statistic
    )


def test_canova_hansen_selects_seasonal_differencing_order(spark):
    rng = np.random.default_rng(28)
    series = {
        "drifting": rng.normal(size=(60, 7)).cumsum(axis=0).ravel(),
        "fixed": np.tile(WEEKLY_PATTERN, 60),
    }
    model = AutoARIMA(seasonal_test="ch", stepwise=False, max_order=0)
    fits = collect_by_shop(
        model.fit(
            make_model_inputs(spark, series | {"noisy": make_weekly_series(rng, 420)}),
            WEEKLY_TASK,
        )
    )
    assert {shop: fit.seasonal_differences for shop, fit in fits.items()} == {
        "drifting": 1,
        "fixed": 0,
        "noisy": 0,
    }


@pytest.mark.parametrize("damped", [False, True])
def test_multiplicative_trend_smoothing_matches_reference(spark, damped):
    rng = np.random.default_rng(29)
    model = TrendSmoothing("mul", damped)
    series = {
        str(length): 1.05 ** np.arange(length) * rng.uniform(99, 101, length)
        for length in (12, 60)
    }
    df = make_model_inputs(spark, series).coalesce(1)
    for shop, fit in collect_by_shop(
        model.with_paths(df.join(model.fit(df, WEEKLY_TASK), RECORD_KEY), WEEKLY_TASK)
    ).items():
        level, growth, sse = reference_multiplicative_smoothing(
            series[shop], fit.alpha, fit.beta, fit.damping
        )
        assert (fit.final_level, fit.final_slope, fit.sse) == pytest.approx(
            (level, growth, sse)
        )
        assert fit.mean == pytest.approx(
            level * growth ** np.cumsum(fit.damping ** np.arange(1, 10))
        )
        assert growth == pytest.approx(1.05, abs=0.02)


def test_stepwise_search_stops_at_local_optimum(spark):
    rng = np.random.default_rng(11)
    series = {
        "third_order": simulate_arma(
            rng, 1_500, np.array([1, -0.5, 0.4, -0.5]), np.ones(1)
        )
        + 20,
        "airline": simulate_arma(
            rng, 1_500, np.convolve([1, -1], [1, 0, 0, 0, -1]), np.array([1, 0.6])
        ),
    }
    fits = collect_by_shop(
        AutoARIMA(information_criterion="bic").fit(
            make_model_inputs(spark, series), Task(4, season=4)
        )
    )
    assert fits["third_order"].constant == pytest.approx(20, abs=0.3)
    assert fits["airline"].arima_orders == [0, 1, 1, 0, 1, 0]

    p, d, q, seasonal_p, seasonal_d, seasonal_q = fits["third_order"].arima_orders
    order_offsets = np.vstack([np.eye(4, dtype=int), [1, 1, 0, 0], [0, 0, 1, 1]])
    orders = np.vstack([[0] * 4, order_offsets, -order_offsets]) + [
        p,
        q,
        seasonal_p,
        seasonal_q,
    ]
    orders = orders[(orders >= 0).all(axis=1)]
    sse = fit_arma_locally(
        [series["third_order"]] * len(orders), np.insert(orders, 4, 1, axis=1), season=4
    ).sse
    assert (
        d,
        seasonal_d,
        np.argmin(1_500 * np.log(sse) + orders.sum(axis=1) * np.log(1_500)),
    ) == (0, 0, 0)
    assert fits["third_order"].variance == pytest.approx(1, abs=0.05)


def test_grid_search_with_fixed_differencing_finds_true_orders(spark):
    increments = simulate_arma(
        np.random.default_rng(11), 1_500, np.array([1, -0.5, 0.4, -0.5]), np.ones(1)
    )
    model = AutoARIMA(
        information_criterion="bic",
        stepwise=False,
        max_order=4,
        d=1,
        D=0,
        with_intercept=False,
    )
    (fit,) = model.fit(
        make_model_inputs(spark, {"a": increments.cumsum()}), Task(4, season=4)
    ).collect()
    assert (fit.arima_orders, fit.constant, fit.models_tried) == (
        [3, 1, 0, 0, 0, 0],
        0,
        60,
    )
    assert fit.ar == pytest.approx([0.5, -0.4, 0.5], abs=0.06)


def test_arma_fit_does_not_depend_on_batch_size():
    values = simulate_arma(
        np.random.default_rng(22), 300, np.array([1, -0.7]), np.array([1, 0.4, 0.3])
    )
    errors = [
        fit_arma_locally([values] * count, np.tile([1, 3, 1, 2, 0], (count, 1)), 4).sse[
            0
        ]
        for count in (1, 200)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=1e-9)


def test_fixed_order_skips_order_search(spark):
    model = make_model(
        "SeasonalTrend", {"model": "ARIMA", "model_kwargs": {"order": "(2, 1, 1)"}}
    )
    df = make_model_inputs(
        spark,
        {"a": make_weekly_series(np.random.default_rng(23), 60), "flat": [3] * 14},
    )
    fits = model.fit(df, WEEKLY_TASK).collect()
    assert [(fit.arima_orders, fit.models_tried) for fit in fits] == [
        ([2, 1, 1, 0, 0, 0], 1)
    ] * 2


def test_seasonal_differencing_order_respects_limit(spark):
    values = (
        np.random.default_rng(24)
        .normal(size=(81, 4))
        .cumsum(axis=0)
        .cumsum(axis=0)
        .ravel()
    )
    df = make_model_inputs(spark, {"a": values[:-4]})
    task = Task(4, season=4)
    capped, relaxed = (
        forecasts(AutoARIMA(max_D=limit), df, task)["a"] for limit in (1, 3)
    )
    assert (capped.arima_orders[4], relaxed.arima_orders[4]) == (1, 2)
    assert relaxed.mean == pytest.approx(values[-4:], abs=3)


def test_arima_forecast_matches_reference(spark):
    rng = np.random.default_rng(12)
    series = {"long": make_weekly_series(rng, 60), "short": make_weekly_series(rng, 25)}
    params = {
        "ar": "array(0.5D, -0.2D)",
        "ma": "array(0.3D)",
        "seasonal_ar": "array(0.4D)",
        "constant": "0.25D",
    }
    params |= {
        "seasonal_ma": "array(-0.6D)",
        "differences": "1",
        "seasonal_differences": "1",
        "variance": "4D",
    }
    results = collect_by_shop(
        AutoARIMA().with_paths(
            derive(make_model_inputs(spark, series).coalesce(1), **params), WEEKLY_TASK
        )
    )

    def make_weekly_poly(coef: float) -> list[float]:
        return [1, *[0] * 6, coef]

    def apply_filter(values, numerator, denominator) -> list[float]:
        output = []
        for convolved in np.convolve(values, numerator)[: len(values)]:
            output.append(
                convolved
                - sum(
                    coef * lagged
                    for coef, lagged in zip(denominator[1:], reversed(output))
                )
            )
        return output

    ar = np.convolve([1, -0.5, 0.2], make_weekly_poly(-0.4))
    ma = np.convolve([1, 0.3], make_weekly_poly(-0.6))
    diff_poly = np.convolve([1, -1], make_weekly_poly(-1))
    for shop, values in series.items():
        innovations = apply_filter(
            np.convolve(values, diff_poly, "valid") - 0.25, ar, ma
        )
        path = list(values)
        for increment in apply_filter([*innovations, *[0] * 9], ma, ar)[-9:]:
            path.append(increment + 0.25 + path[-1] + path[-7] - path[-8])
        impulse_response = np.array(
            apply_filter([1, *[0] * 8], ma, np.convolve(ar, diff_poly))
        )
        assert results[shop].mean == pytest.approx(path[-9:])
        assert results[shop].deviation == pytest.approx(
            2 * np.sqrt(np.cumsum(impulse_response**2))
        )


def test_arima_learns_feature_effects_despite_constant_and_collinear_features(spark):
    rng = np.random.default_rng(13)
    promo = (rng.random(109) < 0.3).astype(float)
    signal = 30 + 20 * promo
    features = [promo.tolist(), (5 - promo).tolist(), [0.3] * 100 + [99.0] * 9]
    df = make_model_inputs(
        spark, {"a": signal[:100] + rng.normal(0, 0.2, 100)}, {"a": features}
    )
    assert forecasts(AutoARIMA(), df, Task(9, 7, feature_count=3))[
        "a"
    ].mean == pytest.approx(signal[100:], abs=0.5)


def test_ar1_forecast_on_noiseless_series(spark):
    df = make_model_inputs(
        spark, {"line": np.arange(30) * 1e6, "jump": [2, 2, 2, 2, 10]}
    )
    results = collect_by_shop(forecast_ar1(df, Task(2), LEVELS))
    assert results["line"].quantiles == [[30e6] * 3, [31e6] * 3]
    assert (results["jump"].phi, results["jump"].intercept, results["jump"].mean) == (
        0,
        4,
        [4, 4],
    )


def test_make_model_parses_string_options():
    assert make_model("AutoARIMA", {"seasonal": "False", "max_p": "2"}) == AutoARIMA(
        seasonal=False, max_p=2
    )
    assert make_model("FeedForward", {"num_hidden_dimensions": "[8, 4]"}).widths == (
        8,
        4,
    )
    assert make_model(
        "SeasonalTrend", {"model_kwargs": {"trend": "None"}}
    ).model_kwargs == {"trend": None}
    assert (
        make_model(
            "SeasonalTrend", {"model_kwargs": {"seasonal_periods": "13"}}
        ).min_length(WEEKLY_TASK)
        == 14
    )
    assert (
        make_model("AutoARIMA", {"seasonal_test_args": "{'max_lag': 5}"}).min_length(
            WEEKLY_TASK
        )
        == 21
    )


@pytest.mark.parametrize(
    ("label", "options", "message"),
    [
        ("Oracle", {}, "must be one of"),
        ("AutoARIMA", {"m": 12}, "season_length"),
        ("SeasonalTrend", {"period": 12}, "season_length"),
        ("DeepAR", {"prediction_length": 3}, "horizon"),
        ("NPTS", {"colour": 1}, "no option 'colour'"),
        ("SeasonalTrend", {"model": "Prophecy"}, "must be one of"),
        ("SeasonalTrend", {"seasonal": 8}, "odd"),
        ("SeasonalTrend", {"model_kwargs": {"colour": 1}}, "do not suit"),
        (
            "SeasonalTrend",
            {"model_kwargs": {"seasonal_periods": "0"}},
            "seasonal_periods",
        ),
        ("SeasonalTrend", {"model_kwargs": {"trend": "cubic"}}, "trend"),
        ("SeasonalSmoothing", {"alpha": "1.5"}, "alpha"),
        ("AutoARIMA", {"order": "(2, 1)"}, "order"),
        ("AutoARIMA", {"seasonal_test": "guess"}, "seasonal_test"),
        (
            "AutoARIMA",
            {"seasonal_test": "ch", "seasonal_test_args": {"max_lag": 2}},
            "do not suit",
        ),
        ("AutoARIMA", {"seasonal_test_args": {"lag_method": "guess"}}, "lag_method"),
        ("MQ-CNN", {"quantiles": "[0.5, 1]"}, "quantiles"),
        ("MQ-CNN", {"quantiles": "[]"}, "quantiles"),
        ("DeepAR", {"cell_type": "plain"}, "cell_type"),
        ("DeepAR", {"dropout_rate": "1"}, "dropout_rate"),
        ("DeepAR", {"time_features": "['moon']"}, "time_features"),
        ("BoostedTrees", {"lags_seq": "[0]"}, "lags_seq"),
        ("TrivialIdentity", {"num_samples": "0"}, "num_samples"),
        ("Transformer", {"distr_output": "uniform"}, "distr_output"),
    ],
)
def test_make_model_rejects_invalid_options(label, options, message):
    with pytest.raises(SettingsError, match=message):
        make_model(label, options)
