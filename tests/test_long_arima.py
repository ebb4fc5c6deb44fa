"""ARIMA fitted from merged per-block sums must match ARIMA fitted on the whole series."""

from dataclasses import replace

import numpy as np
import pytest

from morrowcast import SeriesSpec, SettingsError, TrainingSettings, train_evaluate
from morrowcast.kernels.arma_fit import fit_orders, innovation_weights
from morrowcast.kernels.lagged import LaggedSums
from morrowcast.kernels.ragged import Ragged
from morrowcast.models import AutoARIMA, Task
from morrowcast.operators import block_sums
from morrowcast.operators.blocks import reassemble_records, trim_halos
from morrowcast.operators.frames import derive
from morrowcast.operators.stationarity import LagSelection, kpss_test, ocsb_test
from morrowcast.runtime import run_concurrently
from tests.builders import fit_arma_locally, collect_by_shop, make_model_inputs
from tests.long_series import simulate_arma, make_blocks
from tests.plain import reference_canova_hansen

COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma", "feature_effects", "constant")


def close_to(expected, **tolerances):
    """Return an approximate matcher for a number or list of numbers, where null matches only null."""
    return pytest.approx(np.array(expected, float), nan_ok=True, **tolerances)


def test_lagged_sums_reproduce_inner_products_of_filtered_series():
    rng = np.random.default_rng(40)
    size = 300
    lags = 16
    walk = rng.normal(size=size).cumsum()
    variables = np.array(
        [np.ones(size), 1e6 * rng.normal(size=size), np.zeros(size), walk, 2 * walk - 1]
    )
    products = np.stack(
        [variables[:, lag:] @ variables[:, : size - lag].T for lag in range(lags)],
        axis=-1,
    )
    sums = LaggedSums(products, variables[:, -lags:], size)
    weights = (
        rng.normal(size=(4, len(variables), lags))
        / np.array([1, 1e6, 1, 1, 1])[:, None]
    )
    outputs = np.array(
        [
            sum(np.convolve(*pair)[:size] for pair in zip(coefs, variables))
            for coefs in weights
        ]
    )
    filters = (sums.coordinates.T @ weights).reshape(len(weights), -1)
    assert sums.filter_length == 3 * lags
    assert filters @ sums.weigh(filters).T == pytest.approx(
        outputs @ outputs.T, rel=1e-9
    )


@pytest.mark.parametrize(
    ("memory", "suffices"), [(AutoARIMA().memory, True), (256, False)]
)
def test_near_unit_root_fit_is_accurate_or_reports_non_convergence(memory, suffices):
    values = np.diff(simulate_arma(np.random.default_rng(44), 20_000, 1, -0.993))
    products = np.correlate(np.pad(values, (0, memory - 1)), values)
    candidate = np.array([[1, 1, 0, 0, 0]])
    sums = LaggedSums(products[None, None], values[None, -memory:], len(values))
    series = Ragged(sums.coordinates[0], np.array([1]))
    moments = innovation_weights(products[None, :8])
    fit = fit_orders(
        series, np.zeros((1, 1, 1)), candidate[:, :4], moments, 1, 200, sums=sums
    )
    assert fit.converged[0] == suffices
    assert (
        fit.sse == pytest.approx(fit_arma_locally([values], candidate, 1).sse, rel=1e-8)
    ) == suffices


def test_blockwise_unit_root_tests_match_whole_series(spark):
    rng = np.random.default_rng(41)
    t = np.arange(1_204)
    shops = {
        "level": 1e9 + simulate_arma(rng, len(t), 0.5, 0),
        "walk": simulate_arma(rng, len(t), 1, 0.3),
        "seasonal walk": simulate_arma(rng, len(t), 1, 0, lag=7),
        "repeating": t % 7,
        "line": 2 * t,
        "flat": 0.1 + 0 * t,
    }
    whole = collect_by_shop(
        kpss_test(
            ocsb_test(make_model_inputs(spark, shops), "target_values", 7),
            "target_values",
        )
    )
    blocks_df = derive(
        make_blocks(spark, shops, 20),
        noise="target_values",
        period_count="series_length",
    )
    ocsb = collect_by_shop(
        block_sums.ocsb_in_blocks(blocks_df, block_sums.SUM_KEY, 7, LagSelection())
    )
    kpss = collect_by_shop(block_sums.kpss_in_blocks(blocks_df, block_sums.SUM_KEY))
    for shop, expected in whole.items():
        assert (ocsb[shop].has_root, ocsb[shop].ocsb_lags) == (
            expected.has_seasonal_root,
            expected.ocsb_lags,
        )
        actual = ocsb[shop].ocsb_statistic, kpss[shop].kpss_statistic
        assert np.array(actual, float) == close_to(
            (expected.ocsb_statistic, expected.kpss_statistic), rel=1e-4
        )


def collect_stability_by_shop(spark, shops: dict, season: int, overlap: int) -> dict:
    blocks_df = derive(
        make_blocks(spark, shops, overlap),
        noise="target_values",
        period_count="series_length",
    )
    return collect_by_shop(
        block_sums.canova_hansen_in_blocks(blocks_df, block_sums.SUM_KEY, season)
    )


@pytest.mark.parametrize(
    ("season", "critical_value"), [(2, 0.4617), (7, 1.692), (24, 5.099)]
)
def test_blockwise_canova_hansen_matches_reference(spark, season, critical_value):
    rng = np.random.default_rng(45)
    t = np.arange(1_204)
    shops = {
        "stable": 1e6 + t % season + simulate_arma(rng, len(t), 0.5, 0),
        "seasonal walk": simulate_arma(rng, len(t), 1, 0, lag=season),
        "two blocks": rng.normal(size=2 * season + 5),
    }
    untestable = {
        "repeating": t % season,
        "flat": 0.1 + 0 * t,
        "short": rng.normal(size=2 * season + 4),
        "one": [1],
    }
    actual = collect_stability_by_shop(spark, shops | untestable, season, 2 * season)
    for shop, values in shops.items():
        expected = reference_canova_hansen(values, season)
        assert (actual[shop].ch_statistic, actual[shop].has_root) == (
            pytest.approx(expected),
            expected > critical_value,
        )
    assert all(
        (actual[shop].ch_statistic, actual[shop].has_root) == (None, False)
        for shop in untestable
    )


def test_canova_hansen_rejects_block_overlap_shorter_than_lags(spark):
    with pytest.raises(Exception, match="must overlap by the lags"):
        collect_stability_by_shop(spark, {"a": range(1_000)}, 7, 5)


def test_blockwise_canova_hansen_selects_seasonal_differencing_order(spark):
    rng = np.random.default_rng(46)
    size = 2_000
    task = Task(5, season=7)
    model = AutoARIMA(
        max_p=1, max_q=0, max_P=0, max_Q=0, d=0, max_D=2, seasonal_test="ch", memory=256
    )
    shops = {
        "stable": np.arange(size) % 7 + simulate_arma(rng, size, 0.5, 0),
        "drifting": simulate_arma(rng, size, 1, 0, lag=7),
    }
    input_dfs = make_model_inputs(spark, shops), make_blocks(
        spark, shops, model.reach(task)
    )
    whole, blockwise = run_concurrently(
        spark,
        [
            lambda df=input_df: collect_by_shop(model.fit(df, task))
            for input_df in input_dfs
        ],
    )
    assert {shop: fit.seasonal_differences for shop, fit in blockwise.items()} == {
        "stable": 0,
        "drifting": 1,
    }
    for shop, expected in whole.items():
        assert (blockwise[shop].arima_orders, blockwise[shop].sse) == (
            expected.arima_orders,
            pytest.approx(expected.sse),
        )


@pytest.mark.parametrize(
    "model",
    [
        AutoARIMA(
            max_p=2, max_q=1, max_P=1, max_Q=1, information_criterion="bic", memory=256
        ),
        AutoARIMA(order=(1, 1, 0), with_intercept=False, memory=256),
    ],
    ids=["searched", "fixed"],
)
def test_blockwise_orders_coefficients_and_feature_effects_match_whole_series(
    spark, model
):
    rng = np.random.default_rng(42)
    size = 1_500
    task = Task(5, season=7, feature_count=2)
    price = 10 + rng.normal(size=size)
    shops = {
        "overdifferenced": 1e6 + simulate_arma(rng, size, 0.6, 0.4) - 3 * price,
        "drift": (0.2 + simulate_arma(rng, size, 0.5, 0.3)).cumsum() + 2 * price,
        "twice summed": simulate_arma(rng, size, 0.4, 0).cumsum().cumsum(),
        "seasonal walk": simulate_arma(rng, size, 1, 0.4, lag=7) + price,
        "short": simulate_arma(rng, 500, 0.7, 0),
        "level": 1e6 + simulate_arma(rng, size, -0.5, -0.4) - 3 * price,
    }
    features = {
        shop: [price[: len(values)].tolist(), [4.0] * len(values)]
        for shop, values in shops.items()
    }
    input_dfs = make_model_inputs(spark, shops, features), make_blocks(
        spark, shops, model.reach(task), features
    )
    whole, blockwise = run_concurrently(
        spark,
        [
            lambda df=input_df: collect_by_shop(model.fit(df, task))
            for input_df in input_dfs
        ],
    )
    assert (
        model.order
        or len({(fit.differences, fit.seasonal_differences) for fit in whole.values()})
        == 4
    )
    for shop, expected in whole.items():
        assert (blockwise[shop].arima_orders, blockwise[shop].period_count) == (
            expected.arima_orders,
            len(shops[shop]),
        )
        # Overdifferencing puts an MA root so close to the unit circle that the configured memory is too short.
        ma_decays = all(abs(term) ** model.memory < 1e-3 for term in expected.ma)
        assert (ma_decays or shop == "overdifferenced") and blockwise[
            shop
        ].converged == (expected.converged and ma_decays)
        for name in (*COEFFICIENTS, "sse", "criterion") if ma_decays else ():
            assert np.array(blockwise[shop][name], float) == close_to(
                expected[name], rel=1e-6, abs=1e-7
            ), (shop, name)


def test_noiseless_long_series_are_forecast_exactly(spark):
    t = np.arange(1_303)
    model = AutoARIMA(memory=256)
    task = Task(3, season=7)
    shops = {"zero": 0 * t, "flat": 0.1 + 0 * t, "line": 2 * t, "repeating": t % 7}
    history = {shop: values[:-3] for shop, values in shops.items()}
    fitted_df = model.fit(make_blocks(spark, history, model.reach(task)), task)
    forecasts = collect_by_shop(
        model.forecast(make_model_inputs(spark, history), fitted_df, task, (0.1, 0.9))
    )
    for shop, values in shops.items():
        assert np.array(forecasts[shop].quantiles) == pytest.approx(
            np.column_stack([values[-3:]] * 2), abs=1e-6
        ), shop


def test_halo_trimmed_blocks_retain_overlap_and_can_be_reassembled(spark):
    trimmed_df = trim_halos(
        make_blocks(spark, {"a": range(1_000)}, 2 * 6 + 9, first_size=14), 6, 9
    )
    for block in trimmed_df.collect():
        assert block.target_values[0] == block.first_index and (
            block.overlap == 9 or block.first_index == 0
        )
    trimmed_df = derive(
        trimmed_df, feature_values="array(transform(target_values, v -> -v))"
    )
    record = reassemble_records(trimmed_df, 1).first()
    assert (record.target_values, record.feature_values) == (
        list(range(1_000)),
        [list(range(0, -1_000, -1))],
    )


def test_500k_point_series_is_split_into_blocks_and_fit_minimises_sse(spark, folder):
    def noise_expr(period: str) -> str:
        return f"xxhash64({period}) / pow(2, 63)"

    value_expr = f"20 + {noise_expr('id')} + 0.6 * {noise_expr('id - 1')}"
    history_df = spark.range(0, 500_000, 1, 4).selectExpr(
        "id AS t", f"{value_expr} AS y"
    )
    settings = TrainingSettings(
        SeriesSpec("t", "step", "y"), 4, [AutoARIMA(order=(0, 0, 1))], 1
    )
    session = train_evaluate(history_df, settings, folder).session
    assert session.packed().blocks.selectExpr("max(size(points))").first()[0] < 13_000
    fit = session.fitted("AutoARIMA").first()
    values = history_df.toArrow()["y"].to_pylist()

    def compute_sse(mean: float, ma: float) -> float:
        error = total = 0.0
        for observed in values:
            error = observed - mean - ma * error
            total += error * error
        return total

    assert fit.converged and (fit.constant, fit.ma[0]) == pytest.approx(
        (20, 0.6), abs=0.01
    )
    assert fit.sse == pytest.approx(compute_sse(fit.constant, fit.ma[0]), rel=1e-10)
    for mean_delta, ma_delta in ((1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4)):
        assert compute_sse(fit.constant + mean_delta, fit.ma[0] + ma_delta) > fit.sse


def test_rejects_too_short_memory_setting():
    with pytest.raises(SettingsError, match="memory"):
        AutoARIMA(memory=10)
