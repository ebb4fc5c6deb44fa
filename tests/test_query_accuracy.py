"""Test built-in queries that have no SQL equivalent using holdout accuracy, error bounds and reference implementations."""

import json

import numpy as np
import pandas as pd
import pytest

from morrowcast.kernels.loess import decompose
from morrowcast.kernels.ragged import Ragged
from morrowcast.models import SeasonalTrend
from morrowcast.operators.metrics import AGGREGATED, METRICS
from morrowcast.queries import baselines, long_series, quality, statistical, training
from morrowcast.queries.baselines_sql import BACKTEST_CALENDAR_SERIES, WEEKLY_ERRORS
from morrowcast.queries.datasets_sql import baseline_backtest, valid_days_cte
from morrowcast.queries.forecasting_sql import PREDICT_NEW_HISTORY
from morrowcast.queries.quality_sql import EXACT_SERIES_COUNTS
from morrowcast.queries.training_sql import TRAIN_EVALUATE_BASELINES
from tests.builders import fit_arma_locally
from tests.compare import MEDIUM, SMALL, connect
from tests.plain import (
    check_fit_and_get_aicc_gap,
    min_grid_search_error,
    min_root_modulus,
    reference_multiplicative_smoothing,
    reference_smoothing,
    reference_canova_hansen,
    reference_stl,
)

ID_COLUMNS = ["store_id", "item_id"]


def parametrize_query(query, scale: str):
    return pytest.mark.parametrize(("query", "scale"), [(query, scale)])


def run_reference_sql(sql: str, data_dir: str) -> pd.DataFrame:
    result = connect(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def load_sales_volumes(data_dir: str, min_days: int) -> dict[tuple, np.ndarray]:
    sql = f"WITH {valid_days_cte(min_days)} SELECT store_id, item_id, list(volume ORDER BY t) FROM days GROUP BY ALL"
    return {
        (store, item): np.array(values, float)
        for store, item, values in connect(data_dir).sql(sql).fetchall()
    }


def assert_ordered_bounds(df: pd.DataFrame, suffix: str = "") -> None:
    bounds = df[
        [f"forecast_lower{suffix}", f"forecast{suffix}", f"forecast_upper{suffix}"]
    ].to_numpy()
    assert len(bounds)
    assert np.isfinite(bounds).all()
    assert (np.diff(bounds) >= 0).all()


def share_beating_last_week(
    df: pd.DataFrame, data_dir: str, has_features: bool
) -> float:
    baseline_df = run_reference_sql(
        f"""WITH {valid_days_cte(42, features=has_features)}, {baseline_backtest()}
        SELECT store_id, item_id, obs_day, y, f
        FROM pairs WHERE model = 'SeasonalNaive' AND target_column = 'volume'""",
        data_dir,
    )
    joined_df = df.merge(
        baseline_df, on=[*ID_COLUMNS, "obs_day"], how="outer", validate="1:1"
    )
    assert (joined_df.actual == joined_df.y).all()
    error_reduction = (joined_df.y - joined_df.f).abs() - (
        joined_df.y - joined_df.forecast
    ).abs()
    return (
        error_reduction.groupby([joined_df.store_id, joined_df.item_id]).sum() > 0
    ).mean()


@pytest.mark.parametrize(
    ("query", "has_features", "least_share"),
    [
        (statistical.forecast_seasonal_trend, False, 0.65),
        (statistical.forecast_seasonal_trend_arima, False, 0.65),
        (statistical.forecast_autoarima, False, 0.65),
        (statistical.forecast_autoarima_features, True, 0.75),
    ],
)
@pytest.mark.parametrize("scale", [MEDIUM])
def test_models_beat_seasonal_naive_with_calibrated_intervals(
    outcome, query, has_features, least_share
):
    df = outcome.rows.to_pandas()
    assert_ordered_bounds(df)
    assert share_beating_last_week(df, outcome.tables, has_features) >= least_share
    assert (
        0.88 <= df.actual.between(df.forecast_lower, df.forecast_upper).mean() <= 0.985
    )


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (training.train_evaluate_quick, ["FeedForward"]),
        (
            training.train_evaluate_high_performance,
            ["FeedForward", "DeepAR", "Transformer"],
        ),
        (training.train_evaluate_statistical, ["AutoARIMA", "SeasonalTrend", "NPTS"]),
    ],
)
@pytest.mark.parametrize("scale", [SMALL])
def test_trained_models_have_a_lower_mase_than_the_seasonal_baseline(
    outcome, query, labels
):
    df = outcome.rows.to_pandas()
    baseline_df = run_reference_sql(TRAIN_EVALUATE_BASELINES, outcome.tables)
    overall, baseline_overall = (
        table[table.store_id == AGGREGATED].set_index("model")
        for table in (df, baseline_df)
    )
    assert (overall.mase[labels] < baseline_overall.mase["SeasonalNaive"]).all()
    assert overall.point_count.sum() == 14 * (len(df) - len(overall))
    assert all(
        value is None or value >= 0
        for metric in METRICS
        for value in outcome.rows[metric].to_pylist()
    )
    actual_df = df[df.model.isin(baseline_df.model) & (df.store_id != AGGREGATED)]
    expected_df = actual_df[["target_column", *ID_COLUMNS, "model"]].merge(baseline_df)
    assert np.allclose(
        actual_df[list(METRICS)],
        expected_df[list(METRICS)].astype(float),
        equal_nan=True,
    )


@parametrize_query(training.train_evaluate_customized, MEDIUM)
def test_accounts_are_accepted_by_length_and_modelled_with_the_given_options(outcome):
    counts_df = run_reference_sql(
        """SELECT account, frequency, count(*) AS amounts, count_if(reported_at <> last_day(reported_at)) AS moved
        FROM period_reports WHERE frequency IN ('M', '3M') GROUP BY ALL""",
        outcome.tables,
    )
    baseline_df = (
        run_reference_sql(BACKTEST_CALENDAR_SERIES, outcome.tables)
        .rename(columns={"mase": "naive_mase"})
        .merge(counts_df)
    )
    df = outcome.rows.to_pandas().merge(baseline_df, how="outer")
    assert len(df) == 2 * len(baseline_df) and (df.truncated_count == df.moved).all()
    assert (
        df.accepted == (df.amounts - 4 >= df.frequency.map({"M": 24, "3M": 12}))
    ).all()
    assert df[~df.accepted][["arima_orders", "forecasts", "mase"]].isna().all(axis=None)
    for row in df.itertuples():
        params = json.loads(row.model_params)
        assert (params["model_name"], params["season_length"]) == (
            row.model,
            row.season_length,
        )
        assert (
            params["timeseries_number"]
            == df[df.frequency == row.frequency].accepted.sum() / 2
        )
    for label, model_df in df[df.accepted].groupby("model"):
        assert (
            np.isfinite(np.stack(model_df.forecasts)).all()
            and model_df.mase.median() <= 1.3 * model_df.naive_mase.median()
        )
        assert (np.stack(model_df.arima_orders) == [2, 1, 1, 0, 0, 0]).all() == (
            label == "SeasonalTrend"
        )


@parametrize_query(training.train_evaluate_tuned_networks, MEDIUM)
def test_tuned_networks_beat_seasonal_naive_and_preserve_market_column(outcome):
    sql = f"""WITH {valid_days_cte(42, features=True)}, {baseline_backtest()}
        SELECT store_id, item_id, target_column AS target_name, obs_day, market, y, f
        FROM pairs JOIN days USING (store_id, item_id, obs_day) WHERE model = 'SeasonalNaive'"""
    baseline_df = run_reference_sql(sql, outcome.tables)
    df = outcome.rows.to_pandas().merge(baseline_df, how="outer")
    assert_ordered_bounds(df)
    assert len(df) == 4 * len(baseline_df) and (df.actual == df.y).all()
    for (label, _), group_df in df.query("model != 'TrivialIdentity'").groupby(
        ["model", "target_name"]
    ):
        error_reduction = (group_df.y - group_df.f).abs() - (
            group_df.y - group_df.forecast
        ).abs()
        assert (
            error_reduction.groupby([group_df.store_id, group_df.item_id]).sum() > 0
        ).mean() >= 0.8
        coverage = group_df.y.between(
            group_df.forecast_lower, group_df.forecast_upper
        ).mean()
        assert coverage == pytest.approx(0.95, abs=0.02 if label == "MQ-CNN" else 0.04)


def assert_tracks_new_history(df: pd.DataFrame, median_col: str, data_dir: str) -> None:
    baseline = (
        run_reference_sql(PREDICT_NEW_HISTORY, data_dir)
        .set_index([*ID_COLUMNS, "obs_day"])
        .forecast_volume
    )
    assert sorted(df.set_index([*ID_COLUMNS, "obs_day"]).index) == sorted(
        baseline.index
    )
    assert df[median_col].sum() == pytest.approx(baseline.sum(), rel=0.2)


@parametrize_query(training.stored_session_inventory, SMALL)
def test_inventory_lists_only_completed_sessions(outcome):
    df = outcome.rows.to_pandas()
    markets = run_reference_sql(
        "SELECT DISTINCT market FROM store_demand", outcome.tables
    ).market
    assert sorted(df.partition_root) == sorted(
        4 * [f"market={market}" for market in markets]
    )
    assert set(zip(df.session_rank, df.frequency, df.prediction_length)) == {
        (3, "D", 14),
        (2, "D", 7),
    }


@parametrize_query(statistical.decompose_loess, SMALL)
def test_loess_components_match_reference_stl(outcome):
    df = outcome.rows.to_pandas()
    series = load_sales_volumes(outcome.tables, 56)
    assert len(df) == sum(map(len, series.values()))
    settings = SeasonalTrend(
        seasonal=7, seasonal_deg=1, trend=15, low_pass=9
    ).loess_settings(7)
    for key, series_df in list(df.sort_values("obs_day").groupby(ID_COLUMNS))[::10]:
        trend, seasonal = reference_stl(series[key], settings)
        expected = np.column_stack(
            [series[key], trend, seasonal, series[key] - trend - seasonal]
        )
        assert series_df[
            ["volume", "trend", "seasonal", "remainder"]
        ].to_numpy() == pytest.approx(expected, abs=1e-6)


@parametrize_query(statistical.fit_trend_smoothing, SMALL)
def test_smoothing_fit_is_no_worse_than_grid_search(outcome):
    series = load_sales_volumes(outcome.tables, 28)
    for fit in outcome.rows.to_pandas().itertuples():
        values = pd.Series(series.pop((fit.store_id, fit.item_id)))
        initial_level, *observations = values - values.groupby(
            values.index % 7
        ).transform("mean")
        expected = reference_smoothing(observations, initial_level, fit.alpha, fit.beta)
        assert (fit.final_level, fit.final_slope, fit.sse) == pytest.approx(
            expected, abs=1e-6
        )
        assert fit.sse <= min_grid_search_error(observations, initial_level) + 1e-6
    assert not series


@parametrize_query(statistical.forecast_npts_sampled, SMALL)
def test_npts_samples_follow_weighted_empirical_distribution(outcome):
    df = outcome.rows.to_pandas()
    series = load_sales_volumes(outcome.tables, 28)
    assert len(df) == 14 * len(series)
    bounds = df[["forecast_lower", "forecast", "forecast_upper"]].to_numpy()
    assert (np.sort(np.stack(df.samples))[:, [2, 50, 97]] == bounds).all()
    for key, series_df in df.groupby(ID_COLUMNS):
        values = series[key]
        samples = np.concatenate(list(series_df.samples))
        weights = np.exp(np.arange(len(values)) / (len(values) + 14))
        expected_cdf = (values <= values[:, None]) @ weights / weights.sum()
        assert (samples <= values[:, None]).mean(axis=1) == pytest.approx(
            expected_cdf, abs=0.07
        )


@parametrize_query(statistical.seasonal_differencing_test, SMALL)
def test_seasonal_differencing_returns_a_result_per_series_and_target(outcome):
    df = outcome.rows.to_pandas()
    assert len(df) == 2 * len(load_sales_volumes(outcome.tables, 1))
    assert (df.season_ok == (df.day_count >= 17)).all() and (
        df.season_ok == df.refusal.isna()
    ).all()
    tested_df = df.dropna(subset="ocsb_statistic")
    assert (
        tested_df.seasonal_differences
        == (tested_df.ocsb_statistic > tested_df.critical_value)
    ).all()


@parametrize_query(statistical.autoarima_order_search, SMALL)
def test_order_search_returns_orders_and_coefficients_per_series_and_target(outcome):
    fits = outcome.rows.to_pandas()
    assert len(fits) == 2 * len(load_sales_volumes(outcome.tables, 28))
    assert np.isfinite(fits[["aicc", "variance"]]).all(axis=None)
    for fit in fits.itertuples():
        coefficient_counts = [
            len(fit.ar),
            len(fit.ma),
            len(fit.seasonal_ar),
            len(fit.seasonal_ma),
        ]
        assert coefficient_counts == list(np.delete(fit.arima_orders, [1, 4]))


@parametrize_query(statistical.autoarima_order_search, MEDIUM)
def test_no_valid_neighbouring_order_improves_selected_aicc(outcome):
    fits = outcome.rows.to_pandas()
    series = load_sales_volumes(outcome.tables, 28)
    offsets = np.vstack([np.eye(5, dtype=int), [1, 1, 0, 0, 0], [0, 0, 1, 1, 0]])
    assert fits.converged.all()
    comparisons = []
    for fit in fits.query("target_name == 'volume' and variance > 0").itertuples():
        (p, d, q, seasonal_p, seasonal_d, seasonal_q), values = (
            fit.arima_orders,
            series[fit.store_id, fit.item_id],
        )
        differenced = np.diff(values[7:] - values[:-7] if seasonal_d else values, d)
        candidates, length = np.vstack([offsets, -offsets]) + [
            p,
            q,
            seasonal_p,
            seasonal_q,
            fit.constant != 0,
        ], len(differenced)
        in_bounds = (
            (candidates >= 0) & (candidates <= [5, 5, 2, 2, d + seasonal_d < 2])
        ).all(axis=1)
        candidates = candidates[in_bounds & (candidates.sum(axis=1) <= length / 3)]
        comparisons += [(differenced, candidate, fit.aicc) for candidate in candidates]
    differenced, candidates, selected_aicc = zip(*comparisons)
    refitted = fit_arma_locally(differenced, np.array(candidates), season=7)
    n_obs = np.array(list(map(len, differenced)))
    n_params = np.sum(candidates, axis=1) + 1
    candidate_aicc = n_obs * (
        np.log(2 * np.pi * refitted.sse / n_obs) + 1
    ) + 2 * n_params * n_obs / (n_obs - n_params - 1)
    assert ((candidate_aicc > np.array(selected_aicc) - 1e-3) | refitted.at_bound).all()


@parametrize_query(statistical.autoarima_order_search, MEDIUM)
def test_selected_models_have_roots_outside_unit_circle_and_near_optimal_aicc(outcome):
    fits = outcome.rows.to_pandas()
    series = load_sales_volumes(outcome.tables, 28)
    assert min(min_root_modulus(fit, 7) for fit in fits.itertuples()) >= 1.001
    for fit in fits.query("target_name == 'volume'").itertuples():
        assert check_fit_and_get_aicc_gap(fit, series[fit.store_id, fit.item_id]) < 0.1


@parametrize_query(statistical.autoarima_feature_effects, MEDIUM)
def test_feature_effects_are_jointly_optimal_with_arima_coefficients(outcome):
    columns = ", ".join(
        f"list({name} ORDER BY t) AS {name}"
        for name in ("volume", "is_promo", "is_holiday", "price")
    )
    sql = f"WITH {valid_days_cte(42, features=True)} SELECT store_id, item_id, {columns} FROM days GROUP BY ALL"
    fits = outcome.rows.to_pandas().merge(
        run_reference_sql(sql, outcome.tables), how="outer", validate="1:1"
    )
    assert (fits.promo_effect.dropna() > 0).mean() >= 0.75
    assert np.stack(fits.arima_orders)[:, [0, 2, 3, 5]].any(axis=1).mean() >= 0.4
    for fit in fits.itertuples():
        features = np.array([fit.is_promo, fit.is_holiday, fit.price])
        effects = [fit.promo_effect, fit.holiday_effect, fit.price_effect]
        assert (
            check_fit_and_get_aicc_gap(
                fit, np.array(fit.volume, float), features, effects
            )
            < 0.1
        )
        differenced = np.diff(features, fit.arima_orders[1])
        differenced = (
            differenced[:, 7:] - differenced[:, :-7]
            if fit.arima_orders[4]
            else differenced
        )
        for i, (feature, effect) in enumerate(zip(differenced, effects)):
            design_matrix = np.column_stack(
                [np.full(len(feature), fit.constant != 0), *differenced[:i]]
            ).astype(float)
            residuals = (
                feature - design_matrix @ np.linalg.lstsq(design_matrix, feature)[0]
            )
            assert np.isnan(effect) == (
                residuals @ residuals <= 1e-9 * feature @ feature
            )


@parametrize_query(statistical.seasonal_stability_test, SMALL)
def test_stability_statistic_matches_reference_canova_hansen(outcome):
    df = outcome.rows.to_pandas()
    series = load_sales_volumes(outcome.tables, 1)
    assert (
        len(df) == 2 * len(series)
        and (df.needs_differencing == (df.statistic > 1.69202)).all()
    )
    assert (df.lag_count == np.rint(7 * (df.day_count / 100) ** 0.25)).all()
    for row in df.query("target_name == 'volume'").itertuples():
        expected = reference_canova_hansen(series[row.store_id, row.item_id], 7)
        assert row.statistic == pytest.approx(
            np.nan if expected is None else expected, nan_ok=True
        )


@parametrize_query(statistical.forecast_growth_trend, MEDIUM)
def test_growth_trend_fits_positive_accounts_no_worse_than_grid_search(outcome):
    baseline_df = run_reference_sql(BACKTEST_CALENDAR_SERIES, outcome.tables).rename(
        columns={"mase": "naive_mase"}
    )
    df = outcome.rows.to_pandas().merge(baseline_df, how="left")
    param_grid = np.meshgrid(*[np.linspace(0, 1, 11)] * 2)
    assert (
        df.accepted == (df.adjusted.map(min) > 0)
    ).all() and df.accepted.mean() > 0.7
    assert df[~df.accepted].loc[:, "alpha":"mase"].isna().all(axis=None)
    fits = df[df.accepted]
    assert fits.mase.median() <= 1.3 * fits.naive_mase.median()
    for fit in fits.itertuples():
        assert (fit.final_level, fit.final_growth, fit.sse) == pytest.approx(
            reference_multiplicative_smoothing(fit.adjusted, fit.alpha, fit.beta)
        )
        assert (
            fit.sse
            <= reference_multiplicative_smoothing(fit.adjusted, *param_grid)[2].min()
            * (1 + 1e-9)
            + 1e-6
        )


@parametrize_query(quality.approx_series_counts, MEDIUM)
def test_approx_series_counts_are_within_tolerance(outcome):
    exact_df = run_reference_sql(EXACT_SERIES_COUNTS, outcome.tables)
    joined_df = outcome.rows.to_pandas().merge(exact_df, how="outer")
    assert list(joined_df.series_estimate) == pytest.approx(
        list(joined_df.series_count), rel=0.03
    )


@parametrize_query(baselines.approx_error_quantiles, MEDIUM)
def test_approx_error_quantiles_are_within_rank_tolerance(outcome):
    errors_by_group = (
        run_reference_sql(WEEKLY_ERRORS, outcome.tables)
        .groupby(["market", "target_column"])
        .error_value
    )
    df = outcome.rows.to_pandas()
    assert len(df) == 5 * errors_by_group.ngroups
    for row in df.itertuples():
        errors = errors_by_group.get_group((row.market, row.target_column))
        assert row.point_count == len(errors)
        assert (
            (errors < row.error_value).mean() - 0.002
            <= row.per_mille / 1000
            <= (errors <= row.error_value).mean() + 0.002
        )


@parametrize_query(training.train_evaluate_long_statistical, MEDIUM)
def test_long_series_evaluation_uses_full_history_and_npts_metrics_match_reference(
    outcome,
):
    meters = run_reference_sql(
        """SELECT meter_id, list(load_kw ORDER BY read_at, reading_id) AS loads
        FROM (SELECT DISTINCT * FROM meter_readings)
        WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(load_kw) GROUP BY ALL HAVING count(*) >= 60""",
        outcome.tables,
    )
    df = outcome.rows.to_pandas().set_index(["meter_id", "model"])
    assert len(df) == 2 * len(meters) and np.isfinite(df.rmse).all()
    for meter, loads in meters.itertuples(index=False):
        train, forecasts = np.array(loads[:-12]), []
        for step in range(12):
            indices = np.array(
                sorted(
                    range((len(train) + step) % 24, len(train), 24),
                    key=train.__getitem__,
                )
            )
            weights = np.exp(indices / len(loads))
            median = train[
                indices[np.searchsorted(weights.cumsum(), weights.sum() / 2)]
            ]
            forecasts.append([np.average(train[indices], weights=weights), median])
        mean_forecast_errors, median_forecast_errors = (
            np.transpose(forecasts) - loads[-12:]
        )
        row = df.loc[meter, "NPTS"]
        scale = np.abs(train[24:] - train[:-24]).mean() or np.nan
        expected = [
            len(train),
            np.sqrt(np.mean(mean_forecast_errors**2)),
            np.abs(median_forecast_errors).mean() / scale,
        ]
        assert [row.train_length, row.rmse, row.mase] == pytest.approx(
            expected, abs=1e-9, nan_ok=True
        )


@parametrize_query(training.train_evaluate_long_arima, MEDIUM)
def test_long_series_arima_uses_full_history_and_fits_no_worse_than_white_noise(
    outcome,
):
    meters = run_reference_sql(
        """SELECT meter_id, list(load_kw ORDER BY read_at, reading_id) AS loads
        FROM (SELECT DISTINCT * FROM meter_readings)
        WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(load_kw) GROUP BY ALL HAVING count(*) >= 60""",
        outcome.tables,
    )
    df = outcome.rows.to_pandas().set_index(["meter_id", "model"])
    assert (
        len(df) == 2 * len(meters) and np.isfinite(df.rmse).all() and df.converged.all()
    )
    for meter, loads in meters.itertuples(index=False):
        row = df.loc[meter, "AutoARIMA"]
        differenced = np.diff(np.array(loads[:-12]), row.arima_orders[1])
        assert (
            row.train_length == len(loads) - 12
            and row.sse <= (1 + 1e-9) * differenced @ differenced
        )


def read_meter_loads(data_dir: str) -> dict[int, np.ndarray]:
    sql = """SELECT meter_id, list(load_kw ORDER BY read_at, reading_id)
        FROM (SELECT DISTINCT * FROM meter_readings)
        WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(load_kw) GROUP BY ALL"""
    return {
        meter: np.array(loads) for meter, loads in connect(data_dir).sql(sql).fetchall()
    }


def decompose_robustly(loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components from robust STL on the full, unchunked series."""
    return decompose(
        Ragged(loads, np.array([len(loads)])),
        SeasonalTrend(robust=True).loess_settings(24),
    )


@parametrize_query(long_series.seasonal_stability_long_series, MEDIUM)
def test_long_series_stability_statistic_matches_reference_on_full_history(outcome):
    rows_by_meter = {row["meter_id"]: row for row in outcome.rows.to_pylist()}
    meters = read_meter_loads(outcome.tables)
    assert rows_by_meter.keys() == meters.keys() and len(rows_by_meter) == len(
        outcome.rows
    )
    for meter, loads in meters.items():
        expected = reference_canova_hansen(loads, 24) if len(loads) >= 53 else None
        assert (
            rows_by_meter[meter]["reading_count"],
            rows_by_meter[meter]["ch_statistic"],
        ) == (len(loads), pytest.approx(expected))


@parametrize_query(long_series.outlying_readings, MEDIUM)
def test_outliers_match_unchunked_decomposition_per_meter(outcome):
    expected = []
    for meter, loads in read_meter_loads(outcome.tables).items():
        if len(loads) >= 48:
            abs_residuals = np.abs(loads - sum(decompose_robustly(loads)))
            expected += [
                (meter, i, loads[i])
                for i in np.flatnonzero(
                    abs_residuals > 6 * np.median(abs_residuals) + 1e-8
                )
            ]
    actual = outcome.rows.select(["meter_id", "reading_number", "load_kw"]).to_pylist()
    assert expected and sorted(tuple(row.values()) for row in actual) == sorted(
        expected
    )


@parametrize_query(training.train_evaluate_long_growth, MEDIUM)
def test_long_series_growth_matches_reference_or_reports_rejection_reason(outcome):
    df = outcome.rows.to_pandas().set_index("meter_id")
    meters = read_meter_loads(outcome.tables)
    assert sorted(df.index) == sorted(meters) and df.reason.isna().any()
    for meter, loads in meters.items():
        row, train = df.loc[meter], loads[:-12]
        if len(train) < 48:
            assert row.reason.startswith("too_short")
        elif (adjusted := train - decompose_robustly(train)[1]).min() <= 0:
            assert row.reason == "not_positive"
        else:
            level, growth, _ = reference_multiplicative_smoothing(
                adjusted, row.alpha, row.beta, row.damping
            )
            assert (
                row.train_length,
                row.final_level,
                row.growth_rate + 1,
            ) == pytest.approx((len(train), level, growth))
