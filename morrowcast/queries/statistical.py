"""Per-series statistical tests, decompositions and forecasting models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.calendar import CALENDAR_CODES, Frequency
from morrowcast.functions.quantiles import (
    BOUND_NAMES,
    interval_levels,
    normal_quantiles,
)
from morrowcast.functions.sql import literal
from morrowcast.kernels.arma import POLYNOMIAL_SIGNS
from morrowcast.models import NPTS, AutoARIMA, SeasonalTrend, Task
from morrowcast.models.autoregression import forecast_ar1
from morrowcast.models.seasonal_trend import TrendSmoothing
from morrowcast.operators import decomposition
from morrowcast.operators.frames import derive, stack
from morrowcast.operators.metrics import SCORED_LEVELS, score_forecasts
from morrowcast.operators.samples import with_sample_bounds
from morrowcast.operators.series import RECORD_KEY, hold_out
from morrowcast.operators.stationarity import (
    CanovaHansen,
    ocsb_critical_value,
    ocsb_test,
)
from morrowcast.operators.validation import TOO_SHORT_FOR_MODEL
from morrowcast.plans.backtest import explode_by_period, with_seasonal_error
from morrowcast.queries.datasets import (
    DAILY_TASK,
    DEMAND,
    DEMAND_WITH_FEATURES,
    MIN_FORECAST_HISTORY,
    HOURLY_TASK,
    LOAD,
    OBS_DAY,
    REPORTS,
    SPLIT,
    WEEK,
    demand_records,
    hourly_means,
    report_records,
    volume_records,
)
from morrowcast.queries.holdout import BOUNDS, DAY_AND_ACTUAL, Holdout, volume_intervals
from morrowcast.runtime import checkpoint, spread
from morrowcast.sources.tables import materialise

_IDS = DEMAND.key_columns
_DAY_COUNT = "bigint(size(target_values)) AS day_count"


def seasonal_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weekly seasonal strength of each series with at least two weeks of history."""
    strengths = decomposition.seasonal_strength(volume_records(spark, sf_dir), WEEK)
    return strengths.selectExpr(*_IDS, "season_ok", "strength", "needs_differencing")


def seasonal_differencing_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the OCSB test per series and target to check whether weekly seasonal differencing is needed.

    If a series cannot support a weekly season, ``refusal`` holds the training job's rejection reason.
    """
    return ocsb_test(demand_records(spark, sf_dir), "target_values", WEEK).selectExpr(
        *_IDS,
        "target_name",
        _DAY_COUNT,
        f"{WEEK} AS season_length",
        "season_ok",
        "ocsb_lags",
        "ocsb_statistic",
        f"{literal(ocsb_critical_value(WEEK))} AS critical_value",
        "if(season_ok, int(has_seasonal_root), NULL) AS seasonal_differences",
        f"if(season_ok, NULL, {literal(TOO_SHORT_FOR_MODEL)}) AS refusal",
    )


def seasonal_stability_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Canova-Hansen test per series and target to detect unstable weekly seasonality that needs differencing."""
    return (
        CanovaHansen()
        .apply(demand_records(spark, sf_dir), "target_values", WEEK)
        .selectExpr(
            *_IDS,
            "target_name",
            _DAY_COUNT,
            "ch_lags AS lag_count",
            "ch_statistic AS statistic",
            "has_seasonal_root AS needs_differencing",
        )
    )


def decompose_classical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each meter's hourly load into a moving-average trend, fixed daily seasonality and a remainder."""
    hourly_load = hourly_means(spark, sf_dir).selectExpr(
        "series", "inline(points) AS (position, value)"
    )
    return decomposition.classical_decomposition(
        hourly_load, HOURLY_TASK.season
    ).selectExpr(
        *LOAD.key_columns,
        f"{LOAD.grid.time_at('position')} AS hour_start",
        "value AS mean_load",
        "trend",
        "seasonal",
        "remainder",
    )


def decompose_loess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each volume series of at least eight weeks into trend, weekly seasonality and remainder using STL."""
    settings = SeasonalTrend(seasonal=7, seasonal_deg=1).loess_settings(WEEK)
    components = decomposition.loess_decomposition(
        spread(volume_records(spark, sf_dir, 8 * WEEK), "series"), settings
    )
    positions = "sequence(next_position - size(target_values), next_position - 1)"
    zipped = f"arrays_zip({positions}, target_values, trend, seasonal)"
    return components.selectExpr(
        "series", f"inline({zipped}) AS (position, value, trend, seasonal)"
    ).selectExpr(
        *_IDS,
        OBS_DAY,
        "int(value) AS volume",
        "trend",
        "seasonal",
        "value - trend - seasonal AS remainder",
    )


def fit_trend_smoothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit trend smoothing to each volume series minus its weekday means; materialise the parameters and final state."""
    records = spread(volume_records(spark, sf_dir, MIN_FORECAST_HISTORY), "series")
    adjusted = decomposition.subtract_phase_means(
        records, "target_values", WEEK, result="target_values"
    )
    fitted = TrendSmoothing().fit(
        adjusted, DAILY_TASK, starting_level="target_values[0]"
    )
    state = fitted.selectExpr(
        *_IDS,
        "period_count AS day_count",
        "alpha",
        "beta",
        "final_level",
        "final_slope",
        "sse",
    )
    return materialise(state, "smoothing")


def forecast_autoregression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next 14 days of each series with an AR(1) model and 95% intervals that widen over the horizon."""
    forecasts = forecast_ar1(
        volume_records(spark, sf_dir, MIN_FORECAST_HISTORY),
        DAILY_TASK,
        interval_levels(),
    )
    return explode_by_period(forecasts, DAILY_TASK, quantiles="quantiles").selectExpr(
        *_IDS, OBS_DAY, "intercept", "phi", *BOUNDS
    )


def forecast_npts_seasonal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next 14 days of each series from the weighted distribution of past volumes on the same weekday."""
    forecasts = NPTS().forecast(
        volume_records(spark, sf_dir, MIN_FORECAST_HISTORY),
        None,
        DAILY_TASK,
        interval_levels(),
    )
    daily_forecasts = explode_by_period(
        forecasts, DAILY_TASK, mean="mean", quantiles="quantiles"
    )
    return daily_forecasts.selectExpr(*_IDS, OBS_DAY, *BOUNDS, "mean AS forecast_mean")


def forecast_npts_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw 100 samples per forecast day from each series' past volumes and compute their interval bounds."""
    samples = NPTS(use_seasonal_model=False).sample(
        volume_records(spark, sf_dir, MIN_FORECAST_HISTORY), DAILY_TASK
    )
    daily_forecasts = with_sample_bounds(
        explode_by_period(samples, DAILY_TASK, samples="samples"),
        interval_levels(),
        all_finite=True,
    )
    return daily_forecasts.selectExpr(*_IDS, OBS_DAY, "samples", *BOUND_NAMES)


def autoarima_order_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a seasonal ARIMA model per series and target by stepwise search and materialise the result."""
    fitted = AutoARIMA().fit(
        demand_records(spark, sf_dir, MIN_FORECAST_HISTORY), DAILY_TASK
    )
    selected_models = fitted.selectExpr(
        *_IDS,
        "target_name",
        "arima_orders",
        "constant",
        *POLYNOMIAL_SIGNS,
        "sse",
        "variance",
        "criterion AS aicc",
        "models_tried",
        "converged",
    )
    return materialise(selected_models, "autoarima")


def autoarima_feature_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate promotion, holiday and price effects on each series' volume by regression with ARIMA errors.

    An effect is null if its feature is constant or collinear with earlier features within the series.
    """
    effect_columns = {
        "is_promo": "promo_effect",
        "is_holiday": "holiday_effect",
        "price": "price_effect",
    }
    records = volume_records(
        spark, sf_dir, SPLIT.min_length, DEMAND.but(features=effect_columns)
    )
    fitted = materialise(
        AutoARIMA().fit(
            records, replace(DAILY_TASK, feature_count=len(effect_columns))
        ),
        "autoarima",
    )
    return fitted.selectExpr(
        *_IDS,
        "period_count AS day_count",
        *(
            f"feature_effects[{index}] AS {name}"
            for index, name in enumerate(effect_columns.values())
        ),
        *("arima_orders", *POLYNOMIAL_SIGNS, "constant", "sse", "criterion AS aicc"),
    )


def forecast_autoarima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a seasonal ARIMA model per series and include the selected orders."""
    return (
        Holdout.of_volume(spark, sf_dir, AutoARIMA())
        .points()
        .selectExpr(*DAY_AND_ACTUAL, *BOUNDS, "arima_orders")
    )


def forecast_autoarima_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest ARIMA models with price, promotions and holidays as exogenous features."""
    return volume_intervals(spark, sf_dir, AutoARIMA(), DEMAND_WITH_FEATURES)


def forecast_seasonal_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a per-series model that combines weekly seasonality with a smoothed trend."""
    return volume_intervals(spark, sf_dir, SeasonalTrend())


def forecast_seasonal_trend_arima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a per-series model that combines weekly seasonality with ARIMA on the seasonally adjusted values."""
    return volume_intervals(spark, sf_dir, SeasonalTrend(model="ARIMA"))


def forecast_growth_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a seasonal model with a multiplicative trend for each seasonal account.

    An account is ``accepted`` if all its seasonally adjusted values are positive. Other accounts are not fitted.
    """
    grid = REPORTS.grid
    model = SeasonalTrend(model_kwargs={"trend": "mul"})
    task = Task(4, step=grid.step)
    smoothing = model.adjusted_model()
    backtest_records = derive(
        hold_out(
            report_records(spark, sf_dir), [task.horizon], task.horizon, task.step
        ),
        season=grid.season,
    )
    backtest_records = checkpoint(
        with_seasonal_error(
            backtest_records.filter("size(target_values) >= 2 * season"), "season"
        )
    )
    season_lengths = sorted(
        {Frequency.parse(code).season for code in CALENDAR_CODES} - {1}
    )
    adjusted = stack(
        model.adjusted(
            backtest_records.filter(f"season = {length}"), replace(task, season=length)
        )
        for length in season_lengths
    )
    adjusted = materialise(derive(adjusted, accepted=smoothing.accepts), "adjusted")

    accepted_records = adjusted.filter("accepted")
    fitted = materialise(
        smoothing.fit(spread(accepted_records, *RECORD_KEY), task), model.column_prefix
    )
    forecasts = model.with_paths(accepted_records.join(fitted, RECORD_KEY), task)
    result_columns = [
        "alpha",
        "beta",
        "final_level",
        "final_slope AS final_growth",
        "sse",
        "mean AS forecasts",
        "mase",
    ]
    scores = score_forecasts(
        derive(
            forecasts, quantiles=normal_quantiles("mean", "deviation", SCORED_LEVELS)
        )
    )
    accounts = adjusted.selectExpr(
        "series",
        *REPORTS.key_columns,
        "season AS season_length",
        "target_values AS adjusted",
        "accepted",
    )
    return accounts.join(
        scores.selectExpr("series", *result_columns), "series", "left"
    ).drop("series")
