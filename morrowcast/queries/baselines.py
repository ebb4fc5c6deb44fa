"""Forecasts and backtests with the two baseline models at daily, hourly, weekly and calendar frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.sql import all_finite, all_not_null, literal
from morrowcast.models import BASELINES, SeasonalNaive, Task
from morrowcast.operators.metrics import errors_by_step, score_forecasts
from morrowcast.operators.resample import (
    fill_common_range,
    fill_whole_periods,
    fill_with_zeros,
    resample,
)
from morrowcast.operators.series import series_records
from morrowcast.operators.skew import distinct_rows, top_rows
from morrowcast.operators.windows import TRAINING_HORIZONS, RollingWindows
from morrowcast.plans import backtest
from morrowcast.queries.datasets import (
    DAILY_TASK,
    DEMAND,
    MIN_FORECAST_HISTORY,
    HOURLY_TASK,
    LOAD,
    OBS_DAY,
    REPORTS,
    SPLIT,
    THREE_WINDOWS,
    WEEK,
    demand_records,
    demand_series,
    hourly_records,
    report_records,
    table,
    volume_records,
)
from morrowcast.spec import SeriesSpec

_BASELINE_PREFIXES = tuple(model.column_prefix for model in BASELINES)
_WORST_PER_STORE = 5
_ERROR_PER_MILLES = (25, 100, 500, 900, 975)
# Tolerance for floating-point error in monetary sums that should cancel to zero.
_EPSILON = 1e-6


def _seasonal_baseline_scores(records: DataFrame, task: Task) -> DataFrame:
    """Compute seasonal naive metrics for each record, holding out its last horizon."""
    return score_forecasts(
        backtest.backtest_baselines(records, [SeasonalNaive()], task, [task.horizon])
    )


def _forecast_next_periods(
    series: DataFrame, spec: SeriesSpec, task: Task
) -> DataFrame:
    """Forecast with both baselines for the series that meet the minimum training length."""
    eligible_series = series.filter(
        f"size(points) >= {TRAINING_HORIZONS * task.horizon}"
    )
    return backtest.baseline_forecasts(
        series_records(eligible_series, spec), BASELINES, task
    )


def forecast_calendar_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each account's next six periods at its own frequency and season length, in one query plan."""
    grid = REPORTS.grid
    forecasts = backtest.baseline_forecasts(
        report_records(spark, sf_dir), BASELINES, Task(6, grid.season, grid.step)
    )
    return forecasts.selectExpr(
        *REPORTS.key_columns,
        "ahead + 1 AS horizon_step",
        f"{grid.time_at('position')} AS forecast_date",
        *_BASELINE_PREFIXES,
    )


def backtest_calendar_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the seasonal baseline on each account's last four periods, with MASE to compare across accounts."""
    grid = REPORTS.grid
    scores = _seasonal_baseline_scores(
        report_records(spark, sf_dir), Task(4, grid.season, grid.step)
    )
    return scores.selectExpr(
        *REPORTS.key_columns,
        f"{grid.season} AS season_length",
        "mae",
        "seasonal_error",
        "mase",
    )


def meter_hourly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a previous-day load forecast on the last day of each meter's latest contiguous hourly segment."""
    records = hourly_records(
        spark, sf_dir, RollingWindows(HOURLY_TASK.horizon).min_length
    )
    return _seasonal_baseline_scores(records, HOURLY_TASK).selectExpr(
        *LOAD.key_columns,
        "hour_count",
        f"{LOAD.grid.time_at('next_position')} AS test_start",
        "rmse",
        "mase",
        "nd",
    )


def weekly_store_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each store's total volume for the next four weeks, with weeks ending on Tuesday."""
    spec = SeriesSpec("obs_time", "W-TUE", targets="volume", identifiers="store_id")
    sales = distinct_rows(
        table(spark, sf_dir, "store_demand").filter(all_not_null(spec.columns))
    )
    weekly_series = fill_whole_periods(
        resample(sales, spec, {"volume": "sum(volume)"}), spec
    )
    return _forecast_next_periods(
        weekly_series, spec, Task(4, spec.frequency.season)
    ).selectExpr(
        *spec.key_columns,
        f"{spec.grid.time_at('position')} AS week_end",
        "bigint(size(target_values)) AS week_count",
        *_BASELINE_PREFIXES,
    )


def supplier_monthly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a previous-year forecast on each supplier's last twelve monthly totals."""
    spec = SeriesSpec(
        "l_shipdate", "M", ("l_quantity", "l_extendedprice"), identifiers="l_suppkey"
    )
    task = Task(12, spec.frequency.season)
    line_items = table(spark, sf_dir, "lineitem").filter(
        f"{all_not_null(spec.columns)} AND {all_finite(spec.targets)}"
    )
    monthly_series = fill_with_zeros(
        resample(line_items, spec, {name: f"sum({name})" for name in spec.targets}),
        spec,
    )
    eligible_series = monthly_series.filter(
        f"size(points) >= {RollingWindows(task.horizon).min_length}"
    )
    records = series_records(
        eligible_series,
        spec,
        "bigint(size(points)) AS month_count",
        "last_time AS last_month",
    )
    return _seasonal_baseline_scores(records, task).selectExpr(
        *spec.key_columns,
        "target_name AS target_column",
        "month_count",
        "last_month",
        "rmse",
        f"if(seasonal_error < {_EPSILON}, NULL, mase) AS mase",
        f"if(absolute_actual < {_EPSILON}, NULL, nd) AS nd",
    )


def event_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast event counts by type in six-hour intervals over the next two days."""
    spec = SeriesSpec("ts", "6H", targets="event_count", identifiers="event_type")
    events = table(spark, sf_dir, "events").filter(all_not_null(["ts", "event_type"]))
    event_counts = fill_common_range(
        resample(events, spec, {"event_count": "count(*)"}), spec
    )
    return _forecast_next_periods(
        event_counts, spec, Task(8, spec.frequency.season, spec.frequency.step)
    ).selectExpr(
        *spec.key_columns,
        f"{spec.grid.time_at('position')} AS step_start",
        *(f"bigint({name}) AS {name}" for name in _BASELINE_PREFIXES),
    )


def accuracy_by_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each baseline's error by lead time in days, pooled over all series and three windows."""
    records = demand_records(spark, sf_dir, THREE_WINDOWS.min_length)
    forecasts = backtest.backtest_baselines(
        records, BASELINES, DAILY_TASK, THREE_WINDOWS.cuts
    )
    return errors_by_step(forecasts, ["model", "target_name"]).withColumnRenamed(
        "target_name", "target_column"
    )


def worst_series_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five items per store with the highest seasonal baseline MASE on volume, for review."""
    scores = _seasonal_baseline_scores(
        volume_records(spark, sf_dir, SPLIT.min_length), DAILY_TASK
    )
    item_scores = scores.filter("mase IS NOT NULL").selectExpr(
        *DEMAND.key_columns, "mae", "mase"
    )
    worst_items = top_rows(
        item_scores,
        ["store_id"],
        "round(mase, 9) DESC, item_id",
        _WORST_PER_STORE,
        rank="error_rank",
    )
    return worst_items.select("store_id", "error_rank", "item_id", "mae", "mase")


def best_model_per_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each series' next 14 days with the baseline that performed best on its three backtest windows."""
    records = volume_records(spark, sf_dir, THREE_WINDOWS.min_length)
    return backtest.best_baseline_forecasts(
        records, BASELINES, DAILY_TASK, THREE_WINDOWS.cuts
    ).selectExpr(
        *DEMAND.key_columns,
        OBS_DAY,
        "model",
        "bigint(backtest_error) AS backtest_error",
        "mean AS forecast_volume",
    )


def rolling_origin_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score both baselines from every possible forecast origin in each series, for the most stable error estimate."""
    scores = backtest.rolling_origin_scores(
        volume_records(spark, sf_dir, SPLIT.min_length), BASELINES, DAILY_TASK
    )
    return scores.selectExpr(
        *DEMAND.key_columns,
        "model",
        "window_count",
        "mean_mae",
        "worst_mae",
        "mean_mase",
    )


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate week-over-week error quantiles per market, as the seasonal baseline has no prediction interval."""
    series = demand_series(
        spark, sf_dir, MIN_FORECAST_HISTORY, DEMAND.but(passthrough="market")
    )
    records = series_records(series, DEMAND, "points.market AS market")
    quantiles = backtest.seasonal_error_quantiles(
        records, "market", WEEK, [per_mille / 1000 for per_mille in _ERROR_PER_MILLES]
    )
    return quantiles.selectExpr(
        "*", f"posexplode({literal(_ERROR_PER_MILLES)}) AS (place, per_mille)"
    ).selectExpr(
        "market",
        "target_name AS target_column",
        "per_mille",
        "point_count",
        "errors[place] AS error_value",
    )
