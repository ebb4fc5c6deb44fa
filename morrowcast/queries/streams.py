"""Streaming queries. Each runs a job until all source files are processed and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.models import SeasonalNaive
from morrowcast.plans.backtest import baseline_forecasts
from morrowcast.queries.datasets import (
    DAILY_TASK,
    DEMAND,
    MIN_FORECAST_HISTORY,
    HORIZON,
    IDS,
    LOAD,
    WEEK,
    table_path,
    volume_records,
)
from morrowcast.runtime import work_folder
from morrowcast.sources.tables import write_table
from morrowcast.streaming.readings import PeriodSummaries, ReadingRuns
from morrowcast.streaming.records import (
    AccuracyMonitor,
    CurrentHistory,
    RollingForecast,
    SeriesHealth,
)
from morrowcast.streaming.runner import read_stream

READING_SCHEMA = (
    "reading_id bigint, meter_id bigint, read_at timestamp_ntz, received_at timestamp_ntz, "
    "load_kw double, air_temp double"
)
RECORD_SCHEMA = (
    "record_id bigint, store_id bigint, item_id bigint, market string, obs_time timestamp_ntz, volume int, "
    "revenue double, price double, is_promo int, is_holiday int, received_at timestamp_ntz"
)
_VOLUME = DEMAND.but(targets="volume")
_OUTAGE_MINUTES = 90


def _read_meter_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_stream(spark, table_path(sf_dir, "meter_readings"), READING_SCHEMA)


def _read_demand_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_stream(spark, table_path(sf_dir, "fresh_demand"), RECORD_SCHEMA)


def stream_hourly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate reading count, mean load and peak load per meter and hour, handling duplicate and late readings."""
    job = PeriodSummaries(spark, LOAD, work_folder(spark, "hourly-load"), "reading_id")
    return job.catch_up(_read_meter_stream(spark, sf_dir)).selectExpr(
        "meter_id",
        "period AS hour_start",
        "reading_count",
        "mean_load_kw AS mean_load",
        "peak_load_kw AS peak_load",
    )


def stream_reading_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionise each meter's readings into runs separated by gaps of at least 90 minutes."""
    job = ReadingRuns(
        spark, LOAD, work_folder(spark, "reading-runs"), "reading_id", _OUTAGE_MINUTES
    )
    return job.catch_up(_read_meter_stream(spark, sf_dir))


def stream_history_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed records and corrections into the daily history."""
    job = CurrentHistory(
        spark,
        DEMAND.but(passthrough="market"),
        work_folder(spark, "live-history"),
        "record_id",
    )
    return job.catch_up(_read_demand_stream(spark, sf_dir)).selectExpr(
        *IDS,
        "period AS obs_day",
        "record_id",
        "market",
        *DEMAND.targets,
        "version_count",
    )


def stream_series_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each streamed series is ready to forecast: enough history, no gaps and no invalid values."""
    job = SeriesHealth(
        spark,
        DEMAND,
        work_folder(spark, "series-health"),
        "record_id",
        MIN_FORECAST_HISTORY,
    )
    return job.catch_up(_read_demand_stream(spark, sf_dir)).selectExpr(
        *IDS,
        "first_period AS first_day",
        "last_period AS last_day",
        "period_count AS day_count",
        "gap_periods AS gap_days",
        "bad_periods AS bad_days",
        "is_ready",
    )


def stream_rolling_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next 14 days of each series from its latest week, replacing the forecast when that week changes."""
    job = RollingForecast(
        spark,
        _VOLUME,
        work_folder(spark, "rolling-forecast"),
        "record_id",
        HORIZON,
        WEEK,
    )
    forecasts = job.catch_up(_read_demand_stream(spark, sf_dir))
    return forecasts.selectExpr(
        *IDS, "period AS obs_day", "source_period AS source_day", "forecast_volume"
    )


def stream_accuracy_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score forecasts generated from the stored history against streamed actual volumes."""
    folder = work_folder(spark, "accuracy-monitor")
    forecasts = baseline_forecasts(
        volume_records(spark, sf_dir, MIN_FORECAST_HISTORY),
        [SeasonalNaive()],
        DAILY_TASK,
    ).selectExpr(
        *DEMAND.key_columns,
        f"{DEMAND.grid.time_at('position')} AS period",
        "seasonal_naive AS forecast",
    )
    job = AccuracyMonitor(
        spark,
        _VOLUME,
        folder,
        "record_id",
        issued=write_table(forecasts, f"{folder}/issued"),
    )
    return job.catch_up(_read_demand_stream(spark, sf_dir)).selectExpr(
        *IDS,
        "scored_periods AS scored_days",
        "bigint(abs_error) AS abs_error",
        "bigint(bias) AS bias",
        "nd",
    )
