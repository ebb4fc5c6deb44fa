"""Input table loaders and series specs for the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.calendar import FrequencyColumn
from morrowcast.functions.sql import all_finite, all_not_null
from morrowcast.models import Task
from morrowcast.operators.catalog import SessionLayout
from morrowcast.operators.resample import keep_last_run, resample, stable_mean
from morrowcast.operators.series import series_records, valid_series
from morrowcast.operators.skew import number_rows
from morrowcast.operators.windows import TRAINING_HORIZONS, RollingWindows
from morrowcast.sources.tables import read_table
from morrowcast.spec import SeriesSpec

# Daily demand: 14-day forecast horizon with weekly seasonality.
IDS = ("store_id", "item_id")
FEATURES = ("price", "is_promo", "is_holiday")
DEMAND = SeriesSpec("obs_time", "D", targets=("volume", "revenue"), identifiers=IDS)
DEMAND_WITH_FEATURES = DEMAND.but(features=FEATURES)
DEMAND_BY_MARKET = DEMAND.but(partitions="market")
HORIZON, WEEK = 14, 7
DAILY_TASK = Task(HORIZON, WEEK, frequency=DEMAND.frequency)
SPLIT = RollingWindows(HORIZON)
THREE_WINDOWS = RollingWindows(HORIZON, 3)
MIN_FORECAST_HISTORY = TRAINING_HORIZONS * HORIZON
OBS_DAY = f"{DEMAND.grid.time_at('position')} AS obs_day"
# The incremental feed is expected to cover six weeks starting on this date.
FEED_START = date(2025, 2, 24)
FEED_DAYS = 6 * WEEK

# Hourly meter load: 24-hour forecast horizon with daily seasonality.
LOAD = SeriesSpec("read_at", "H", targets="load_kw", identifiers="meter_id")
HOURLY_TASK = Task(24, 24, frequency=LOAD.frequency)
# The same data as one long series per meter, indexed by reading number.
READINGS = SeriesSpec("reading_number", "step", "load_kw", "meter_id")
READINGS_PER_SEASON = 24
READINGS_PER_BLOCK = 4_096

# Account reports: the calendar frequency is specified per row.
REPORTS = SeriesSpec(
    "reported_at",
    FrequencyColumn("frequency"),
    "amount",
    identifiers=("account", "frequency"),
)
MIN_REPORT_SERIES_LENGTH = 12

# File names used in the archive listing of previous sessions.
ARCHIVE_LAYOUT = SessionLayout(
    model="model.pk.gz",
    when_complete=("metrics.csv", "train_dataset.pk.gz", "manifest.json"),
)


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(sf_dir, name))


def demand_series(
    spark: SparkSession, sf_dir: str, min_length: int = 1, spec: SeriesSpec = DEMAND
) -> DataFrame:
    """Return the valid daily series with at least ``min_length`` days."""
    return valid_series(table(spark, sf_dir, "store_demand"), spec, min_length)


def demand_records(
    spark: SparkSession, sf_dir: str, min_length: int = 1, spec: SeriesSpec = DEMAND
) -> DataFrame:
    return series_records(demand_series(spark, sf_dir, min_length, spec), spec)


def volume_records(
    spark: SparkSession, sf_dir: str, min_length: int = 1, spec: SeriesSpec = DEMAND
) -> DataFrame:
    """Return only the volume records for series that pass validation on every column of ``spec``."""
    return series_records(
        demand_series(spark, sf_dir, min_length, spec), spec.but(targets="volume")
    )


def valid_readings(
    spark: SparkSession, sf_dir: str, spec: SeriesSpec = LOAD
) -> DataFrame:
    """Return deduplicated readings with non-null keys, a non-null timestamp and finite measures."""
    readings = table(spark, sf_dir, "meter_readings")
    valid_rows = readings.filter(
        f"{all_not_null([*spec.keys, spec.time_column])} AND {all_finite(spec.measures)}"
    )
    return valid_rows.select("reading_id", *spec.columns).distinct()


def numbered_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid readings with a zero-based ``reading_number`` per meter, ordered by timestamp."""
    return number_rows(
        valid_readings(spark, sf_dir),
        READINGS.keys,
        ["read_at", "reading_id"],
        READINGS.time_column,
    )


def hourly_means(
    spark: SparkSession, sf_dir: str, spec: SeriesSpec = LOAD
) -> DataFrame:
    """Resample readings into a series table of hourly means per meter, omitting hours with no readings."""
    return resample(
        valid_readings(spark, sf_dir, spec),
        spec,
        {name: stable_mean(name) for name in spec.measures},
    )


def hourly_records(
    spark: SparkSession, sf_dir: str, min_length: int, spec: SeriesSpec = LOAD
) -> DataFrame:
    """Return each meter's latest contiguous hourly run if its length, ``hour_count``, is at least ``min_length``."""
    runs = keep_last_run(hourly_means(spark, sf_dir, spec), spec).filter(
        f"size(points) >= {min_length}"
    )
    return series_records(runs, spec, "bigint(size(points)) AS hour_count")


def calendar_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reports with a supported calendar frequency code."""
    return table(spark, sf_dir, "period_reports").filter(REPORTS.frequency.is_known)


def report_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount records for valid account series with at least 12 reports."""
    return series_records(
        valid_series(
            calendar_reports(spark, sf_dir), REPORTS, MIN_REPORT_SERIES_LENGTH
        ),
        REPORTS,
    )
