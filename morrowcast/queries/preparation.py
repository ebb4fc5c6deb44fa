"""Queries that ingest, align, repair and reshape historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.calendar import Frequency
from morrowcast.functions.sql import aliased, literal
from morrowcast.operators import series as packed
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.future import with_planned_future
from morrowcast.operators.resample import keep_last_rows, repair_history
from morrowcast.operators.validation import time_expr
from morrowcast.operators.windows import (
    WINDOW_COLUMN,
    RollingWindows,
    divide_by_scale,
    sliding_windows,
    window_layout,
)
from morrowcast.plans.preparation import (
    history_table,
    merge_feed,
    prepare_history,
    store_history,
)
from morrowcast.queries.datasets import (
    DEMAND,
    DEMAND_WITH_FEATURES,
    FEATURES,
    MIN_FORECAST_HISTORY,
    HORIZON,
    IDS,
    LOAD,
    REPORTS,
    demand_records,
    demand_series,
    table,
    valid_readings,
)
from morrowcast.runtime import work_folder
from morrowcast.sources.partitions import Partitioning, write_partitions
from morrowcast.sources.tables import materialise
from morrowcast.sources.uploads import ingest_lines, stage_raw_lines

UPLOAD_SCHEMA = {
    "obs_time": "timestamp_ntz",
    "store_id": "bigint",
    "item_id": "bigint",
    "volume": "int",
    "revenue": "double",
}
_CLOCK_GRIDS = {
    "floor_15min": "15min",
    "floor_2h": "2H",
    "floor_7h": "7H",
    "floor_day": "D",
    "floor_3d": "3D",
}
_HOURS_PER_WEEK = 168
_DAILY_GRID = DEMAND.grid


def prepare_daily_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the daily rows that are valid for training, quarantining the rows of rejected series."""
    outputs = prepare_history(
        table(spark, sf_dir, "store_demand"), DEMAND, work_folder(spark, "prepared")
    )
    return outputs.prepared.selectExpr(
        *IDS,
        "obs_time AS obs_day",
        *DEMAND.targets,
        "period_index AS day_index",
        "series_length",
    )


def ingest_history_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all uploaded CSV lines into a typed table, quarantining malformed lines with a rejection reason."""
    work_dir = work_folder(spark, "uploads")
    lines = stage_raw_lines(table(spark, sf_dir, "upload_lines"), f"{work_dir}/landed")
    history = ingest_lines(
        lines, UPLOAD_SCHEMA, f"{work_dir}/history", f"{work_dir}/rejected"
    )
    return history.select("file_name", *IDS, "obs_time", *DEMAND.targets)


def upsert_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the incremental feed into the history table and return all rows with their ``origin``."""
    work_dir = work_folder(spark, "history")
    history = history_table(spark, f"{work_dir}/history", DEMAND)
    store_history(history, table(spark, sf_dir, "store_demand"))
    merge_feed(
        history,
        table(spark, sf_dir, "fresh_demand"),
        DEMAND,
        "record_id",
        f"{work_dir}/rejected",
    )
    return history.read().select(
        *IDS, "market", "obs_time", *DEMAND_WITH_FEATURES.measures, "origin"
    )


def write_partitioned_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history partitioned by market and month, and return each partition's paths and totals."""
    work_dir = work_folder(spark, "partitioned")
    partitioning = Partitioning(["market"], "obs_time", "month")
    history = table(spark, sf_dir, "store_demand")
    return summarise(
        write_partitions(
            history, partitioning, f"{work_dir}/history", f"{work_dir}/rejected"
        ),
        partitioning.columns,
        pattern_path=partitioning.path("%Y/%M/%{market}/.*"),
        default_path=partitioning.path(),
        row_count="count(*)",
        volume_sum="sum(volume)",
    )


def repair_daily_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair each series by averaging conflicting rows for the same day and interpolating missing days."""
    rows = repair_history(
        table(spark, sf_dir, "store_demand"), DEMAND.but(targets="volume")
    )
    return materialise(
        rows.selectExpr(*IDS, "obs_time AS obs_day", "volume", "is_filled"), "repaired"
    )


def truncate_clock_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate each reading's timestamp to five minute, hour and day frequencies anchored at the Unix epoch."""
    readings = (
        table(spark, sf_dir, "meter_readings")
        .select("reading_id", "read_at")
        .distinct()
    )
    aligned = {
        name: Frequency.parse(code).align(time_expr(readings, LOAD))
        for name, code in _CLOCK_GRIDS.items()
    }
    return derive(
        readings,
        **{name: f"cast({expr} AS timestamp_ntz)" for name, expr in aligned.items()},
    )


def truncate_calendar_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each report's date to its frequency; ``aligned_date`` is null for unsupported frequency codes."""
    reports = table(spark, sf_dir, "period_reports").select(
        *REPORTS.keys, "reported_at", "amount"
    )
    return derive(
        reports, aligned_date=REPORTS.frequency.align(time_expr(reports, REPORTS))
    )


def keep_last_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Limit the training history to the latest 168 readings per meter."""
    readings = valid_readings(
        spark, sf_dir, LOAD.but(targets=(), passthrough="load_kw")
    )
    latest = keep_last_rows(readings, LOAD, _HOURS_PER_WEEK, tie_breaker="reading_id")
    return latest.select("reading_id", "meter_id", "read_at", "load_kw", "record_index")


def series_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model input: one row per series and target, with values and features as arrays."""
    return demand_records(
        spark, sf_dir, MIN_FORECAST_HISTORY, DEMAND_WITH_FEATURES
    ).selectExpr(
        *DEMAND.key_columns,
        "target_name",
        f"{_DAILY_GRID.time_at('next_position - size(target_values)')} AS start_day",
        "target_values",
        f"{literal(FEATURES)} AS feature_names",
        "feature_values",
    )


def append_future_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append future feature rows with null targets, keeping only series with full future feature coverage."""
    spec = DEMAND_WITH_FEATURES
    series = demand_series(spark, sf_dir, MIN_FORECAST_HISTORY, spec)
    covered = packed.accepted(
        with_planned_future(
            series, table(spark, sf_dir, "future_features"), spec, HORIZON
        )
    )
    extended = derive(
        covered, known="size(points)", points="concat(points, future_points)"
    )
    rows = packed.unpack_series(
        extended,
        spec,
        day_index="bigint(point_index)",
        is_future="point_index >= known",
    )
    return rows.selectExpr(
        *IDS, "obs_time AS obs_day", "day_index", *FEATURES, *spec.targets, "is_future"
    )


def rolling_window_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five cross-validation windows per series and flag those with enough training history."""
    test_exprs = {
        "test_start": _DAILY_GRID.time_at("test_points[0]._position"),
        "test_end": _DAILY_GRID.time_at("element_at(test_points, -1)._position"),
        "test_volume": "aggregate(test_points.volume, 0L, (total, volume) -> total + volume)",
    }
    return window_layout(
        demand_series(spark, sf_dir), RollingWindows(HORIZON, 5)
    ).selectExpr(
        *DEMAND.key_columns,
        WINDOW_COLUMN,
        "train_cut",
        "test_cut",
        "train_length",
        "usable",
        *aliased(test_exprs),
    )


def training_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each series into 14-day context and target windows, both scaled by the context's mean absolute value."""
    windows = sliding_windows(
        demand_records(spark, sf_dir, MIN_FORECAST_HISTORY),
        HORIZON,
        HORIZON,
        stride=HORIZON,
        step=1,
    )
    return divide_by_scale(windows).selectExpr(
        *DEMAND.key_columns,
        "target_name",
        f"{_DAILY_GRID.time_at(f'next_position + {HORIZON - 1}')} AS window_end",
        "scale",
        "context_values",
        "target_values",
    )
