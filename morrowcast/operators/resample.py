"""Resample raw or dirty rows onto a regular time grid so that they pass validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.functions.sql import (
    aliased,
    all_finite,
    all_not_null,
    partition_by,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import derive, derive_once, stack, summarise
from morrowcast.operators.series import SeriesAggregate, gather_periods
from morrowcast.operators.skew import split_off_crowded, top_rows
from morrowcast.operators.validation import time_expr
from morrowcast.runtime import checkpoint, repartition_by_size
from morrowcast.spec import SMALLEST_MAX_LENGTH, SeriesSpec


def stable_mean(column: str) -> str:
    """Return a mean expression that is exact for equal values, so a constant series stays constant."""
    return f"if(min({column}) = max({column}), double(min({column})), avg({column}))"


def resample(
    history: DataFrame, spec: SeriesSpec, values: Mapping[str, str]
) -> DataFrame:
    """Build a series table by aggregating each period's rows with the expressions in ``values``.

    Periods without rows are omitted; handle the gaps with one of the functions below. The result
    also has ``first_seen`` and ``last_seen``, the timestamps of the earliest and latest row.
    """
    aggs = {
        "first_seen": SeriesAggregate("min", "min(_time)"),
        "last_seen": SeriesAggregate("max", "max(_time)"),
    }
    return gather_periods(history, spec, values, aggs)


def _constant_point(series: DataFrame, position: str, value: str) -> str:
    _, *fields = series.schema["points"].dataType.elementType.fields
    values = {
        field.name: f"cast({value} AS {field.dataType.simpleString()})"
        for field in fields
    }
    return struct_of({"_position": position, **values})


def _positions_between(start: str, end: str, step: int | str) -> str:
    """Return an array expression of the positions strictly between ``start`` and ``end``."""
    return f"if({end} - ({start}) > {step}, sequence({start} + {step}, {end} - {step}, {step}), array())"


def fill_with_zeros(
    series: DataFrame,
    spec: SeriesSpec,
    start_time: str = "first_time",
    end_time: str = "last_time",
) -> DataFrame:
    """Reindex each series from the aligned ``start_time`` to ``end_time``, filling missing periods with 0."""
    grid = spec.grid
    start = grid.position(start_time)
    end = grid.position(end_time)
    if spec.max_length is not None:
        start = f"greatest({start}, {end} - {spec.max_length - 1}L * {grid.step})"
    bounded = derive_once(
        series, _before=f"{start} - {grid.step}", _after=f"{end} + {grid.step}"
    )
    bounded = derive_once(
        bounded,
        points="filter(points, p -> p._position > _before AND p._position < _after)",
    )

    def fill_gap(index: str, gap_end: str) -> str:
        previous = f"coalesce(get(points, {index} - 1)._position, _before)"
        missing_positions = _positions_between(previous, gap_end, grid.step)
        return f"transform({missing_positions}, empty -> {_constant_point(series, 'empty', '0')})"

    inner = f"flatten(transform(points, (p, place) -> concat({fill_gap('place', 'p._position')}, array(p))))"
    filled = derive_once(
        bounded, points=f"concat({inner}, {fill_gap('size(points)', '_after')})"
    )
    return filled.drop("_before", "_after")


def fill_whole_periods(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply ``fill_with_zeros`` to weekly or monthly series, dropping partial periods at either end."""
    grid = spec.grid
    start_time = grid.time_at(
        f"{grid.position(grid.align('date_sub(date(first_seen), 1)'))} + 1"
    )
    end_time = grid.time_at(
        f"{grid.position(grid.align('date_add(date(last_seen), 1)'))} - 1"
    )
    return fill_with_zeros(series, spec, start_time, end_time)


def fill_common_range(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply ``fill_with_zeros`` from the earliest to the latest period across all series."""
    series = checkpoint(series)
    time_range = series.selectExpr(
        "struct(min(first_time) AS first, max(last_time) AS last)"
    ).scalar()
    return fill_with_zeros(
        series.withColumn("_all", time_range), spec, "_all.first", "_all.last"
    ).drop("_all")


def _interpolate_gaps(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    grid, keys = spec.frequency, quote_all(spec.keys)
    fields = dict(zip(spec.measures, quote_all(spec.measures)))
    position = f"{grid.position(grid.align(time_expr(df, spec)))} AS _seen"
    periods = summarise(
        df.distinct(),
        [*keys, position],
        **{name: f"avg({col})" for name, col in fields.items()},
    )
    next_point = f"lead(struct(_seen, {', '.join(fields.values())})) OVER ({partition_by(spec.keys)} ORDER BY _seen)"
    positions_until_next = (
        f"sequence(_seen, coalesce(_later._seen - {grid.step}, _seen), {grid.step})"
    )
    exploded = derive(periods, _later=next_point).selectExpr(
        "*", f"explode({positions_until_next}) AS _position"
    )
    weight = "(_position - _seen) / (_later._seen - _seen)"
    interpolated = {
        name: f"{col} + coalesce((_later.{col} - {col}) * {weight}, 0)"
        for name, col in fields.items()
    }
    return exploded.selectExpr(
        *keys,
        *aliased(
            {
                spec.time_column: grid.time_at("_position"),
                **interpolated,
                "is_filled": "_position > _seen",
            }
        ),
    )


def repair_history(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one row per period between each series' first and last complete row.

    Complete rows are deduplicated and averaged per period. Missing periods are linearly interpolated
    and flagged with ``is_filled``. Regular series need only a single shuffle, into partitions of
    bounded size. Hot keys are instead reduced before the shuffle of each step.
    """
    is_valid = f"{all_not_null(spec.keys)} AND {time_expr(history, spec)} IS NOT NULL AND {all_finite(spec.measures)}"
    valid_df = history.filter(is_valid).selectExpr(
        *quote_all([spec.time_column, *spec.keys, *spec.measures])
    )
    regular_df, hot_df = split_off_crowded(valid_df, spec.keys)
    repartitioned = (
        None
        if regular_df is None
        else repartition_by_size(regular_df, *quote_all(spec.keys))
    )
    return stack(
        _interpolate_gaps(df, spec) for df in (repartitioned, hot_df) if df is not None
    )


def keep_last_run(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Keep the points after each series' last gap."""
    is_contiguous = f"element_at(points, -1)._position - p._position = (size(points) - 1 - place) * {spec.grid.step}"
    return derive_once(series, points=f"filter(points, (p, place) -> {is_contiguous})")


def keep_last_rows(
    history: DataFrame, spec: SeriesSpec, limit: int, tie_breaker: str
) -> DataFrame:
    """Return each series' latest ``limit`` rows unchanged, with a zero-based ``record_index``.

    Among rows with the same timestamp, the one with the greater ``tie_breaker`` counts as later.
    """
    require_integer("limit", limit, SMALLEST_MAX_LENGTH)
    order = f"{quote(spec.time_column)} DESC, {quote(tie_breaker)} DESC"
    latest = top_rows(history, spec.keys, order, limit, rank="_age")
    return derive(
        latest, record_index=f"count(*) OVER ({partition_by(spec.keys)}) - _age"
    ).drop("_age")
