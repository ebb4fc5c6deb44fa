"""Data quality reports for a history table. Each runs on the raw rows and does not fail on invalid data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from morrowcast.functions.calendar import WEEKLY_CODES, Frequency, shift
from morrowcast.functions.sql import (
    aliased,
    all_not_null,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.series import pack_series
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.validation import is_floating_point, is_missing, time_expr
from morrowcast.spec import SeriesSpec

# A sketch of 2^14 hashes is exact up to that many series, and accurate to about 0.8% above that.
_SKETCH_SIZE_LOG2 = 14


def filter_keyed_rows(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Filter to rows whose series keys and time are all non-null."""
    return history.filter(all_not_null([*spec.keys, spec.time_column]))


def missing_values(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Count null or NaN values, infinite values and affected series per partition and column in use."""
    names = [*spec.identifiers, spec.time_column, *spec.measures]
    missing_checks = [is_missing(history, name) for name in names]
    infinite_checks = [
        (
            f"abs({quote(name)}) = double('inf')"
            if is_floating_point(history, name)
            else "false"
        )
        for name in names
    ]
    indices = range(len(names))
    # Complete rows need no series key, so map-side aggregation reduces them to one row per partition in each task.
    affected_series = f"if(({' OR '.join(missing_checks)}) AND {all_not_null(spec.identifiers)}, {spec.series_key}, NULL)"
    by_series = summarise(
        history,
        [*quote_all(spec.partitions), f"{affected_series} AS _series"],
        _rows="count(*)",
        **{f"_missing{i}": f"count_if({missing_checks[i]})" for i in indices},
        **{f"_infinite{i}": f"count_if({infinite_checks[i]})" for i in indices},
    )
    column_stats = [
        struct_of(
            {
                "column_name": literal(names[i]),
                "row_count": "sum(_rows)",
                "missing_count": f"sum(_missing{i})",
                "infinite_count": f"sum(_infinite{i})",
                "series_affected": f"count_if(_missing{i} > 0 AND _series IS NOT NULL)",
            }
        )
        for i in indices
    ]
    totals = summarise(
        by_series,
        quote_all(spec.partitions),
        _columns=f"array({', '.join(column_stats)})",
    )
    return totals.selectExpr(*quote_all(spec.partitions), "inline(_columns)")


def duplicate_times(
    history: DataFrame, spec: SeriesSpec, grids: Mapping[str, Frequency]
) -> DataFrame:
    """Count rows with duplicate timestamps per series, both raw and after alignment to each grid.

    Every row in a duplicate group is counted. ``grids`` maps output columns to frequencies, from fine
    to coarse. Each must be a multiple of the previous one, because it is rolled up from that one's groups.
    """
    keys = quote_all(spec.keys)
    grouped = summarise(
        filter_keyed_rows(history, spec),
        [*keys, f"{time_expr(history, spec)} AS _time"],
        row_count="count(*)",
    )
    duplicate_count = "if(row_count > 1, row_count, 0)"
    grouped = derive(grouped, duplicates_raw=duplicate_count)
    sums = {name: f"sum({name})" for name in ("row_count", "duplicates_raw")}
    for name, grid in grids.items():
        grouped = summarise(grouped, [*keys, f"{grid.align('_time')} AS _time"], **sums)
        grouped = derive(grouped, **{name: duplicate_count})
        sums[name] = f"sum({quote(name)})"
    return summarise(grouped, keys, **sums)


def _observed_positions(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Collect each series' distinct grid positions, unordered. There is at most one per period in its range."""
    position = spec.frequency.position(spec.frequency.align(time_expr(history, spec)))
    return summarise(
        filter_keyed_rows(history, spec),
        quote_all(spec.keys),
        _positions=f"collect_set({position})",
    )


def missing_ranges(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Find the gaps in each series between its first period and the latest period in the table."""
    grid, step = spec.frequency, spec.frequency.step
    max_time = (
        filter_keyed_rows(history, spec)
        .selectExpr(f"max({time_expr(history, spec)})")
        .scalar()
    )
    series = _observed_positions(history, spec).withColumn("_latest", max_time)
    series = derive_once(
        series,
        _positions="sort_array(_positions)",
        _beyond=f"{grid.position(grid.align('_latest'))} + {step}",
    )
    next_position = "coalesce(get(_positions, place + 1), _beyond)"
    gap = f"if({next_position} - seen > {step}, struct(seen AS _before, {next_position} AS _after), NULL)"
    gaps = series.selectExpr(
        *quote_all(spec.keys),
        "_beyond",
        f"inline(array_compact(transform(_positions, (seen, place) -> {gap})))",
    )
    return gaps.selectExpr(
        *quote_all(spec.keys),
        f"{grid.time_at(f'_before + {step}')} AS gap_start",
        f"{grid.time_at(f'_after - {step}')} AS gap_end",
        f"(_after - _before) DIV {step} - 1 AS missing_periods",
        "_after = _beyond AS is_trailing",
    )


def grid_mismatches(
    history: DataFrame, spec: SeriesSpec, start: Column, periods: int
) -> DataFrame:
    """Find series that do not cover exactly ``periods`` consecutive periods from the aligned time ``start``."""
    series = pack_series(
        filter_keyed_rows(history, spec), spec.without_values()
    ).withColumn("_start", start)
    has_expected_range = (
        f"first_time = _start AND last_time = {shift(spec.grid, '_start', periods - 1)}"
    )
    return series.filter(
        f"reason IS NOT NULL OR NOT ({has_expected_range})"
    ).selectExpr(
        *spec.key_columns,
        "coalesce(reason, 'wrong_range') AS reason",
        "row_count",
        "first_time",
        "last_time",
    )


def unknown_series(
    new: DataFrame, known: DataFrame, identifiers: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the identifier tuples in ``new`` but not in ``known``, with ``aggregates`` over their rows.

    For each identifier, ``<name>_known`` indicates whether that individual value occurs in ``known``.
    """
    keys = quote_all(identifiers)
    known_keys = known.filter(all_not_null(identifiers)).selectExpr(*keys).distinct()
    unknown = summarise(new.filter(all_not_null(identifiers)), keys, **aggregates).join(
        known_keys, list(identifiers), "anti"
    )
    for name in identifiers:
        known_values = known_keys.selectExpr(quote(name), "true AS _seen").distinct()
        unknown = lookup_join(unknown, known_values, [name], salt_by=identifiers)
        unknown = derive(unknown, **{f"{name}_known": "_seen IS NOT NULL"}).drop(
            "_seen"
        )
    return unknown


def week_anchors(history: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Count each weekly series' rows on the configured week-ending day, and find its most frequent weekday."""
    with_weekday = derive(
        filter_keyed_rows(history, spec),
        _weekday=f"weekday(date({time_expr(history, spec)}))",
    )
    counts = summarise(
        with_weekday,
        quote_all(spec.keys),
        row_count="count(*)",
        _by_weekday=f"array({', '.join(f'count_if(_weekday = {day})' for day in range(7))})",
    )
    anchor_count = f"_by_weekday[{spec.frequency.weekday}]"
    most_frequent_day = "int(array_position(_by_weekday, array_max(_by_weekday)))"
    return derive(
        counts,
        on_anchor=anchor_count,
        wrong_anchor=f"{anchor_count} = 0",
        likely_frequency=f"element_at({literal(WEEKLY_CODES)}, {most_frequent_day})",
    ).drop("_by_weekday")


def alignment_changes(
    history: DataFrame, spec: SeriesSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count the timestamps that alignment preserves and changes, and report the maximum shift in days."""
    with_time = derive(history, _time=time_expr(history, spec))
    aligned = derive(with_time, _aligned=spec.frequency.align("_time")).filter(
        "_aligned IS NOT NULL"
    )
    return summarise(
        aligned,
        quote_all(by),
        row_count="count(*)",
        kept_count="count_if(_time = cast(_aligned AS timestamp_ntz))",
        truncated_count="count_if(_time <> cast(_aligned AS timestamp_ntz))",
        max_shift_days="bigint(max(abs(datediff(date(_aligned), date(_time)))))",
    )


def length_summary(
    history: DataFrame, spec: SeriesSpec, min_lengths: Mapping[str, int]
) -> DataFrame:
    """Return each partition's series count, length statistics and number of series below each minimum length."""
    lengths = derive(
        _observed_positions(history, spec), _length="bigint(size(_positions))"
    )
    return summarise(
        lengths,
        quote_all(spec.partitions),
        series_count="count(*)",
        min_length="min(_length)",
        max_length="max(_length)",
        mean_length="avg(_length)",
        **{
            name: f"count_if(_length < {min_length})"
            for name, min_length in min_lengths.items()
        },
    )


def estimated_series_counts(
    history: DataFrame, spec: SeriesSpec, frequency: Frequency
) -> DataFrame:
    """Return each partition's row count and approximate series count per ``period`` and in total (null period).

    The totals merge the per-period sketches, so the table is scanned once and no series key is shuffled.
    A theta sketch depends only on the set of series, not on the order or number of their rows.
    """
    partitions = quote_all(spec.partitions)
    sketches = summarise(
        filter_keyed_rows(history, spec),
        [*partitions, *aliased({"period": frequency.align(time_expr(history, spec))})],
        row_count="count(*)",
        _sketch=f"theta_sketch_agg(xxhash64({spec.series_key}), {_SKETCH_SIZE_LOG2})",
    )
    return summarise(
        derive(sketches, period="explode(array(period, NULL))"),
        [*partitions, "period"],
        row_count="sum(row_count)",
        series_estimate=f"theta_sketch_estimate(theta_union_agg(_sketch, {_SKETCH_SIZE_LOG2}))",
    )
