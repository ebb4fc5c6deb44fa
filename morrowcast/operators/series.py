"""Pack history rows into one row per series, and unpack them again.

A *series table* has one row per series:

* ``series``: a struct of the key columns;
* ``points``: its periods in time order, each a struct of ``_position`` and the value columns;
* ``first_time``, ``last_time``, ``row_count``, ``period_count``: summary statistics of its input rows;
* ``truncated_count``: the number of timestamps changed by alignment;
* ``reason``: the rejection reason, or null if the series is valid. Rejected series have null ``points``.

Regular series are aggregated in a single shuffle. A hot key (a series with very many rows) is first
reduced to one row per period, with map-side combining, so no task receives more of its rows than the number
of periods it spans, or more than twice ``max_length``. Splitting, forecasting and scoring then work on whole
series without another shuffle. For series that are too long for one row, see ``blocks``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr
from pyspark.sql.types import DataType, StructType

from morrowcast.functions import arrays
from morrowcast.functions.sql import (
    aliased,
    all_finite,
    first_matching_label,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import (
    derive,
    derive_once,
    stack,
    summarise,
    column_type,
)
from morrowcast.operators.skew import split_off_crowded
from morrowcast.operators.validation import (
    check_schema,
    is_missing,
    is_orderable,
    time_expr,
)
from morrowcast.runtime import repartition_for_sort
from morrowcast.spec import SeriesSpec

# Key columns that identify a record, and any model fitted to that record alone.
RECORD_KEY = ["series", "target_name", "cut"]


class SeriesAggregate(NamedTuple):
    """A series table column, defined by a per-period aggregate and a function that merges the partial results.

    The aggregate may reference ``_time`` (the row's wall-clock time) and ``_aligned`` (its period label).
    ``of_series`` is the equivalent aggregate over all rows of a series, if it differs from ``of_period``.
    ``of_row`` is evaluated before any shuffle, so its input columns need not be shuffled. Aggregates can
    reference its result as ``_row_<name>``, where ``<name>`` is the output column name.
    """

    merge: str
    of_period: str
    of_series: str | None = None
    of_row: str | None = None


def _distinct_count(value: str) -> str:
    return f"bigint(size(array_distinct(collect_list({value}))))"


_EXTENT = {
    "first_time": SeriesAggregate("min", "_aligned", "min(_aligned)"),
    "last_time": SeriesAggregate("max", "_aligned", "max(_aligned)"),
    "row_count": SeriesAggregate("sum", "count(*)"),
    "period_count": SeriesAggregate(
        "sum", "bigint(_aligned IS NOT NULL)", _distinct_count("_aligned")
    ),
}


def _with_periods(
    history: DataFrame, spec: SeriesSpec, aggs: Mapping[str, SeriesAggregate]
) -> DataFrame:
    time = time_expr(history, spec)
    row_exprs = {f"_row_{name}": agg.of_row for name, agg in aggs.items() if agg.of_row}
    return derive(
        derive(history, _time=time, _aligned=spec.frequency.align(time)), **row_exprs
    )


def _sort_points(points: str, point_type: DataType) -> str:
    """Sort points by position. Comparing whole structs is faster, but requires an orderable type."""
    if is_orderable(point_type):
        return f"sort_array({points})"
    return f"array_sort({points}, (a, b) -> int(sign(coalesce(a._position, 0) - coalesce(b._position, 0))))"


def _gather_rows(
    history: DataFrame, spec: SeriesSpec, aggs: Mapping[str, SeriesAggregate]
) -> DataFrame:
    """Collect one point per row, for series that are known to have few rows."""
    df = repartition_for_sort(
        derive(_with_periods(history, spec, aggs), _series=spec.series_key), "_series"
    )
    # collect_list is cheapest on primitive values, but it drops nulls. In a valid series only passthrough
    # columns can be null, so only those are wrapped in a struct.
    collect_exprs = {
        "_position": f"collect_list({spec.frequency.position('_aligned')})",
        **{name: f"collect_list({quote(name)})" for name in spec.measures},
        **{
            name: f"collect_list(struct({quote(name)} AS value)).value"
            for name in spec.passthrough
        },
    }
    fields = [
        "_position: bigint",
        *(f"{quote(name)}: {column_type(history, name)}" for name in spec.values),
    ]
    zipped = f"cast(arrays_zip({', '.join(collect_exprs.values())}) AS array<struct<{', '.join(fields)}>>)"
    points = _sort_points(
        zipped, StructType([history.schema[name] for name in spec.values])
    )
    agg_exprs = {
        name: agg.of_series or agg.of_period for name, agg in (_EXTENT | aggs).items()
    }
    # The aggregation sorts by its first grouping column, and a numeric hash compares much faster than a struct.
    grouping = ["xxhash64(_series) AS _hash", "_series AS series"]
    series = summarise(df, grouping, **agg_exprs, points=points).drop("_hash")
    return (
        series
        if spec.max_length is None
        else derive(series, points=arrays.take_last("points", spec.max_length))
    )


def gather_periods(
    history: DataFrame,
    spec: SeriesSpec,
    values: Mapping[str, str],
    aggs: Mapping[str, SeriesAggregate],
) -> DataFrame:
    """Collect one point per period using the aggregates in ``values``, for series with any number of rows."""
    aggs = _EXTENT | aggs
    periods = summarise(
        _with_periods(history, spec, aggs),
        [*quote_all(spec.keys), "_aligned"],
        _series=spec.series_key,
        _point=struct_of({"_position": spec.frequency.position("_aligned"), **values}),
        **{f"_{name}": agg.of_period for name, agg in aggs.items()},
    ).selectExpr(*(f"_{name} AS {name}" for name in ("series", "point", *aggs)))
    merge_exprs = {name: f"{agg.merge}({name})" for name, agg in aggs.items()}
    if spec.max_length is None:
        points = _sort_points("collect_list(point)", periods.schema["point"].dataType)
        return summarise(periods, ["series"], **merge_exprs, points=points)
    return _gather_latest(
        periods, merge_exprs, span=f"{spec.max_length}L * {spec.grid.step}"
    )


def _gather_latest(
    periods: DataFrame, merge_exprs: Mapping[str, str], span: str
) -> DataFrame:
    """Collect only the points in each series' last ``span`` positions, but merge aggregates over all periods.

    Positions are bucketed into blocks of one span. The required points lie in the last two, which are the
    latest even and the latest odd block, so ``max_by`` finds them in bounded memory.
    """
    block = f"floor(point._position / ({span})) AS block"
    blocks = summarise(
        periods, ["series", block], **merge_exprs, points="collect_list(point)"
    )
    even, odd = (
        f"coalesce(max_by(points, if(pmod(block, 2) = {parity}, block, NULL)), array())"
        for parity in (0, 1)
    )
    series = summarise(
        blocks, ["series"], **merge_exprs, points=f"concat({even}, {odd})"
    )
    series = derive_once(
        series, points=_sort_points("points", periods.schema["point"].dataType)
    )
    last_position = "element_at(points, -1)._position"
    return derive_once(
        series,
        points=f"filter(points, point -> point._position > {last_position} - {span})",
    )


def _validation_aggregates(
    history: DataFrame, spec: SeriesSpec, compare_times: bool
) -> dict[str, SeriesAggregate]:
    frequency = spec.frequency
    missing_checks = [is_missing(history, name) for name in spec.keys]
    missing_checks += ["_aligned IS NULL", f"NOT {all_finite(spec.measures)}"]
    phase = f"pmod({frequency.position('_aligned')}, {frequency.step})"
    off_grid = frequency.is_off_grid("_aligned")
    has_duplicates = SeriesAggregate(
        "max",
        "count(DISTINCT _time) < count(*)",
        f"{_distinct_count('_time')} < count(*)",
    )
    label = "_aligned" if frequency.is_numbered else "cast(_aligned AS timestamp_ntz)"
    return {
        "truncated_count": SeriesAggregate(
            "sum", "count_if(_row_truncated_count)", of_row=f"_time <> {label}"
        ),
        "has_missing": SeriesAggregate(
            "max", "max(_row_has_missing)", of_row=" OR ".join(missing_checks)
        ),
        "repeats_time": (
            has_duplicates if compare_times else SeriesAggregate("max", "false")
        ),
        "is_off_grid": SeriesAggregate("max", off_grid, f"max({off_grid})"),
        "lowest_phase": SeriesAggregate("min", phase, f"min({phase})"),
        "highest_phase": SeriesAggregate("max", phase, f"max({phase})"),
    }


def pack_series(
    history: DataFrame,
    spec: SeriesSpec,
    min_length: int = 1,
    *,
    compare_times: bool = False,
) -> DataFrame:
    """Validate each series in a history table and pack it into one row. Invalid data is not repaired.

    ``reason`` is the first match among ``missing_value``, ``duplicate_time``,
    ``duplicate_period``, ``weekend``, ``gap`` and ``too_short``. Distinguishing duplicate timestamps
    from duplicate periods is more expensive, so it is done only with ``compare_times``.

    If ``spec.may_be_crowded`` is true, this eagerly runs one small job to detect hot keys.
    """
    check_schema(history.schema, spec)
    return with_rejection_reasons(
        gather_series(history, spec, compare_times)[0], spec, min_length
    )


def gather_series(
    history: DataFrame, spec: SeriesSpec, compare_times: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Return each series' points and validation aggregates, plus expressions to merge those aggregates over time."""
    aggs = _validation_aggregates(history, spec, compare_times)
    parts = []
    regular_df, hot_df = (
        split_off_crowded(history, spec.keys)
        if spec.may_be_crowded
        else (history, None)
    )
    if regular_df is not None:
        parts.append(_gather_rows(regular_df, spec, aggs))
    if hot_df is not None:
        # any_value is safe here: a series with multiple rows in one period is rejected anyway.
        parts.append(
            gather_periods(
                hot_df,
                spec,
                {name: f"any_value({quote(name)})" for name in spec.values},
                aggs,
            )
        )
    return stack(parts), {
        name: f"{agg.merge}({name})" for name, agg in (_EXTENT | aggs).items()
    }


def with_rejection_reasons(
    aggregated: DataFrame, spec: SeriesSpec, min_length: int
) -> DataFrame:
    """Build the series table, deriving each rejection ``reason`` from the validation aggregates."""
    grid = spec.grid
    span = f"{grid.position('last_time')} - {grid.position('first_time')}"
    reason = first_matching_label(
        {
            "missing_value": "has_missing",
            "duplicate_time": "repeats_time",
            "duplicate_period": "row_count > period_count",
            "weekend": "is_off_grid",
            "gap": f"lowest_phase < highest_phase OR {span} > (period_count - 1) * {grid.step}",
            "too_short": f"{spec.kept_periods} < {min_length}",
        }
    )
    return derive(aggregated, reason=reason).selectExpr(
        "series",
        "reason",
        *_EXTENT,
        "truncated_count",
        "if(reason IS NULL, points, NULL) AS points",
    )


def reject(series: DataFrame, condition: str, reason: str) -> DataFrame:
    """Mark series that match ``condition`` as rejected with ``reason``, preserving any existing reason."""
    labelled = derive(
        series, reason=f"coalesce(reason, if({condition}, {literal(reason)}, NULL))"
    )
    return derive(labelled, points="if(reason IS NULL, points, NULL)")


def accepted(series: DataFrame) -> DataFrame:
    return series.filter("reason IS NULL")


def valid_series(
    history: DataFrame, spec: SeriesSpec, min_length: int = 1
) -> DataFrame:
    """Return a series table containing only the series that pass validation."""
    return accepted(pack_series(history, spec, min_length))


def rejections(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one summary row per rejected series."""
    return series.filter("reason IS NOT NULL").selectExpr(
        *spec.key_columns, "reason", "row_count", "first_time", "last_time"
    )


def point_columns(spec: SeriesSpec, values: Sequence[str]) -> list[str]:
    """Return expressions that flatten the ``series`` and ``point`` structs into time, key and ``values`` columns."""
    return [
        *aliased({spec.time_column: spec.grid.time_at("point._position")}),
        *spec.key_columns,
        *aliased({name: f"point.{quote(name)}" for name in values}),
    ]


def unpack_series(series: DataFrame, spec: SeriesSpec, /, **columns: str) -> DataFrame:
    """Explode series into one row per point. Extra ``columns`` may reference the zero-based ``point_index``."""
    points = series.selectExpr("*", "posexplode(points) AS (point_index, point)")
    return points.selectExpr(*point_columns(spec, spec.values), *aliased(columns))


def unpack_in_order(
    series: DataFrame,
    spec: SeriesSpec,
    columns: Sequence[str],
    order: Sequence[str],
    *,
    newest_first: bool,
) -> DataFrame:
    """Unpack series into a globally sorted table, shuffling whole series or blocks instead of their points.

    Args:
        columns: Output expressions, which may reference the packed columns, ``point`` and ``point_index``.
        order: Key or packed columns to sort by after the partition columns and before time (ascending, nulls last).
    """
    order = [*spec.partitions, *order]
    sort_cols = [
        f"series.{quote(name)}" if name in spec.keys else quote(name) for name in order
    ]
    direction = desc if newest_first else asc
    sorted_df = series.orderBy(
        *map(asc_nulls_last, sort_cols), direction(expr("get(points, 0)._position"))
    )
    indices = (
        f"reverse({arrays.places('points')})"
        if newest_first
        else arrays.places("points")
    )
    points = derive(
        sorted_df.selectExpr("*", f"explode({indices}) AS point_index"),
        point="points[point_index]",
    )
    unpacked = points.selectExpr(*columns)
    if not spec.partitions:
        return unpacked
    # A partitioned write re-sorts by the partition columns alone unless the plan shows the rows are already sorted.
    time_order = direction(quote(spec.time_column))
    key_order = map(asc_nulls_last, quote_all(order[len(spec.partitions) :]))
    return unpacked.sortWithinPartitions(
        *quote_all(spec.partitions), *key_order, time_order
    )


def series_records(series: DataFrame, spec: SeriesSpec, /, *carried: str) -> DataFrame:
    """Build the model input: one *record* per series and target.

    A record has ``series``, ``run`` (its partition), ``target_name``, ``target_values``,
    ``feature_values`` (one array per feature), ``next_position`` (of the first period after the
    values) and ``cut`` (the number of held-out periods, initially 0). If the table has
    ``future_points``, their feature values are appended. ``carried`` columns are passed through.
    """

    def extract_doubles(points: str, name: str) -> str:
        return f"cast({points}.{quote(name)} AS array<double>)"

    array_cols = [
        name for name in ("points", "future_points") if name in series.columns
    ]
    features = [
        f"concat({', '.join(extract_doubles(col, name) for col in array_cols)})"
        for name in spec.features
    ]
    targets = [
        struct_of(
            {
                "target_name": literal(name),
                "target_values": extract_doubles("points", name),
            }
        )
        for name in spec.targets
    ]
    return series.selectExpr(
        "series",
        f"{spec.run_key()} AS run",
        f"inline(array({', '.join(targets)}))",
        f"cast(array({', '.join(features)}) AS array<array<double>>) AS feature_values",
        f"element_at(points, -1)._position + {spec.grid.step} AS next_position",
        "0 AS cut",
        *carried,
    )


def hold_out(
    records: DataFrame, cuts: Sequence[int], horizon: int, step: int | str
) -> DataFrame:
    """Create one train/test split per record and cut by removing the last ``cut`` target values.

    The ``horizon`` values after the cut move to ``held_out``. Features are retained through that horizon.
    """
    splits = records.drop("cut").selectExpr(
        "*", f"explode({literal(list(cuts))}) AS cut"
    )
    train_length = "size(target_values) - cut"
    return derive_once(
        splits,
        target_values=arrays.drop_last("target_values", "cut"),
        held_out=f"slice(target_values, {train_length} + 1, {horizon})",
        feature_values=f"transform(feature_values, feature -> slice(feature, 1, {train_length} + {horizon}))",
        next_position=f"next_position - cut * {step}",
    )
