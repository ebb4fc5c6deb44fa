"""Time series windowing: rolling windows for cross-validation and sliding windows for pooled training."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.functions import arrays
from morrowcast.functions.sql import aliased, literal, quote_all
from morrowcast.functions.time_features import TimeFeatures
from morrowcast.operators.blocks import BLOCK_COLUMNS, OWN_START, as_blocks
from morrowcast.operators.frames import derive, derive_once

WINDOW_COLUMN = "rolling_windows_index"
# Minimum training history, in horizons: one for the input context and one for the targets.
TRAINING_HORIZONS = 2


@dataclass(frozen=True)
class RollingWindows:
    """``count`` test windows of ``horizon`` periods, with the last one aligned to the end of the series.

    Consecutive windows are ``spacing`` periods apart, half a horizon by default. A single window is a plain
    time-based train/test split.
    """

    horizon: int
    count: int = 1
    spacing: int | None = None

    def __post_init__(self) -> None:
        require_integer("horizon", self.horizon, 1)
        require_integer("windows", self.count, 1)
        if self.spacing is None:
            object.__setattr__(self, "spacing", max(self.horizon // 2, 1))
        require_integer("window_spacing", self.spacing, 1)

    @property
    def cuts(self) -> list[int]:
        """The number of trailing periods excluded from training for each window, oldest window first."""
        return [
            self.horizon + offset * self.spacing
            for offset in reversed(range(self.count))
        ]

    @property
    def min_length(self) -> int:
        """The minimum series length that leaves enough training data for every window."""
        return TRAINING_HORIZONS * self.horizon + self.cuts[0]

    def index_of(self, cut: str) -> str:
        """Return a SQL expression for the zero-based index of the window with the given cut."""
        return f"int(({self.cuts[0]} - {cut}) DIV {self.spacing})"


def window_layout(series: DataFrame, windows: RollingWindows) -> DataFrame:
    """Return one row per series and window, with its train and test cuts and, if ``usable``, its ``test_points``."""
    df = series.selectExpr(
        "series",
        "points",
        f"posexplode({literal(windows.cuts)}) AS ({WINDOW_COLUMN}, train_cut)",
    )
    df = derive(
        df,
        test_cut=f"train_cut - {windows.horizon}",
        train_length="greatest(size(points) - train_cut, 0L)",
    )
    df = derive(df, usable=f"train_length >= {TRAINING_HORIZONS * windows.horizon}")
    test_slice = (
        f"if(usable, slice(points, int(train_length) + 1, {windows.horizon}), NULL)"
    )
    return derive(df, test_points=test_slice).drop("points")


def _window_exprs(
    origin: str,
    context: int,
    horizon: int,
    step: int,
    time_features: TimeFeatures,
    feature_count: int | None,
) -> dict[str, str]:
    """Build the column expressions for the window whose first forecast period is at index ``origin`` of a record."""
    context_size = f"least({origin}, {context})"
    start = f"{origin} - {context_size} + 1"
    if feature_count is None:
        features = f"transform(feature_values, feature -> slice(feature, {start}, {context_size} + {horizon}))"
    else:
        slices = (
            f"slice(feature_values[{i}], {start}, {context_size} + {horizon})"
            for i in range(feature_count)
        )
        features = f"cast(array({', '.join(slices)}) AS array<array<double>>)"
    return {
        "context_values": f"slice(target_values, {start}, {context_size})",
        "target_values": f"slice(target_values, {origin} + 1, {horizon})",
        "feature_values": features,
        "next_position": f"next_position - (size(target_values) - {origin}) * {step}L",
        **time_features.of_window(origin, context_size, horizon),
    }


def _with_scale(windows: DataFrame) -> DataFrame:
    with_raw_scale = derive_once(windows, scale=arrays.mean("context_values", "abs(v)"))
    return derive(
        with_raw_scale,
        scale=f"if(scale = 0, 1D, least(scale, {literal(sys.float_info.max)}))",
    )


def _explode_windows(
    records: DataFrame,
    origins: str,
    context: int,
    horizon: int,
    step: int,
    time_features: TimeFeatures = TimeFeatures(),
    feature_count: int | None = None,
) -> DataFrame:
    """Explode each record into one window per element of ``origins``.

    Inside a lambda, every ``slice`` first unpacks its entire array, so windows are sliced with plain expressions.
    When ``feature_count`` is given, the cost per window is independent of the series length.
    """
    column_exprs = _window_exprs(
        "_origin", context, horizon, step, time_features, feature_count
    )
    passthrough_columns = [name for name in records.columns if name not in column_exprs]
    df = derive_once(records, _origins=origins)
    if record_exprs := time_features.of_record(
        f"(size(target_values) - greatest(array_min(_origins) - {context}, 0))", horizon
    ):
        df = derive_once(df, **record_exprs)
    exploded = df.selectExpr("*", "explode(_origins) AS _origin")
    return _with_scale(
        exploded.selectExpr(*quote_all(passthrough_columns), *aliased(column_exprs))
    )


def sliding_windows(
    records: DataFrame,
    context: int,
    horizon: int,
    stride: int,
    step: int,
    min_context: int | None = None,
) -> DataFrame:
    """Split records into sliding windows of ``context_values`` and the ``target_values`` that follow them.

    The last window is aligned to the end of the record, and earlier ones step back by ``stride`` periods as long
    as ``min_context`` values precede their targets. ``next_position`` is the position of a window's first target,
    and ``scale`` is its mean absolute context value, or 1 if that is 0.
    """
    min_origin = min_context or context
    max_origin = f"size(target_values) - {horizon}"
    origins = f"if({max_origin} >= {min_origin}, sequence({max_origin}, {min_origin}, -{stride}), array())"
    return _explode_windows(records, origins, context, horizon, step)


def evenly_spaced_windows(
    records: DataFrame,
    context: int,
    horizon: int,
    window_count: str,
    step: int,
    lead: int,
    time_features: TimeFeatures = TimeFeatures(),
    feature_count: int | None = None,
) -> DataFrame:
    """Return ``window_count`` evenly spaced windows per record, from after its first ``lead`` periods to its end.

    With one window per horizon of the record's length, every later period is a target in at least one window.
    Records split into blocks produce identical windows, each emitted by the block that owns its last period.
    """
    span = f"(series_length - {horizon + lead})"
    intervals = f"({window_count} - 1)"
    start_offset = f"({OWN_START} - {horizon + lead})"
    end_offset = f"(first_index + size(target_values) + 1 - {horizon + lead})"
    first, last = (
        f"least(greatest({offset} * {intervals} DIV greatest({span}, 1), 0), {intervals})"
        for offset in (start_offset, end_offset)
    )
    candidates = f"transform(sequence({first}, {last}), nth -> int({lead} + nth * {span} DIV {intervals} - first_index))"
    origins = f"filter({candidates}, own -> own + {horizon} > overlap AND own + {horizon} <= size(target_values))"
    return _explode_windows(
        as_blocks(records),
        origins,
        context,
        horizon,
        step,
        time_features,
        feature_count,
    ).drop(*BLOCK_COLUMNS)


def latest_window(
    records: DataFrame,
    context: int,
    horizon: int,
    step: int,
    time_features: TimeFeatures = TimeFeatures(),
    feature_count: int | None = None,
) -> DataFrame:
    """Return the window whose forecast origin is the end of each record; it has no target values."""
    return _explode_windows(
        records,
        "array(size(target_values))",
        context,
        horizon,
        step,
        time_features,
        feature_count,
    )


def divide_by_scale(windows: DataFrame) -> DataFrame:
    scaled = {
        name: f"transform({name}, v -> v / scale)"
        for name in ("context_values", "target_values")
    }
    return derive(windows, **scaled)
