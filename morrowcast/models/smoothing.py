"""Exponential smoothing with a fixed seasonal pattern, for series of any length."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError
from morrowcast.functions import arrays
from morrowcast.functions.quantiles import normal_quantiles
from morrowcast.functions.sql import literal
from morrowcast.kernels.smoothing import block_transfers
from morrowcast.models.base import (
    RECORD_KEY,
    Model,
    Task,
    as_forecasts,
    with_parameters,
)
from morrowcast.operators.blocks import OWN_START, as_blocks, join_in_parts
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.scan import fold_transfers
from morrowcast.sources.tables import materialise

_TENTHS = [i / 10 for i in range(11)]


def damped_steps(periods: str) -> str:
    """Return SQL for the cumulative trend multiplier after ``periods`` periods, using the ``damping`` column."""
    return f"if(damping = 1, {periods}, damping * (1 - pow(damping, {periods})) / (1 - damping))"


def smoothing_deviations(horizon: int) -> str:
    """Return SQL for the forecast standard deviation at each step of the horizon.

    Requires the smoothing parameter columns, ``sse`` and ``period_count``.
    """
    error_weight = f"if(v = 0, 1D, pow(alpha * (1 + beta * {damped_steps('v')}), 2))"
    variance = f"sse / greatest(period_count - 2, 1) * {arrays.total('sequence(0, ahead - 1)', error_weight)}"
    return f"transform(sequence(1, {horizon}), ahead -> sqrt({variance}))"


@dataclass(frozen=True)
class SeasonalSmoothing(Model):
    """Subtracts the seasonal means from a series and smooths the remainder with an additive trend.

    The level is initialised to the first value, and the slope to 0. The means are merged from partial sums, and
    the recursion is folded over blocks (see ``operators.scan``), so a series may span any number of tasks.

    Attributes:
        alpha: Level smoothing factor, the fraction of each error added to the level. Defaults to the
            multiple of 0.1 that minimises the squared error.
        beta: Trend smoothing factor, the fraction of that level correction also added to the slope.
            The default is selected in the same way.
    """

    label = "SeasonalSmoothing"
    column_prefix = "seasonal_smoothing"

    alpha: float | None = None
    beta: float | None = None

    def __post_init__(self) -> None:
        for name, value in self.options.items():
            if value is not None and not 0 <= value <= 1:
                raise SettingsError(f"'{name}' must be from 0 to 1, not {value!r}.")

    def min_length(self, task: Task) -> int:
        return 2 * task.season

    def reach(self, task: Task) -> int:
        return 1

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Return one row per record with its seasonal ``pattern``, smoothing parameters, and final level and slope."""
        blocks = _drop_overlap(self.long_enough(records, task), task)
        param_grid = (
            _TENTHS if value is None else [float(value)]
            for value in (self.alpha, self.beta)
        )
        patterns = materialise(_phase_means(blocks, task.season), "patterns")
        return _fit_best_candidate(
            blocks, patterns, literal(list(product(*param_grid)))
        )

    def follow(self, records: DataFrame, fitted: DataFrame, task: Task) -> DataFrame:
        blocks = _drop_overlap(records, task)
        lengths = summarise(blocks, RECORD_KEY, period_count="max(series_length)")
        fitted_params = fitted.select(*RECORD_KEY, "pattern", "alpha", "beta").join(
            lengths, RECORD_KEY
        )
        return _fit_best_candidate(
            blocks, materialise(fitted_params, "patterns"), "array(array(alpha, beta))"
        )

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        point_forecast = (
            f"final_level + ahead * final_slope + pattern[{_phase('ahead - 1', task)}]"
        )
        forecasts = derive_once(
            derive(with_parameters(records, fitted, task), damping="1D"),
            mean=f"transform(sequence(1, {task.horizon}), ahead -> {point_forecast})",
            deviation=smoothing_deviations(task.horizon),
        )
        return as_forecasts(
            forecasts, records, "mean", normal_quantiles("mean", "deviation", levels)
        )


def _phase(periods_ahead: str, task: Task) -> str:
    """Return SQL for the seasonal phase at an offset from ``next_position``.

    Phases are relative to the time grid's origin, so a fitted pattern applies to any history of the same series.
    """
    return f"int(pmod(floor(next_position / {task.step}) + {periods_ahead}, {task.season}))"


def _drop_overlap(records: DataFrame, task: Task) -> DataFrame:
    """Drop each block's overlap, and add the seasonal phase of the first remaining value."""
    return derive_once(
        as_blocks(records).drop("feature_values"),
        target_values=arrays.drop_first("target_values", "overlap"),
        first_phase=_phase("overlap - size(target_values)", task),
    )


def _phase_means(blocks: DataFrame, season: int) -> DataFrame:
    phase_indices = f"sequence(place, size(target_values) - 1, {season})"
    sum_fields = f"(first_phase + place) % {season} AS phase, {arrays.total(phase_indices, 'target_values[v]')} AS total"
    partial_struct = f"struct({sum_fields}, ceil((size(target_values) - place) / {season}) AS periods)"
    offsets = f"sequence(0, least({season}, size(target_values)) - 1)"
    partial_sums = blocks.selectExpr(
        *RECORD_KEY, f"inline(transform({offsets}, place -> {partial_struct}))"
    )
    means = summarise(
        partial_sums,
        [*RECORD_KEY, "phase"],
        mean="sum(total) / sum(periods)",
        periods="sum(periods)",
    )
    pattern = "sort_array(collect_list(struct(phase, mean))).mean"
    return summarise(means, RECORD_KEY, pattern=pattern, period_count="sum(periods)")


def _fit_best_candidate(
    blocks: DataFrame, patterns: DataFrame, candidates: str
) -> DataFrame:
    """Grid search the [alpha, beta] ``candidates`` and keep the fit with the lowest squared error for each record."""
    deseasonalised = derive_once(
        join_in_parts(blocks, patterns, RECORD_KEY),
        target_values="transform(target_values, (v, place) -> v - pattern[(first_phase + place) % size(pattern)])",
        candidates=candidates,
    )
    transfers = deseasonalised.withColumn(
        "transfers", block_transfers()("target_values", "candidates")
    ).selectExpr(*RECORD_KEY, f"{OWN_START} AS start", "inline(transfers)")
    final_states = fold_transfers(transfers, [*RECORD_KEY, "alpha", "beta"])
    best_fits = summarise(
        final_states,
        RECORD_KEY,
        best="min(struct(sse, alpha, beta, final_level, final_slope))",
    )
    return patterns.join(best_fits, RECORD_KEY).select(
        *RECORD_KEY, "period_count", "pattern", "best.*"
    )
