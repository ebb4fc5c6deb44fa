"""STL forecasting: remove the seasonal component, forecast the adjusted series, and add the seasonality back.

A series may be split into blocks. Each block is decomposed with a halo of neighbouring values, which gives the
same result as the full series, and smoothing state is folded across blocks (see ``operators.scan``). ARIMA is
fitted on per-block sums. Robust passes share each series' medians across its blocks (see ``operators.robust_loess``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from morrowcast.errors import SettingsError, require_choice, require_integer
from morrowcast.functions import arrays
from morrowcast.functions.quantiles import normal_quantiles
from morrowcast.functions.sql import literal
from morrowcast.kernels.loess import LoessSettings
from morrowcast.kernels.smoothing import (
    PARAMETERS,
    apply_smoothing,
    block_runs,
    block_transfers,
    fit_smoothing,
    search_grids,
)
from morrowcast.models.arima import AutoARIMA
from morrowcast.models.base import (
    RECORD_KEY,
    Model,
    Task,
    as_forecasts,
    with_parameters,
)
from morrowcast.models.smoothing import damped_steps, smoothing_deviations
from morrowcast.operators.blocks import (
    OWN_START,
    is_block_table,
    join_in_parts,
    trim_halos,
)
from morrowcast.operators.decomposition import MEDIANS_COLUMN, loess_decomposition
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.robust_loess import robust_decomposition
from morrowcast.operators.scan import chain_runs, fold_transfers
from morrowcast.operators.validation import NOT_POSITIVE
from morrowcast.runtime import spread
from morrowcast.sources.tables import materialise

_DAMPINGS = (0.8, 0.9, 0.98)
_STATE = ("final_level", "final_slope")
_CANDIDATE_KEY = [*RECORD_KEY, "period_count", "turn", *PARAMETERS]
_INITIAL_PERIODS = 10
_INITIAL_LEVEL = arrays.mean(f"slice(target_values, 1, {_INITIAL_PERIODS})")
# With the slowest parameters in the grid, the initial state decays by 1/80 per period and is negligible after this many.
_WARMUP_PERIODS = 3_000


@dataclass(frozen=True)
class TrendSmoothing:
    """Exponential smoothing with additive errors and an optional ``add`` or ``mul`` trend, which may be damped.

    A multiplicative trend requires positive values, and its ``final_slope`` is the growth factor per period. It
    uses the additive prediction intervals, a good approximation when errors are small relative to the level.
    On block tables, it skips parameters whose initial state does not decay within the ``run_in`` warm-up.

    There is no seasonal component because the input is already seasonally adjusted. ``seasonal_periods`` is
    accepted for compatibility with general exponential smoothing configs; it is validated but has no effect.
    """

    trend: str | None = "add"
    damped_trend: bool = False
    seasonal_periods: int | None = None

    def __post_init__(self) -> None:
        require_choice("trend", self.trend, ("add", "mul", None))
        require_choice("damped_trend", self.damped_trend, (True, False))
        if self.seasonal_periods is not None:
            require_integer("seasonal_periods", self.seasonal_periods, 1)

    @property
    def starting_level(self) -> str:
        """SQL for the initial level: the first value for a multiplicative trend, else the mean of the first few."""
        return "target_values[0]" if self.trend == "mul" else _INITIAL_LEVEL

    @property
    def accepts(self) -> str:
        """SQL predicate that checks whether a record's values are valid for the trend type."""
        return "array_min(target_values) > 0" if self.trend == "mul" else "true"

    @property
    def run_in(self) -> int:
        """The number of warm-up periods by which blocks must overlap."""
        return _WARMUP_PERIODS if self.trend == "mul" else 0

    def fit(
        self, records: DataFrame, task: Task, starting_level: str | None = None
    ) -> DataFrame:
        """Return one row per record with the least-squares parameters and the final level and slope."""
        dampings = _DAMPINGS if self.damped_trend else (1.0,)
        level = starting_level or self.starting_level
        if is_block_table(records):
            return self._fit_blocks(records, level, dampings)
        fits = records.withColumn(
            "fit", fit_smoothing(self.trend, dampings)("target_values", expr(level))
        )
        return fits.selectExpr(
            *RECORD_KEY, "bigint(size(target_values)) AS period_count", "fit.*"
        )

    def _fit_blocks(
        self, blocks: DataFrame, level: str, dampings: tuple[float, ...]
    ) -> DataFrame:
        coarse, offsets = (
            literal(grid.tolist()) for grid in search_grids(self.trend, dampings)
        )
        blocks = spread(
            self._started(materialise(blocks, "adjusted"), level),
            *RECORD_KEY,
            "first_index",
        )
        fits = materialise(
            self._best(blocks, coarse).select(*RECORD_KEY, "period_count", *PARAMETERS),
            "rough-fits",
        )
        fine = f"zip_with(array({', '.join(PARAMETERS)}), step, (own, change) -> least(greatest(own + change, 0), 1))"
        return self._best(
            join_in_parts(blocks, fits, RECORD_KEY),
            f"transform({offsets}, step -> {fine})",
        )

    def _started(self, blocks: DataFrame, level: str) -> DataFrame:
        return (_with_first_level if self.trend == "mul" else _prepend_initial_level)(
            blocks, level
        )

    def _best(self, blocks: DataFrame, candidates: str) -> DataFrame:
        """Select each record's lowest-SSE candidate and its final ``state``. Ties go to the earliest candidate."""
        states = (_chained_states if self.trend == "mul" else _folded_states)(
            blocks, candidates
        )
        fields = ", ".join(
            [*PARAMETERS, *_STATE, "sse", f"struct({', '.join(_STATE)}) AS state"]
        )
        best = f"min_by(struct({fields}), struct(strays, sse, turn))"
        return summarise(states, [*RECORD_KEY, "period_count"], best=best).select(
            *RECORD_KEY, "period_count", "best.*"
        )

    def follow(self, blocks: DataFrame, fitted: DataFrame) -> DataFrame:
        """Return the ``fitted`` parameters with ``state`` recomputed at the end of the given blocks."""
        lengths = summarise(blocks, RECORD_KEY, period_count="max(series_length)")
        params = materialise(
            fitted.select(*RECORD_KEY, *PARAMETERS).join(lengths, RECORD_KEY),
            "parameters",
        )
        joined = join_in_parts(
            self._started(blocks, self.starting_level), params, RECORD_KEY
        )
        states = self._best(joined, f"array(array({', '.join(PARAMETERS)}))").select(
            *RECORD_KEY, "state"
        )
        return fitted.drop("state").join(states, RECORD_KEY)

    def with_paths(self, df: DataFrame, task: Task) -> DataFrame:
        """Add ``mean`` and ``deviation`` arrays to records already joined with their parameters.

        For a full record, the state is recomputed. The tail of a series split into blocks has a precomputed ``state``.
        """
        if "state" not in df.columns:
            state = apply_smoothing(self.trend)(
                "target_values", expr(self.starting_level), struct(*PARAMETERS)
            )
            df = df.withColumn("state", state)
        template = "{0} * pow({1}, {2})" if self.trend == "mul" else "{0} + {1} * {2}"
        point_forecast = template.format(
            "state.final_level", "state.final_slope", damped_steps("ahead")
        )
        return derive_once(
            df,
            mean=f"transform(sequence(1, {task.horizon}), ahead -> {point_forecast})",
            deviation=smoothing_deviations(task.horizon),
        )


def _prepend_initial_level(blocks: DataFrame, level: str) -> DataFrame:
    """Prepend the initial level to each series. It initialises the fold and contributes no error."""
    return derive(
        blocks,
        target_values=f"if(first_index = 0, array_prepend(target_values, {level}), target_values)",
    )


def _with_first_level(blocks: DataFrame, level: str) -> DataFrame:
    """Join each series' initial level to all of its blocks as ``first_level``."""
    join_keys = [*RECORD_KEY, "series_length"]
    levels = blocks.filter(f"{OWN_START} = 0").selectExpr(
        *join_keys, f"double({level}) AS first_level"
    )
    return join_in_parts(
        blocks, materialise(levels, "first-levels"), join_keys, last="series_length"
    )


def _explode_candidates(blocks: DataFrame, results: Column) -> DataFrame:
    """Explode ``results`` to one row per block and candidate, with the candidate index in ``turn``."""
    return (
        blocks.withColumn("results", results)
        .selectExpr(
            *RECORD_KEY,
            "series_length AS period_count",
            f"{OWN_START} AS start",
            "posexplode(results) AS (turn, own)",
        )
        .select("*", "own.*")
    )


def _folded_states(blocks: DataFrame, candidates: str) -> DataFrame:
    transfers = _explode_candidates(
        blocks, block_transfers()("target_values", expr(candidates))
    )
    return derive(fold_transfers(transfers, _CANDIDATE_KEY), strays="false")


def _chained_states(blocks: DataFrame, candidates: str) -> DataFrame:
    initial_level = expr("if(first_index = 0, first_level, target_values[0])")
    runs = block_runs()(
        "target_values", "overlap", initial_level, "first_level", expr(candidates)
    )
    return chain_runs(_explode_candidates(blocks, runs), _CANDIDATE_KEY)


def _with_medians(fitted: DataFrame, segments: DataFrame) -> DataFrame:
    """Join a long series' robust-pass medians to ``fitted``, so forecasting only needs to decompose its tail."""
    if MEDIANS_COLUMN not in segments.columns:
        return fitted
    medians = segments.filter(
        f"{MEDIANS_COLUMN} IS NOT NULL AND {OWN_START} = 0"
    ).select(*RECORD_KEY, MEDIANS_COLUMN)
    return fitted.join(medians, RECORD_KEY, "left")


_ADJUSTED_MODELS = {"ETSModel": TrendSmoothing, "ARIMA": AutoARIMA}


def _next_odd(number: float) -> int:
    return (math.floor(number) + 1) | 1


@dataclass(frozen=True)
class SeasonalTrend(Model):
    """STL with a non-seasonal model of the adjusted series. The last seasonal cycle is repeated over the horizon.

    Attributes:
        model: ``ETSModel`` (see ``TrendSmoothing``) or ``ARIMA`` (see ``AutoARIMA``).
        model_kwargs: Options passed to that model, such as a fixed ARIMA ``order``.
        seasonal: Window length of the seasonal smoother, in seasons. Must be odd.
        seasonal_deg: Degree of the seasonal loess: 1 for locally linear, 0 for locally constant.
        trend, low_pass: The other two loess window lengths. Defaults follow the STL authors' recommendations.
        robust: Whether to downweight outliers.
    """

    label = "SeasonalTrend"
    column_prefix = "seasonal_trend"

    model: str = "ETSModel"
    model_kwargs: dict = field(default_factory=dict)
    seasonal: int = 13
    seasonal_deg: int = 0
    trend: int | None = None
    low_pass: int | None = None
    robust: bool = False

    def __post_init__(self) -> None:
        require_choice("model", self.model, _ADJUSTED_MODELS)
        require_choice("seasonal_deg", self.seasonal_deg, (0, 1))
        require_choice("robust", self.robust, (True, False))
        for name in ("seasonal", "trend", "low_pass"):
            if (window := getattr(self, name)) is not None:
                require_integer(name, window, 3)
                if window % 2 == 0:
                    raise SettingsError(
                        f"The loess window '{name}' must be odd, not {window}."
                    )
        self.adjusted_model()

    def adjusted_model(self) -> TrendSmoothing | AutoARIMA:
        return _ADJUSTED_MODELS[self.model](**self.model_kwargs)

    def check(self, task: Task) -> None:
        if task.season < 2:
            raise SettingsError(
                "SeasonalTrend needs a season length of at least 2. Raise it, or drop the model."
            )

    def min_length(self, task: Task) -> int:
        model = self.adjusted_model()
        return max(
            2 * task.season,
            (
                model.min_length(replace(task, season=1))
                if isinstance(model, Model)
                else 1
            ),
        )

    def reach(self, task: Task) -> int:
        return 2 * self.loess_settings(task.season).halo + self._adjusted_reach(task)

    def _adjusted_reach(self, task: Task) -> int:
        model = self.adjusted_model()
        return (
            model.reach(replace(task, season=1))
            if isinstance(model, Model)
            else model.run_in
        )

    def loess_settings(self, season: int) -> LoessSettings:
        passes = {"inner_passes": 2, "robust_passes": 15} if self.robust else {}
        trend = self.trend or _next_odd(1.5 * season / (1 - 1.5 / self.seasonal))
        low_pass = self.low_pass or _next_odd(season)
        return LoessSettings(
            season, self.seasonal, trend, low_pass, self.seasonal_deg, **passes
        )

    def adjusted(self, records: DataFrame, task: Task) -> DataFrame:
        """Return seasonally adjusted records, with the last cycle of the seasonal component in ``pattern``."""
        self.check(task)
        decompose = (
            robust_decomposition
            if self.robust and is_block_table(records)
            else loess_decomposition
        )
        return derive_once(
            decompose(
                self.long_enough(records, task), self.loess_settings(task.season)
            ),
            target_values="zip_with(target_values, seasonal, (v, own) -> v - own)",
            pattern=arrays.take_last("seasonal", task.season),
        ).drop("trend", "seasonal")

    @property
    def may_refuse(self) -> bool:
        return self.model_kwargs.get("trend") == "mul"

    def refusals(self, records: DataFrame, task: Task) -> DataFrame | None:
        if not self.may_refuse:
            return None
        rejected = self._adjusted_stretches(records, task).filter(
            f"NOT {self.adjusted_model().accepts}"
        )
        return rejected.selectExpr("series", f"{literal(NOT_POSITIVE)} AS reason")

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Fit the model of the adjusted series. The decomposition has no parameters and applies to any history."""
        segments = self._adjusted_stretches(records, task)
        return _with_medians(
            self.adjusted_model().fit(segments, replace(task, season=1)), segments
        )

    def follow(self, records: DataFrame, fitted: DataFrame, task: Task) -> DataFrame:
        fitted = fitted.drop("state", MEDIANS_COLUMN)
        if not is_block_table(records):
            return fitted
        segments = self._adjusted_stretches(records, task)
        if self.model != "ARIMA":
            fitted = self.adjusted_model().follow(
                materialise(segments, "adjusted"), fitted
            )
        return _with_medians(fitted, segments)

    def _adjusted_stretches(self, records: DataFrame, task: Task) -> DataFrame:
        if not is_block_table(records):
            return self.adjusted(spread(records, *RECORD_KEY), task)
        adjusted = self.adjusted(spread(records, *RECORD_KEY, "first_index"), task)
        halo = self.loess_settings(task.season).halo
        passthrough = [MEDIANS_COLUMN] if self.robust else []
        segments = trim_halos(adjusted, halo, self._adjusted_reach(task), passthrough)
        return derive(segments, feature_values="cast(array() AS array<array<double>>)")

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        paths = self.with_paths(
            self.adjusted(with_parameters(records, fitted, task), task), task
        )
        return as_forecasts(
            paths, records, "mean", normal_quantiles("mean", "deviation", levels)
        )

    def with_paths(self, adjusted: DataFrame, task: Task) -> DataFrame:
        """Add ``mean`` and ``deviation`` arrays to seasonally adjusted records already joined with their parameters."""
        paths = self.adjusted_model().with_paths(adjusted, replace(task, season=1))
        return derive_once(
            paths,
            mean="transform(mean, (v, ahead) -> v + pattern[ahead % size(pattern)])",
        )
