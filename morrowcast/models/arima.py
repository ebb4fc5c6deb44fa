"""One seasonal ARIMA model per series, with orders selected by stepwise search.

The search follows Hyndman and Khandakar (2008) and runs as a sequence of map-only Spark jobs. Each
step fits every untried neighbour of a series' best model. Series with no untried neighbours are excluded
from later steps, which are coalesced into progressively fewer partitions. A candidate is rejected if its
error keeps decreasing until a root reaches the unit circle.

Initial estimates for all candidates of a series are derived from the same few sums of lagged products.

A long series may be split into blocks. Spark then aggregates the blocks' partial sums into the statistics that the
tests and the search need (see ``operators.block_sums``). The search reads only that fixed-size summary.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from morrowcast.errors import SettingsError, require_choice, require_integer
from morrowcast.functions import arrays
from morrowcast.functions.quantiles import normal_quantiles
from morrowcast.functions.sql import literal, sum_of
from morrowcast.kernels.arma import POLYNOMIAL_SIGNS, forecast_arma
from morrowcast.kernels.arma_fit import fit_candidates, fit_candidates_from_sums
from morrowcast.kernels.regression import feature_effects
from morrowcast.models.base import (
    RECORD_KEY,
    Model,
    Task,
    as_forecasts,
    with_parameters,
)
from morrowcast.operators import block_sums
from morrowcast.operators.blocks import (
    BLOCK_COLUMNS,
    is_block_table,
    reassemble_records,
)
from morrowcast.operators.frames import derive, derive_once, stack
from morrowcast.operators.stationarity import (
    PENALTIES,
    SEASONAL_TESTS,
    SeasonalTest,
    difference_seasons,
    difference_until_stationary,
)
from morrowcast.runtime import checkpoint, run_concurrently, spread, task_count
from morrowcast.sources.tables import materialise

# A candidate is [p, q, P, Q, has_constant]. Its neighbours are found by adding or subtracting one of these moves.
_STEPWISE_MOVES = (
    (1, 0, 0, 0, 0),
    (0, 1, 0, 0, 0),
    (1, 1, 0, 0, 0),
    (0, 0, 1, 0, 0),
    (0, 0, 0, 1, 0),
    (0, 0, 1, 1, 0),
    (0, 0, 0, 0, 1),
)
_TIE_TOLERANCE = 1e-7
# The long AR model that estimates the innovations exceeds any candidate by a season of lags, and at least this many.
_EXTRA_LAGS = 5
# The minimum memory length covers the KPSS test's lags for a series of a billion periods.
_MIN_MEMORY_LENGTH = 256
# A series up to this multiple of the memory length is faster to fit from its values than from its sums.
_WHOLE_MEMORIES = 4
# Even a small task waits for its slowest fit's Newton steps. Work is measured in periods times candidates: below
# the first threshold a task is not worth a core, and at the second the straggler overhead is small.
_LEAST_TASK_WORK = 100_000
_AMPLE_TASK_WORK = 2_000_000
_VALUE_INPUTS = ("changes", "feature_changes", "feature_effects")
_DIFFERENCING_LAGS = (
    "concat(array_repeat({season}, seasonal_differences), array_repeat(1, differences))"
)
_PARAMETER_COLUMNS = (
    "differences",
    "seasonal_differences",
    "constant",
    *POLYNOMIAL_SIGNS,
    "variance",
)


@dataclass(frozen=True)
class AutoARIMA(Model):
    """Linear regression on exogenous features with seasonal ARIMA errors.

    Differencing orders are chosen by a seasonal test and the KPSS test, and ARMA orders by the information criterion.
    Feature effects, constant and coefficients are fitted jointly by conditional least squares. All roots lie
    at least 0.001 outside the unit circle. A fit is ``converged`` if it is a local minimum of the error.

    Attributes:
        order: A fixed non-seasonal (p, d, q) that skips all tests and the search. Includes a mean if d is 0.
            A fixed order cannot be rejected, so a polynomial that reaches the root bound is clamped to it.
        d, D: Fixed non-seasonal and seasonal differencing orders that override the tests.
        with_intercept: Allow a mean or, after one difference, a drift term.
        stepwise: If false, fit every model whose four orders sum to at most ``max_order``.
        seasonal_test: ``ocsb`` tests for a seasonal unit root, and ``ch`` for an unstable seasonal pattern.
        seasonal_test_args: ``max_lag`` and ``lag_method`` of the OCSB test.
        periods_per_parameter: Minimum number of observations per coefficient for a candidate to be tried.
        max_iterations: A safety limit on the number of Newton steps per fit.
        memory: Truncation length, in periods, of the residual recursion for a long series in blocks. The truncation
            error is of the order of the nearest moving-average root to the power of ``-memory``: by default 1e-9
            for a root of 1.005. If it exceeds 0.001, the fit is not marked as ``converged``.
    """

    label = "AutoARIMA"
    column_prefix = "autoarima"
    uses_features = True

    seasonal: bool = True
    information_criterion: str = "aicc"
    with_intercept: bool = True
    stepwise: bool = True
    max_order: int = 5
    order: Sequence[int] | None = None
    d: int | None = None
    D: int | None = None
    start_p: int = 2
    start_q: int = 2
    start_P: int = 1
    start_Q: int = 1
    max_p: int = 5
    max_d: int = 2
    max_q: int = 5
    max_P: int = 2
    max_D: int = 1
    max_Q: int = 2
    seasonal_test: str = "ocsb"
    seasonal_test_args: dict = field(default_factory=dict)
    periods_per_parameter: int = 3
    max_iterations: int = 200
    memory: int = 4_096

    def __post_init__(self) -> None:
        require_choice("information_criterion", self.information_criterion, PENALTIES)
        for name in ("seasonal", "with_intercept", "stepwise"):
            require_choice(name, getattr(self, name), (True, False))
        for name in (
            "max_order",
            *(f"{prefix}_{order}" for prefix in ("start", "max") for order in "pqPQ"),
        ):
            require_integer(name, getattr(self, name), 0)
        for name in ("max_d", "max_D", "d", "D"):
            require_integer(name, getattr(self, name) or 0, 0)
        for name in ("periods_per_parameter", "max_iterations"):
            require_integer(name, getattr(self, name), 1)
        require_integer("memory", self.memory, _MIN_MEMORY_LENGTH)
        require_choice("seasonal_test", self.seasonal_test, SEASONAL_TESTS)
        self._seasonal_test()
        if self.order is not None:
            object.__setattr__(self, "order", tuple(self.order))
            if len(self.order) != 3 or (self.d, self.D) != (None, None):
                raise SettingsError(
                    f"'order' must be (p, d, q), without 'd' or 'D' beside it, not {self.order}."
                )
            for value in self.order:
                require_integer("order", value, 0)

    def _seasonal_test(self) -> SeasonalTest:
        return SEASONAL_TESTS[self.seasonal_test](**self.seasonal_test_args)

    def _starts(self) -> list[tuple[int, ...]]:
        if self.order:
            p, d, q = self.order
            return [(p, q, 0, 0, int(self.with_intercept and d == 0))]
        if self.stepwise:
            initial = (self.start_p, self.start_q, self.start_P, self.start_Q, 1)
            return [
                initial,
                (0, 0, 0, 0, 1),
                (1, 0, 1, 0, 1),
                (0, 1, 0, 1, 1),
                (0, 0, 0, 0, 0),
            ]
        ranges = (
            range(limit + 1)
            for limit in (self.max_p, self.max_q, self.max_P, self.max_Q, 1)
        )
        return [
            candidate
            for candidate in itertools.product(*ranges)
            if sum(candidate[:4]) <= self.max_order
        ]

    def _season(self, task: Task) -> int:
        return task.season if self.seasonal and not self.order else 1

    def min_length(self, task: Task) -> int:
        if self.order:
            return self.order[1] + max(
                self.periods_per_parameter * sum(self._starts()[0]), 1
            )
        season = self._season(task)
        nonseasonal_min = (self.d or 0) + 1
        if season == 1:
            return nonseasonal_min
        return max(
            self._seasonal_test().min_length(season),
            (self.D or 0) * season + nonseasonal_min,
        )

    def reach(self, task: Task) -> int:
        """Return the lookback: the larger of the memory length and the seasonal test's lags, plus differencing lags."""
        season, (seasonal, nonseasonal) = self._season(task), self._difference_bounds(
            task
        )
        lags = max(self._memory(task), self._seasonal_test().reach(season))
        return lags + season * seasonal["at_most"] + nonseasonal["at_most"]

    def _memory(self, task: Task) -> int:
        return max(self.memory, 2 * self._starting_lags(task), self.min_length(task))

    def _difference_bounds(self, task: Task) -> tuple[dict[str, int], dict[str, int]]:
        """Return the bounds on the seasonal and non-seasonal differencing orders."""
        seasonal = _order_bounds(self.D if self._season(task) > 1 else 0, self.max_D)
        return seasonal, _order_bounds(
            self.order[1] if self.order else self.d, self.max_d
        )

    def _seasonal_limits(self, task: Task) -> tuple[int, int]:
        return (self.max_P, self.max_Q) if self._season(task) > 1 else (0, 0)

    def _limits(self, task: Task) -> str:
        """Return SQL for the largest candidate that a row's differencing orders allow."""
        constant = (
            f"int({self.with_intercept} AND differences + seasonal_differences < 2)"
        )
        return f"array_append({literal([self.max_p, self.max_q, *self._seasonal_limits(task)])}, {constant})"

    def _starting_lags(self, task: Task) -> int:
        season = self._season(task)
        max_lag = max(
            *(self.order or (self.max_p, self.max_q)),
            season * max(self._seasonal_limits(task)),
        )
        return max_lag + max(season, _EXTRA_LAGS)

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Return one row per record with ``arima_orders`` as [p, d, q, P, D, Q], the coefficients and the criterion.

        ``constant`` is the mean of the differenced series after removing feature effects, or 0 if the model
        has none. A feature's effect is null if it is collinear with the constant and the preceding features.
        """
        if not is_block_table(records):
            return self._fit_whole(records, task)
        blocks = materialise(
            records.select(
                *RECORD_KEY, *BLOCK_COLUMNS, "target_values", "feature_values"
            ),
            "blocks",
        )
        is_long = f"series_length > {_WHOLE_MEMORIES * self._memory(task)}"
        jobs = [
            partial(
                self._fit_whole,
                reassemble_records(blocks.filter(f"NOT {is_long}"), task.feature_count),
                task,
            )
        ]
        if not blocks.filter(is_long).isEmpty():
            jobs.append(partial(self._fit_long, blocks.filter(is_long), task))
        return stack(run_concurrently(records.sparkSession, jobs))

    def _fit_whole(self, records: DataFrame, task: Task) -> DataFrame:
        season = self._season(task)
        lags = self._starting_lags(task)
        fit_udf = fit_candidates(
            season, task.feature_count, lags, self.max_iterations, bool(self.order)
        )
        fitted = self._search(
            self._stationary(records, task),
            fit_udf(*_VALUE_INPUTS, "candidates"),
            _VALUE_INPUTS,
        )
        return fitted.coalesce(task_count(records))

    def _fit_long(self, blocks: DataFrame, task: Task) -> DataFrame:
        season = self._season(task)
        lags = self._starting_lags(task)
        fit_udf = fit_candidates_from_sums(
            season, lags, self.max_iterations, bool(self.order)
        )
        fitted = self._search(
            self._stationary_sums(blocks, task), fit_udf("sums", "candidates"), ["sums"]
        )
        return fitted.coalesce(task_count(blocks))

    def _search(
        self, stationary: DataFrame, fit_expr: Column, input_columns: Sequence[str]
    ) -> DataFrame:
        """Find the best model for each row. ``fit_expr`` fits a row's ``candidates`` from ``input_columns``."""
        pending = derive(stationary, tried="cast(array() AS array<array<int>>)")
        initial = literal(self._starts())
        clamped = f"array_distinct(transform({initial}, start -> zip_with(start, limits, (a, b) -> least(a, b))))"
        pending = derive_once(
            pending, candidates=initial if self.order else self._untried(clamped)
        )
        finished = []
        while True:
            step_result = checkpoint(
                self._search_step(pending.withColumn("fits", fit_expr), input_columns)
            )
            finished.append(step_result.filter("size(candidates) = 0"))
            pending = step_result.filter("size(candidates) > 0")
            remaining_work = pending.selectExpr(
                "sum(bigint(size(candidates)) * greatest(periods, 1))"
            ).first()[0]
            if remaining_work is None:
                break
            pending = _in_fewer_tasks(pending, remaining_work)
        p, q, seasonal_p, seasonal_q = (f"best.candidate[{i}]" for i in range(4))
        return stack(finished).selectExpr(
            *RECORD_KEY,
            f"array({p}, differences, {q}, {seasonal_p}, seasonal_differences, {seasonal_q}) AS arima_orders",
            "differences",
            "seasonal_differences",
            *(
                f"best.fit.{name} AS {name}"
                for name in (
                    "constant",
                    *POLYNOMIAL_SIGNS,
                    "feature_effects",
                    "sse",
                    "converged",
                )
            ),
            "best.fit.sse / greatest(periods - best.coefficients, 1) AS variance",
            "best.criterion AS criterion",
            "size(tried) AS models_tried",
            "period_count",
        )

    def _stationary(self, records: DataFrame, task: Task) -> DataFrame:
        """Difference the target and features into ``changes`` and ``feature_changes``, and add the order ``limits``.

        The tests run on ``noise``, the residuals after subtracting the ``feature_effects`` of an initial regression.
        """
        season = self._season(task)
        rows = spread(self.long_enough(records, task), *RECORD_KEY)
        if task.feature_count:
            effects = feature_effects(season, task.feature_count)(
                "target_values", "feature_values"
            )
            rows = rows.withColumn("feature_effects", effects)
        else:
            rows = derive(rows, feature_effects="cast(array() AS array<double>)")
        past_features = "transform(feature_values, feature -> slice(feature, 1, size(target_values)))"
        rows = _subtract_feature_effects(
            derive_once(rows, observed="target_values", features=past_features), task
        )
        rows = rows.selectExpr(
            *RECORD_KEY,
            "observed",
            "features",
            "feature_effects",
            "target_values AS noise",
        )
        seasonal, nonseasonal = self._difference_bounds(task)
        rows = difference_seasons(
            rows, "noise", season, self._seasonal_test(), **seasonal
        )
        rows = difference_until_stationary(rows, "noise", **nonseasonal)
        difference = partial(
            arrays.repeated_differences, lags=_DIFFERENCING_LAGS.format(season=season)
        )

        # Zero out constant features when the intercept is disabled, as they would otherwise act as one.
        feature = (
            "own"
            if self.with_intercept
            else "if(array_min(own) < array_max(own), own, transform(own, v -> 0D))"
        )
        rows = derive_once(
            rows,
            changes=difference("observed"),
            feature_changes=f"transform(features, own -> {difference(feature)})",
            period_count="bigint(size(observed))",
            periods="size(noise)",
            limits=self._limits(task),
        )
        return rows.drop("observed", "features", "noise")

    def _stationary_sums(self, blocks: DataFrame, task: Task) -> DataFrame:
        """Like ``_stationary``, for blocks. Each record's differenced values are then aggregated into ``sums``."""
        season, (seasonal, nonseasonal) = self._season(task), self._difference_bounds(
            task
        )
        rows = block_sums.with_feature_effects(
            derive(blocks, period_count="series_length"), season, task.feature_count
        )
        rows = _subtract_feature_effects(derive(rows, observed="target_values"), task)
        rows = rows.withColumnRenamed("target_values", "noise")
        if self.seasonal_test == "ch":
            seasonal_test = partial(block_sums.canova_hansen_in_blocks, season=season)
        else:
            seasonal_test = partial(
                block_sums.ocsb_in_blocks, season=season, lags=self._seasonal_test()
            )
        rows = block_sums.difference_blocks(
            rows, "seasonal_differences", season, seasonal_test, **seasonal
        )
        rows = block_sums.difference_blocks(
            rows, "differences", 1, block_sums.kpss_in_blocks, **nonseasonal
        )

        nonconstant = "transform(feature_values, (own, nth) -> if(spans[nth] > 0, own, transform(own, v -> 0D)))"
        variables = f"array_append({'feature_values' if self.with_intercept else nonconstant}, observed)"
        differenced = arrays.repeated_differences(
            "own", _DIFFERENCING_LAGS.format(season=season)
        )
        rows = derive_once(
            rows,
            variables=f"transform({variables}, own -> {differenced})",
            periods="series_length",
        )
        count_columns = ("differences", "seasonal_differences", "periods")
        aggregated = block_sums.lagged_sums(
            rows, self._memory(task), *count_columns, "feature_effects"
        ).selectExpr(
            *block_sums.SUM_KEY,
            *count_columns,
            "struct(centres, products, ends, periods, feature_effects) AS sums",
            f"{self._limits(task)} AS limits",
        )
        return aggregated.repartition(task_count(blocks), *RECORD_KEY)

    def _criterion(self, sse: str, n_coefficients: str) -> str:
        """Return SQL for a fit's information criterion. The variance counts as one additional parameter."""
        penalty = PENALTIES[self.information_criterion].format(
            k=f"({n_coefficients} + 1)", n="periods"
        )
        return f"periods * (ln(2 * pi() * greatest({sse} / periods, 1e-300)) + 1) + {penalty}"

    def _untried(self, candidates: str) -> str:
        """Return SQL for the untried candidates that are within the row's limits and have enough periods to fit."""
        in_bounds = "forall(zip_with(next, limits, (own, most) -> own >= 0 AND own <= most), holds -> holds)"
        identifiable = f"{arrays.total('next')} <= greatest(periods / {self.periods_per_parameter}, next[4])"
        return f"filter({candidates}, next -> {in_bounds} AND {identifiable} AND NOT array_contains(tried, next))"

    def _search_step(self, rows: DataFrame, input_columns: Sequence[str]) -> DataFrame:
        """Update ``best`` from ``fits``, generate the next candidates, and null ``input_columns`` on finished rows."""
        n_coefficients = (
            f"({arrays.total('candidate')} + size(array_compact(fit.feature_effects)))"
        )
        criterion = self._criterion("fit.sse", n_coefficients)
        # Break ties in favour of a constant: features that sum to one fit equally well but are less interpretable.
        # A constant of exactly 0 is treated as absent, so it must not cause a feature to be dropped as collinear.
        rank = f"{criterion} - {literal(_TIE_TOLERANCE)} * candidate[4] * if(fit.constant = 0, -1, 1)"
        result = f"struct({rank} AS rank, {criterion} AS criterion, {n_coefficients} AS coefficients, candidate, fit)"
        valid_result = result if self.order else f"if(fit.at_bound, NULL, {result})"
        step_best = (
            f"array_min(zip_with(candidates, fits, (candidate, fit) -> {valid_result}))"
        )
        best = f"least(best, {step_best})" if "best" in rows.columns else step_best
        rows = derive_once(rows, best=best, tried="concat(tried, candidates)")
        moves = literal(
            [
                [sign * delta for delta in move]
                for move in _STEPWISE_MOVES
                for sign in (-1, 1)
            ]
        )
        neighbours = f"transform({moves}, move -> zip_with(best.candidate, move, (own, change) -> own + change))"
        next_candidates = (
            neighbours if self.stepwise and not self.order else "candidates"
        )
        rows = derive_once(rows.drop("fits"), candidates=self._untried(next_candidates))
        return derive(
            rows,
            **{
                name: f"if(size(candidates) > 0, {name}, NULL)"
                for name in input_columns
            },
        )

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        rows = self.with_paths(
            with_parameters(self.long_enough(records, task), fitted, task), task
        )
        return as_forecasts(
            rows,
            records,
            "mean",
            normal_quantiles("mean", "deviation", levels),
            "arima_orders",
        )

    def with_paths(self, rows: DataFrame, task: Task) -> DataFrame:
        """Add the forecast ``mean`` and ``deviation`` arrays to records already joined with their parameters."""
        path = forecast_arma(self._season(task), task.horizon)(
            "target_values", struct(*_PARAMETER_COLUMNS)
        )
        forecasts = _subtract_feature_effects(rows, task).withColumn("path", path)
        mean = f"transform(path.mean, (v, ahead) -> v + {_feature_effect_at('size(target_values) + ahead', task)})"
        return derive_once(forecasts, mean=mean, deviation="path.deviation")


def _in_fewer_tasks(rows: DataFrame, remaining_work: int) -> DataFrame:
    """Coalesce partitions when little work remains. An integer factor keeps them balanced without a shuffle."""
    partitions = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target = max(
        remaining_work // _AMPLE_TASK_WORK,
        min(remaining_work // _LEAST_TASK_WORK, cores),
        1,
    )
    return (
        rows.coalesce(math.ceil(partitions / (partitions // target)))
        if partitions >= 2 * target
        else rows
    )


def _order_bounds(fixed: int | None, max_order: int) -> dict[str, int]:
    return {"at_least": fixed or 0, "at_most": max_order if fixed is None else fixed}


def _feature_effect_at(place: str, task: Task) -> str:
    terms = [
        f"nvl(feature_effects[{i}], 0) * feature_values[{i}][{place}]"
        for i in range(task.feature_count)
    ]
    return sum_of(terms) if terms else "0D"


def _subtract_feature_effects(rows: DataFrame, task: Task) -> DataFrame:
    if not task.feature_count:
        return rows
    return derive_once(
        rows,
        target_values=f"transform(target_values, (v, place) -> v - {_feature_effect_at('place', task)})",
    )
