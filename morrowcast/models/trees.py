"""Gradient-boosted trees trained across all series with Spark ML, without running Python on the executors.

Each future period of each training window is one example. Its baseline (``anchor``) is the context's mean at
that seasonal phase, and the trees predict the target's deviation from it. Both are scaled by the context's
mean magnitude and transformed with the inverse hyperbolic sine, so that series of any scale can share a model
and outliers do not dominate it. Prediction intervals come from the training residual quantiles at each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError, require_integer
from morrowcast.functions import arrays
from morrowcast.functions.quantiles import DECILES
from morrowcast.functions.sql import literal
from morrowcast.functions.time_features import TimeFeatures
from morrowcast.models.base import (
    POOL_KEY,
    RECORD_KEY,
    Model,
    Task,
    as_forecasts,
    default_context_length,
)
from morrowcast.operators.blocks import OWN_START, as_blocks
from morrowcast.operators.frames import (
    derive,
    derive_once,
    stack,
    summarise,
    where_equal,
)
from morrowcast.operators.residuals import residual_quantiles
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.windows import evenly_spaced_windows, latest_window
from morrowcast.runtime import cached, checkpoint, run_concurrently
from morrowcast.sources.ml_models import deserialize_model, serialize_model
from morrowcast.sources.tables import materialise

# Quantile levels in steps of 0.5%, which cover the bounds of all whole-percent intervals.
_LEVELS = tuple(step / 200 for step in range(1, 200))
_FITTED_SCHEMA = "run string, cut int, files map<string, binary>, residual_quantiles array<map<double, double>>"
_MIN_WIDTH = 0.02
# Shrink the predicted correction towards zero for a near-constant context, however much other series vary.
_CORRECTION = f"prediction * least(width / {_MIN_WIDTH} - 1, 1)"
# Examples per Spark partition: start small until there is enough parallelism, then grow to the large size.
_SMALL_PART = 25_000
_LARGE_PART = 500_000
_ENOUGH_PARTS = 8


@dataclass(frozen=True)
class BoostedTrees(Model):
    """A single ensemble for all forecast steps, using recent values, the step, calendar fields and features.

    Attributes:
        num_trees, max_depth, learning_rate: Ensemble size, tree depth and the shrinkage applied to each tree.
        context_length: Number of past periods used as input. Defaults to four seasons or the horizon.
        time_features, lags_seq: Additional calendar and lag features. The defaults depend on the frequency.
        max_fits: Maximum number of fits allowed, since Spark ML runs separate jobs for each partition and
            backtest window. Exceeding it raises an error. The neural networks have no such limit.
    """

    label = "BoostedTrees"
    column_prefix = "boosted_trees"
    uses_features = True

    num_trees: int = 12
    max_depth: int = 5
    learning_rate: float = 0.2
    context_length: int | None = None
    time_features: Sequence[str] | None = None
    lags_seq: Sequence[int] | None = None
    max_fits: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        for name, minimum, maximum in (
            ("num_trees", 1, None),
            ("max_depth", 1, 12),
            ("max_fits", 1, None),
            ("seed", 0, None),
        ):
            require_integer(name, getattr(self, name), minimum, maximum)
        if self.context_length is not None:
            require_integer("context_length", self.context_length, 1)
        if not 0 < self.learning_rate <= 1:
            raise SettingsError(
                f"'learning_rate' must be above 0 and at most 1, not {self.learning_rate!r}."
            )
        TimeFeatures(fields=self.time_features or (), lags=self.lags_seq or ())

    def _context(self, task: Task) -> int:
        return self.context_length or default_context_length(task)

    def _inputs(self, task: Task) -> TimeFeatures:
        return TimeFeatures.of(task.frequency, self.time_features, self.lags_seq)

    def min_length(self, task: Task) -> int:
        return min(self._context(task), task.horizon) + task.horizon

    def reach(self, task: Task) -> int:
        return self._context(task) + task.horizon + self._inputs(task).reach

    def offered_levels(self, levels: Sequence[float]) -> tuple[float, ...]:
        return tuple(
            min(_LEVELS, key=lambda candidate: abs(candidate - level))
            for level in levels
        )

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Return one row per partition and cut with the serialised model's ``files`` and ``residual_quantiles``."""
        spark, records = records.sparkSession, as_blocks(
            self.long_enough(records, task)
        )
        pool_sizes = summarise(
            records.filter(f"{OWN_START} = 0"), POOL_KEY, periods="sum(series_length)"
        )
        pools = pool_sizes.take(self.max_fits + 1)
        if len(pools) > self.max_fits:
            raise SettingsError(
                f"{self.label} would need over {self.max_fits} fits. Use a network, or raise 'max_fits'."
            )
        # Spark ML keeps several heap objects per example, so pools that saturate the cores are fitted sequentially.
        size_threshold = _LARGE_PART * spark.sparkContext.defaultParallelism
        small_jobs = [
            partial(self._fit_pool, records, task, *pool)
            for pool in pools
            if pool.periods < size_threshold
        ]
        fits = run_concurrently(spark, small_jobs)
        fits += [
            self._fit_pool(records, task, *pool)
            for pool in pools
            if pool.periods >= size_threshold
        ]
        return stack(fits) if fits else spark.createDataFrame([], _FITTED_SCHEMA)

    def _fit_pool(
        self, records: DataFrame, task: Task, run: str, cut: int, periods: int
    ) -> DataFrame:
        spark = records.sparkSession
        pool_records = where_equal(records, {"run": run, "cut": cut})
        count_expr = f"ceil(series_length / {task.horizon})"
        min_context = self.min_length(task) - task.horizon
        windows = evenly_spaced_windows(
            pool_records,
            self._context(task),
            task.horizon,
            count_expr,
            task.step,
            min_context,
            self._inputs(task),
        )
        # Spark ML samples each partition to choose split points, so partitioning must depend only on the data.
        num_partitions = max(
            periods // _LARGE_PART, min(periods // _SMALL_PART, _ENOUGH_PARTS), 1
        )
        seeded = derive(windows, seed="xxhash64(series, target_name, next_position)")
        examples = _build_examples(
            seeded.repartition(num_partitions, "seed").sortWithinPartitions("seed"),
            task,
            self._inputs(task),
        )
        label_expr = "asinh(target_values[ahead] / scale) - anchor AS label"
        examples = examples.selectExpr(
            *POOL_KEY, "ahead", "width", "features", label_expr
        )
        # Cache on disk to leave memory for the binned copy that Spark ML trains on.
        with cached(examples, StorageLevel.DISK_ONLY):
            params = {
                "maxIter": self.num_trees,
                "maxDepth": self.max_depth,
                "stepSize": self.learning_rate,
            }
            model = GBTRegressor(**params, minInstancesPerNode=20, seed=self.seed).fit(
                examples
            )
            residuals = derive(
                model.transform(examples), residual=f"(label - {_CORRECTION}) / width"
            )
            quantiles = materialise(
                residual_quantiles(residuals, POOL_KEY, literal(_LEVELS)), "residuals"
            )
        files = pa.array(
            [serialize_model(spark, model)], pa.map_(pa.string(), pa.binary())
        )
        return quantiles.join(
            spark.createDataFrame(pa.table({"run": [run], "files": files})), "run"
        )

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        """Load the stored models (at most ``max_fits``) and apply each to the records of its partition and cut."""
        spark = records.sparkSession
        time_features = self._inputs(task)
        windows = latest_window(
            records, self._context(task), task.horizon, task.step, time_features
        )
        example_columns = [
            *RECORD_KEY,
            "run",
            "ahead",
            "scale",
            "anchor",
            "width",
            "features",
        ]
        examples = checkpoint(
            _build_examples(windows, task, time_features).select(*example_columns)
        )

        def predict_pool(run: str, cut: int, files: dict) -> DataFrame:
            return deserialize_model(spark, GBTRegressionModel, files).transform(
                where_equal(examples, {"run": run, "cut": cut})
            )

        predictions = run_concurrently(
            spark,
            [
                partial(predict_pool, *row)
                for row in fitted.select(*POOL_KEY, "files").collect()
            ],
        )
        quantile_levels = literal([*self.offered_levels(levels), *DECILES])
        steps = fitted.selectExpr(
            *POOL_KEY, "posexplode(residual_quantiles) AS (ahead, own)"
        )
        residuals = steps.selectExpr(
            *POOL_KEY,
            "ahead",
            f"transform({quantile_levels}, level -> own[level]) AS errors",
        )
        joined = lookup_join(
            stack(predictions or [derive(examples, prediction="0D")]),
            residuals,
            [*POOL_KEY, "ahead"],
            ["series"],
        )
        step_quantiles = f"transform(errors, error -> scale * sinh(anchor + {_CORRECTION} + width * error)) AS own"
        forecasts = summarise(
            joined,
            RECORD_KEY,
            path=f"sort_array(collect_list(struct(ahead, {step_quantiles}))).own",
        )
        mean = f"transform(path, own -> {arrays.mean(arrays.take_last('own', len(DECILES)))})"
        quantiles = f"transform(path, own -> slice(own, 1, {len(levels)}))"
        return as_forecasts(
            records.join(forecasts, RECORD_KEY), records, mean, quantiles
        )


def _build_examples(
    windows: DataFrame, task: Task, time_features: TimeFeatures
) -> DataFrame:
    """Build one row per window and step ``ahead``, with its baseline ``anchor``, noise ``width`` and ``features``."""
    season = task.season
    context_length = "size(context_values)"
    max_abs = "greatest(array_max(own), -array_min(own), 1e-300)"
    # Reverse the history so that seasonal phases align with the forecast origin for any context length.
    window_stats = derive_once(
        windows,
        past="transform(reverse(context_values), v -> v / scale)",
        known=f"transform(feature_values, own -> reverse(slice(own, 1, {context_length})))",
        sizes=f"transform(feature_values, own -> {max_abs})",
    )
    window_stats = derive_once(
        window_stats,
        level=arrays.mean("past"),
        profile=arrays.seasonal_means("past", season),
        known_levels=f"transform(known, own -> {arrays.mean('own')})",
        known_profiles=f"transform(known, own -> {arrays.seasonal_means('own', season)})",
    )
    window_stats = derive_once(
        window_stats,
        spread=f"sqrt({arrays.mean('past', 'pow(v - level, 2)')})",
        noise=f"sqrt({arrays.mean(arrays.places('past'), f'pow(past[v] - profile[v % {season}], 2)')})",
        recent=f"array({', '.join(arrays.mean(f'slice(past, 1, {count})') for count in (1, season, 2 * season))})",
    )
    phase = f"{season - 1} - ahead % {season}"
    steps = window_stats.drop("past", "known").selectExpr(
        "*", f"explode(sequence(0, {task.horizon - 1})) AS ahead"
    )
    steps = derive(steps, usual=f"coalesce(get(profile, {phase}), level)")

    feature_exprs = [
        "ahead",
        context_length,
        "ln(scale)",
        "level",
        "spread",
        "noise",
        "usual",
        "usual - level",
    ]
    feature_exprs += [
        "(usual - level) * pow(noise / greatest(spread, 1e-9), 2)",
        *(f"recent[{i}] - level" for i in range(3)),
    ]
    for i in range(task.feature_count):
        baselines = (
            f"known_levels[{i}]",
            f"coalesce(get(known_profiles[{i}], {phase}), known_levels[{i}])",
        )
        feature_exprs += [
            f"(feature_values[{i}][{context_length} + ahead] - {baseline}) / sizes[{i}]"
            for baseline in baselines
        ]
    feature_exprs += [
        f"calendar_codes[{i}][{context_length} + ahead]"
        for i in range(len(time_features.fields))
    ]
    feature_exprs += [
        f"nanvl(asinh(lag_values[{i}][{context_length} + ahead] / scale) - asinh(usual), 0D)"
        for i in range(len(time_features.lags))
    ]
    examples = derive(
        steps,
        anchor="asinh(usual)",
        width=f"(noise + spread) / 2 + {_MIN_WIDTH}",
        features=f"array({', '.join(f'double({expr})' for expr in feature_exprs)})",
    )
    return examples.withColumn("features", array_to_vector(examples.features))
