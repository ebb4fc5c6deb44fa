"""Non-parametric time series (NPTS) forecaster, which samples from past values (Rangapuram et al., 2023)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from morrowcast.errors import SettingsError, require_choice
from morrowcast.functions.sql import literal, struct_of
from morrowcast.kernels.sampling import sample_from_history
from morrowcast.models.base import (
    RECORD_KEY,
    Model,
    Task,
    as_forecasts,
    passthrough_columns,
    with_parameters,
)
from morrowcast.operators.blocks import is_block_table
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.skew import running_sum
from morrowcast.runtime import spread

# Relative tolerance for a cumulative weight that falls just below a quantile level due to floating-point error.
_ROUNDING_TOLERANCE = 1e-12
# Series split into blocks store quantiles in 0.5% steps, which covers the bounds of any whole-percent interval.
_KEPT_LEVELS = 200


@dataclass(frozen=True)
class NPTS(Model):
    """Model that forecasts from the weighted empirical distribution of a series' past values.

    Attributes:
        use_seasonal_model: Use only past periods at the same seasonal phase.
        kernel_type: ``exponential`` favours recent values; ``uniform`` weights all values equally.
        exp_kernel_weights: The logarithm of the weight ratio across history and horizon.
    """

    label = "NPTS"
    column_prefix = "npts"

    use_seasonal_model: bool = True
    kernel_type: str = "exponential"
    exp_kernel_weights: float = 1.0

    def __post_init__(self) -> None:
        require_choice("use_seasonal_model", self.use_seasonal_model, (True, False))
        require_choice("kernel_type", self.kernel_type, ("exponential", "uniform"))
        if not 0 < self.exp_kernel_weights <= 500:
            raise SettingsError("'exp_kernel_weights' must be above 0 and at most 500.")

    def min_length(self, task: Task) -> int:
        """Return the length needed for one candidate per phase, which is also the stride between candidates."""
        return task.season if self.use_seasonal_model else 1

    def reach(self, task: Task) -> int:
        return 1

    def _with_kernel(self, records: DataFrame, task: Task) -> DataFrame:
        """Add ``cycle`` (the stride between candidates) and ``rate`` (the per-period increase in log weight)."""
        log_ratio = (
            float(self.exp_kernel_weights) if self.kernel_type == "exponential" else 0.0
        )
        length = "series_length" if is_block_table(records) else "size(target_values)"
        return derive(
            self.long_enough(records, task),
            cycle=str(self.min_length(task)),
            rate=f"{literal(log_ratio)} / ({length} + {task.horizon})",
        )

    def fit(self, records: DataFrame, task: Task) -> DataFrame | None:
        """Compute the per-phase mean and exact quantiles (``phases``) of a block table; otherwise return ``None``.

        A phase's weights form a geometric series, so they are normalised in closed form. Weights are aggregated
        by distinct value, and the values are then sorted across as many tasks as needed.
        """
        if not is_block_table(records):
            return None
        points = self._with_kernel(records, task).selectExpr(
            "*", "posexplode(target_values) AS (place, value)"
        )
        history = derive(
            points.filter("place >= overlap"),
            age="series_length - 1 - first_index - place",
        )
        count = "ceil((series_length - age % cycle) / cycle)"
        decay = "-rate * cycle"
        latest_weight = (
            f"if(rate = 0, 1 / {count}, expm1({decay}) / expm1({decay} * {count}))"
        )
        keys = [*RECORD_KEY, "ahead"]
        weight = f"exp({decay} * (age DIV cycle)) * {latest_weight}"
        values = summarise(
            derive(history, ahead="cycle - 1 - age % cycle"),
            [*keys, "value"],
            weight=f"sum({weight})",
        )
        bin_index = f"floor(share * {literal(_KEPT_LEVELS / (1 - _ROUNDING_TOLERANCE))}) AS reached"
        aggs = {
            "low": "min(value)",
            "high": "max(value)",
            "moment": "sum(value * weight)",
            "weight": "sum(weight)",
        }
        bins = summarise(
            running_sum(values, keys, ["value"], "weight", "share"),
            [*keys, bin_index],
            **aggs,
        )
        mean = "least(greatest(sum(moment) / sum(weight), min(low)), max(high))"
        by_phase = summarise(
            bins,
            keys,
            mean=mean,
            steps="sort_array(collect_list(struct(reached, low)))",
        )
        level_count = "int(step.reached - coalesce(get(steps, place - 1).reached, -1))"
        quantiles = f"flatten(transform(steps, (step, place) -> array_repeat(step.low, {level_count}))) AS quantiles"
        return summarise(
            by_phase,
            RECORD_KEY,
            phases=f"sort_array(collect_list(struct(ahead, mean, {quantiles})))",
        )

    def follow(
        self, records: DataFrame, fitted: DataFrame | None, task: Task
    ) -> DataFrame | None:
        return self.fit(records, task)

    def forecast(
        self,
        records: DataFrame,
        fitted: DataFrame | None,
        task: Task,
        levels: Sequence[float],
    ) -> DataFrame:
        """Forecast with exact weighted quantiles instead of approximating them by sampling."""

        def tile(field: str) -> str:
            return f"transform(sequence(0, {task.horizon - 1}), ahead -> phases[ahead % size(phases)].{field})"

        if fitted is None:
            return as_forecasts(
                self._with_phases(records, task, levels),
                records,
                tile("mean"),
                tile("quantiles"),
            )
        indices = [round(level * _KEPT_LEVELS) for level in levels]
        if [index / _KEPT_LEVELS for index in indices] != [
            round(level, 12) for level in levels
        ]:
            raise SettingsError(
                f"For series in blocks, NPTS has quantiles at every half percent only, not {levels}."
            )
        quantiles = f"transform({tile('quantiles')}, own -> transform({literal(indices)}, step -> own[step]))"
        return as_forecasts(
            with_parameters(records, fitted, task), records, tile("mean"), quantiles
        )

    def _with_phases(
        self, records: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        """Add per-phase statistics. Repartitioning before the explode keeps the sort and both aggregations local."""
        non_key_columns = [
            name for name in passthrough_columns(records) if name not in RECORD_KEY
        ]
        points = self._with_kernel(spread(records, "series"), task).selectExpr(
            "*",
            "size(target_values) AS known",
            "posexplode(target_values) AS (place, value)",
        )
        history = points.selectExpr(
            *RECORD_KEY,
            "pmod(place - known, cycle) AS ahead",
            "value",
            "exp(place * rate) AS weight",
            # Attach the non-key columns to one exploded row per record to avoid joining them back later.
            f"if(place = known - cycle, struct({', '.join(non_key_columns)}), NULL) AS others",
        )
        window = f"PARTITION BY {', '.join(RECORD_KEY)}, ahead ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
        cdf = f"sum(weight) OVER ({window} CURRENT ROW) / sum(weight) OVER ({window} UNBOUNDED FOLLOWING)"
        quantiles = [
            f"min(if(share >= {literal(level * (1 - _ROUNDING_TOLERANCE))}, value, NULL))"
            for level in levels
        ]
        summary = {
            "ahead": "ahead",
            "mean": "least(greatest(sum(value * weight) / sum(weight), min(value)), max(value))",
            "quantiles": f"array({', '.join(quantiles)})",
            "others": "first(others, true)",
        }
        by_phase = summarise(
            derive(history, share=cdf),
            [*RECORD_KEY, "ahead"],
            summary=struct_of(summary),
        )
        by_record = summarise(
            by_phase, RECORD_KEY, phases="sort_array(collect_list(summary))"
        )
        return derive(
            by_record, **{name: f"phases[0].others.{name}" for name in non_key_columns}
        )

    def sample(
        self, records: DataFrame, task: Task, num_samples: int = 100, seed: int = 0
    ) -> DataFrame:
        """Like ``forecast``, but return a ``samples`` column with ``num_samples`` independent draws per future period.

        Each record is seeded from its key, so its samples are independent of other series and
        deterministic across task retries.
        """
        record_seed = xxhash64(*RECORD_KEY, lit(seed))
        samples = sample_from_history(task.horizon, num_samples)(
            "target_values", "cycle", "rate", record_seed
        )
        weighted = self._with_kernel(spread(records, "series"), task)
        return weighted.select(*passthrough_columns(records), samples.alias("samples"))
