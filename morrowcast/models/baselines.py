"""Baseline models that repeat past values. They need no fitting and produce zero-width prediction intervals."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.functions import arrays
from morrowcast.functions.quantiles import point_forecast_quantiles
from morrowcast.models.base import Model, Task, as_forecasts, passthrough_columns
from morrowcast.operators.frames import derive_once


@dataclass(frozen=True)
class Baseline(Model):
    @abstractmethod
    def cycle(self, task: Task) -> int | str:
        """Return the number of trailing values to repeat."""

    def reach(self, task: Task) -> int:
        return self.cycle(task)

    def path(self, task: Task, n_obs: str = "size(target_values)") -> str:
        """Build a SQL array expression for the forecast after the first ``n_obs`` elements of ``target_values``.

        If that history is shorter than one cycle, its mean is used for every period.
        """
        cycle, horizon = self.cycle(task), task.horizon
        repeated = f"array_repeat(slice(target_values, {n_obs} - {cycle} + 1, {cycle}), int(ceil({horizon} / {cycle})))"
        mean = arrays.mean(f"slice(target_values, 1, {n_obs})")
        return f"if({n_obs} >= {cycle}, slice(flatten({repeated}), 1, {horizon}), array_repeat({mean}, {horizon}))"

    def forecast(
        self, records: DataFrame, fitted: None, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        paths = derive_once(records, mean=self.path(task))
        return as_forecasts(
            paths, records, "mean", point_forecast_quantiles("mean", levels)
        )


@dataclass(frozen=True)
class TrivialIdentity(Baseline):
    """Baseline that repeats the last ``horizon`` values in order. All ``num_samples`` sample paths are identical."""

    label = "TrivialIdentity"
    column_prefix = "trivial_identity"
    uses_season = False

    num_samples: int = 100

    def __post_init__(self) -> None:
        require_integer("num_samples", self.num_samples, 1)

    def cycle(self, task: Task) -> int:
        return task.horizon

    def sample(self, records: DataFrame, task: Task) -> DataFrame:
        """Like ``forecast``, but return a ``samples`` column with ``num_samples`` values per future period."""
        samples = f"transform({self.path(task)}, value -> array_repeat(value, {self.num_samples})) AS samples"
        return records.selectExpr(*passthrough_columns(records), samples)


@dataclass(frozen=True)
class SeasonalNaive(Baseline):
    """Baseline that repeats the last observed season."""

    label = "SeasonalNaive"
    column_prefix = "seasonal_naive"

    def cycle(self, task: Task) -> int | str:
        return task.season
