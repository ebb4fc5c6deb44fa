"""Base class and shared helpers for forecasting models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame

from morrowcast.functions.calendar import Frequency
from morrowcast.functions.sql import literal
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.series import RECORD_KEY
from morrowcast.runtime import spread

# Key columns of a pooled model, which is trained on all records in a partition and backtest window.
POOL_KEY = ["run", "cut"]
_CONTEXT_SEASONS = 4
_VALUE_COLUMNS = ("target_values", "feature_values")


@dataclass(frozen=True)
class Task:
    """Specification of a forecasting task.

    ``step`` is the spacing of the time grid. For baseline models, ``step`` and ``season`` may be
    SQL expressions, so a single query plan can handle series of different frequencies. Calendar
    features are disabled when ``frequency`` is unset. ``in_buckets`` indicates that the record and
    parameter tables are bucketed identically.
    """

    horizon: int
    season: int | str = 1
    step: int | str = 1
    feature_count: int = 0
    frequency: Frequency | None = None
    in_buckets: bool = False


@dataclass(frozen=True)
class Model(ABC):
    """Base class for forecasting models. Subclasses declare their options as dataclass fields.

    Models take records as input (see ``operators.series.series_records``). Fitted parameters are a
    DataFrame, so they are stored as a plain table and never collected to a single process. Partitions
    and backtest windows are record columns, and one query plan fits each of them independently.
    """

    label: ClassVar[str]
    column_prefix: ClassVar[str]
    uses_features: ClassVar[bool] = False
    uses_season: ClassVar[bool] = True

    def check(self, task: Task) -> None:
        """Fail fast if the model does not support the task."""

    def min_length(self, task: Task) -> int:
        """Return the minimum series length in periods. Models never fall back to a simpler method."""
        return 1

    def reach(self, task: Task) -> int | None:
        """Return the maximum number of consecutive periods the model reads, or ``None`` if it needs the full series.

        If bounded, the model can be fitted on blocks that overlap by this many periods (see ``operators.blocks``),
        and can forecast from records truncated to this many of their latest values.
        """
        return None

    def long_enough(self, records: DataFrame, task: Task) -> DataFrame:
        """Add a runtime assertion that each record meets ``min_length``. Jobs filter out shorter series upstream."""
        required = self.min_length(task)
        message = literal(
            f"{self.label} needs {required} periods with these settings, but gets fewer for "
        )
        length = (
            "series_length"
            if "series_length" in records.columns
            else "size(target_values)"
        )
        return records.filter(
            f"assert_true({length} >= {required}, {message} || to_json(series)) IS NULL"
        )

    @property
    def may_refuse(self) -> bool:
        """Whether the model can reject series, in which case jobs must call ``refusals``."""
        return False

    def refusals(self, records: DataFrame, task: Task) -> DataFrame | None:
        """Return ``series`` and ``reason`` for records with unsupported values, or ``None`` if no check applies."""
        return None

    def fit(self, records: DataFrame, task: Task) -> DataFrame | None:
        """Return the fitted parameters, or ``None`` if the model has none."""
        return None

    def follow(
        self, records: DataFrame, fitted: DataFrame | None, task: Task
    ) -> DataFrame | None:
        """Update any state in ``fitted`` to the end of new records for the same series, without refitting."""
        return fitted

    @abstractmethod
    def forecast(
        self,
        records: DataFrame,
        fitted: DataFrame | None,
        task: Task,
        levels: Sequence[float],
    ) -> DataFrame:
        """Forecast each record using the ``fitted`` parameters, without refitting.

        Returns the input columns except the value arrays, plus ``mean`` (one value per future
        period) and ``quantiles`` (one value per period and level).
        """

    def offered_levels(self, levels: Sequence[float]) -> tuple[float, ...]:
        """Return the quantile levels that ``forecast`` actually produces for the requested ``levels``."""
        return tuple(levels)

    def effort(self, window_count: str) -> dict[str, str]:
        """Return SQL expressions for the training budget, given the total number of horizon-length windows."""
        return {}

    @property
    def options(self) -> dict:
        return asdict(self)

    def own_view(self, records: DataFrame, task: Task) -> tuple[DataFrame, Task]:
        """Return the records and task with external features removed, unless the model uses them."""
        if self.uses_features or not task.feature_count:
            return records, task
        return derive(
            records, feature_values="cast(array() AS array<array<double>>)"
        ), replace(task, feature_count=0)


def default_context_length(task: Task) -> int:
    """Return the default context length of a pooled model, in periods."""
    return max(task.horizon, _CONTEXT_SEASONS * task.season)


def with_parameters(records: DataFrame, fitted: DataFrame, task: Task) -> DataFrame:
    """Join each record to its fitted parameters, with enough partitions for compute-heavy work.

    A bucketed join only avoids a shuffle when the join key matches the bucket key exactly. Bucketed tables
    are therefore joined on ``series`` alone, and each record then filters for its own parameters.
    """
    if not task.in_buckets:
        return spread(records, *RECORD_KEY).join(fitted, RECORD_KEY)
    param_columns = ", ".join(name for name in fitted.columns if name not in RECORD_KEY)
    params_by_series = summarise(
        fitted,
        ["series"],
        _offers=f"collect_list(struct(target_name, cut, struct({param_columns}) AS own))",
    )
    matching_params = "filter(_offers, offer -> offer.target_name = target_name AND offer.cut = cut).own"
    return records.join(params_by_series, "series").selectExpr(
        *records.columns, f"inline({matching_params})"
    )


def passthrough_columns(records: DataFrame) -> list[str]:
    """Return the record columns that are passed through to the forecast output."""
    return [name for name in records.columns if name not in _VALUE_COLUMNS]


def as_forecasts(
    df: DataFrame, records: DataFrame, mean: str, quantiles: str, *extra_columns: str
) -> DataFrame:
    """Project ``df``, which is derived from ``records``, to the forecast schema plus ``extra_columns``."""
    forecasts = derive_once(df, mean=mean, quantiles=quantiles)
    return forecasts.select(
        *passthrough_columns(records), *extra_columns, "mean", "quantiles"
    )
