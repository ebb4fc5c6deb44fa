"""Four neural models, each trained jointly on all series. ``sharding`` handles training and inference."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError, require_choice, require_integer
from morrowcast.functions.quantiles import DECILES
from morrowcast.functions.sql import literal
from morrowcast.functions.time_features import TimeFeatures
from morrowcast.kernels import distributions, networks
from morrowcast.kernels.batches import WindowShape
from morrowcast.kernels.learner import Learner, TrainingSchedule
from morrowcast.models import sharding
from morrowcast.models.base import POOL_KEY, Model, Task, default_context_length
from morrowcast.operators.frames import derive, derive_once
from morrowcast.operators.residuals import residual_quantiles
from morrowcast.operators.skew import lookup_join
from morrowcast.sources.tables import materialise

_PREDICTION_SCHEMA = "mean array<double>, quantiles array<array<double>>"
_DECILE_RANGE = "(deciles[8] - deciles[0])"
_DISTRIBUTIONS = {
    "student_t": distributions.StudentT,
    "gaussian": distributions.Gaussian,
    "negative_binomial": distributions.NegativeBinomial,
}


@dataclass(frozen=True)
class NeuralModel(Model):
    """Base class with the hyperparameters shared by all neural models.

    Attributes:
        epochs: Number of passes over all windows. Weights are averaged across shards after each epoch.
        windows_per_horizon: Number of evenly spaced training windows per ``horizon`` periods of a series.
            A value of 1 already covers every period.
        batch_size: Number of windows per gradient step.
        num_batches_per_epoch: Minimum number of steps per epoch, across all shards. Larger datasets take
            more steps; smaller ones repeat their windows.
        context_length: Number of past periods used as input. Defaults to the longer of four seasons and the horizon.
    """

    architecture: ClassVar[type[networks.Network]]

    epochs: int = 3
    windows_per_horizon: int = 1
    batch_size: int = 32
    num_batches_per_epoch: int = 50
    context_length: int | None = None
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        for name in (
            "epochs",
            "windows_per_horizon",
            "batch_size",
            "num_batches_per_epoch",
        ):
            require_integer(name, getattr(self, name), 1)
        require_integer("seed", self.seed, 0)
        if self.context_length is not None:
            require_integer("context_length", self.context_length, 1)
        if not 0 < self.learning_rate <= 1:
            raise SettingsError(
                f"'learning_rate' must be above 0 and at most 1, not {self.learning_rate!r}."
            )
        require_integer("number of layers", len(self.widths), 1)
        for width in self.widths:
            require_integer("layer width", width, 1)

    @property
    @abstractmethod
    def widths(self) -> tuple[int, ...]:
        """The sizes of the architecture-specific layers."""

    @property
    @abstractmethod
    def distribution(self) -> type:
        """The output distribution class, from ``kernels.distributions``."""

    def inputs(self, task: Task) -> TimeFeatures:
        """Return the calendar and lag features used as network inputs."""
        return TimeFeatures()

    def learner(self, task: Task) -> Learner:
        context = self.context_length or default_context_length(task)
        shape = WindowShape(
            context,
            task.horizon,
            task.season,
            task.step,
            task.feature_count,
            self.inputs(task),
        )
        return Learner(self.architecture, self.widths, self.distribution, shape)

    @property
    def schedule(self) -> TrainingSchedule:
        return TrainingSchedule(
            **{name: getattr(self, name) for name in TrainingSchedule._fields}
        )

    def min_length(self, task: Task) -> int:
        return self.learner(task).shape.min_context + task.horizon

    def reach(self, task: Task) -> int:
        return self.learner(task).shape.context + task.horizon + self.inputs(task).reach

    def effort(self, window_count: str) -> dict[str, str]:
        windows = f"{self.windows_per_horizon} * {window_count}"
        batches = f"greatest(ceil({windows} / {self.batch_size}), {self.num_batches_per_epoch})"
        return {
            "epoch": str(self.epochs),
            "batch_size": str(self.batch_size),
            "num_batches_per_epoch": batches,
        }

    def _as_modelled(self, records: DataFrame) -> DataFrame:
        if self.distribution is distributions.NegativeBinomial:
            return derive(
                records, target_values="transform(target_values, v -> greatest(v, 0D))"
            )
        return records

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Train the networks with ``sharding.train`` and add their ``time_features`` and ``lags_seq`` as columns."""
        trained = sharding.train(
            self._as_modelled(self.long_enough(records, task)),
            self.learner(task),
            self.schedule,
        )
        fields = literal(self.inputs(task).fields)
        lags = literal(self.inputs(task).lags)
        return derive(
            trained,
            time_features=f"cast({fields} AS array<string>)",
            lags_seq=f"cast({lags} AS array<int>)",
        )

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        learner = self.learner(task)
        predict = partial(learner.predict, levels=levels)
        return sharding.apply(
            self._as_modelled(records),
            fitted,
            learner.shape,
            predict,
            _PREDICTION_SCHEMA,
        )


@dataclass(frozen=True)
class CalendarModel(NeuralModel):
    """Neural model that uses external, calendar and seasonal lag features.

    Attributes:
        time_features: Any of ``minute``, ``hour``, ``weekday``, ``day``, ``week`` and ``month``. ``None``
            uses the defaults for the frequency, such as hour and weekday for hourly series.
        lags_seq: Lags in periods, which may exceed the context length. ``None`` uses the default seasonal
            lags for the frequency, such as a day and a week for hourly series.
    """

    uses_features = True

    time_features: Sequence[str] | None = None
    lags_seq: Sequence[int] | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        for name in ("time_features", "lags_seq"):
            if getattr(self, name) is not None:
                object.__setattr__(self, name, tuple(getattr(self, name)))
        TimeFeatures(fields=self.time_features or (), lags=self.lags_seq or ())

    def inputs(self, task: Task) -> TimeFeatures:
        return TimeFeatures.of(task.frequency, self.time_features, self.lags_seq)


@dataclass(frozen=True)
class ParametricModel(NeuralModel):
    """Neural model that predicts a ``student_t``, ``gaussian`` or ``negative_binomial`` distribution.

    ``negative_binomial`` is intended for count data and clips negative values to 0.
    """

    distr_output: str = "student_t"

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice("distr_output", self.distr_output, _DISTRIBUTIONS)

    @property
    def distribution(self) -> type:
        return _DISTRIBUTIONS[self.distr_output]

    def sample(self, records: DataFrame, fitted: DataFrame, task: Task) -> DataFrame:
        """Like ``forecast``, but return a ``samples`` column: per future period, one value for each of 100 paths."""
        learner = self.learner(task)
        schema = "samples array<array<double>>"
        return sharding.apply(
            self._as_modelled(records),
            fitted,
            learner.shape,
            lambda *shard: [learner.sample(*shard)],
            schema,
        )


@dataclass(frozen=True)
class FeedForward(ParametricModel):
    """Feedforward network that maps the context directly to the full horizon, without external or calendar features."""

    label = "FeedForward"
    column_prefix = "simplefeedforward"
    architecture = networks.FeedForwardNetwork

    num_hidden_dimensions: Sequence[int] = (40, 40)

    @property
    def widths(self) -> tuple[int, ...]:
        return tuple(self.num_hidden_dimensions)


@dataclass(frozen=True)
class DeepAR(ParametricModel, CalendarModel):
    """Autoregressive recurrent network that forecasts one step at a time, feeding its samples back as inputs.

    Attributes:
        cell_type: ``gru``, ``lstm``, or the cheaper ``gated``, which has a single gate.
        dropout_rate: Dropout probability applied to each layer's outputs during training.
    """

    label = "DeepAR"
    column_prefix = "deepar"
    architecture = networks.RecurrentNetwork

    num_layers: int = 1
    num_cells: int = 16
    cell_type: str = "gated"
    dropout_rate: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice("cell_type", self.cell_type, networks.CELLS)
        if not 0 <= self.dropout_rate < 1:
            raise SettingsError(
                f"'dropout_rate' must be at least 0 and below 1, not {self.dropout_rate!r}."
            )

    def learner(self, task: Task) -> Learner:
        return (
            super().learner(task)._replace(options=(self.cell_type, self.dropout_rate))
        )

    @property
    def widths(self) -> tuple[int, ...]:
        return (self.num_cells,) * self.num_layers


@dataclass(frozen=True)
class Transformer(ParametricModel, CalendarModel):
    """Attention network in which each future period attends to similar past periods."""

    label = "Transformer"
    column_prefix = "transformer"
    architecture = networks.AttentionNetwork

    model_dim: int = 16

    @property
    def widths(self) -> tuple[int, ...]:
        return (self.model_dim,)


@dataclass(frozen=True)
class MQCNN(CalendarModel):
    """Convolutional network that predicts a fixed list of ``quantiles``. Calendar and lag features are opt-in.

    The nine deciles are learned directly. Any other configured level is the nearest decile plus an offset:
    that level's quantile of the decile's training residuals, pooled over all windows per forecast step.
    A requested level that is not configured maps to the nearest configured one, with ties going to the lower.
    """

    label = "MQ-CNN"
    column_prefix = "mqcnn"
    architecture = networks.ConvolutionalNetwork
    distribution = distributions.Deciles

    time_features: Sequence[str] | None = ()
    lags_seq: Sequence[int] | None = ()
    channels: int = 16
    quantiles: Sequence[float] = DECILES

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "quantiles", tuple(sorted(set(self.quantiles))))
        if not self.quantiles or not all(0 < level < 1 for level in self.quantiles):
            raise SettingsError(
                f"'quantiles' must be one or more levels between 0 and 1, not {self.quantiles}."
            )

    @property
    def widths(self) -> tuple[int, ...]:
        return (self.channels,)

    @property
    def _added_levels(self) -> list[float]:
        return [level for level in self.quantiles if level not in DECILES]

    def offered_levels(self, levels: Sequence[float]) -> tuple[float, ...]:
        return tuple(_nearest_level(self.quantiles, level) for level in levels)

    def fit(self, records: DataFrame, task: Task) -> DataFrame:
        """Train the networks, adding ``residual_quantiles`` if any non-decile levels are configured."""
        trained = super().fit(records, task)
        learner = self.learner(task)
        if not self._added_levels:
            return trained
        windows = sharding.training_windows(records, learner.shape, self.schedule)
        predict = partial(learner.predict, levels=DECILES)
        passthrough = [*POOL_KEY, "target_values"]
        predictions = sharding.apply_to_windows(
            windows, trained, predict, passthrough, _PREDICTION_SCHEMA
        ).selectExpr(*passthrough, "posexplode(quantiles) AS (ahead, deciles)")
        errors = ", ".join(
            f"struct({literal(level)}, try_divide(target_values[ahead] - {_nearest_decile(level)}, {_DECILE_RANGE}))"
            for level in self._added_levels
        )
        residuals = predictions.selectExpr(
            *POOL_KEY, "ahead", f"inline(array({errors})) AS (level, residual)"
        )
        offsets = residual_quantiles(residuals, POOL_KEY, "array(level)", by=["level"])
        return materialise(trained.join(offsets, POOL_KEY), self.column_prefix)

    def forecast(
        self, records: DataFrame, fitted: DataFrame, task: Task, levels: Sequence[float]
    ) -> DataFrame:
        """Forecast and add ``quantile_map``, a per-period map of configured levels to non-crossing quantiles."""
        df = super().forecast(records, fitted, task, DECILES)
        if self._added_levels:
            df = lookup_join(
                df,
                fitted.select(*POOL_KEY, "residual_quantiles"),
                POOL_KEY,
                salt_by=["series"],
            )

        def to_sql(level: float) -> str:
            offset = f" + {_DECILE_RANGE} * residual_quantiles[ahead][{literal(level)}]"
            return _nearest_decile(level) + ("" if level in DECILES else offset)

        expr = f"map_from_arrays({literal(self.quantiles)}, sort_array(array({', '.join(map(to_sql, self.quantiles))})))"
        mapped_df = derive_once(
            df, quantile_map=f"transform(quantiles, (deciles, ahead) -> {expr})"
        )
        lookup = f"transform(quantile_map, own -> transform({literal(self.offered_levels(levels))}, level -> own[level]))"
        return derive_once(mapped_df, quantiles=lookup).drop("residual_quantiles")


def _nearest_level(available_levels: Sequence[float], level: float) -> float:
    return min(available_levels, key=lambda candidate: round(abs(candidate - level), 9))


def _nearest_decile(level: float) -> str:
    return f"deciles[{DECILES.index(_nearest_level(DECILES, level))}]"
