"""Settings for the training and forecast jobs, validated on construction before any Spark work starts."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from morrowcast.errors import SettingsError, require_choice, require_integer
from morrowcast.functions.calendar import Frequency
from morrowcast.functions.quantiles import interval_levels
from morrowcast.models import MODELS, PRESETS, Model, Task, make_model
from morrowcast.operators.blocks import BlockSpec
from morrowcast.operators.metrics import METRICS
from morrowcast.operators.selection import ALL_MODELS, DEFAULT_METRIC, LATEST_SESSION
from morrowcast.operators.windows import WINDOW_COLUMN, RollingWindows
from morrowcast.spec import SeriesSpec

# Columns added to the result tables. An input column with the same name would be ambiguous.
_RESERVED_ROW_COLUMNS = {"model", "row_origin", WINDOW_COLUMN, "training_session"}
_RESERVED_KEY_COLUMNS = {
    "target_column",
    "point_count",
    *METRICS,
    "run_time",
    "model_params",
    "reason",
    "row_count",
}

# Maps each SeriesSpec field to its key in the session manifest.
_MANIFEST_NAMES = {
    "time_column": "time_column_name",
    "frequency": "frequency",
    "targets": "target_columns_names",
    "identifiers": "timeseries_identifiers_names",
    "features": "external_features_columns_names",
    "partitions": "partition_columns_names",
    "checked": "checked_columns_names",
    "passthrough": "passthrough_columns_names",
    "max_length": "max_timeseries_length",
}
_JOB_SETTINGS = (
    "season_length",
    "windows",
    "window_spacing",
    "error_season",
    "block_length",
    "buckets",
)
_BLOCK_LENGTH = 8_192

ModelChoice = str | Sequence[Model | str] | Mapping[str, Mapping]


def _resolve_models(choice: ModelChoice) -> tuple[Model, ...]:
    if isinstance(choice, str):
        require_choice("models", choice, PRESETS)
        return PRESETS[choice]
    if isinstance(choice, Mapping):
        return tuple(make_model(label, options) for label, options in choice.items())
    return tuple(
        make_model(model) if isinstance(model, str) else model for model in choice
    )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training and evaluation.

    Attributes:
        spec: The layout of the history table.
        horizon: The number of periods to forecast.
        models: ``"quick"``, ``"high_performance"``, a list of models or labels, or a mapping from
            labels to options.
        season_length: Periods per season. Defaults to the frequency's standard season length.
        windows: The number of rolling test windows. A single window is a plain time-based split.
        window_spacing: Periods between windows. Defaults to half the horizon.
        error_season: The lag of the seasonal error that scales MASE and MSIS. Defaults to ``season_length``.
        strict: Fail the job if any series is invalid for training, instead of rejecting only that series.
        block_length: Validate, store, fit and score each series in blocks of this many periods, to support
            series of any length. By default, blocks are used if the job detects a very long series. Results
            are the same either way, up to the ``memory`` limit of an ARIMA model.
        buckets: Bucket the stored series, parameters and backtests by series key into this many buckets, so
            they join without a shuffle. Each bucket is one task, so use about one per 100 MB of series data.
    """

    spec: SeriesSpec
    horizon: int
    models: ModelChoice = "quick"
    season_length: int | None = None
    windows: int = 1
    window_spacing: int | None = None
    error_season: int | None = None
    strict: bool = False
    block_length: int | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        spec = self.spec
        if not isinstance(spec.frequency, Frequency):
            raise SettingsError(
                "A session has a single frequency. Train once for each."
            )
        if not spec.targets:
            raise SettingsError("Name at least one target column.")
        if conflicts := sorted(
            _RESERVED_ROW_COLUMNS.intersection(spec.columns)
            | _RESERVED_KEY_COLUMNS.intersection(spec.keys)
        ):
            raise SettingsError(
                f"The result tables have their own columns named {conflicts}. Rename them in the input."
            )

        object.__setattr__(self, "window_spacing", self.rolling_windows.spacing)
        if self.season_length is None:
            object.__setattr__(self, "season_length", spec.frequency.season)
        if self.error_season is None:
            object.__setattr__(self, "error_season", self.season_length)
        require_integer("season_length", self.season_length, 1)
        require_integer("error_season", self.error_season, 1)

        object.__setattr__(self, "models", _resolve_models(self.models))
        if not self.models or len(set(self.labels)) < len(self.labels):
            raise SettingsError(
                f"Choose at least one model, and each only once, not {self.labels}."
            )
        for model in self.models:
            model.check(self.task)
        min_length = max(
            self.rolling_windows.min_length,
            self.rolling_windows.cuts[0] + self.model_length,
        )
        if spec.max_length is not None and spec.max_length < min_length:
            raise SettingsError(
                f"This horizon and these windows and models need {min_length} periods; raise 'max_length'."
            )
        for name in ("block_length", "buckets"):
            if getattr(self, name) is not None:
                require_integer(name, getattr(self, name), 1)
        if self.block_length is not None and self.blocking is None:
            raise SettingsError(
                f"{self.whole_series_labels} cannot work in blocks. Use 'max_length' instead."
            )

    @property
    def whole_series_labels(self) -> list[str]:
        """Labels of the selected models that cannot process a series in blocks."""
        return [model.label for model in self.models if model.reach(self.task) is None]

    @property
    def blocking(self) -> BlockSpec | None:
        """The block spec, or None if any model needs the whole series.

        The overlap between blocks covers the test windows and the lookback before them.
        """
        if self.whole_series_labels:
            return None
        lookback = max(
            self.error_season,
            self.model_length,
            *(model.reach(self.task) for model in self.models),
        )
        overlap = self.rolling_windows.cuts[0] + lookback
        return BlockSpec(max(self.block_length or _BLOCK_LENGTH, overlap), overlap)

    @property
    def model_length(self) -> int:
        """The minimum series length that every selected model supports, so all are compared on the same series."""
        return max(model.min_length(self.task) for model in self.models)

    @property
    def labels(self) -> list[str]:
        return [model.label for model in self.models]

    @property
    def rolling_windows(self) -> RollingWindows:
        return RollingWindows(self.horizon, self.windows, self.window_spacing)

    @property
    def task(self) -> Task:
        freq = self.spec.frequency
        num_features = len(self.spec.features)
        return Task(
            self.horizon,
            self.season_length,
            freq.step,
            num_features,
            freq,
            in_buckets=self.buckets is not None,
        )

    def to_document(self) -> dict:
        """Serialise the settings to a JSON-compatible dict for the session manifest."""
        document = {
            **{
                manifest_key: getattr(self.spec, name)
                for name, manifest_key in _MANIFEST_NAMES.items()
            },
            "frequency": self.spec.frequency.code,
            "prediction_length": self.horizon,
            "models": {model.label: model.options for model in self.models},
            **{name: getattr(self, name) for name in _JOB_SETTINGS},
        }
        return json.loads(json.dumps(document))

    @classmethod
    def from_document(cls, document: Mapping) -> TrainingSettings:
        spec = SeriesSpec(
            **{
                name: document[manifest_key]
                for name, manifest_key in _MANIFEST_NAMES.items()
            }
        )
        job_settings = {name: document.get(name) for name in _JOB_SETTINGS}
        return cls(
            spec, document["prediction_length"], document["models"], **job_settings
        )


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for selecting a stored model and configuring the forecast output.

    Attributes:
        session: The training session name. Defaults to the latest completed session of each partition.
        model: A model label or ``"all_models"``. Defaults to the model with the lowest overall ``metric``.
        horizon: The number of periods to forecast. Defaults to the trained horizon and cannot exceed it.
        confidence_interval: The width of the interval around the median, in percent.
        include_history: Include each series' history with its forecasts.
        history_limit: The maximum number of history periods to include. Defaults to all. Does not affect forecasts.
        show_levels: Add columns for the interval each row's model actually produced: ``lower_prob``,
            ``upper_prob``, ``confidence_interval`` and ``is_centred``.
        strict: Fail the job if any series cannot be forecast, instead of rejecting only that series.
    """

    session: str = LATEST_SESSION
    model: str | None = None
    metric: str = DEFAULT_METRIC
    horizon: int | None = None
    confidence_interval: int = 95
    include_history: bool = True
    history_limit: int | None = None
    show_levels: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        require_choice("model", self.model, (None, ALL_MODELS, *MODELS))
        require_choice("metric", self.metric, METRICS)
        interval_levels(self.confidence_interval)
        for name in ("horizon", "history_limit"):
            if getattr(self, name) is not None:
                require_integer(name, getattr(self, name), 1)
