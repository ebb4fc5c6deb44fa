"""Forecasting model registry, presets and a factory that creates models by label."""

from __future__ import annotations

import ast
from collections.abc import Mapping
from dataclasses import fields

from morrowcast.errors import SettingsError, require_choice
from morrowcast.models.arima import AutoARIMA
from morrowcast.models.base import Model, Task
from morrowcast.models.baselines import Baseline, SeasonalNaive, TrivialIdentity
from morrowcast.models.neural import MQCNN, DeepAR, FeedForward, Transformer
from morrowcast.models.npts import NPTS
from morrowcast.models.seasonal_trend import SeasonalTrend
from morrowcast.models.smoothing import SeasonalSmoothing
from morrowcast.models.trees import BoostedTrees

__all__ = [
    "BASELINES",
    "MODELS",
    "MQCNN",
    "NPTS",
    "PRESETS",
    "AutoARIMA",
    "Baseline",
    "BoostedTrees",
    "DeepAR",
    "FeedForward",
    "Model",
    "SeasonalNaive",
    "SeasonalSmoothing",
    "SeasonalTrend",
    "Task",
    "Transformer",
    "TrivialIdentity",
    "make_model",
]

_LOCAL_MODELS = (
    TrivialIdentity,
    SeasonalNaive,
    AutoARIMA,
    SeasonalTrend,
    SeasonalSmoothing,
    NPTS,
)
_GLOBAL_MODELS = (FeedForward, DeepAR, Transformer, MQCNN, BoostedTrees)
MODELS: dict[str, type[Model]] = {
    model.label: model for model in (*_LOCAL_MODELS, *_GLOBAL_MODELS)
}

BASELINES = (TrivialIdentity(), SeasonalNaive())

# Predefined model sets for users who do not want to pick their own.
PRESETS: dict[str, tuple[Model, ...]] = {
    "quick": (*BASELINES, FeedForward()),
    "high_performance": (
        *BASELINES,
        FeedForward(epochs=10),
        DeepAR(epochs=10),
        Transformer(epochs=10),
    ),
}

# Model options that would override a job-level setting, mapped to the setting to use instead.
_JOB_SETTINGS = {
    "horizon": "horizon",
    "prediction_length": "horizon",
    "m": "season_length",
    "period": "season_length",
    "season_length": "season_length",
}


def _parse_literal(value: object) -> object:
    """Parse strings such as ``"True"``, ``"3"`` or ``"[40, 40]"`` as Python literals, recursing into mappings."""
    if isinstance(value, Mapping):
        return {key: _parse_literal(item) for key, item in value.items()}
    if isinstance(value, str):
        try:
            return ast.literal_eval(value)
        except (ValueError, SyntaxError):
            return value
    return value


def make_model(label: str, options: Mapping[str, object] | None = None) -> Model:
    """Create the model registered under ``label``. Option values may be strings, as read from forms or files."""
    require_choice("model", label, MODELS)
    valid_options = [option.name for option in fields(MODELS[label])]
    for name in options or {}:
        if name in _JOB_SETTINGS:
            raise SettingsError(
                f"{label} cannot set '{name}' for itself. Use the job's '{_JOB_SETTINGS[name]}'."
            )
        if name not in valid_options:
            raise SettingsError(
                f"{label} has no option '{name}'; it has {valid_options}."
            )
    try:
        return MODELS[label](**_parse_literal(options or {}))
    except TypeError as error:
        raise SettingsError(
            f"The options {options} do not suit {label}: {error}"
        ) from error
