"""Large-scale time series forecasting for tabular data on Apache Spark."""

import sys

from pyspark import cloudpickle

from morrowcast.errors import (
    DataError,
    ModelError,
    MorrowcastError,
    SelectionError,
    SettingsError,
    StorageError,
)
from morrowcast.functions.calendar import Frequency
from morrowcast.plans.preparation import prepare_history
from morrowcast.plans.retraining import RetrainingResult, retrain_drifted
from morrowcast.plans.session import Session, open_sessions
from morrowcast.plans.training import TrainingResult, train_evaluate
from morrowcast.settings import ForecastSettings, TrainingSettings
from morrowcast.spec import SeriesSpec

__all__ = [
    "DataError",
    "ForecastSettings",
    "Frequency",
    "ModelError",
    "MorrowcastError",
    "RetrainingResult",
    "SelectionError",
    "SeriesSpec",
    "Session",
    "SettingsError",
    "StorageError",
    "TrainingResult",
    "TrainingSettings",
    "open_sessions",
    "prepare_history",
    "retrain_drifted",
    "train_evaluate",
]

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
