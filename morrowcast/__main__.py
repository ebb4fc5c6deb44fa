"""Run a job from a JSON config file: ``python -m morrowcast train job.json``.

See the README for the config fields. Configure Spark as usual, through ``spark-submit`` or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from inspect import signature
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from morrowcast import (
    ForecastSettings,
    MorrowcastError,
    SeriesSpec,
    SettingsError,
    TrainingSettings,
    predict,
    prepare_history,
    retrain_drifted,
    train_evaluate,
)
from morrowcast.sources.files import require_paths_absent
from morrowcast.sources.tables import read_table, write_table

Result = TypeVar("Result")
# A Parquet path, or keyword arguments for ``read_table``.
Source = str | dict


def _call_with_config(function: Callable[..., Result], *args, **fields) -> Result:
    """Call a function with job config fields, raising ``SettingsError`` if they do not match its signature."""
    try:
        signature(function).bind(*args, **fields)
    except TypeError as error:
        raise SettingsError(f"The job file does not fit: {error}.") from error
    return function(*args, **fields)


def _read_source(spark: SparkSession, source: Source | None) -> DataFrame | None:
    if source is None:
        return None
    return (
        read_table(spark, source)
        if isinstance(source, str)
        else _call_with_config(read_table, spark, **source)
    )


def _run_prepare(
    spark: SparkSession, history: Source, spec: dict, folder: str, strict: bool = False
) -> str:
    prepare_history(
        _read_source(spark, history),
        _call_with_config(SeriesSpec, **spec),
        folder,
        strict=strict,
    )
    return folder


def _run_train(
    spark: SparkSession,
    history: Source,
    spec: dict,
    settings: dict,
    model_folder: str,
    **options,
) -> str:
    training_settings = _call_with_config(
        TrainingSettings, _call_with_config(SeriesSpec, **spec), **settings
    )
    return _call_with_config(
        train_evaluate,
        _read_source(spark, history),
        training_settings,
        model_folder,
        **options,
    ).session.name


def _run_predict(
    spark: SparkSession,
    model_folder: str,
    forecasts_path: str,
    settings: dict | None = None,
    history: Source | None = None,
    future_features: Source | None = None,
    rejected_path: str | None = None,
) -> str:
    predict(
        spark,
        model_folder,
        _call_with_config(ForecastSettings, **(settings or {})),
        history=_read_source(spark, history),
        future_features=_read_source(spark, future_features),
        forecasts_path=forecasts_path,
        rejected_path=rejected_path,
    )
    return forecasts_path


def _run_retrain(
    spark: SparkSession,
    feed: Source,
    drift_path: str,
    history_path: str | None = None,
    **options,
) -> str:
    require_paths_absent(spark, drift_path, history_path)
    result = _call_with_config(retrain_drifted, _read_source(spark, feed), **options)
    write_table(result.drift, drift_path)
    if history_path is not None:
        write_table(result.history, history_path)
    return drift_path


_JOBS = {
    "prepare": _run_prepare,
    "train": _run_train,
    "predict": _run_predict,
    "retrain": _run_retrain,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print its output path or session name. Return exit code 2 on ``MorrowcastError``."""
    parser = argparse.ArgumentParser(
        prog="morrowcast", description="Run a job that a JSON file describes."
    )
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("job_file", type=Path)
    args = parser.parse_args(argv)
    fields = json.loads(args.job_file.read_text(encoding="utf-8"))
    spark = SparkSession.builder.appName(f"morrowcast {args.job}").getOrCreate()
    try:
        print(_call_with_config(_JOBS[args.job], spark, **fields))
    except MorrowcastError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("morrowcast").setLevel(logging.INFO)
    sys.exit(main())
