"""Queries that score and format external model forecasts supplied as samples or fixed quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.quantiles import interval_levels
from morrowcast.operators.frames import derive, stack
from morrowcast.operators.metrics import (
    calibration,
    pool_scores,
    score_forecasts,
    series_labels,
)
from morrowcast.operators.samples import (
    quantile_columns,
    snap_to_levels,
    join_samples_with_actuals,
)
from morrowcast.operators.series import valid_series
from morrowcast.queries.datasets import DEMAND, IDS, WEEK, table
from morrowcast.runtime import checkpoint

_SCORE_COLUMNS = (
    *DEMAND.key_columns,
    "target_name",
    "model",
    "point_count AS day_count",
)


def _load_samples_with_actuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    samples = table(spark, sf_dir, "model_samples")
    history = table(spark, sf_dir, "store_demand").join(
        samples.select(*IDS).distinct(), list(IDS), "left_semi"
    )
    return join_samples_with_actuals(
        samples, valid_series(history, DEMAND), DEMAND, "forecast_day", WEEK
    )


def _scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_forecasts(_load_samples_with_actuals(spark, sf_dir))


def sample_point_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point forecast error metrics from each model's sample mean and median, per series."""
    return _scores(spark, sf_dir).selectExpr(
        *_SCORE_COLUMNS, "seasonal_error", "mse", "rmse", "mase", "mape", "smape", "nd"
    )


def sample_interval_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean width, coverage and MSIS of each model's 95% prediction intervals, per series."""
    return _scores(spark, sf_dir).selectExpr(
        *_SCORE_COLUMNS, "mean_width", "coverage", "msis"
    )


def sample_quantile_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's mean weighted quantile loss over the deciles, per series and pooled."""
    series_scores = checkpoint(
        _scores(spark, sf_dir).drop("held_out", "mean", "quantiles")
    )
    scores = stack([series_scores, pool_scores(series_scores, ["model"])])
    labelled = derive(scores, **series_labels("target_name", IDS))
    return labelled.select(
        *IDS, "target_name", "model", "point_count", "mean_wquantileloss"
    )


def sample_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of actuals below each decile, which matches the quantile level for a calibrated model."""
    return calibration(
        _load_samples_with_actuals(spark, sf_dir), ["model", "target_name"]
    )


def sample_quantile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert samples to a forecast table with a median and 95% bounds for each target."""
    keys = ["forecast_day", *IDS, "model"]
    return quantile_columns(
        table(spark, sf_dir, "model_samples"), keys, DEMAND.targets, interval_levels()
    )


def snap_quantile_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the available quantiles closest to a 95% interval and report the resulting confidence level."""
    model_quantiles = table(spark, sf_dir, "model_quantiles").select(
        *IDS, "target_name", "model", "forecast_day", "points"
    )
    return snap_to_levels(model_quantiles, interval_levels())
