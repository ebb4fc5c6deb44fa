"""First-order autoregression: the one ARIMA order that needs no search and no Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.quantiles import normal_quantiles
from morrowcast.models.base import Task, passthrough_columns
from morrowcast.operators.frames import derive_once


def _recurrence_array(horizon: int, first: str, following: str) -> str:
    """An array that starts with ``first``; each later element is ``following``, with ``{}`` for the one before."""
    step = f"array_append(path, {following.format('element_at(path, -1)')})"
    return f"aggregate(array_repeat(0, {horizon - 1}), cast(array({first}) AS array<double>), (path, _) -> {step})"


def forecast_ar1(records: DataFrame, task: Task, levels: Sequence[float]) -> DataFrame:
    """Regress each value on the one before it, and continue that equation.

    The result is a forecast with each record's ``intercept`` and ``phi`` beside it. If the earlier
    values are all equal, ``phi`` is 0. Residuals are summed in a pass of their own, so that a
    perfect fit has no width however large its values are.
    """
    rows = derive_once(
        records,
        _x=arrays.drop_last("target_values", 1),
        _y=arrays.drop_first("target_values", 1),
    )
    rows = derive_once(rows, _mean_x=arrays.mean("_x"), _mean_y=arrays.mean("_y"))
    covariance = arrays.total(
        "zip_with(_x, _y, (x, y) -> (x - _mean_x) * (y - _mean_y))"
    )
    variance = arrays.total("_x", "(v - _mean_x) * (v - _mean_x)")
    rows = derive_once(
        rows, phi=f"if(array_min(_x) = array_max(_x), 0D, {covariance} / {variance})"
    )
    residuals = "zip_with(_x, _y, (x, y) -> y - _mean_y - phi * (x - _mean_x))"
    rows = derive_once(
        rows,
        intercept="_mean_y - phi * _mean_x",
        _noise=f"{arrays.total(residuals, 'v * v')} / greatest(size(_x) - 2, 1)",
    )
    equation = "intercept + phi * {}"
    rows = derive_once(
        rows,
        mean=_recurrence_array(
            task.horizon, equation.format("element_at(target_values, -1)"), equation
        ),
        _variances=_recurrence_array(task.horizon, "_noise", "_noise + phi * phi * {}"),
    )
    quantiles = normal_quantiles("mean", "transform(_variances, v -> sqrt(v))", levels)
    return rows.selectExpr(
        *passthrough_columns(records),
        "intercept",
        "phi",
        "mean",
        f"{quantiles} AS quantiles",
    )
