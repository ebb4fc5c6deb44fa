"""Backtests that need no session: hold out periods, forecast them, and pair the forecasts with the actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.quantiles import point_forecast_quantiles
from morrowcast.functions.sql import aliased, literal, struct_of, sum_of
from morrowcast.models import Baseline, Task
from morrowcast.models.base import passthrough_columns
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.metrics import SCORED_LEVELS, seasonal_error
from morrowcast.operators.series import hold_out
from morrowcast.operators.windows import TRAINING_HORIZONS


def with_seasonal_error(records: DataFrame, season: int | str) -> DataFrame:
    return derive(records, seasonal_error=seasonal_error("target_values", season))


def explode_by_period(forecasts: DataFrame, task: Task, /, **columns: str) -> DataFrame:
    """Explode forecasts into one row per future period, with a zero-based ``ahead`` and a ``position``.

    ``columns`` maps each output column to the array column that supplies its value, one element per period.
    """
    other_columns = [name for name in forecasts.columns if name not in columns.values()]
    periods = forecasts.selectExpr(
        "*", f"explode(sequence(0, {task.horizon - 1})) AS ahead"
    )
    elements = {
        name: f"{array_column}[ahead]" for name, array_column in columns.items()
    }
    return periods.selectExpr(
        *other_columns,
        "ahead",
        f"next_position + ahead * {task.step} AS position",
        *aliased(elements),
    )


def backtest_points(forecasts: DataFrame, task: Task) -> DataFrame:
    """Pair each held-out value, as ``actual``, with its forecast ``mean`` and ``quantiles``."""
    return explode_by_period(
        forecasts, task, actual="held_out", mean="mean", quantiles="quantiles"
    )


def baseline_forecasts(
    records: DataFrame, models: Sequence[Baseline], task: Task
) -> DataFrame:
    """Return one row per record and future period, with one column per baseline, named by its column prefix."""
    forecasts = derive_once(
        records, **{model.column_prefix: model.path(task) for model in models}
    )
    return explode_by_period(
        forecasts,
        task,
        **{model.column_prefix: model.column_prefix for model in models},
    )


def backtest_baselines(
    records: DataFrame, models: Sequence[Baseline], task: Task, cuts: Sequence[int]
) -> DataFrame:
    """Return backtest forecasts for several baselines, identified by ``model``, in one pass over the records."""
    test_records = with_seasonal_error(
        hold_out(records, cuts, task.horizon, task.step), task.season
    )
    model_structs = [
        struct_of({"model": literal(model.label), "mean": model.path(task)})
        for model in models
    ]
    forecasts = test_records.selectExpr(
        *passthrough_columns(test_records), f"inline(array({', '.join(model_structs)}))"
    )
    return derive_once(
        forecasts, quantiles=point_forecast_quantiles("mean", SCORED_LEVELS)
    )


def best_baseline_forecasts(
    records: DataFrame, models: Sequence[Baseline], task: Task, cuts: Sequence[int]
) -> DataFrame:
    """Forecast each record's ``mean`` using the ``model`` with the lowest ``backtest_error`` across the cuts.

    The metric is total absolute error, and ties are broken alphabetically by model label.
    """
    origins = [f"(size(target_values) - {cut})" for cut in cuts]
    actual = f"concat({', '.join(f'slice(target_values, {origin} + 1, {task.horizon})' for origin in origins)})"

    def build_candidate_expr(model: Baseline) -> str:
        forecast = (
            f"concat({', '.join(model.path(task, origin) for origin in origins)})"
        )
        error = arrays.total(f"zip_with({actual}, {forecast}, (a, b) -> abs(a - b))")
        return struct_of(
            {
                "backtest_error": error,
                "model": literal(model.label),
                "mean": model.path(task),
            }
        )

    best_model = f"array_min(array({', '.join(map(build_candidate_expr, models))}))"
    return explode_by_period(
        records.selectExpr(
            *passthrough_columns(records), f"inline(array({best_model}))"
        ),
        task,
        mean="mean",
    )


def rolling_origin_scores(
    records: DataFrame, models: Sequence[Baseline], task: Task
) -> DataFrame:
    """Backtest from every forecast origin that has enough training data and a full horizon to score.

    Returns ``window_count``, ``mean_mae``, ``worst_mae`` and ``mean_mase`` per record and ``model``. A baseline's
    errors are differences at lags that are multiples of its cycle, so a window's total error is a few moving sums
    of those differences, and its seasonal error is a running mean. This avoids copying the series per window.
    """
    horizon = task.horizon
    record_key = ["series", "target_name"]
    cycles = {model.column_prefix: model.cycle(task) for model in models}
    lags = {task.season} | {
        start + cycle for cycle in cycles.values() for start in range(0, horizon, cycle)
    }
    differences = records.selectExpr(
        *record_key, "target_values", "posexplode(target_values) AS (known, value)"
    ).selectExpr(
        *record_key,
        "known",
        "size(target_values) - known AS remaining",
        *(
            f"abs(value - get(target_values, known - {lag})) AS change{lag}"
            for lag in sorted(lags)
        ),
    )
    window_prefix = f"PARTITION BY {', '.join(record_key)} ORDER BY known ROWS BETWEEN"

    def build_mae_expr(cycle: int) -> str:
        bounds = (
            (start, min(start + cycle, horizon) - 1)
            for start in range(0, horizon, cycle)
        )
        sums = [
            f"sum(change{lo + cycle}) OVER ({window_prefix} {lo} FOLLOWING AND {hi} FOLLOWING)"
            for lo, hi in bounds
        ]
        return f"{sum_of(sums)} / {horizon}"

    window_errors = derive(
        differences,
        seasonal_error=f"avg(change{task.season}) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        **{name: build_mae_expr(cycle) for name, cycle in cycles.items()},
    ).filter(
        f"known >= {max(TRAINING_HORIZONS * horizon, *cycles.values())} AND remaining >= {horizon}"
    )
    model_structs = [
        struct_of({"model": literal(model.label), "mae": model.column_prefix})
        for model in models
    ]
    return summarise(
        window_errors.selectExpr(
            *record_key, "seasonal_error", f"inline(array({', '.join(model_structs)}))"
        ),
        [*record_key, "model"],
        window_count="count(*)",
        mean_mae="avg(mae)",
        worst_mae="max(mae)",
        mean_mase="avg(try_divide(mae, seasonal_error))",
    )


def seasonal_error_quantiles(
    records: DataFrame,
    group_column: str,
    season: int,
    levels: Sequence[float],
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate quantiles of the seasonal baseline's one-season errors, per group and target.

    ``group_column`` is an array column that gives each value's group. The result contains that column,
    ``target_name``, ``point_count`` and the array ``errors``, whose ranks are within ``1 / accuracy``
    of ``levels``. Only small quantile sketches are shuffled, so groups can be of any size.
    """
    array_exprs = {
        "error": arrays.differences("target_values", season),
        group_column: arrays.drop_first(group_column, season),
    }
    with_errors = derive(records, **array_exprs)
    return summarise(
        with_errors.selectExpr(
            "target_name", f"inline(arrays_zip({group_column}, error))"
        ),
        [group_column, "target_name"],
        point_count="count(*)",
        errors=f"percentile_approx(error, {literal(list(levels))}, {accuracy})",
    )
