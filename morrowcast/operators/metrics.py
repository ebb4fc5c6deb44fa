"""Forecast accuracy metrics, per series and overall.

The inputs are *backtest forecasts*: one row per record with the arrays ``held_out`` (the actual
values), ``mean`` and ``quantiles`` (per period, at ``SCORED_LEVELS``), and its ``seasonal_error``.
Division by zero returns null, and means ignore nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.quantiles import DECILES
from morrowcast.functions.sql import literal, quote, sum_of
from morrowcast.operators.frames import derive, derive_once, summarise

# Label for rows aggregated over all series, all targets or all windows.
AGGREGATED = "__aggregated__"

# The eight metrics and their descriptions, in column order. Lower is better.
METRIC_DESCRIPTIONS = {
    "mse": "Mean squared error of the mean forecast",
    "mase": "Mean absolute error, scaled by that of the seasonal baseline in training",
    "mape": "Mean absolute error as a share of the actual value",
    "smape": "Mean absolute error as a share of the mean of actual value and forecast",
    "msis": "Mean score of the 95% interval, scaled like mase",
    "rmse": "Square root of mse",
    "nd": "Normalised deviation: total absolute error over total absolute actual value",
    "mean_wquantileloss": "Quantile loss over total absolute actual value, averaged over the deciles",
}
METRICS = tuple(METRIC_DESCRIPTIONS)

SCORED_LEVELS = (0.025, *DECILES, 0.975)
# Partial sums needed to aggregate scores exactly.
SCORE_SUMS = ("point_count", "absolute_error", "absolute_actual", "quantile_loss")
# Interval score penalty per unit the actual value falls outside the interval: 2 / alpha, with alpha = 5%.
_MISS_PENALTY = 40


def _quantile(level: float) -> str:
    return f"q[{SCORED_LEVELS.index(level)}]"


def _per_period(expr: str) -> str:
    """Return SQL for an array of ``expr`` evaluated on each period's ``actual`` value and quantiles ``q``."""
    return f"zip_with(held_out, quantiles, (actual, q) -> {expr})"


MEDIANS = _per_period(_quantile(0.5))


def seasonal_error(values: str, season: int | str) -> str:
    """Return SQL for the MASE and MSIS scale: the mean absolute seasonal difference, using lag 1 for short series."""
    return f"coalesce({arrays.mean_absolute_difference(values, season)}, {arrays.mean_absolute_difference(values, 1)})"


def _quantile_loss(level: float) -> str:
    underprediction = f"actual - {_quantile(level)}"
    overprediction = f"{_quantile(level)} - actual"
    return f"if(actual > {_quantile(level)}, {literal(2 * level)} * ({underprediction}), {literal(2 - 2 * level)} * ({overprediction}))"


def _with_pooled_ratios(sums: DataFrame) -> DataFrame:
    return derive(
        sums,
        rmse="sqrt(mse)",
        nd="try_divide(absolute_error, absolute_actual)",
        mean_wquantileloss="try_divide(quantile_loss, absolute_actual)",
    )


def score_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add the eight metrics, ``SCORE_SUMS``, ``mae``, ``coverage`` and ``mean_width``, without a shuffle."""
    lower, median, upper = map(_quantile, (0.025, 0.5, 0.975))
    abs_error = f"abs(actual - {median})"
    per_period = {
        "_errors": _per_period(abs_error),
        "_shares": f"array_compact({_per_period(f'try_divide({abs_error}, abs(actual))')})",
        "_symmetric": f"array_compact({_per_period(f'try_divide({abs_error}, abs(actual) + abs({median}))')})",
        "_widths": _per_period(f"{upper} - {lower}"),
        "_outside": _per_period(f"greatest({lower} - actual, actual - {upper}, 0D)"),
    }
    # For a zero-width interval, the mean quantile loss over the deciles equals the absolute error.
    decile_loss = f"if({lower} = {upper}, {abs_error}, {sum_of([*map(_quantile_loss, DECILES)])} / {len(DECILES)})"
    interval_score = (
        f"{arrays.mean('_widths')} + {_MISS_PENALTY} * {arrays.mean('_outside')}"
    )
    scores = derive(
        derive_once(forecasts, **per_period),
        point_count="bigint(size(held_out))",
        absolute_error=arrays.total("_errors"),
        absolute_actual=arrays.total("held_out", "abs(v)"),
        quantile_loss=arrays.total(_per_period(decile_loss)),
        mae=arrays.mean("_errors"),
        mse=f"{arrays.total('zip_with(held_out, mean, (a, b) -> a - b)', 'v * v')} / size(held_out)",
        mase=f"try_divide({arrays.mean('_errors')}, seasonal_error)",
        mape=arrays.mean("_shares"),
        smape=f"2 * {arrays.mean('_symmetric')}",
        msis=f"try_divide({interval_score}, seasonal_error)",
        mean_width=arrays.mean("_widths"),
        coverage=arrays.mean("_outside", "double(v = 0)"),
    ).drop(*per_period)
    return _with_pooled_ratios(scores)


def pool_scores(scores: DataFrame, keys: Sequence[str], /, **others: str) -> DataFrame:
    """Aggregate per-series scores by ``keys``, along with any extra aggregates in ``others``.

    Five metrics are averaged over the series, ``rmse`` is the square root of the averaged ``mse``, and
    ``nd`` and ``mean_wquantileloss`` are ratios of sums over all points.
    """
    averaged_metrics = ("mse", "mase", "mape", "smape", "msis")
    aggregates = {name: f"sum({name})" for name in SCORE_SUMS} | {
        name: f"avg({name})" for name in averaged_metrics
    }
    return _with_pooled_ratios(summarise(scores, keys, **aggregates, **others))


def _explode_periods(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    periods = forecasts.selectExpr(
        *keys, "quantiles", "posexplode(held_out) AS (ahead, actual)"
    )
    return periods.selectExpr(*keys, "ahead", "actual", "quantiles[ahead] AS q")


def errors_by_step(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median forecast's ``mae``, ``rmse``, ``bias`` and ``nd`` per group and 1-based ``horizon_step``."""
    error = f"{_quantile(0.5)} - actual"
    return summarise(
        _explode_periods(forecasts, keys),
        [*keys, "ahead + 1 AS horizon_step"],
        point_count="count(*)",
        mae=f"avg(abs({error}))",
        rmse=f"sqrt(avg(({error}) * ({error})))",
        bias=f"avg({error})",
        nd=f"try_divide(sum(abs({error})), sum(abs(actual)))",
    )


def series_labels(target_column: str, identifiers: Sequence[str]) -> dict[str, str]:
    """Return string expressions labelling a score's target and series, using ``AGGREGATED`` for overall scores."""
    label_exprs = {target_column: "target_name"} | {
        name: f"string(series.{quote(name)})" for name in identifiers
    }
    return {
        column: f"coalesce({expr}, {literal(AGGREGATED)})"
        for column, expr in label_exprs.items()
    }


def calibration(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the fraction of actual values below, and at or below, each forecast ``decile`` per group."""

    def coverage_expr(comparison: str) -> str:
        predicates = (f"actual {comparison} {_quantile(level)}" for level in DECILES)
        return f"array({', '.join(f'count_if({predicate}) / count(*)' for predicate in predicates)})"

    periods = _explode_periods(forecasts, keys)
    grouped = summarise(
        periods,
        keys,
        point_count="count(*)",
        below=coverage_expr("<"),
        reached=coverage_expr("<="),
    )
    return grouped.selectExpr(
        "*", "posexplode(below) AS (place, share_below)"
    ).selectExpr(
        *keys,
        "place + 1 AS decile",
        "point_count",
        "share_below",
        "reached[place] AS share_at_or_below",
    )
