"""Process forecasts that external models provide as raw samples or fixed quantiles.

Both kinds of table have the series' key columns, ``target_name``, ``model`` and a time column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.quantiles import (
    BOUND_NAMES,
    bound_columns,
    nearest_point,
    sample_quantiles,
    sorted_finite,
)
from morrowcast.functions.sql import (
    is_finite,
    is_in,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.metrics import SCORED_LEVELS
from morrowcast.operators.series import series_records
from morrowcast.spec import SeriesSpec

SAMPLE_COUNT = 100


def join_samples_with_actuals(
    forecasts: DataFrame,
    series: DataFrame,
    spec: SeriesSpec,
    time_column: str,
    season: int,
    sample_count: int = SAMPLE_COUNT,
) -> DataFrame:
    """Join valid ``samples`` arrays to the actuals, returning one forecast to score per record and model.

    An array is valid if it has exactly ``sample_count`` samples, all finite, for a period present in its
    series. The seasonal error is computed from the history before the model's first scored period.
    Samples are reduced to their mean and quantiles before any shuffle.
    """
    sorted_df = derive_once(
        forecasts.filter(f"size(samples) = {sample_count}"),
        samples="sort_array(samples)",
    )
    valid_df = sorted_df.filter(
        f"{is_finite('samples[0]')} AND {is_finite(f'samples[{sample_count - 1}]')}"
    )
    summary = {
        "position": spec.frequency.position(quote(time_column)),
        "mean": arrays.mean("samples"),
        "quantiles": sample_quantiles("samples", SCORED_LEVELS),
    }
    by_model = summarise(
        valid_df,
        [f"{spec.series_key} AS series", "target_name", "model"],
        sent=f"collect_list({struct_of(summary)})",
    )
    joined = by_model.join(series_records(series, spec), ["series", "target_name"])

    index = (
        f"int(size(target_values) - (next_position - s.position) DIV {spec.grid.step})"
    )
    indexed = f"transform(sent, s -> struct({index} AS place, s.mean AS mean, s.quantiles AS quantiles))"
    matched = derive_once(
        joined,
        sent=f"filter({indexed}, s -> s.place >= 0 AND s.place < size(target_values))",
    )
    matched = derive_once(
        matched.filter("size(sent) > 0"),
        before="slice(target_values, 1, array_min(sent.place))",
    )
    return matched.selectExpr(
        "series",
        "target_name",
        "model",
        f"{arrays.mean_absolute_difference('before', season)} AS seasonal_error",
        "transform(sent, s -> target_values[s.place]) AS held_out",
        "sent.mean AS mean",
        "sent.quantiles AS quantiles",
    )


def with_sample_bounds(
    forecasts: DataFrame, levels: Sequence[float], *, all_finite: bool = False
) -> DataFrame:
    """Add the lower, median and upper quantile of each row's finite ``samples``."""
    sorted_df = derive_once(
        forecasts,
        _ordered="sort_array(samples)" if all_finite else sorted_finite("samples"),
    )
    return derive(
        sorted_df, **bound_columns(sample_quantiles("_ordered", levels))
    ).drop("_ordered")


def quantile_columns(
    forecasts: DataFrame,
    keys: Sequence[str],
    targets: Sequence[str],
    levels: Sequence[float],
) -> DataFrame:
    """Pivot to one row per key, with lower, median and upper sample quantile columns for each target."""
    bounds = with_sample_bounds(forecasts.filter(is_in("target_name", targets)), levels)
    columns = {
        f"{bound}_{target}": f"max({bound}) FILTER (WHERE target_name = {literal(target)})"
        for target in targets
        for bound in BOUND_NAMES
    }
    return summarise(bounds, quote_all(keys), **columns)


def snap_to_levels(forecasts: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Select the quantiles in ``points`` nearest to the requested lower, median and upper levels.

    Adds the selected levels and their estimates, the ``confidence_interval`` they actually span,
    and an ``is_centred`` flag. Rows without a valid point are dropped.
    """
    valid_points = f"filter(points, p -> p.prob >= 0 AND p.prob <= 1 AND {is_finite('p.estimate')})"
    valid_df = derive_once(forecasts, points=valid_points).filter("size(points) > 0")
    labels = ("lower", "median", "upper")
    nearest = derive_once(
        valid_df,
        **{
            f"_{label}": nearest_point("points", level)
            for label, level in zip(labels, levels)
        },
    )
    return nearest.selectExpr(
        *quote_all(name for name in forecasts.columns if name != "points"),
        *(f"_{label}.prob AS {label}_prob" for label in labels),
        *(f"_{label}.estimate AS {bound}" for label, bound in zip(labels, BOUND_NAMES)),
        "int(rint(100 * (_upper.prob - _lower.prob))) AS confidence_interval",
        "abs(_lower.prob + _upper.prob - 1) <= 1e-9 AS is_centred",
    )
