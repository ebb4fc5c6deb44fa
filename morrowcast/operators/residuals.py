"""Quantiles of forecast errors by horizon step, pooled over any number of series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions.sql import is_finite
from morrowcast.operators.frames import derive, summarise

_BINS_PER_UNIT = 1_000


def residual_quantiles(
    residuals: DataFrame, keys: Sequence[str], levels: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``residual_quantiles`` per group of ``keys``: an array of level-to-quantile maps, ordered by step.

    Input rows need ``ahead`` (the horizon step) and ``residual``; non-finite residuals are dropped.
    ``levels`` is an array expression. It may reference the ``by`` columns, whose groups are ranked separately.

    Residuals are counted in bins of width 0.001, or 0.1% of the magnitude for large values. Only histograms
    are shuffled and, unlike with a quantile sketch, the result does not depend on merge order.
    """
    step_keys = [*keys, "ahead"]
    partition_cols = ", ".join([*step_keys, *by])
    bin_expr = f"rint(asinh(residual) * {_BINS_PER_UNIT}) AS bin"
    histogram = summarise(
        residuals.filter(is_finite("residual")),
        [*step_keys, *by, bin_expr],
        held="count(*)",
    )
    cumulative = derive(
        histogram,
        reached=f"sum(held) OVER (PARTITION BY {partition_cols} ORDER BY bin)",
        total=f"sum(held) OVER (PARTITION BY {partition_cols})",
    )
    bin_levels = f"filter({levels}, own -> own * total > reached - held AND own * total <= reached)"
    quantiles = cumulative.selectExpr(
        *step_keys,
        f"explode({bin_levels}) AS prob",
        f"sinh(bin / {_BINS_PER_UNIT}) AS quantile",
    )
    by_step = summarise(
        quantiles, step_keys, entries="sort_array(collect_list(struct(prob, quantile)))"
    )
    quantile_maps = "transform(sort_array(collect_list(struct(ahead, entries))), own -> map_from_entries(own.entries))"
    return summarise(by_step, keys, residual_quantiles=quantile_maps)
