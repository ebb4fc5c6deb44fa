"""Decompose series into trend, seasonal and remainder components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from morrowcast.functions import arrays
from morrowcast.functions.sql import sum_of
from morrowcast.kernels.loess import LoessSettings, loess_components
from morrowcast.operators.frames import derive, derive_once, summarise

# Seasonal differencing is recommended above this seasonal strength (Wang, Smith and Hyndman, 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64
_VARIANCE_TOLERANCE = 1e-9
# Column holding a series' median absolute remainder before each STL robustness iteration.
MEDIANS_COLUMN = "remainder_medians"


def classical_decomposition(points: DataFrame, season: int, step: int = 1) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder`` to rows of ``series``, ``position`` and ``value``.

    The trend is a centred moving average over one season, null where the window is incomplete. For an even
    season length, both endpoints get half weight. The seasonal component is the mean detrended value of
    each phase, centred on zero. It is null for the whole series if any phase has no mean.
    """

    def centred_window(periods: int) -> str:
        radius = periods * step
        return f"OVER (PARTITION BY series ORDER BY position RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"

    outer_window = centred_window(season // 2)
    inner_window = centred_window((season - 1) // 2)
    centred_mean = (
        f"(sum(value) {outer_window} + sum(value) {inner_window}) / {2 * season}"
    )
    df = derive(
        points,
        trend=f"if(count(*) {outer_window} = {season // 2 * 2 + 1}, {centred_mean}, NULL)",
        _phase=f"pmod(position, {season * step})",
    )
    phase_window = "OVER (PARTITION BY series, _phase)"
    series_window = "OVER (PARTITION BY series)"
    df = derive(
        df,
        _effect=f"avg(value - trend) {phase_window}",
        _leads=f"position = min(position) {phase_window}",
    )
    phase_effect = "if(_leads, _effect, NULL)"
    df = derive(
        df,
        seasonal=f"if(count({phase_effect}) {series_window} = {season}, _effect - avg({phase_effect}) {series_window}, NULL)",
    )
    return derive(df, remainder="value - trend - seasonal").drop(
        "_phase", "_effect", "_leads"
    )


def loess_decomposition(records: DataFrame, settings: LoessSettings) -> DataFrame:
    """Add ``trend`` and ``seasonal`` arrays to records using STL, which lets seasonality change slowly over time.

    A record covering only part of a series may supply that series' ``remainder_medians`` for the robustness iterations.
    """
    medians = (
        MEDIANS_COLUMN
        if MEDIANS_COLUMN in records.columns
        else expr("cast(NULL AS array<double>)")
    )
    return with_components(
        records, loess_components(settings)("target_values", medians)
    )


def with_components(records: DataFrame, components: Column) -> DataFrame:
    decomposed = records.withColumn("_parts", components)
    return derive_once(
        decomposed, trend="_parts.trend", seasonal="_parts.seasonal"
    ).drop("_parts")


def subtract_phase_means(
    records: DataFrame, column: str, season: int, result: str
) -> DataFrame:
    """Subtract the mean of its seasonal phase from each element of ``column``, storing the array in ``result``."""
    with_means = derive_once(
        records,
        _means=f"if(size({column}) > 0, {arrays.seasonal_means(column, season)}, NULL)",
    )
    residuals = f"transform({column}, (v, place) -> v - _means[place % {season}])"
    return derive_once(with_means, **{result: residuals}).drop("_means")


def seasonal_strength(records: DataFrame, season: int) -> DataFrame:
    """Compute the fraction of detrended variance explained by fixed seasonality, per ``series`` and ``target_name``.

    ``season_ok`` is true if the record spans at least two seasons; otherwise ``strength`` and
    ``needs_differencing`` are null.
    """
    half_season = season // 2
    keys = ["series", "target_name"]
    weights = {
        offset: 0.5 if 2 * abs(offset) == season else 1.0
        for offset in range(-half_season, half_season + 1)
    }
    weighted_diffs = [
        f"{weight}D * (target_values[t] - target_values[t + {offset}])"
        for offset, weight in weights.items()
    ]
    interior_indices = f"if(size(target_values) >= {2 * season}, sequence({half_season}, size(target_values) - {half_season + 1}), NULL)"
    periods = records.selectExpr(
        *keys, "target_values", f"explode_outer({interior_indices}) AS t"
    )
    detrended = periods.selectExpr(
        *keys, f"t % {season} AS phase", f"{sum_of(weighted_diffs)} / {season} AS d"
    )
    phase_stats = summarise(
        detrended, [*keys, "phase"], n="count(d)", centre="avg(d)", within="var_pop(d)"
    )
    record_window = f"OVER (PARTITION BY {', '.join(keys)})"
    variances = summarise(
        derive(
            phase_stats,
            overall=f"try_divide(sum(n * centre) {record_window}, sum(n) {record_window})",
        ),
        keys,
        season_ok="sum(n) > 0",
        within="sum(n * within) / nullif(sum(n), 0)",
        across="sum(n * (centre - overall) * (centre - overall)) / nullif(sum(n), 0)",
    )
    explained_ratio = (
        f"if(within + across < {_VARIANCE_TOLERANCE}, 0D, across / (within + across))"
    )
    return derive(variances, strength=explained_ratio).selectExpr(
        *keys,
        "season_ok",
        "strength",
        f"strength > {SEASONAL_STRENGTH_THRESHOLD} AS needs_differencing",
    )
