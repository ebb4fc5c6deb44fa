"""Robust STL decomposition and outlier detection for series that span many tasks.

The only value a robustness pass needs from outside a block's halo is the median absolute remainder of the
whole series. Each pass therefore runs as a separate job: smooth the blocks, compute the medians in Spark, and
join them back for the next pass. Blocks must overlap by two halos (see ``LoessSettings``).
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from morrowcast.kernels.loess import (
    OUTLIER_MEDIAN_MULTIPLIER,
    LoessSettings,
    robust_pass,
)
from morrowcast.operators.block_sums import block_medians
from morrowcast.operators.blocks import join_in_parts, trim_halos
from morrowcast.operators.decomposition import (
    MEDIANS_COLUMN,
    loess_decomposition,
    with_components,
)
from morrowcast.operators.frames import derive, derive_once, stack
from morrowcast.operators.series import RECORD_KEY
from morrowcast.runtime import shared_folder
from morrowcast.sources.files import FileSystem
from morrowcast.sources.tables import materialise, write_table

_FITTED = "transform(target_values, (value, place) -> struct(value, trend[place] + seasonal[place] AS expected))"
# Remainders below this relative tolerance are treated as floating-point error in an exact fit.
_ROUNDING_TOLERANCE = 1e-9


def robust_decomposition(blocks: DataFrame, settings: LoessSettings) -> DataFrame:
    """Add ``trend`` and ``seasonal`` to block records. Outside the halos, they match a whole-series decomposition.

    ``remainder_medians`` lets ``loess_decomposition`` reproduce the result for any segment in one call. It is null
    for a series of at most two halos, which fits entirely in its last block. Halo-only blocks are dropped.
    """
    end = "first_index + size(target_values)"
    is_long = f"series_length > {2 * settings.halo}"
    short_df = derive(
        blocks.filter(f"NOT {is_long} AND {end} = series_length"),
        **{MEDIANS_COLUMN: "cast(NULL AS array<double>)"},
    )
    long_df = blocks.filter(f"{is_long} AND {end} >= {2 * settings.halo}")
    short_stl = loess_decomposition(short_df, settings)
    return (
        short_stl
        if long_df.isEmpty()
        else stack([short_stl, _decompose_with_checkpoints(long_df, settings)])
    )


def _decompose_with_checkpoints(
    blocks: DataFrame, settings: LoessSettings
) -> DataFrame:
    """Run the robustness passes, keeping each checkpoint in the shared folder only until the next is written."""
    df = loess_decomposition(blocks, settings._replace(robust_passes=0))
    df = derive(df, **{MEDIANS_COLUMN: "cast(array() AS array<double>)"})
    reweighted = robust_pass(settings)("target_values", "trend", "seasonal", "median")
    parent = f"{shared_folder(blocks.sparkSession)}/morrowcast"
    with ExitStack() as cleanup_stack:
        for _ in range(settings.robust_passes):
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    FileSystem(blocks.sparkSession, parent).staging_folder(parent)
                )
                df = write_table(df, f"{folder}/parts")
            df = with_components(
                _with_median_remainder(df, _fitted_values(df, settings)), reweighted
            )
            df = derive(
                df, **{MEDIANS_COLUMN: f"array_append({MEDIANS_COLUMN}, median)"}
            ).drop("median")
        return materialise(df, "robust-parts")


def _fitted_values(decomposed: DataFrame, settings: LoessSettings) -> DataFrame:
    """Return non-overlapping blocks whose ``target_values`` are structs of ``value`` and ``expected`` (the fit)."""
    return trim_halos(derive_once(decomposed, target_values=_FITTED), settings.halo)


def _with_median_remainder(blocks: DataFrame, fitted: DataFrame) -> DataFrame:
    abs_remainders = "transform(target_values, own -> abs(own.value - own.expected))"
    medians = block_medians(
        derive_once(fitted, sizes=abs_remainders, period_count="series_length"), "sizes"
    )
    return join_in_parts(blocks, materialise(medians, "medians"), RECORD_KEY).drop(
        "period_count"
    )


def seasonal_outliers(
    blocks: DataFrame,
    settings: LoessSettings,
    multiplier: float = OUTLIER_MEDIAN_MULTIPLIER,
) -> DataFrame:
    """Return the periods whose absolute remainder exceeds ``multiplier`` times its ``median`` over the series.

    Each row has ``place`` (its index in the series), ``value`` and ``expected``. The default selects the periods that
    another pass would give zero weight. Series that are shorter than two seasons or fitted exactly have no outliers.
    """
    decomposed = robust_decomposition(
        blocks.filter(f"series_length >= {2 * settings.season}"), settings
    )
    fitted = materialise(_fitted_values(decomposed, settings), "fitted-values")
    tolerance = f"{_ROUNDING_TOLERANCE} * array_max(transform(target_values, own -> abs(own.expected)))"
    with_threshold = derive_once(
        _with_median_remainder(fitted, fitted),
        allowed=f"greatest({multiplier} * median, {tolerance})",
    )
    periods = with_threshold.selectExpr("*", "posexplode(target_values) AS (nth, own)")
    return periods.filter("abs(own.value - own.expected) > allowed").selectExpr(
        *RECORD_KEY, "first_index + nth AS place", "own.*", "median"
    )
