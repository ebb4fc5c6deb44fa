"""Quantile levels and quantile expressions for samples, normal forecasts and fixed lists of levels."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from statistics import NormalDist

from morrowcast.errors import require_integer
from morrowcast.functions.sql import is_finite, literal

DECILES = tuple(decile / 10 for decile in range(1, 10))
# Column names for a prediction interval's lower bound, median and upper bound.
BOUND_NAMES = ("forecast_lower", "forecast", "forecast_upper")


def interval_levels(confidence_interval: int = 95) -> tuple[float, float, float]:
    """Return the lower, median and upper quantile levels for a central interval given as a percentage."""
    require_integer("confidence_interval", confidence_interval, 1, 99)
    return (100 - confidence_interval) / 200, 0.5, (100 + confidence_interval) / 200


def sorted_finite(samples: str) -> str:
    return f"sort_array(filter({samples}, draw -> {is_finite('draw')}))"


def sample_quantile(sorted_samples: str, level: float) -> str:
    """Return the sample at the nearest rank (rounding half to even), or null if there are no samples.

    The rank uses decimal arithmetic so floating-point error cannot affect tie-breaking.
    """
    rank = f"int(bround((size({sorted_samples}) - 1) * {Decimal(str(level)):f}BD))"
    return f"get({sorted_samples}, {rank})"


def sample_quantiles(sorted_samples: str, levels: Sequence[float]) -> str:
    return f"array({', '.join(sample_quantile(sorted_samples, level) for level in levels)})"


def point_forecast_quantiles(values: str, levels: Sequence[float]) -> str:
    """Repeat each step's point forecast for every quantile level."""
    return f"transform({values}, value -> array_repeat(value, {len(levels)}))"


def normal_quantiles(means: str, stddevs: str, levels: Sequence[float]) -> str:
    """Return an array of normal quantiles at ``levels`` for each step's mean and standard deviation.

    Z-scores are rounded to six decimal places, as in standard tables (e.g. 1.959964), so that
    complementary levels are exactly symmetric.
    """
    z_scores = [literal(round(NormalDist().inv_cdf(level), 6)) for level in levels]
    quantiles = ", ".join(f"centre + {z_score} * width" for z_score in z_scores)
    return f"zip_with({means}, {stddevs}, (centre, width) -> array({quantiles}))"


def nearest_point(points: str, level: float) -> str:
    """Return the ``(prob, estimate)`` element whose ``prob`` is nearest to ``level``, taking the first on a tie."""
    distances = f"transform({points}, offered -> round(abs(offered.prob - {literal(level)}), 9))"
    return (
        f"get({points}, int(array_position({distances}, array_min({distances}))) - 1)"
    )


def bound_columns(quantiles: str, target: str | None = None) -> dict[str, str]:
    """Map the forecast column names to the elements of a ``[lower, median, upper]`` array."""
    suffix = "" if target is None else f"_{target}"
    return {
        f"{name}{suffix}": f"{quantiles}[{index}]"
        for index, name in enumerate(BOUND_NAMES)
    }
