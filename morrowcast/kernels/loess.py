"""STL, the seasonal-trend decomposition by loess (Cleveland, Cleveland, McRae and Terpenning, 1990)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.ragged import Ragged, chunks_by_length

OUTLIER_MEDIAN_MULTIPLIER = 6
_WEIGHTS_PER_CHUNK = 300_000
_MIN_MOMENT = 0.1
_COMPONENTS_SCHEMA = "trend array<double>, seasonal array<double>"


class LoessSettings(NamedTuple):
    """STL parameters: the seasonal period, three odd window lengths, the seasonal degree and the pass counts."""

    season: int
    seasonal_window: int
    trend_window: int
    low_pass_window: int
    seasonal_degree: int = 1
    inner_passes: int = 5
    robust_passes: int = 0

    @property
    def halo(self) -> int:
        """The maximum distance at which a value affects the decomposition, except through the robust-pass medians.

        Each smoother of each pass adds half its window. At a series boundary, one of them reads a full window.
        """
        radii = (
            self.season * (self.seasonal_window // 2 + 1),
            self.low_pass_window // 2,
            self.trend_window // 2,
        )
        return (self.robust_passes + 1) * self.inner_passes * (
            sum(radii) + self.season
        ) + max(radii)


def _build_smoother(
    starts, lengths, places, window: int, degree: int, trust: np.ndarray
) -> Callable:
    """Build a loess smoother whose output i is the fit at ``places[i]`` in the segment ``starts[i], lengths[i]``.

    Interior neighbourhoods share the same kernel, so their fits are computed from a few moving sums. Explicit
    weights are only built at segment boundaries, and where the robustness weights (``trust``) are too small for
    those sums to be accurate.
    """
    radius = window // 2
    interior = np.flatnonzero((places >= radius) & (places < lengths - radius))
    if not len(interior):
        return _weighted_fits(starts, lengths, places, window, degree, trust)
    offsets = np.arange(-radius, radius + 1.0)
    window_starts = (starts + places - radius)[interior]
    kernel = (1 - np.abs(offsets / radius) ** 3) ** 3

    def moving_sums(values: np.ndarray, power: int) -> np.ndarray:
        return np.correlate(values, kernel * offsets**power)[window_starts]

    total = np.maximum(moving_sums(trust, 0), _MIN_MOMENT)
    centre = moving_sums(trust, 1) / total if degree else 0
    variance = (
        np.maximum(moving_sums(trust, 2) / total - centre**2, _MIN_MOMENT)
        if degree
        else 1
    )
    needs_fallback = np.ones(len(places), bool)
    needs_fallback[interior] = np.minimum(total, variance) <= _MIN_MOMENT
    fallback = np.flatnonzero(needs_fallback)
    smooth_fallback = _weighted_fits(
        starts[fallback], lengths[fallback], places[fallback], window, degree, trust
    )

    def smooth(values: np.ndarray) -> np.ndarray:
        fits = np.empty(len(places))
        weighted = values * trust
        mean = moving_sums(weighted, 0) / total
        fits[interior] = (
            mean
            - centre / variance * (moving_sums(weighted, 1) / total - centre * mean)
            if degree
            else mean
        )
        fits[fallback] = smooth_fallback(values)
        return fits

    return smooth


def _weighted_fits(
    starts, lengths, places, window: int, degree: int, trust: np.ndarray
) -> Callable:
    """Build the same smoother as ``_build_smoother``, using an explicit row of weights for each output."""

    def get_neighbours(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(np.pad(values, (0, window)), window)[starts + left]

    left = np.clip(places - window // 2, 0, np.maximum(lengths - window, 0))
    span = np.minimum(lengths, window)
    offsets = (left - places)[:, None] + np.arange(window, dtype=float)
    bandwidth = (
        np.maximum(places - left, left + span - 1 - places) + (window - span) // 2
    )
    kernel = np.minimum(np.abs(offsets) / bandwidth[:, None], 1)
    kernel = 1 - kernel * kernel * kernel
    # The epsilon makes a neighbourhood that contains only outliers fall back to the non-robust fit.
    weights = (
        kernel
        * kernel
        * kernel
        * (np.arange(window) < span[:, None])
        * get_neighbours(trust + 1e-100)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    if degree == 1:
        centre = np.einsum("ij,ij->i", weights, offsets)
        offsets -= centre[:, None]
        variance = np.einsum("ij,ij,ij->i", weights, offsets, offsets)
        weights *= (
            1
            - np.divide(
                centre, variance, out=np.zeros_like(centre), where=variance > 1e-6
            )[:, None]
            * offsets
        )
    return lambda values: np.einsum("ij,ij->i", weights, get_neighbours(values))


def _robustness_weights(remainder: Ragged, medians: np.ndarray | float) -> np.ndarray:
    """Return bisquare weights that reach zero at six times each series' median absolute remainder.

    Where ``medians`` is NaN, the median is computed from ``remainder``.
    """
    magnitudes = np.abs(remainder.values)
    local_medians = [
        np.median(segment) for segment in np.split(magnitudes, remainder.starts[1:])
    ]
    cutoff = OUTLIER_MEDIAN_MULTIPLIER * remainder.each(
        np.where(np.isnan(medians), local_medians, medians)
    )
    return (
        1
        - np.minimum(
            np.divide(
                magnitudes, cutoff, out=np.zeros_like(magnitudes), where=cutoff > 0
            ),
            1,
        )
        ** 2
    ) ** 2


def decompose(
    series: Ragged,
    settings: LoessSettings,
    medians: np.ndarray | None = None,
    start: tuple | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components. Each series must span at least two seasons.

    For segments of longer series, ``medians`` holds the full series' median absolute remainders, indexed by series
    and robust pass. ``start`` is a warm start: the trend and robustness weights from earlier passes.
    """
    season = settings.season
    layout = series.each(series.starts), series.each(series.lengths), series.places
    by_phase = np.lexsort((series.places % season, layout[0]))

    # Each phase (cycle-subseries) is smoothed separately and extrapolated by one season at both ends.
    padded = Ragged(series.values, series.lengths + 2 * season)
    cycle, phase = np.divmod(padded.places - season, season)
    cycles, extra = np.divmod(padded.each(series.lengths), season)
    phases = (
        padded.each(series.starts) + phase * cycles + np.minimum(phase, extra),
        cycles + (phase < extra),
        cycle,
    )
    is_observed = (cycle >= 0) & (cycle < phases[1])
    season_kernel = np.ones(season) / season
    low_pass_kernel = np.convolve(
        np.convolve(season_kernel, season_kernel), np.ones(3) / 3
    )

    baseline = series.values[layout[0]]
    values = series.values - baseline
    trend = np.zeros_like(baseline)
    trust = np.ones_like(baseline)
    low_pass = _build_smoother(*layout, settings.low_pass_window, 1, trust)
    if start is not None:
        trend, trust = start[0] - baseline, start[1]
    for passes_left in reversed(range(settings.robust_passes + 1)):
        smooth_phases = _build_smoother(
            *phases, settings.seasonal_window, settings.seasonal_degree, trust[by_phase]
        )
        smooth_trend = _build_smoother(*layout, settings.trend_window, 1, trust)
        for _ in range(settings.inner_passes):
            smoothed = smooth_phases((values - trend)[by_phase])
            seasonal = smoothed[is_observed] - low_pass(
                np.convolve(smoothed, low_pass_kernel, "same")[is_observed]
            )
            trend = smooth_trend(values - seasonal)
        if passes_left:
            pass_medians = np.nan if medians is None else medians[:, -passes_left]
            trust = _robustness_weights(
                Ragged(values - trend - seasonal, series.lengths), pass_medians
            )
    return trend + baseline, seasonal


def _components(
    values: pa.Array, settings: LoessSettings, decompose_chunk: Callable
) -> pa.Array:
    """Apply ``decompose_chunk`` to each chunk of series and its row indices. Series under two seasons yield null."""
    series = Ragged.of(values)
    max_window = max(
        settings.seasonal_window, settings.trend_window, settings.low_pass_window
    )
    trend, seasonal = np.zeros((2, len(series.values)))
    eligible_rows = np.flatnonzero(series.lengths >= 2 * settings.season)
    for chunk in chunks_by_length(
        series.lengths[eligible_rows], _WEIGHTS_PER_CHUNK // max_window
    ):
        rows = eligible_rows[chunk]
        flat_indices = series.elements_of(rows)
        trend[flat_indices], seasonal[flat_indices] = decompose_chunk(
            series.take(rows), rows
        )
    components = [
        Ragged(component, series.lengths).to_arrow() for component in (trend, seasonal)
    ]
    is_short = pa.array(series.lengths < 2 * settings.season)
    return pa.StructArray.from_arrays(components, ["trend", "seasonal"], mask=is_short)


def loess_components(settings: LoessSettings):
    """Return an Arrow UDF mapping an array and its robust-pass medians (or null) to ``trend`` and ``seasonal``.

    Both arrays are null for a series shorter than two seasons, where seasonality cannot be identified.
    """

    @arrow_udf(_COMPONENTS_SCHEMA)
    def loess(values: pa.Array, medians: pa.Array) -> pa.Array:
        median_matrix = np.array(
            [row or [np.nan] * settings.robust_passes for row in medians.to_pylist()]
        )
        return _components(
            values,
            settings,
            lambda series, rows: decompose(series, settings, median_matrix[rows]),
        )

    return loess


def robust_pass(settings: LoessSettings):
    """Return an Arrow UDF that updates the trend and seasonal components with one robust pass.

    It takes an array, its current components and the median absolute remainder of its series.
    """
    single_pass_settings = settings._replace(robust_passes=0)

    @arrow_udf(_COMPONENTS_SCHEMA)
    def reweighted_loess(
        values: pa.Array, trend: pa.Array, seasonal: pa.Array, medians: pa.Array
    ) -> pa.Array:
        def decompose_chunk(
            series: Ragged, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            prev_trend, prev_seasonal = (
                Ragged.of(component.take(rows)).values
                for component in (trend, seasonal)
            )
            trust = _robustness_weights(
                Ragged(series.values - prev_trend - prev_seasonal, series.lengths),
                medians.to_numpy()[rows],
            )
            return decompose(series, single_pass_settings, start=(prev_trend, trust))

        return _components(values, settings, decompose_chunk)

    return reweighted_loess
