"""Exponential smoothing recursions with an additive or multiplicative, optionally damped trend."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.ragged import Ragged, chunks_by_length, nested_lists, structs

PARAMETERS = ("alpha", "beta", "damping")
_FIELDS = (*PARAMETERS, "final_level", "final_slope", "sse")
_SCHEMA = ", ".join(f"{name} double" for name in _FIELDS)
_RUN_FIELDS = (*_FIELDS, "entry_level", "entry_slope")
_POINTS_PER_CHUNK = 25_000
_POINTS_PER_RUN = 150_000
_POINTS_PER_TRANSFER = 500_000
_STATES_PER_STEP = 2_048
_STEPS_PER_FLUSH = 32
_COARSE_GRID = np.linspace(0, 1, 11)
_FINE_GRID_OFFSETS = np.array([0, -0.075, -0.05, -0.025, 0.025, 0.05, 0.075])


def _smooth_additive(
    series: Ragged, start: np.ndarray, alpha, slope_gain, damping
) -> tuple[np.ndarray, ...]:
    """Return the final level, final slope and SSE. Values are centred on ``start``, so zero padding has no effect."""
    level, slope, sse = np.zeros((3, *alpha.shape))
    for observed in series.minus(start).columns():
        slope *= damping
        level += slope
        error = observed[:, None] - level
        level += alpha * error
        slope += slope_gain * error
        sse += error * error
    return level + start[:, None], slope, sse


def _multiplicative_step(
    level, growth, observed: np.ndarray, alpha, growth_gain
) -> tuple[np.ndarray, ...]:
    """Apply one multiplicative-trend update and return the new level, the new growth and the error."""
    error = observed[:, None] - level * growth
    return level * growth + alpha * error, growth + growth_gain * error / level, error


def _smooth_multiplicative(
    series: Ragged, start: np.ndarray, alpha, growth_gain, damping
) -> tuple[np.ndarray, ...]:
    """Return the final level, final growth factor and SSE. Values must be positive and are padded with ``start``."""
    level = start[:, None]
    growth = np.ones(alpha.shape)
    sse = np.zeros(alpha.shape)
    columns = series.columns()
    is_damped = (damping < 1).any()
    with np.errstate(all="ignore"):
        for observed in np.where(columns > 0, columns, start):
            level, growth, error = _multiplicative_step(
                level,
                growth**damping if is_damped else growth,
                observed,
                alpha,
                growth_gain,
            )
            sse += error * error
    return level, growth, np.where(np.isfinite(sse + growth), sse, np.inf)


def _select_best_candidate(
    series: Ragged, start: np.ndarray, candidates: np.ndarray, trend: str | None
) -> np.ndarray:
    """Smooth each series with each of its candidates and return the ``_FIELDS`` of the one with the lowest SSE."""
    alpha, beta, damping = np.ascontiguousarray(np.moveaxis(candidates, -1, 0))
    level, slope, sse = (
        _smooth_multiplicative if trend == "mul" else _smooth_additive
    )(series, start, alpha, alpha * beta, damping)
    return np.stack([alpha, beta, damping, level, slope, sse], axis=-1)[
        np.arange(len(sse)), sse.argmin(axis=1)
    ]


def _smooth(values: pa.Array, start_level: pa.Array, fit_chunk) -> pa.Array:
    series = Ragged.of(values)
    start = start_level.to_numpy()
    fits = np.empty((len(start), len(_FIELDS)))
    for rows in chunks_by_length(series.lengths, _POINTS_PER_CHUNK):
        fits[rows] = fit_chunk(series.take(rows), start[rows], rows)
    return structs(**dict(zip(_FIELDS, fits.T)))


def search_grids(
    trend: str | None, dampings: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coarse ``PARAMETERS`` grid (alpha and beta in steps of 0.1) and fine offsets (in steps of 0.025)."""
    coarse = np.array(
        list(itertools.product(_COARSE_GRID, _COARSE_GRID if trend else [0], dampings))
    )
    return coarse, np.array(
        list(
            itertools.product(
                _FINE_GRID_OFFSETS, _FINE_GRID_OFFSETS if trend else [0], [0]
            )
        )
    )


def fit_smoothing(trend: str | None = "add", dampings: tuple[float, ...] = (1.0,)):
    """Return a UDF that finds the ``search_grids`` parameters with the lowest SSE from values and an initial level."""
    coarse, fine = search_grids(trend, dampings)

    def grid_search(series: Ragged, start: np.ndarray, rows: np.ndarray) -> np.ndarray:
        coarse_fit = _select_best_candidate(
            series, start, np.tile(coarse, (len(rows), 1, 1)), trend
        )
        return _select_best_candidate(
            series,
            start,
            np.clip(coarse_fit[:, None, : len(PARAMETERS)] + fine, 0, 1),
            trend,
        )

    @arrow_udf(_SCHEMA)
    def smoothing_fit(values: pa.Array, start_level: pa.Array) -> pa.Array:
        return _smooth(values, start_level, grid_search)

    return smoothing_fit


def apply_smoothing(trend: str | None = "add"):
    """Return a UDF that computes the final state from values, an initial level and a struct of parameters."""

    @arrow_udf(_SCHEMA)
    def smoothing_state(
        values: pa.Array, start_level: pa.Array, fitted: pa.Array
    ) -> pa.Array:
        params = np.stack(
            [fitted.field(name).to_numpy() for name in PARAMETERS], axis=-1
        )
        return _smooth(
            values,
            start_level,
            lambda series, start, rows: _select_best_candidate(
                series, start, params[rows, None], trend
            ),
        )

    return smoothing_state


def _compute_transfers(
    deviations: Ragged, alpha, beta, damping
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the state transition and cost matrices per block and candidate. Blocks must be sorted longest first.

    Three recursions run together: the zero-input responses to a unit level and to a unit slope, and the
    zero-state response to the data. The response from any other initial state is a linear combination of these.
    """
    transition = np.zeros((2, 3, *alpha.shape))
    cost = np.zeros((3, 3, *alpha.shape))
    transition[0, 0] = transition[1, 1] = 1
    gains = np.stack([alpha, alpha * beta])[:, None]
    n_active = len(alpha)
    for step, observed in enumerate(deviations.columns(align_ends=False)):
        while deviations.lengths[n_active - 1] <= step:
            n_active -= 1
        state = transition[:, :, :n_active]
        state[1] *= damping[:n_active]
        state[0] += state[1]
        error = -state[0]
        error[2] += observed[:n_active, None]
        state += gains[:, :, :n_active] * error
        cost[:, :, :n_active] += error[:, None] * error
        if step % _STEPS_PER_FLUSH == 0:
            # Flush decayed unit responses to zero, because arithmetic on subnormal numbers is very slow.
            state[:, :2][np.abs(state[:, :2]) < 1e-80] = 0
    return transition.reshape(6, -1).T, cost.reshape(9, -1).T


def block_transfers():
    """Return a UDF that computes one ``operators.scan`` transfer per candidate from a block's values.

    Every row must have the same number of candidates, each either [alpha, beta] or [alpha, beta, damping].
    """
    transfer_schema = "struct<origin: double, move: array<double>, cost: array<double>>"

    @arrow_udf(
        f"array<struct<alpha: double, beta: double, damping: double, transfer: {transfer_schema}>>"
    )
    def smoothing_transfers(values: pa.Array, candidates: pa.Array) -> pa.Array:
        blocks = Ragged.of(values)
        n_candidates = len(candidates[0])
        params = np.moveaxis(
            Ragged.of(candidates.flatten()).values.reshape(
                len(values), n_candidates, -1
            ),
            -1,
            0,
        )
        params, origins = [*params, np.ones_like(params[0])][
            : len(PARAMETERS)
        ], blocks.values[blocks.starts]
        transition = np.empty((params[0].size, 6))
        cost = np.empty((params[0].size, 9))
        chunk_size = min(
            _STATES_PER_STEP * blocks.lengths.max() // n_candidates,
            _POINTS_PER_TRANSFER,
        )
        for rows in chunks_by_length(blocks.lengths, chunk_size):
            indices = (rows[:, None] * n_candidates + np.arange(n_candidates)).ravel()
            transition[indices], cost[indices] = _compute_transfers(
                blocks.take(rows).minus(origins[rows]),
                *(param[rows] for param in params),
            )
        transfers = structs(
            origin=np.repeat(origins, n_candidates),
            move=nested_lists(transition),
            cost=nested_lists(cost),
        )
        results = structs(
            **dict(zip(PARAMETERS, map(np.ravel, params))), transfer=transfers
        )
        return Ragged(results, np.full(len(values), n_candidates)).to_arrow()

    return smoothing_transfers


def _smooth_blocks(
    blocks: Ragged,
    overlaps: np.ndarray,
    start: np.ndarray,
    first_level: np.ndarray,
    params: np.ndarray,
) -> np.ndarray:
    """Return the ``_RUN_FIELDS`` per block and candidate. If alpha is 0, the level stays at ``first_level``."""
    alpha, beta, damping = np.ascontiguousarray(np.moveaxis(params, -1, 0))
    level = np.where(alpha > 0, start[:, None], first_level[:, None])
    growth = np.ones(alpha.shape)
    entry_state = np.empty((2, *alpha.shape))
    sse = np.zeros(alpha.shape)
    columns = blocks.columns()
    growth_gain = alpha * beta
    is_damped = (damping < 1).any()
    overlap_ends = len(columns) - blocks.lengths + overlaps
    with np.errstate(all="ignore"):
        for step, observed in enumerate(np.where(columns > 0, columns, start)):
            if (at_boundary := overlap_ends == step).any():
                entry_state[:, at_boundary], sse[at_boundary] = (
                    level[at_boundary],
                    growth[at_boundary],
                ), 0
            level, growth, error = _multiplicative_step(
                level,
                growth**damping if is_damped else growth,
                observed,
                alpha,
                growth_gain,
            )
            sse += error * error
    return np.stack(
        [
            alpha,
            beta,
            damping,
            level,
            growth,
            np.where(np.isfinite(sse + growth), sse, np.inf),
            *entry_state,
        ],
        -1,
    )


def block_runs():
    """Return a UDF that smooths a block with a multiplicative trend, once per candidate.

    It takes the values, the overlap, the starting level, the series' first level and the candidates. Every row
    must have the same number of candidates. The overlap is only a warm-up for ``entry_level`` and
    ``entry_slope``; its errors are excluded from the SSE.
    """

    @arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in _RUN_FIELDS)}>>")
    def multiplicative_runs(
        values: pa.Array,
        overlap: pa.Array,
        start: pa.Array,
        first_level: pa.Array,
        candidates: pa.Array,
    ) -> pa.Array:
        blocks = Ragged.of(values)
        block_args = [column.to_numpy() for column in (overlap, start, first_level)]
        params = Ragged.of(candidates.flatten()).values.reshape(
            len(values), -1, len(PARAMETERS)
        )
        runs = np.empty((*params.shape[:2], len(_RUN_FIELDS)))
        for rows in chunks_by_length(blocks.lengths, _POINTS_PER_RUN):
            runs[rows] = _smooth_blocks(
                blocks.take(rows), *(arg[rows] for arg in block_args), params[rows]
            )
        results = structs(
            **dict(zip(_RUN_FIELDS, runs.reshape(-1, len(_RUN_FIELDS)).T))
        )
        return Ragged(results, np.full(len(values), params.shape[1])).to_arrow()

    return multiplicative_runs
