"""Fit regressions with seasonal ARMA errors by conditional least squares, vectorised over series and orders.

Coefficients are initialised by a Hannan-Rissanen regression, then optimised by Newton's method jointly with the
constant and the feature effects. The steps use the exact Hessian, so a fit is ``converged`` only at a true local
minimum: where there is no negative curvature and the next step would give a negligible improvement.

A long series is fitted from its ``LaggedSums`` by the same method. The steps then operate on the filter that maps
the series to its residuals, rather than on the residuals, so their cost is independent of the series length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.arma import (
    POLYNOMIAL_SIGNS,
    POINTS_PER_CHUNK,
    divide,
    divide_each,
    multiply,
    roots_outside_radius,
)
from morrowcast.kernels.lagged import LaggedSums, as_matrix
from morrowcast.kernels.ragged import Ragged, chunks_by_length, structs

# Every root's modulus must exceed ROOT_BOUND. A root within _NEAR_BOUND is treated as touching that bound.
ROOT_BOUND, _NEAR_BOUND = 1.001, 1.002
_STARTING_BOUND, _STARTING_RIDGE = 1.01, 0.01
# A fit has converged when a Newton step would change its information criterion by less than this.
_MIN_IMPROVEMENT = 1e-4
_FIRST_RADIUS = 0.25
_LARGEST_RADIUS = 0.5
_SMALLEST_RADIUS = 1e-9
_STEP_FRACTIONS = np.linspace(1, 0, 17)
# A regressor is dropped as collinear if earlier ones leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
_EXACT_FIT_TOLERANCE = 1e-22
# A fit from lagged sums is accepted only if an error's effect decays by this factor within the available lags.
_DECAY_FACTOR = 1e3
# Approximate number of values held by a pool of fits optimised together: their series plus a per-fit overhead.
_VALUES_PER_POOL, _VALUES_PER_FIT = 6_000_000, 100
# Number of values per filtering chunk, and the ratio within which series lengths share a bucket.
_VALUES_PER_PORTION, _LENGTH_BAND = 80_000, 1.5
_COEFFICIENT_FIELDS = ", ".join(
    f"{name}: array<double>" for name in (*POLYNOMIAL_SIGNS, "feature_effects")
)
_FITS_SCHEMA = f"array<struct<{_COEFFICIENT_FIELDS}, constant: double, sse: double, converged: boolean, at_bound: boolean>>"

# Defines the inner product ``a @ weight_fn(b)`` along the last axis. If omitted, inner products are unweighted.
WeightFunction = Callable[[np.ndarray], np.ndarray]


class FitResults(NamedTuple):
    """Results with one column or entry per fit. ``at_bound`` means the error kept falling towards the unit circle."""

    polynomials: list[np.ndarray]
    effects: np.ndarray
    sse: np.ndarray
    converged: np.ndarray
    at_bound: np.ndarray


class _ParameterLayout:
    """Row layout of the parameter matrix: the four polynomials' coefficients, then the regressor weights.

    Each row has a ``lag`` and a ``part``, the index of the polynomial or individual regressor it belongs to.
    """

    def __init__(
        self, orders: np.ndarray, has_regressor: np.ndarray, season: int
    ) -> None:
        counts = np.column_stack([orders, has_regressor])
        self.lags = (1, 1, season, season)
        rows = Ragged(
            counts, np.append(orders.max(axis=0), np.ones(has_regressor.shape[1], int))
        )
        self.part = rows.each(np.arange(counts.shape[1]))
        self.edges = np.cumsum(rows.lengths[: len(POLYNOMIAL_SIGNS)])
        self.lag = (rows.places + 1) * np.pad(self.lags, (0, has_regressor.shape[1]))[
            self.part
        ]
        self.is_free = rows.places < counts[:, self.part]

    def own_rows(self, is_free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fit's free row indices, padded to the size of the largest fit, and a validity mask."""
        rows = np.argsort(~is_free, axis=1, kind="stable")[
            :, : max(is_free.sum(axis=1).max(), 1)
        ]
        return rows, np.take_along_axis(is_free, rows, axis=1)

    def scattered(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.part), len(rows)))
        np.put_along_axis(matrix.T, rows, values, axis=1)
        return matrix

    def is_beyond(self, parameters: np.ndarray, bound: float) -> np.ndarray:
        """Return whether all roots lie outside ``bound``, for each polynomial and fit."""
        polynomials = np.split(parameters, self.edges)
        return np.array(
            [
                roots_outside_radius(coefs, bound**lag)
                for coefs, lag in zip(polynomials, self.lags)
            ]
        )

    def shorten(self, parameters: np.ndarray, step: np.ndarray, bound: float) -> None:
        """Scale each polynomial's step in place by the largest fraction that keeps its roots outside ``bound``."""
        for coefs, delta, lag in zip(
            np.split(parameters, self.edges), np.split(step, self.edges), self.lags
        ):
            violating = np.flatnonzero(~roots_outside_radius(coefs + delta, bound**lag))
            if len(violating):
                feasible = roots_outside_radius(
                    coefs[:, violating, None]
                    + delta[:, violating, None] * _STEP_FRACTIONS,
                    bound**lag,
                )
                delta[:, violating] *= (feasible * _STEP_FRACTIONS).max(axis=1)


def residual_lag_products(
    series: Ragged, features: Ragged, effects: np.ndarray, max_lag: int
) -> np.ndarray:
    """Sum the lagged products of the demeaned regression residuals, for each series and lag from 0 to ``max_lag``."""
    feature_count = effects.shape[1]
    rows = np.arange(len(effects))
    explained = sum(
        series.each(effect) * features.take(rows * feature_count + i).values
        for i, effect in enumerate(effects.T)
    )
    residuals = Ragged(series.values - explained, series.lengths)
    residuals = residuals.minus(residuals.values[residuals.starts])
    residuals = residuals.minus(
        np.add.reduceat(residuals.values, residuals.starts) / residuals.lengths
    )
    products = np.zeros((len(rows), max_lag + 1))
    for chunk in chunks_by_length(residuals.lengths, _VALUES_PER_PORTION):
        columns = residuals.take(chunk).columns()
        for lag in range(min(max_lag + 1, len(columns))):
            products[chunk, lag] = _dot(columns[lag:], columns[: len(columns) - lag])
    return products


def innovation_weights(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute autocorrelations and covariances with past innovations from each row's sums of lagged products.

    The innovations are the residuals of an autoregression on all the lags, fitted by Levinson-Durbin recursion.
    """
    acf = np.nan_to_num(products / np.where(products[:, :1] > 0, products[:, :1], 1))
    acf[:, 0] = 1 + 1e-9
    ar_coefs = np.zeros_like(acf)
    variance = acf[:, 0].copy()
    ar_coefs[:, 0] = 1
    for lag in range(1, ar_coefs.shape[1]):
        reflection = (ar_coefs[:, :lag] * acf[:, lag:0:-1]).sum(axis=1) / variance
        ar_coefs[:, : lag + 1] -= reflection[:, None] * ar_coefs[:, lag::-1]
        variance *= 1 - reflection**2
    impulse = np.pad(variance[None], ((0, ar_coefs.shape[1] - 1), (0, 0)))
    return acf, divide(impulse, ar_coefs.T[1:], 1).T


def _initial_coefficients(
    layout: _ParameterLayout, acf: np.ndarray, responses: np.ndarray
) -> np.ndarray:
    """Regress each series on its lagged values and innovations (Hannan and Rissanen, 1982), using only moments."""
    rows, is_used = layout.own_rows(
        layout.is_free & (layout.part < len(POLYNOMIAL_SIGNS))
    )
    lags = layout.lag[rows] * is_used
    is_ma = layout.part[rows] % 2 == 1
    fits = np.arange(len(rows))[:, None]
    lag_diff = lags[:, None] - lags[:, :, None]
    # An innovation is correlated with current and later values, but not with any other innovation.
    innovation_cov = responses[fits[..., None], abs(lag_diff)] * np.where(
        is_ma[:, :, None], lag_diff == 0, lag_diff >= 0
    )
    value_cov = np.where(
        is_ma[:, :, None],
        innovation_cov.swapaxes(1, 2),
        acf[fits[..., None], abs(lag_diff)],
    )
    gram = np.where(is_ma[:, None], innovation_cov, value_cov) * (
        is_used[:, None] & is_used[:, :, None]
    )
    gram += np.eye(rows.shape[1]) * _STARTING_RIDGE * responses[:, :1, None]
    target_cov = np.where(is_ma, responses[fits, lags], acf[fits, lags]) * is_used
    coefs = layout.scattered(
        rows,
        np.linalg.solve(gram, target_cov[..., None])[..., 0] * np.where(is_ma, 1, -1),
    )
    layout.shorten(np.zeros_like(coefs), coefs, _STARTING_BOUND)
    return coefs


def _orthonormalise(regressors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply Gram-Schmidt to a (regressor, period, fit) array; return the basis and each fit's transform into it.

    A regressor that is collinear with earlier ones yields a zero vector and has no weight in any other vector.
    """
    scales = np.abs(regressors).max(axis=1, initial=1e-300)
    basis = regressors / scales[:, None]
    transform = np.eye(len(regressors))[:, :, None] / scales
    for i, (vector, weights) in enumerate(zip(basis, transform)):
        total_ss = _dot(vector, vector)
        for prev_vector, prev_weights in zip(basis[:i], transform):
            projection = _dot(vector, prev_vector)
            vector -= projection * prev_vector
            weights -= projection * prev_weights
        residual_ss = _dot(vector, vector)
        norm = np.sqrt(
            np.where(
                residual_ss > _COLLINEARITY_TOLERANCE * total_ss, residual_ss, np.inf
            )
        )
        vector /= norm
        weights /= norm
    return basis, transform


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...tn,tn->...n", left, right)


def _inner_products(
    lagged: list[tuple[np.ndarray, int]], count: int, weight_fn: WeightFunction | None
) -> np.ndarray:
    """Compute each fit's inner products between all the lagged series and the first ``count`` of them.

    A negative lag is a lead. Only the products among the first ``count`` series are weighted.
    """
    periods, fit_count = lagged[0][0].shape
    chunk_size = min(max(_VALUES_PER_PORTION // (len(lagged) * periods), 1), fit_count)
    buffer = np.zeros((chunk_size, len(lagged), periods))
    products = np.empty((fit_count, len(lagged), count))
    copies = [
        (
            buffer[:, row, max(lag, 0) : periods + min(lag, 0)],
            series[max(-lag, 0) : periods - max(lag, 0)].T,
        )
        for row, (series, lag) in enumerate(lagged)
        if abs(lag) < periods
    ]
    for start in range(0, fit_count, chunk_size):
        chunk = buffer[: fit_count - start]
        chunk_products = products[start : start + chunk_size]
        for target, source in copies:
            target[: len(chunk)] = source[start : start + chunk_size]
        np.matmul(chunk, chunk[:, :count].swapaxes(1, 2), out=chunk_products)
        if weight_fn is not None:
            chunk_products[:, :count] = chunk[:, :count] @ weight_fn(
                chunk[:, :count]
            ).swapaxes(1, 2)
    return products


def _derivatives(
    layout: _ParameterLayout,
    weight_fn: WeightFunction | None,
    rows: np.ndarray,
    polynomials: list,
    variables: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fit's SSE, and half its gradient and exact Hessian with respect to the parameters in ``rows``.

    ``variables`` has shape (period, variable, fit) and holds the regression residuals, then their derivative with
    respect to each regressor weight in ``rows``. It is overwritten.

    The residuals' derivative with respect to a coefficient is a lagged copy of one filtered series. Differentiating
    again by an MA coefficient adds another filter and lag, so applying that filter to the time-reversed residuals
    (its adjoint) covers all pairs at once.
    """
    (ar, ma, seasonal_ar, seasonal_ma), (_, width, fit_count) = (
        polynomials,
        variables.shape,
    )
    seasonal_stride = layout.lags[-1] * width
    parts = layout.part[rows]
    lags = layout.lag[rows].tolist()
    size = len(rows)
    ma_inverted = divide(variables.reshape(-1, fit_count), ma, width, overwrite=True)
    ma_inverted = divide(ma_inverted, seasonal_ma, seasonal_stride, overwrite=True)
    d_ar, d_seasonal_ar = multiply(ma_inverted, seasonal_ar, seasonal_stride), multiply(
        ma_inverted, ar, width
    )
    whitened = multiply(d_ar, ar, width) if seasonal_ar.any() else d_seasonal_ar
    ma_inverted, d_ar, d_seasonal_ar = (
        x.reshape(variables.shape) for x in (ma_inverted, d_ar, d_seasonal_ar)
    )
    residuals, *d_regressors = whitened.reshape(variables.shape).swapaxes(0, 1)
    weighted = residuals if weight_fn is None else weight_fn(residuals.T).T

    terms = list(zip(parts[parts < len(POLYNOMIAL_SIGNS)].tolist(), lags))
    is_ma = (parts == 1) | (parts == 3)
    filtered = {0: d_ar[:, 0], 2: d_seasonal_ar[:, 0]}
    adjoints = {}
    for part in set(parts[is_ma].tolist()):
        filtered[part], adjoints[part] = divide_each(
            [residuals, weighted[::-1]], polynomials[part], layout.lags[part]
        )
    lagged = [(filtered[part], lag) for part, lag in terms] + [
        (x, 0) for x in (*d_regressors, weighted)
    ]
    lagged += [(adjoints[part][::-1], -lag) for part, lag in terms if part in adjoints]
    signs = np.where(is_ma, -1.0, 1.0)
    products = _inner_products(lagged, size, weight_fn) * signs
    second_order = np.zeros((fit_count, size, size))
    # Cross terms between the two MA polynomials appear twice, so count only one of each pair.
    is_counted = ~is_ma | (parts[is_ma, None] <= parts)
    second_order[:, is_ma] = -products[:, size + 1 :] * is_counted
    # The residuals are linear in each AR polynomial, and jointly linear in the regressor weights.
    for row, (part, lag) in enumerate(terms):
        if part not in adjoints:
            regressors = (d_seasonal_ar if part else d_ar)[:-lag, 1:]
            second_order[:, row, len(terms) :] = np.einsum(
                "tkn,tn->kn", regressors, weighted[lag:]
            ).T
        if part == 2:
            for col in np.flatnonzero(parts == 0):
                second_order[:, row, col] = _dot(
                    ma_inverted[: -lag - lags[col], 0], weighted[lag + lags[col] :]
                )
    hessian = (
        products[:, :size] * signs[:, None] + second_order + second_order.swapaxes(1, 2)
    )
    return _dot(residuals, weighted), products[:, size], hessian


class _TrustRegionOptimiser:
    """Trust-region Newton optimiser for unit-norm data that is orthogonal to the orthonormal ``basis``.

    ``owners`` maps each fit to its data column. A fit stores only its parameters and the SSE derivatives for its
    ``rows``, not a copy of the series. This lets many fits step together and batches the slow fits' late iterations.
    """

    def __init__(
        self,
        layout: _ParameterLayout,
        data: np.ndarray,
        basis: np.ndarray,
        owners: np.ndarray,
        periods: np.ndarray,
        weight_fn: WeightFunction | None = None,
    ) -> None:
        self.layout = layout
        self.owners = owners
        self.periods = periods
        self.weigh = weight_fn
        count = len(owners)
        self.variables = np.empty((1 + len(basis), *data.T.shape))
        self.variables[0], self.variables[1:] = data.T, -basis.swapaxes(1, 2)
        self.heights = periods if weight_fn is None else np.full(count, len(data))
        self.rows, self.is_used = layout.own_rows(layout.is_free)
        self.sizes, size = self.is_used.sum(axis=1), self.rows.shape[1]
        buckets = (np.log(np.maximum(self.heights, 1)) / np.log(_LENGTH_BAND)).astype(
            int
        )
        p, q, seasonal_p, seasonal_q, regressors = (
            mask.sum(axis=0) for mask in np.split(layout.is_free.T, layout.edges)
        )
        self.turns = np.argsort(
            np.lexsort(
                [-self.heights, seasonal_p, p, seasonal_q, q, regressors > 0, -buckets]
            )
        )
        self.parameters = np.zeros((len(layout.part), count))
        self.radius = np.full(count, _FIRST_RADIUS)
        self.sse = _dot(data, data if weight_fn is None else weight_fn(data.T).T)[
            owners
        ]
        self.gradient = np.zeros((count, size))
        self.curvature = np.zeros((count, size, size))
        self.steps, (self.converged, self.at_bound) = np.zeros(count, int), np.zeros(
            (2, count), bool
        )

    def _portions(self, fits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield indices into ``fits`` in chunks of similar length and orders, sized to fit in the CPU cache."""
        remaining = np.argsort(self.turns[fits])
        while len(remaining):
            chunk_size = _VALUES_PER_PORTION // (
                max(self.heights[fits[remaining[0]]], 1) * len(self.variables)
            )
            chunk, remaining = np.split(remaining, [max(chunk_size, 1)])
            yield chunk

    def attempt(
        self, fits: np.ndarray, parameters: np.ndarray, anyway: bool = False
    ) -> np.ndarray:
        """Accept the parameters where they reduce the SSE (or always, if ``anyway``) and return the reductions."""
        layout = self.layout
        reductions = np.empty(len(fits))
        for chunk in self._portions(fits):
            chunk_fits = fits[chunk]
            trial = parameters.take(chunk, 1)
            is_needed = layout.is_free[chunk_fits].any(axis=0)
            *polynomials, weights = np.split(trial, layout.edges)
            regressors = np.flatnonzero(is_needed[layout.edges[-1] :])
            max_length = self.heights[chunk_fits].max()
            variables = self.variables[
                np.append(0, regressors + 1)[:, None],
                self.owners[chunk_fits],
                -max_length:,
            ]
            variables = np.ascontiguousarray(variables.transpose(2, 0, 1))
            if weights.any():
                variables[:, 0] += np.einsum(
                    "tkn,kn->tn", variables[:, 1:], weights[regressors]
                )
            rows = np.flatnonzero(is_needed)
            sse, gradient, hessian = _derivatives(
                layout, self.weigh, rows, polynomials, variables
            )
            reductions[chunk] = self.sse[chunk_fits] - sse
            accepted = np.flatnonzero((reductions[chunk] > 0) | anyway)
            chunk_fits = chunk_fits[accepted]
            indices = (np.cumsum(is_needed) - 1)[self.rows[chunk_fits]]
            self.parameters[:, chunk_fits], self.sse[chunk_fits] = (
                trial[:, accepted],
                sse[accepted],
            )
            self.gradient[chunk_fits] = gradient[accepted[:, None], indices]
            self.curvature[chunk_fits] = hessian[
                accepted[:, None, None], indices[:, :, None], indices[:, None]
            ]
        return reductions

    def start(self, fits: np.ndarray, parameters: np.ndarray) -> None:
        """Initialise the fits at ``parameters``, falling back to zero where they do not reduce the SSE."""
        rejected = fits[~(self.attempt(fits, parameters) > 0)]
        self.attempt(rejected, self.parameters[:, rejected], anyway=True)

    def _axes(self, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the eigenvalues and eigenvectors of each fit's Hessian, decomposed at its unpadded size."""
        identity = np.eye(self.rows.shape[1])
        sizes = self.sizes[fits]
        eigvals = np.ones((len(fits), len(identity)))
        eigvecs = np.tile(identity, (len(fits), 1, 1))
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            is_used = self.is_used[fits[group], :size]
            hessian = self.curvature[fits[group], :size, :size]
            if not is_used.all():
                hessian = np.where(
                    is_used[:, None] & is_used[:, :, None],
                    hessian,
                    identity[:size, :size],
                )
            eigvals[group, :size], eigvecs[group, :size, :size] = np.linalg.eigh(
                hessian
            )
        return eigvals, eigvecs

    def step(self, fits: np.ndarray, keep_at_bound: bool) -> np.ndarray:
        """Try one step per fit and return the active fits. A rejected step counts only if it hits the bound."""
        layout, (eigvals, eigvecs) = self.layout, self._axes(fits)
        grads = np.einsum(
            "nij,ni->nj", eigvecs, self.gradient[fits] * self.is_used[fits]
        )
        tolerance = 1e-12 * abs(eigvals).max(axis=1, keepdims=True)
        is_concave, newton = eigvals < -tolerance, grads / np.maximum(
            eigvals, tolerance + _EXACT_FIT_TOLERANCE
        )
        decrement = np.where(
            is_concave.any(axis=1), np.inf, np.einsum("nj,nj->n", grads, newton)
        )
        newton[is_concave] = np.copysign(np.inf, grads[is_concave])
        self.converged[fits] = (
            self.periods[fits] * decrement
            < _MIN_IMPROVEMENT * self.sse[fits] + _EXACT_FIT_TOLERANCE
        )

        active = np.flatnonzero(~self.converged[fits])
        fits, eigvals, eigvecs, grads, newton = (
            x[active] for x in (fits, eigvals, eigvecs, grads, newton)
        )
        if not len(fits):
            return fits
        current, rows, radius = (
            self.parameters.take(fits, 1),
            self.rows[fits],
            self.radius[fits, None],
        )
        # In the Hessian's eigenbasis, the optimal step within a box is the clipped Newton step.
        steps = -np.clip(newton, -radius, radius)
        delta = layout.scattered(
            rows, np.einsum("nij,nj->ni", eigvecs, steps) * self.is_used[fits]
        )
        hits_bound = ~layout.is_beyond(current, _NEAR_BOUND)
        near_bound = np.flatnonzero(hits_bound.any(axis=0))
        if len(near_bound):
            hits_bound[:, near_bound] &= ~layout.is_beyond(
                current[:, near_bound] + delta[:, near_bound], ROOT_BOUND
            )
            is_frozen = np.pad(hits_bound, ((0, len(self.variables)), (0, 0)))
            self.is_used[fits[near_bound]] &= ~is_frozen[
                layout.part[rows[near_bound]], near_bound[:, None]
            ]
        is_at_bound = hits_bound.any(axis=0)
        self.at_bound[fits] |= is_at_bound
        if not keep_at_bound:
            # A fit that ends at the bound is rejected regardless of its SSE, so skip evaluating it.
            interior = np.flatnonzero(~is_at_bound)
            fits, eigvals, grads, steps, radius = (
                x[interior] for x in (fits, eigvals, grads, steps, radius)
            )
            current = current.take(interior, 1)
            delta = delta.take(interior, 1)
            is_at_bound = is_at_bound[interior]
        layout.shorten(current, delta, ROOT_BOUND)
        reductions = self.attempt(fits, current + delta)
        predicted = -np.einsum("nj,nj->n", steps, 2 * grads + eigvals * steps)
        factors = np.select(
            [
                reductions > 0.7 * predicted,
                (reductions > 0.2 * predicted) | is_at_bound,
            ],
            [2, 1],
            0.3,
        )
        base_radius = np.where(factors < 1, abs(steps).max(axis=1), radius[:, 0])
        self.radius[fits] = np.minimum(factors * base_radius, _LARGEST_RADIUS)
        self.steps[fits] += (reductions > 0) | is_at_bound
        return fits[self.radius[fits] > _SMALLEST_RADIUS]


def fit_orders(
    series: Ragged,
    regressors: np.ndarray,
    orders: np.ndarray,
    moments: tuple[np.ndarray, np.ndarray],
    season: int,
    max_iterations: int,
    *,
    keep_at_bound: bool = False,
    sums: LaggedSums | None = None,
    owners: np.ndarray | None = None,
) -> FitResults:
    """Fit each series with its row of four ``orders``, initialised from its row of ``innovation_weights``.

    Each entry of ``regressors`` has the same layout as the series' columns; a dropped regressor's effect is NaN.
    A fit stops at the root bound unless ``keep_at_bound`` is set, when it continues with that polynomial frozen.
    With ``sums``, all fits are of that one long series, and series and regressors are given as its coordinates.
    ``owners`` gives the series index for each row of orders and moments, so several fits can share a series.
    """
    owners = np.arange(len(orders)) if owners is None else owners
    basis, transform = _orthonormalise(regressors)
    data = series.columns()
    scales = np.abs(data).max(axis=0, initial=1e-300)
    data /= scales
    total_ss, weights = _dot(data, data), _dot(basis, data)
    data -= np.einsum("ktn,kn->tn", basis, weights)
    norms = np.sqrt(_dot(data, data))
    norms *= norms**2 > _EXACT_FIT_TOLERANCE * total_ss
    has_regressor = basis.any(axis=1)[:, owners]
    layout = _ParameterLayout(orders, has_regressor.T, season)
    data /= np.where(norms > 0, norms, np.inf)
    if sums is None:
        optimiser = _TrustRegionOptimiser(
            layout, data, basis, owners, series.lengths[owners]
        )
    else:
        periods = np.full(len(orders), sums.periods)
        optimiser = _TrustRegionOptimiser(
            layout, sums.filters(data), sums.filters(basis), owners, periods, sums.weigh
        )

    optimiser.converged[:] = (norms[owners] == 0) | ~orders.any(axis=1)
    active = np.flatnonzero(~optimiser.converged)
    if len(active):
        optimiser.start(active, _initial_coefficients(layout, *moments)[:, active])
    while len(active := active[optimiser.steps[active] < max_iterations]):
        active = optimiser.step(active, keep_at_bound)

    if sums is not None:
        _, ma_decays, _, seasonal_ma_decays = layout.is_beyond(
            optimiser.parameters, _DECAY_FACTOR ** (1 / sums.lags)
        )
        optimiser.converged &= ma_decays & seasonal_ma_decays
    *polynomials, corrections = np.split(optimiser.parameters, layout.edges)
    transform, weights, norms, scales = (
        x[..., owners] for x in (transform, weights, norms, scales)
    )
    effects = np.einsum("kjn,kn->jn", transform, weights + corrections * norms) * scales
    effects = np.where(has_regressor, effects, np.nan)
    sse = optimiser.sse * (norms * scales) ** 2
    return FitResults(
        polynomials,
        effects,
        sse,
        optimiser.converged & ~optimiser.at_bound,
        optimiser.at_bound,
    )


def _as_structs(
    fits: FitResults, orders: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    """Build one struct per fit, adding the offset that was subtracted from its series back to the constant."""
    coefficient_arrays = {
        name: Ragged(
            sign * coefs.T[np.arange(len(coefs)) < order[:, None]], order
        ).to_arrow()
        for (name, sign), coefs, order in zip(
            POLYNOMIAL_SIGNS.items(), fits.polynomials, orders.T
        )
    }
    effects = pa.array(fits.effects[1:].T.ravel(), from_pandas=True)
    return structs(
        **coefficient_arrays,
        feature_effects=Ragged(
            effects, np.full(len(orders), len(fits.effects) - 1)
        ).to_arrow(),
        constant=np.nan_to_num(fits.effects[0]) + offsets,
        sse=fits.sse,
        converged=fits.converged,
        at_bound=fits.at_bound,
    )


def fit_candidates(
    season: int,
    feature_count: int,
    starting_lags: int,
    max_iterations: int,
    keep_at_bound: bool,
):
    """Return an Arrow UDF that fits every candidate model to a stationary series.

    The UDF takes the values, one array of the same length per feature, initial feature effects, and an array of
    ``[p, q, P, Q, 1 if there is a constant]``. The constant is the mean after removing the feature effects, or 0
    if there is none. A feature that is collinear with the constant and earlier features has a null effect.
    """

    @arrow_udf(_FITS_SCHEMA)
    def arma_fits(
        values: pa.Array, features: pa.Array, effects: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        series = Ragged.of(values)
        exog = Ragged.of(features.flatten())
        counts = candidates.value_lengths().to_numpy()
        series_indices = np.repeat(np.arange(len(values)), counts)
        orders, has_constant = np.split(
            Ragged.of(candidates.flatten()).values.reshape(
                -1, len(POLYNOMIAL_SIGNS) + 1
            ),
            [-1],
            axis=1,
        )
        initial_effects = Ragged.of(effects).values.reshape(len(values), feature_count)
        moments = innovation_weights(
            residual_lag_products(series, exog, initial_effects, starting_lags)
        )
        # Each series is preprocessed once for all its candidates with a constant, and once for all without.
        buffer_sizes = (
            2 * (2 + feature_count) * series.lengths + _VALUES_PER_FIT * counts.max()
        )
        chunks = list(
            map(
                Ragged(series_indices, counts).elements_of,
                chunks_by_length(buffer_sizes, _VALUES_PER_POOL),
            )
        )
        results = []
        for fits in chunks:
            unique_keys, key_indices = np.unique(
                2 * series_indices[fits] + has_constant[fits, 0], return_inverse=True
            )
            rows, constant_flags = np.divmod(unique_keys, 2)
            chunk_series = series.take(rows)
            # Subtract the first value so that a constant series is fitted exactly.
            offsets = chunk_series.values[chunk_series.starts] * constant_flags
            columns = [Ragged(chunk_series.each(constant_flags), chunk_series.lengths)]
            columns += [
                exog.take(rows * feature_count + i) for i in range(feature_count)
            ]
            fit_results = fit_orders(
                chunk_series.minus(offsets),
                np.array([column.columns() for column in columns]),
                orders[fits],
                tuple(moment[series_indices[fits]] for moment in moments),
                season,
                max_iterations,
                keep_at_bound=keep_at_bound,
                owners=key_indices,
            )
            results.append(_as_structs(fit_results, orders[fits], offsets[key_indices]))
        return Ragged(
            pa.concat_arrays(results).take(np.argsort(np.concatenate(chunks))), counts
        ).to_arrow()

    return arma_fits


def fit_candidates_from_sums(
    season: int, starting_lags: int, max_iterations: int, keep_at_bound: bool
):
    """Like ``fit_candidates``, but the UDF takes a summary struct of a long stationary series, and its candidates.

    The struct holds the ``centres``, ``products`` and ``ends`` of the features followed by the target (see
    ``operators.block_sums``), their number of ``periods``, and the initial ``feature_effects``.
    """

    def fit_record(
        record: pa.StructScalar, candidates: np.ndarray
    ) -> Iterator[pa.StructArray]:
        centres = record["centres"].values.to_numpy()
        ends = as_matrix(record["ends"])
        products = record["products"].values.to_numpy().reshape(len(ends), *ends.shape)
        sums = LaggedSums(products, ends, record["periods"].as_py())
        residual_weights = np.array(
            [0, *np.negative(record["feature_effects"].as_py()), 1]
        )
        moments = innovation_weights(
            (
                residual_weights
                @ products[..., : starting_lags + 1].T
                @ residual_weights
            )[None]
        )
        intercept, *features, target = sums.coordinates
        features = [
            feature + centre * intercept for feature, centre in zip(features, centres)
        ]
        for fits in chunks_by_length(
            np.full(len(candidates), sums.filter_length), POINTS_PER_CHUNK
        ):
            orders, has_constant, fit_count = (
                candidates[fits, :-1],
                candidates[fits, -1],
                len(fits),
            )
            offsets = centres[-1] * has_constant
            fit_results = fit_orders(
                Ragged(
                    (target + np.outer(centres[-1] - offsets, intercept)).ravel(),
                    np.full(fit_count, len(intercept)),
                ),
                np.array(
                    [
                        np.outer(intercept, has_constant),
                        *(np.outer(x, np.ones(fit_count)) for x in features),
                    ]
                ),
                orders,
                tuple(moment.repeat(fit_count, axis=0) for moment in moments),
                season,
                max_iterations,
                keep_at_bound=keep_at_bound,
                sums=sums,
            )
            yield _as_structs(fit_results, orders, offsets)

    @arrow_udf(_FITS_SCHEMA)
    def summed_arma_fits(records: pa.Array, candidates: pa.Array) -> pa.Array:
        results = [
            chunk
            for record, specs in zip(records, candidates)
            for chunk in fit_record(record, as_matrix(specs))
        ]
        return Ragged(
            pa.concat_arrays(results), candidates.value_lengths().to_numpy()
        ).to_arrow()

    return summed_arma_fits
