"""Vectorised kernels that fit one small regression per series, in batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.lagged import factorise_gram
from morrowcast.kernels.ragged import Ragged, chunks_by_length, nested_lists, structs

_POINTS_PER_CHUNK = 100_000
_RIDGE_PENALTY = 1e-5
_ZERO_TOLERANCE = 1e-10
_SINGULARITY_TOLERANCE = 1e-9
_OCSB_FITS_SCHEMA = (
    "array<struct<lags: long, variance: double, statistic: double, varies: boolean>>"
)


def _rows(series: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return one right-aligned row per series, and each value's index in its series (negative for padding)."""
    values = series.columns().T
    return values, np.arange(-values.shape[1], 0) + series.lengths[:, None]


def _fit_feature_effects(targets: Ragged, features: Ragged, season: int) -> np.ndarray:
    target, indices = _rows(targets)
    regressors = np.concatenate(
        [
            _rows(features)[0].reshape(len(target), -1, target.shape[1]),
            indices[:, None],
        ],
        axis=1,
    )
    is_observed = indices[:, None] >= 0
    ranges = np.ptp(
        np.where(is_observed, regressors, regressors[..., -1:]), axis=2, keepdims=True
    )
    ranges[ranges == 0] = np.inf
    columns = np.concatenate([regressors / ranges, target[:, None]], axis=1)
    for phase in range(season):
        phase_values = columns[..., phase::season]
        phase_values -= phase_values.mean(
            axis=2, where=is_observed[..., phase::season], keepdims=True
        )
    return _ridge_effects(
        (columns * is_observed) @ columns.swapaxes(1, 2), ranges, targets.lengths
    )


def _ridge_effects(
    gram: np.ndarray, ranges: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Solve for the feature coefficients from the Gram matrix of range-scaled features, scaled trend and target."""
    ridge = _RIDGE_PENALTY * periods[:, None, None] * np.eye(ranges.shape[1])
    return (np.linalg.solve(gram[:, :-1, :-1] + ridge, gram[:, :-1, -1:]) / ranges)[
        :, :-1, 0
    ]


def feature_effects(season: int, feature_count: int):
    """Return a UDF that fits one coefficient per feature from a record's target and feature values.

    The regression controls for seasonality and a linear trend, so neither is attributed to the features.
    Constant features get a zero coefficient, and a small ridge penalty spreads the effect across collinear ones.
    """

    @arrow_udf("array<double>")
    def linear_effects(target_values: pa.Array, feature_values: pa.Array) -> pa.Array:
        targets = Ragged.of(target_values)
        effects = np.empty((len(target_values), feature_count))
        for rows in chunks_by_length(targets.lengths, _POINTS_PER_CHUNK):
            chunk_targets = targets.take(rows)
            features = Ragged.of(feature_values.take(rows).flatten())
            history_lengths = np.repeat(chunk_targets.lengths, feature_count)
            past_features = Ragged(
                features.values[features.places < features.each(history_lengths)],
                history_lengths,
            )
            effects[rows] = _fit_feature_effects(chunk_targets, past_features, season)
        return nested_lists(effects)

    return linear_effects


def feature_effects_from_sums():
    """Like ``feature_effects``, but from the Gram matrix of the seasonally demeaned features, trend and target."""

    @arrow_udf("array<double>")
    def effects_from_gram(
        grams: pa.Array, ranges: pa.Array, periods: pa.Array
    ) -> pa.Array:
        scales = np.column_stack(
            [Ragged.of(ranges).values.reshape(len(periods), -1), np.ones(len(periods))]
        )[..., None]
        scales[scales == 0] = np.inf
        scaled = (
            Ragged.of(grams).values.reshape(*scales.shape[:2], -1)
            / scales
            / scales.swapaxes(1, 2)
        )
        return nested_lists(_ridge_effects(scaled, scales[:, :-1], periods.to_numpy()))

    return effects_from_gram


def _solve_least_squares(responses: np.ndarray, regressors: np.ndarray) -> np.ndarray:
    """Solve least squares for arrays shaped (series, variable, period). Regressors may be collinear or zero."""
    gram = regressors @ regressors.swapaxes(1, 2)
    return (
        responses
        @ regressors.swapaxes(1, 2)
        @ np.linalg.pinv(gram, 1e-13, hermitian=True)
    )


def _ocsb_variables(values: np.ndarray, season: int, max_lags: int) -> np.ndarray:
    """Return the double, first and seasonal differences at every lag, shaped (series, variable, period)."""
    first_diff = values - np.roll(values, 1, axis=1)
    seasonal_diff = values - np.roll(values, season, axis=1)
    terms = (
        (seasonal_diff - np.roll(seasonal_diff, 1, axis=1), 0),
        (first_diff, season),
        (seasonal_diff, 1),
    )
    return np.stack(
        [
            np.roll(diff, offset + lag, axis=1)
            for diff, offset in terms
            for lag in range(max_lags + 1)
        ],
        1,
    )


def _ocsb_fit(variables: np.ndarray, n_obs: np.ndarray, lags: int) -> np.ndarray:
    """Return the residual variance, t-statistic and whether the tested regressor varies, using only inner products."""
    double_diff, first_diff, seasonal_diff = (
        group[:, : lags + 1] for group in np.split(variables, 3, axis=1)
    )
    response, lagged_response = np.split(double_diff, [1], axis=1)
    whitening = np.insert(
        -_solve_least_squares(response, lagged_response), 0, 1, axis=2
    )
    tested = whitening @ first_diff
    # Partial out the other regressors to reduce the problem to a univariate regression.
    pair = np.hstack([tested, response])
    controls = np.hstack([lagged_response, whitening @ seasonal_diff])
    pair -= _solve_least_squares(pair, controls) @ controls
    (sxx, sxy), (_, syy) = (pair @ pair.swapaxes(1, 2)).T
    tolerance = _ZERO_TOLERANCE * (tested**2).sum(axis=(1, 2))
    with np.errstate(divide="ignore", invalid="ignore"):
        sse = syy - np.where(sxx > tolerance, sxy * sxy / sxx, 0)
        statistic = sxy / np.sqrt(sxx * sse / (n_obs - lags - 2))
    statistic[np.minimum(sxx, sse) <= tolerance] = np.nan
    return np.stack([sse / n_obs, statistic, sxx > tolerance])


def _as_ocsb_fits(fits: np.ndarray, lag_orders: Sequence[int]) -> pa.Array:
    """Convert results shaped (field, series, lag order) to one Arrow list of structs per series."""
    variance, statistic, varies = fits.reshape(3, -1)
    lags = np.tile(lag_orders, fits.shape[1])
    statistic = np.ma.masked_invalid(statistic)
    results = structs(
        lags=lags, variance=variance, statistic=statistic, varies=varies == 1
    )
    return Ragged(results, np.full(fits.shape[1], len(lag_orders))).to_arrow()


def ocsb_fits(season: int, lag_orders: Sequence[int], min_length: int):
    """Return a UDF that fits the OCSB seasonal unit-root regression to a series once per lag order.

    ``statistic`` is null if the fit is exact or if the tested regressor has no variation (``varies`` is false),
    which includes any series shorter than ``min_length``.
    """

    @arrow_udf(_OCSB_FITS_SCHEMA)
    def fit_ocsb(values: pa.Array) -> pa.Array:
        series = Ragged.of(values)
        fits = np.full((3, len(values), len(lag_orders)), np.nan)
        testable = np.flatnonzero(series.lengths >= min_length)
        for chunk in chunks_by_length(series.lengths[testable], _POINTS_PER_CHUNK):
            rows, indices = _rows(series.take(testable[chunk]))
            # Scale by a power of two to prevent overflow when squaring, without adding rounding error.
            rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
            is_valid = indices > season + max(lag_orders)
            variables = (
                _ocsb_variables(rows, season, max(lag_orders)) * is_valid[:, None]
            )
            for index, lags in enumerate(lag_orders):
                fits[:, testable[chunk], index] = _ocsb_fit(
                    variables, is_valid.sum(axis=1), lags
                )
        return _as_ocsb_fits(fits, lag_orders)

    return fit_ocsb


def ocsb_sums(season: int, max_lags: int):
    """Return a UDF that computes a block's partial OCSB Gram matrix from its values and overlap."""

    def compute_gram(values: np.ndarray, overlap: int) -> np.ndarray:
        variables = _ocsb_variables(values[None], season, max_lags)[
            0, :, max(overlap, season + max_lags + 1) :
        ]
        return (variables @ variables.T).ravel()

    @arrow_udf("array<double>")
    def partial_ocsb_sums(values: pa.Array, overlaps: pa.Array) -> pa.Array:
        blocks = zip(values, overlaps.to_pylist())
        return pa.array(
            [
                compute_gram(block.values.to_numpy(), overlap)
                for block, overlap in blocks
            ],
            pa.list_(pa.float64()),
        )

    return partial_ocsb_sums


def ocsb_fits_from_sums(season: int, lag_orders: Sequence[int]):
    """Like ``ocsb_fits``, but from a series' aggregated ``ocsb_sums`` and its length."""

    @arrow_udf(_OCSB_FITS_SCHEMA)
    def fit_ocsb_from_gram(grams: pa.Array, lengths: pa.Array) -> pa.Array:
        variables = factorise_gram(
            Ragged.of(grams).values.reshape(len(grams), 3 * (max(lag_orders) + 1), -1)
        )
        n_obs = lengths.to_numpy() - season - max(lag_orders) - 1
        return _as_ocsb_fits(
            np.stack([_ocsb_fit(variables, n_obs, lags) for lags in lag_orders], -1),
            lag_orders,
        )

    return fit_ocsb_from_gram


def _fourier_terms(indices: np.ndarray, season: int) -> np.ndarray:
    """Return the cosine and sine terms of every seasonal frequency at each time index."""
    angles = (
        2 * np.pi * np.outer(indices % season, np.arange(1, season // 2 + 1)) / season
    )
    return np.hstack([np.cos(angles), np.sin(angles)])[:, : season - 1]


def _compute_canova_hansen(
    residuals: Ragged, lags: np.ndarray, season: int
) -> np.ndarray:
    """Compute the Canova-Hansen statistic for each series.

    With Bartlett weights, the long-run covariance is that of moving sums, which are differences of cumulative sums.
    """
    values = np.pad(residuals.columns().T, ((0, 0), (1, lags.max())))
    scales = np.abs(values).max(axis=1, initial=1e-100)
    fourier = _fourier_terms(np.arange(values.shape[1]), season)
    cumulative = np.cumsum((values / scales[:, None])[..., None] * fourier, axis=1)
    lag_indices = np.maximum(np.arange(values.shape[1]) - lags[:, None] - 1, 0)
    moving = cumulative - np.take_along_axis(cumulative, lag_indices[..., None], axis=1)
    eigvals, eigvecs = np.linalg.eigh(
        moving.swapaxes(1, 2) @ moving / (residuals.lengths * (lags + 1))[:, None, None]
    )
    eigvals[
        eigvals[:, 0] < _SINGULARITY_TOLERANCE * np.maximum(eigvals[:, -1], scales**-2)
    ] = np.nan
    projected = cumulative[:, : values.shape[1] - lags.max()] @ eigvecs
    return ((projected**2).sum(axis=1) / eigvals).sum(axis=1) / residuals.lengths**2


def canova_hansen_statistics(season: int):
    """Return a UDF that computes the Canova-Hansen statistic from a seasonally demeaned series and a lag count."""

    @arrow_udf("double")
    def canova_hansen(values: pa.Array, lags: pa.Array) -> pa.Array:
        series = Ragged.of(values)
        statistics = np.full(len(values), np.nan)
        testable = np.flatnonzero(series.lengths)
        for chunk in chunks_by_length(
            series.lengths[testable] * season, _POINTS_PER_CHUNK
        ):
            rows = testable[chunk]
            statistics[rows] = _compute_canova_hansen(
                series.take(rows), lags.to_numpy()[rows], season
            )
        return pa.array(statistics, from_pandas=True)

    return canova_hansen


def canova_hansen_sums(season: int):
    """Return a UDF that computes a block's partial Gram matrices of the Canova-Hansen cumulative and moving sums.

    It takes the block's residuals, the per-phase totals of all preceding residuals, and a struct of
    ``first_index``, ``overlap``, ``lags`` and ``is_last``. The moving sums of the last block extend past its end.
    """
    fourier = _fourier_terms(np.arange(season), season)

    def compute_grams(
        residuals: np.ndarray,
        prior_totals: np.ndarray,
        first_index: int,
        overlap: int,
        lags: int,
        is_last: bool,
    ):
        terms = (
            residuals[:, None]
            * fourier[(first_index + np.arange(len(residuals))) % season]
        )
        totals = np.pad(terms, ((lags + 1, lags * is_last), (0, 0))).cumsum(axis=0)
        moving = (totals[lags + 1 :] - totals[: -lags - 1])[overlap:]
        cumulative = (
            totals[lags + 1 :][overlap : len(residuals)]
            - totals[lags + overlap]
            + prior_totals @ fourier
        )
        return np.stack([cumulative.T @ cumulative, moving.T @ moving]).ravel()

    @arrow_udf("array<double>")
    def partial_canova_hansen_sums(
        residuals: pa.Array, prior_totals: pa.Array, metadata: pa.Array
    ) -> pa.Array:
        blocks = zip(residuals, prior_totals, metadata.to_pylist())
        partials = [
            compute_grams(block.values.to_numpy(), totals.values.to_numpy(), **meta)
            for block, totals, meta in blocks
        ]
        return pa.array(partials, pa.list_(pa.float64()))

    return partial_canova_hansen_sums


def canova_hansen_from_sums(season: int):
    """Like ``canova_hansen_statistics``, but from a series' aggregated ``canova_hansen_sums``, length and lag count."""

    @arrow_udf("double")
    def canova_hansen_from_grams(
        grams: pa.Array, lengths: pa.Array, lags: pa.Array
    ) -> pa.Array:
        cumulative, moving = (
            Ragged.of(grams)
            .values.reshape(len(grams), 2, season - 1, season - 1)
            .swapaxes(0, 1)
        )
        periods = lengths.to_numpy().astype(float)
        eigvals, eigvecs = np.linalg.eigh(
            moving / (periods * (lags.to_numpy() + 1))[:, None, None]
        )
        eigvals[
            eigvals[:, 0] < _SINGULARITY_TOLERANCE * np.maximum(eigvals[:, -1], 1)
        ] = np.nan
        projected = (eigvecs * (cumulative @ eigvecs)).sum(axis=1)
        return pa.array(
            (projected / eigvals).sum(axis=1) / periods**2, from_pandas=True
        )

    return canova_hansen_from_grams
