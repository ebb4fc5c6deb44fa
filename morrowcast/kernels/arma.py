"""Filter and forecast series with multiplicative seasonal ARMA models. See ``arma_fit`` for estimation.

Series are stored as matrix columns, zero-padded before their first observation. A lag polynomial
``1 + c1 B + c2 B^2 + ...`` is stored as a coefficient matrix, also with one column per series.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.ragged import Ragged, chunks_by_length, nested_lists, structs

# Signs that convert each lag polynomial's terms to conventional ARMA coefficients.
POLYNOMIAL_SIGNS = {"ar": -1, "ma": 1, "seasonal_ar": -1, "seasonal_ma": 1}
POINTS_PER_CHUNK = 200_000
# Below this many values per recursion step, loop overhead dominates the arithmetic.
_NARROW_STEP_THRESHOLD = 256


def _trim_zero_terms(terms: np.ndarray) -> np.ndarray:
    """Drop trailing terms that are zero for every series and return a contiguous array."""
    while len(terms) and not terms[-1].any():
        terms = terms[:-1]
    return np.ascontiguousarray(terms)


def multiply(series: np.ndarray, terms: np.ndarray, lag: int) -> np.ndarray:
    terms = _trim_zero_terms(terms)
    if not len(terms):
        return series
    product = np.empty_like(series)
    product[:lag] = 0
    np.multiply(terms[0], series[:-lag], out=product[lag:])
    product += series
    for power, term in enumerate(terms[1:], 2):
        product[power * lag :] += term * series[: -power * lag]
    return product


def _double_lag(
    series: np.ndarray, terms: np.ndarray, lag: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Double the lag using 1 / c(B) = c(-B) / (c(B) c(-B)), where the new divisor has only even powers."""
    reflected_terms = terms.copy()
    product = np.zeros((2 * len(terms), terms.shape[1]))
    reflected_terms[::2] *= -1
    product[: len(terms)] = terms + reflected_terms
    for power, term in enumerate(reflected_terms, 1):
        product[power : power + len(terms)] += term * terms
    return multiply(series, reflected_terms, lag), product[1::2], 2 * lag


def divide(
    series: np.ndarray, terms: np.ndarray, lag: int, *, overwrite: bool = False
) -> np.ndarray:
    """Divide each series by its lag polynomial.

    The recursion processes ``lag`` periods per step, so the lag is first doubled until steps vectorise efficiently.
    """
    terms = _trim_zero_terms(terms)
    num_series = series.shape[1]
    while lag < len(series) and (np.abs(terms) > 1e-18).any():
        if lag * num_series >= _NARROW_STEP_THRESHOLD:
            return _divide_recursively(
                np.ascontiguousarray(series) if overwrite else series.copy(), terms, lag
            )
        (series, terms, lag), overwrite = _double_lag(series, terms, lag), True
    return series


def _divide_recursively(
    quotient: np.ndarray, terms: np.ndarray, lag: int
) -> np.ndarray:
    tail_start = len(quotient) - len(quotient) % lag
    block_size = lag * quotient.shape[1]
    blocks = list(quotient[:tail_start].reshape(-1, block_size))
    tiled_terms = list(enumerate(np.tile(terms, lag), 1))
    buffer = np.empty(block_size)
    np_multiply = np.multiply
    np_subtract = np.subtract
    for index, block in enumerate(blocks):
        for power, term in tiled_terms:
            if power <= index:
                np_subtract(
                    block, np_multiply(term, blocks[index - power], buffer), block
                )
    for power, term in enumerate(terms[: len(blocks)], 1):
        quotient[tail_start:] -= (
            term * quotient[tail_start - power * lag : -power * lag]
        )
    return quotient


def divide_each(matrices: list[np.ndarray], terms: np.ndarray, lag: int) -> np.ndarray:
    """Divide several matrices by the same polynomial, interleaving their periods to share one recursion."""
    interleaved = np.empty((len(matrices[0]), len(matrices), matrices[0].shape[1]))
    np.stack(matrices, axis=1, out=interleaved)
    quotients = divide(
        interleaved.reshape(-1, interleaved.shape[2]),
        terms,
        lag * len(matrices),
        overwrite=True,
    )
    return quotients.reshape(interleaved.shape).swapaxes(0, 1)


def roots_outside_radius(terms: np.ndarray, radius: float) -> np.ndarray:
    """Check whether each polynomial's roots all lie outside ``radius``, using the step-down recursion."""
    terms, all_outside = _trim_zero_terms(terms), np.ones(terms.shape[1:], bool)
    terms = (terms.T * radius ** np.arange(1, len(terms) + 1)).T
    while len(terms):
        all_outside &= np.abs(terms[-1]) < 1
        reflection = np.where(all_outside, terms[-1], 0)
        terms = (terms[:-1] - reflection * terms[:-1][::-1]) / (1 - reflection**2)
    return all_outside


def compute_residuals(
    series: np.ndarray, polynomials: list[np.ndarray], season: int
) -> np.ndarray:
    """Return the one-step-ahead prediction errors."""
    ar, ma, seasonal_ar, seasonal_ma = polynomials
    inverse_filtered = divide(divide(series, ma, 1), seasonal_ma, season)
    return multiply(multiply(inverse_filtered, ar, 1), seasonal_ar, season)


def _extract_polynomials(model: pa.StructArray) -> list[np.ndarray]:
    return [
        sign * Ragged.of(model.field(name)).columns(align_ends=False)
        for name, sign in POLYNOMIAL_SIGNS.items()
    ]


def _differencing_coefficients(orders: np.ndarray) -> np.ndarray:
    """Return the coefficients of ``(1 - B) ** orders``, excluding the leading 1."""
    powers = np.arange(1, orders.max() + 1)[:, None]
    return np.rint(np.cumprod((powers - 1 - orders) / powers, axis=0))


def _compute_forecast(
    series: Ragged, model: pa.StructArray, season: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast means and the impulse response over the horizon."""
    ar, ma, seasonal_ar, seasonal_ma = polynomials = _extract_polynomials(model)
    d = model.field("differences").to_numpy()
    seasonal_d = model.field("seasonal_differences").to_numpy()
    mean = model.field("constant").to_numpy()
    differencing = _differencing_coefficients(d)
    seasonal_differencing = _differencing_coefficients(seasonal_d)

    def apply_arma_filter(shocks: np.ndarray) -> np.ndarray:
        return divide(
            divide(multiply(multiply(shocks, ma, 1), seasonal_ma, season), ar, 1),
            seasonal_ar,
            season,
        )

    def integrate(differenced: np.ndarray) -> np.ndarray:
        return divide(
            divide(differenced, differencing, 1), seasonal_differencing, season
        )[-horizon:].T

    differenced = multiply(
        multiply(series.columns(), differencing, 1), seasonal_differencing, season
    )
    valid_mask = (
        np.arange(len(differenced))[:, None]
        >= len(differenced) - series.lengths + d + season * seasonal_d
    )
    residuals = compute_residuals(
        (differenced - mean) * valid_mask, polynomials, season
    )
    differenced_forecast = (
        apply_arma_filter(np.pad(residuals, ((0, horizon), (0, 0))))[-horizon:] + mean
    )
    impulse = np.pad(np.ones((1, len(mean))), ((0, horizon - 1), (0, 0)))
    return integrate(np.concatenate([differenced, differenced_forecast])), integrate(
        apply_arma_filter(impulse)
    )


def forecast_arma(season: int, horizon: int):
    """Return an Arrow UDF that computes the forecast ``mean`` and ``deviation`` from values and a fitted model."""

    @arrow_udf("mean array<double>, deviation array<double>")
    def arima_path(values: pa.Array, model: pa.Array) -> pa.Array:
        series = Ragged.of(values)
        mean, impulse_response = np.empty((2, len(values), horizon))
        for rows in chunks_by_length(series.lengths, POINTS_PER_CHUNK):
            mean[rows], impulse_response[rows] = _compute_forecast(
                series.take(rows), model.take(rows), season, horizon
            )
        variance = model.field("variance").to_numpy()[:, None] * np.cumsum(
            impulse_response**2, axis=1
        )
        return structs(
            mean=nested_lists(mean), deviation=nested_lists(np.sqrt(variance))
        )

    return arima_path
