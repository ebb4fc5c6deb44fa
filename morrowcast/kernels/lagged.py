"""Sums of lagged products, aggregated over a series' blocks and used in place of the raw series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.fft import irfft, rfft
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.ragged import Ragged

_ROUNDING_TOLERANCE = 1e-13


def block_products():
    """Return an Arrow UDF computing a block's partial sums from its equal-length variables, overlap and lag count.

    The result is ordered by variable ``a``, variable ``b`` and lag from 0. Each entry sums ``a[t] * b[t - lag]``
    over the block's periods ``t``, excluding the overlap.
    """

    def sum_lagged_products(
        variables: np.ndarray, overlap: int, lags: int
    ) -> np.ndarray:
        fft_size = 1 << (variables.shape[1] + lags).bit_length()
        masked = variables * (np.arange(variables.shape[1]) >= overlap)
        return irfft(
            rfft(masked, fft_size)[:, None] * rfft(variables, fft_size).conj(), fft_size
        )[..., :lags].ravel()

    @arrow_udf("array<double>")
    def partial_products(
        variables: pa.Array, overlaps: pa.Array, lags: pa.Array
    ) -> pa.Array:
        blocks = zip(map(as_matrix, variables), overlaps.to_pylist(), lags.to_pylist())
        return pa.array(
            [sum_lagged_products(*block) for block in blocks], pa.list_(pa.float64())
        )

    return partial_products


def as_matrix(lists: pa.ListScalar) -> np.ndarray:
    return Ragged.of(lists.values).values.reshape(len(lists), -1)


def factorise_gram(gram: np.ndarray) -> np.ndarray:
    """Return a factor ``R``, with one row per variable, such that ``R @ R.T`` equals the ``gram`` matrix."""
    norms = np.sqrt(np.einsum("...ii->...i", gram))[..., None]
    safe_norms = np.where(norms > 0, norms, 1)
    eigvals, eigvecs = np.linalg.eigh(gram / safe_norms / safe_norms.swapaxes(-1, -2))
    return (
        norms
        * eigvecs
        * np.sqrt(np.where(eigvals > _ROUNDING_TOLERANCE, eigvals, 0))[..., None, :]
    )


class LaggedSums:
    """Summary statistics of long variables: their sums of lagged ``products`` and one trailing value per lag.

    These are sufficient to compute inner products for any linear *filter*: a weighted sum of the variables at those
    lags. Filters are expressed in an orthonormal basis of the variables, ordered by basis vector and then by lag.
    Each variable equals its row of ``coordinates`` times that basis.
    """

    def __init__(self, products: np.ndarray, ends: np.ndarray, periods: int) -> None:
        self.periods = periods
        self.lags = products.shape[-1]
        factor = factorise_gram(products[..., 0])
        self.coordinates = factor[:, factor.any(axis=0)]
        norms = np.linalg.norm(factor, axis=1)
        norms[norms == 0] = 1
        transform = np.linalg.pinv(self.coordinates / norms[:, None]) / norms
        basis_products = np.einsum(
            "ai,ijl,bj->abl", transform, products, transform, optimize=True
        )
        one_sided = rfft(basis_products, 2 * self.lags)
        self._spectrum = (
            one_sided.swapaxes(0, 1) + one_sided.conj() - basis_products[..., :1]
        )
        self._ends = rfft(transform @ ends, 2 * self.lags)

    @property
    def filter_length(self) -> int:
        return self.coordinates.shape[1] * self.lags

    def filters(self, coordinates: np.ndarray) -> np.ndarray:
        """Convert columns of coordinates into the zero-lag filters that reproduce those variables."""
        filters = np.zeros(
            (*coordinates.shape[:-2], self.filter_length, coordinates.shape[-1])
        )
        filters[..., :: self.lags, :] = coordinates
        return filters

    def weigh(self, filters: np.ndarray) -> np.ndarray:
        """Weight filters along the last axis, so that ``a @ weigh(b)`` is the inner product of their outputs.

        The sums alone would include the convolution tail past the end of the series, so that tail is subtracted.
        """
        spectra = rfft(
            filters.reshape(*filters.shape[:-1], -1, self.lags), 2 * self.lags
        )
        tail = irfft((spectra * self._ends).sum(axis=-2, keepdims=True))
        tail[..., : self.lags] = 0
        weighted = np.einsum(
            "abw,...bw->...aw", self._spectrum, spectra
        ) - self._ends.conj() * rfft(tail)
        return irfft(weighted)[..., : self.lags].reshape(filters.shape)
