"""Map network outputs to a predictive distribution for each future period, and define the training losses.

``anchor`` is always the context's standardised seasonal mean, the baseline that the outputs adjust.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from statistics import NormalDist

import numpy as np

from morrowcast.kernels.batches import Batch

_DECILES = np.arange(1, 10) / 10
_MIN_SCALE = 0.05

# Takes one period's outputs per window and sample path, plus the period index, and draws one value for each.
Sampler = Callable[[np.ndarray, int], np.ndarray]


def _normal_scores(levels: Sequence[float]) -> np.ndarray:
    return np.array([NormalDist().inv_cdf(level) for level in levels])


class Gaussian:
    """Normal distribution with a location and a scale per period."""

    outputs = 2
    standard_quantiles = staticmethod(_normal_scores)

    @staticmethod
    def surprise(error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of a standardised error, up to a constant, and its derivative."""
        return error * error / 2, error

    @staticmethod
    def _parameters(
        outputs: np.ndarray, anchor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            anchor + outputs[..., 0],
            np.exp(np.minimum(outputs[..., 1], 5)) + _MIN_SCALE,
        )

    def loss(
        self, outputs: np.ndarray, anchor: np.ndarray, batch: Batch
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss, and the gradient of the summed loss with respect to each output."""
        location, scale = self._parameters(outputs, anchor)
        error = (batch.standardise(batch.future) - location) / scale
        nll, error_grad = self.surprise(error)
        grads = np.stack(
            [-error_grad / scale, (1 - error_grad * error) * (1 - _MIN_SCALE / scale)],
            axis=-1,
        )
        return np.mean(nll + np.log(scale)), grads

    def summarise(
        self, outputs, anchor, batch: Batch, levels: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each period's mean and its quantiles at ``levels``."""
        location, scale = self._parameters(outputs, anchor)
        mean = batch.centre + batch.spread * location
        return mean, mean[..., None] + (batch.spread * scale)[
            ..., None
        ] * self.standard_quantiles(levels)

    def sampler(self, batch: Batch, seeds: np.ndarray) -> Sampler:
        """Return a stratified sampler. Evenly spaced quantiles, shuffled per window, keep 100 paths accurate."""
        rngs = [np.random.default_rng(seed) for seed in seeds]

        @cache
        def get_innovations(path_count: int) -> np.ndarray:
            quantiles = np.tile(
                self.standard_quantiles((np.arange(path_count) + 0.5) / path_count),
                (batch.anchor.shape[1], 1),
            )
            return np.stack([rng.permuted(quantiles, axis=1) for rng in rngs], axis=1)

        def sample(outputs: np.ndarray, period: int) -> np.ndarray:
            location, scale = self._parameters(outputs, batch.anchor[:, period, None])
            return batch.centre + batch.spread * (
                location + scale * get_innovations(outputs.shape[1])[period]
            )

        return sample


class StudentT(Gaussian):
    """Heavy-tailed Student's t distribution with four degrees of freedom, chosen for its closed-form quantiles."""

    @staticmethod
    def standard_quantiles(levels: Sequence[float]) -> np.ndarray:
        levels = np.asarray(levels)
        root = np.sqrt(4 * levels * (1 - levels))
        return (
            2 * np.sign(levels - 0.5) * np.sqrt(np.cos(np.arccos(root) / 3) / root - 1)
        )

    @staticmethod
    def surprise(error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return 2.5 * np.log1p(error * error / 4), 5 * error / (4 + error * error)


def _log_gamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate log-gamma and its derivative (digamma) using Stirling's series at ``x + 3``."""
    z = x + 3
    value = (
        (z - 0.5) * np.log(z)
        - z
        + np.log(2 * np.pi) / 2
        + 1 / (12 * z)
        - np.log(x * (x + 1) * (x + 2))
    )
    return value, np.log(z) - 0.5 / z - 1 / (12 * z * z) - 1 / x - 1 / (x + 1) - 1 / (
        x + 2
    )


class NegativeBinomial:
    """Count distribution with a mean and a shape per period. Quantiles are estimated by sampling."""

    outputs = 2
    summarise = None

    @staticmethod
    def _parameters(
        outputs: np.ndarray, anchor: np.ndarray, batch: Batch
    ) -> tuple[np.ndarray, np.ndarray]:
        # The outputs are log multipliers of a baseline that stays positive even where the seasonal mean is 0.
        factors = np.exp(np.clip(outputs, -10, 10), dtype=float)
        return (batch.centre + 0.8 * batch.spread * anchor + 0.01) * factors[
            ..., 0
        ], 10 * factors[..., 1]

    def loss(
        self, outputs: np.ndarray, anchor: np.ndarray, batch: Batch
    ) -> tuple[float, np.ndarray]:
        (mean, shape), count = self._parameters(outputs, anchor, batch), batch.future
        (lgamma_sum, digamma_sum), (lgamma_shape, digamma_shape) = _log_gamma(
            count + shape
        ), _log_gamma(shape)
        neg_log_p = np.log1p(mean / shape)
        nll = (
            lgamma_shape
            + _log_gamma(count + 1)[0]
            - lgamma_sum
            + shape * neg_log_p
            + count * np.log1p(shape / mean)
        )
        error = (mean - count) / (mean + shape)
        grads = np.stack(
            [shape * error, shape * (digamma_shape - digamma_sum + neg_log_p - error)],
            axis=-1,
        )
        return nll.mean(), grads.astype(outputs.dtype)

    def sampler(self, batch: Batch, seeds: np.ndarray) -> Sampler:
        """Return a sampler with one RNG per window, so a window's samples do not depend on other windows."""
        rngs = [np.random.default_rng(seed) for seed in seeds]

        def sample(outputs: np.ndarray, period: int) -> np.ndarray:
            mean, shape = self._parameters(
                outputs, batch.anchor[:, period, None], batch
            )
            windows = zip(rngs, shape, mean / shape)
            return np.array(
                [
                    rng.poisson(scale * rng.standard_gamma(alpha))
                    for rng, alpha, scale in windows
                ],
                float,
            )

        return sample


class Deciles:
    """Nine quantiles per period, learned directly with the pinball loss."""

    outputs = len(_DECILES)
    _START = _normal_scores(_DECILES).astype(np.float32)

    def loss(
        self, outputs: np.ndarray, anchor: np.ndarray, batch: Batch
    ) -> tuple[float, np.ndarray]:
        error = (
            outputs
            + self._START
            + (anchor - batch.standardise(batch.future))[..., None]
        )
        grads = (error > 0) - _DECILES.astype(outputs.dtype)
        return np.mean(grads * error) * self.outputs, grads

    def summarise(
        self, outputs, anchor, batch: Batch, levels: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        standardised = np.sort(outputs + self._START + anchor[..., None], axis=-1)
        deciles = batch.centre[..., None] + batch.spread[..., None] * standardised
        return (
            deciles.mean(axis=-1),
            deciles[..., [list(_DECILES).index(level) for level in levels]],
        )
