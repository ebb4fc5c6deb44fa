import numpy as np

from morrowcast.kernels import distributions
from morrowcast.kernels.batches import Batch


def test_sampler_computes_quantiles_once_and_permutes_them_per_window(monkeypatch):
    calls = []
    quantile_fn = distributions.Gaussian.standard_quantiles
    seeds = np.array([5, 6])
    distribution = distributions.Gaussian()
    quantiles = quantile_fn((np.arange(100) + 0.5) / 100)
    monkeypatch.setattr(
        distribution,
        "standard_quantiles",
        lambda levels: calls.append(levels) or quantile_fn(levels),
    )
    batch = Batch(
        np.zeros((2, 4)),
        np.zeros((2, 0)),
        np.zeros((2, 7, 1)),
        np.zeros((2, 1)),
        np.ones((2, 1)),
    )
    sampler = distribution.sampler(batch, seeds)
    rngs = [np.random.default_rng(seed) for seed in seeds]
    for period in range(3):
        expected = [1.05 * rng.permutation(quantiles) for rng in rngs]
        np.testing.assert_array_equal(sampler(np.zeros((2, 100, 2)), period), expected)
    assert len(calls) == 1
