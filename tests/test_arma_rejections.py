import numpy as np

from morrowcast.kernels import arma_fit
from tests.builders import fit_arma_locally


def test_fit_at_root_bound_is_not_reevaluated(monkeypatch):
    rng = np.random.default_rng(0)
    at_bound_counts = []
    original_attempt = arma_fit._TrustRegionOptimiser.attempt

    def spy_attempt(optimiser, fits: np.ndarray, *args, **kwargs) -> np.ndarray:
        at_bound_counts.append(optimiser.at_bound[fits].sum())
        return original_attempt(optimiser, fits, *args, **kwargs)

    monkeypatch.setattr(arma_fit._TrustRegionOptimiser, "attempt", spy_attempt)
    over_differenced = list(np.diff(rng.normal(size=(40, 50))))
    fits = fit_arma_locally(over_differenced, np.tile([1, 1, 0, 0, 1], (40, 1)), 1)
    assert fits.at_bound.any() and (fits.converged == ~fits.at_bound).all()
    assert not any(at_bound_counts)
