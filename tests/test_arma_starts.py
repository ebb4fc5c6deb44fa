import numpy as np
import pytest

from morrowcast.kernels.arma_fit import residual_lag_products
from morrowcast.kernels.ragged import Ragged


@pytest.mark.parametrize("feature_count", [0, 2])
def test_lag_products_are_computed_from_regression_residuals(feature_count):
    rng = np.random.default_rng(0)
    lengths = np.array([30, 1, 4, 90])
    series = [rng.normal(50, 3, length) for length in lengths]
    coefficients = rng.normal(size=(4, feature_count))
    features = [rng.normal(size=(feature_count, length)) for length in lengths]
    ragged_features = Ragged(
        np.concatenate(features, axis=None), lengths.repeat(feature_count)
    )
    actual = residual_lag_products(
        Ragged(np.concatenate(series), lengths), ragged_features, coefficients, 6
    )
    for products, values, series_features, series_coefficients in zip(
        actual, series, features, coefficients
    ):
        residuals = values - series_coefficients @ series_features
        centred = residuals - residuals.mean()
        assert products == pytest.approx(np.correlate(np.pad(centred, (0, 6)), centred))


def test_constant_series_has_zero_lag_products():
    series = Ragged(np.full(30, 0.1), np.array([30]))
    no_features = Ragged(np.empty(0), np.empty(0))
    assert not residual_lag_products(series, no_features, np.empty((1, 0)), 6).any()
