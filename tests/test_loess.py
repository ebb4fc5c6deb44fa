import numpy as np
import pytest

from morrowcast.kernels import loess
from morrowcast.kernels.ragged import Ragged


@pytest.mark.parametrize("degree", [0, 1])
@pytest.mark.parametrize("window", [3, 13, 41])
def test_moving_sum_smoother_matches_explicit_weighted_fits(window, degree):
    rng = np.random.default_rng(0)
    series = Ragged(rng.normal(size=700), np.array([500, 10, 190]))
    robustness_weights = rng.random(700) * (rng.random(700) < 0.7)
    robustness_weights[100:200] = 0
    args = (
        series.each(series.starts),
        series.each(series.lengths),
        series.places,
        window,
        degree,
        robustness_weights,
    )
    expected = loess._weighted_fits(*args)(series.values)
    assert loess._build_smoother(*args)(series.values) == pytest.approx(
        expected, abs=1e-10
    )


def test_long_series_uses_explicit_weights_only_at_boundaries(monkeypatch):
    point_counts = []
    original_fn = loess._weighted_fits
    length = 5_000
    monkeypatch.setattr(
        loess,
        "_weighted_fits",
        lambda *args: point_counts.append(len(args[0])) or original_fn(*args),
    )
    loess._build_smoother(
        np.zeros(length, int),
        np.full(length, length),
        np.arange(length),
        41,
        1,
        np.ones(length),
    )
    assert point_counts == [40]
