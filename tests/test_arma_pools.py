import numpy as np
import pytest

from morrowcast.kernels import arma_fit
from morrowcast.kernels.arma import compute_residuals
from tests.builders import fit_arma_locally, make_weekly_series


@pytest.mark.parametrize("periods", [3, 10, 60])
@pytest.mark.parametrize(
    "orders", [(2, 2, 2, 2), (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (1, 0, 0, 1)]
)
def test_gradient_and_hessian_match_finite_differences(orders, periods):
    rng = np.random.default_rng(0)
    layout = arma_fit._ParameterLayout(np.array([orders]), np.ones((1, 2), bool), 7)
    data = rng.normal(size=(periods, 1))
    regressors = rng.normal(size=(periods, 2))
    param_indices = np.arange(len(layout.part))

    def compute_derivatives(parameters: np.ndarray) -> list[np.ndarray]:
        *polynomials, weights = np.split(parameters[:, None], layout.edges)
        noise = data + regressors @ weights
        outputs = arma_fit._derivatives(
            layout,
            None,
            param_indices,
            polynomials,
            np.hstack([noise, regressors])[..., None],
        )
        assert outputs[0][0] == pytest.approx(
            (compute_residuals(noise, polynomials, 7) ** 2).sum()
        )
        return [output[0] for output in outputs]

    parameters = rng.uniform(-0.3, 0.3, len(param_indices))
    _, gradient, hessian = compute_derivatives(parameters)
    for i, step in enumerate(1e-6 * np.eye(len(param_indices))):
        forward = compute_derivatives(parameters + step)
        backward = compute_derivatives(parameters - step)
        assert gradient[i] == pytest.approx((forward[0] - backward[0]) / 4e-6, abs=1e-6)
        assert hessian[i] == pytest.approx((forward[1] - backward[1]) / 2e-6, abs=1e-6)


def test_long_series_does_not_inflate_cost_of_short_series_in_same_batch(monkeypatch):
    rng = np.random.default_rng(1)
    input_sizes = []
    original_divide = arma_fit.divide
    series = [make_weekly_series(rng, length) for length in [40_000, *[60] * 30]]

    def spy_divide(values: np.ndarray, *args, **kwargs) -> np.ndarray:
        input_sizes.append(values.size)
        return original_divide(values, *args, **kwargs)

    def fit_and_measure_cost(batch: list[np.ndarray]) -> tuple[np.ndarray, int]:
        input_sizes.clear()
        return fit_arma_locally(
            batch, np.tile([1, 1, 1, 0, 1], (len(batch), 1)), 7, max_iterations=3
        ).sse, sum(input_sizes)

    monkeypatch.setattr(arma_fit, "divide", spy_divide)
    (combined_sse, combined_cost), (long_sse, long_cost), (short_sse, short_cost) = map(
        fit_and_measure_cost, (series, series[:1], series[1:])
    )
    assert combined_sse == pytest.approx([*long_sse, *short_sse], rel=1e-9)
    assert combined_cost <= 1.5 * (long_cost + short_cost)
