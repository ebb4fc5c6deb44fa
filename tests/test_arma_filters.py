import numpy as np
import pytest

from morrowcast.kernels import arma


def reference_quotient(
    series: np.ndarray, coefficients: np.ndarray, lag: int
) -> np.ndarray:
    quotient = series.copy()
    for t in range(len(series)):
        for power, coefficient in enumerate(coefficients[: t // lag], 1):
            quotient[t] -= coefficient * quotient[t - power * lag]
    return quotient


@pytest.mark.parametrize("count", [1, 40, 300])
@pytest.mark.parametrize("lag", [1, 7])
def test_batched_division_matches_reference_recursion(count, lag):
    rng = np.random.default_rng(0)
    inputs = list(rng.normal(size=(3, 100, count)))
    coefficients = rng.uniform(-0.3, 0.3, (4, count))
    coefficients[-1] = 0
    expected = np.array(
        [reference_quotient(series, coefficients, lag) for series in inputs]
    )
    assert np.abs(arma.divide_each(inputs, coefficients, lag) - expected).max() < 1e-12
    assert np.abs(arma.divide(inputs[0], coefficients, lag) - expected[0]).max() < 1e-12


def test_divide_stops_multiply_passes_once_steps_are_wide_enough(monkeypatch):
    calls, original_multiply = [], arma.multiply
    monkeypatch.setattr(
        arma, "multiply", lambda *args: calls.append(args) or original_multiply(*args)
    )
    arma.divide(np.ones((700, 100)), np.full((1, 100), -0.99), 1)
    assert len(calls) == 2
