import numpy as np
import pytest

from morrowcast.operators.stationarity import kpss_test
from tests.builders import collect_by_shop, make_model_inputs


def test_kpss_applies_bartlett_weights_without_per_lag_passes(spark):
    rng = np.random.default_rng(0)
    series = {
        str(length): rng.normal(size=length).cumsum() for length in (2, 3, 50, 20_000)
    }
    kpss_df = kpss_test(
        make_model_inputs(spark, series | {"constant": [0.1] * 9, "empty": []}),
        "target_values",
    )
    results = collect_by_shop(kpss_df)
    for shop, values in series.items():
        centred, lags = values - values.mean(), max(
            int(4 * (len(values) / 100) ** 0.25), 1
        )
        weighted_terms = [
            2 * (1 - lag / (lags + 1)) * centred[lag:] @ centred[:-lag]
            for lag in range(1, lags + 1)
        ]
        expected = (centred.cumsum() ** 2).sum() / (
            len(values) * (centred @ centred + sum(weighted_terms))
        )
        assert results[shop].kpss_statistic == pytest.approx(expected, rel=1e-10)
    assert (
        results["constant"].kpss_statistic is None
        and results["empty"].kpss_statistic is None
    )
    assert (
        "sequence(0, _lags" not in kpss_df._jdf.queryExecution().analyzed().toString()
    )
