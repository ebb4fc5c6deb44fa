"""Blockwise medians, robust STL and multiplicative trends must match the whole-series results."""

from dataclasses import replace

import numpy as np
import pytest
from morrowcast.kernels.loess import LoessSettings
from morrowcast.models import Task
from morrowcast.models.seasonal_trend import TrendSmoothing
from morrowcast.operators.block_sums import block_medians
from morrowcast.operators.blocks import trim_halos
from morrowcast.operators.decomposition import loess_decomposition
from morrowcast.operators.frames import derive
from morrowcast.operators.robust_loess import robust_decomposition, seasonal_outliers
from morrowcast.operators.scan import chain_runs
from morrowcast.runtime import run_concurrently
from tests.builders import collect_by_shop, make_df, make_model_inputs
from tests.long_series import make_blocks
from tests.plain import reference_multiplicative_smoothing, reference_stl

LOESS = LoessSettings(7, 9, 15, 9, seasonal_degree=0, inner_passes=1, robust_passes=2)


def make_spiky_series(rng: np.random.Generator, size: int) -> np.ndarray:
    """Generate a slow random walk with weekly seasonality and a spike every 97 periods."""
    t = np.arange(size)
    return (
        200
        + 3 * (t % 7)
        + 0.1 * rng.normal(size=size).cumsum()
        + rng.normal(size=size)
        + 60 * (t % 97 == 40)
    )


def concat_component_blocks(decomposed_df, component: str) -> dict[str, list]:
    values_by_shop = {}
    for block in (
        trim_halos(derive(decomposed_df, target_values=component), LOESS.halo)
        .orderBy("first_index")
        .collect()
    ):
        values_by_shop.setdefault(block.series.shop, []).extend(block.target_values)
    return values_by_shop


def test_blockwise_medians_are_exact(spark):
    rng = np.random.default_rng(50)
    shops = {
        str(size): rng.lognormal(size=size)
        for size in (1, 2, 3, 404, 5_000, 5_002, 9_999, 120_000)
    }
    shops |= {
        "ties": rng.integers(3, size=3_000),
        "flat": np.zeros(900),
        "two halves": np.repeat([1, 9], 6_000),
    }
    actual = collect_by_shop(
        block_medians(
            derive(make_blocks(spark, shops, 50), period_count="series_length"),
            "target_values",
        )
    )
    assert {shop: row.median for shop, row in actual.items()} == {
        shop: np.median(values) for shop, values in shops.items()
    }


def test_blockwise_robust_stl_matches_reference_and_is_reproducible_from_stored_medians(
    spark,
):
    rng = np.random.default_rng(51)
    shops = {
        str(size): make_spiky_series(rng, size)
        for size in (30, 2 * LOESS.halo, 2 * LOESS.halo + 1, 1_300)
    }
    decomposed_df = robust_decomposition(
        make_blocks(spark, shops, 2 * LOESS.halo), LOESS
    )
    rerun_df = loess_decomposition(decomposed_df.drop("trend", "seasonal"), LOESS)
    trend = concat_component_blocks(decomposed_df, "trend")
    seasonal = concat_component_blocks(decomposed_df, "seasonal")
    rerun_seasonal = concat_component_blocks(rerun_df, "seasonal")
    for shop, values in shops.items():
        assert np.array([trend[shop], seasonal[shop]]) == pytest.approx(
            np.array(reference_stl(values, LOESS)), abs=1e-7
        )
        assert rerun_seasonal[shop] == pytest.approx(seasonal[shop], abs=1e-9)


def test_seasonal_outliers_match_reference_stl(spark):
    values = make_spiky_series(np.random.default_rng(52), 1_000)
    t = np.arange(900)
    shops = {
        "spiky": values,
        "repeating": 0.1 * (t % 7),
        "zero": 0 * t,
        "short": [1, 1, 1, 500, 1],
    }
    outliers = (
        seasonal_outliers(make_blocks(spark, shops, 2 * LOESS.halo), LOESS)
        .orderBy("place")
        .collect()
    )
    expected = np.sum(reference_stl(values, LOESS), axis=0)
    outlier_indices = np.flatnonzero(
        np.abs(values - expected) > 6 * np.median(np.abs(values - expected))
    )
    assert [(row.series.shop, row.place, row.value) for row in outliers] == [
        ("spiky", i, values[i]) for i in outlier_indices
    ]
    assert [row.expected for row in outliers] == pytest.approx(
        expected[outlier_indices]
    )
    assert set(range(40, 1_000, 97)) <= set(outlier_indices)


@pytest.mark.parametrize("damped", [False, True])
def test_blockwise_multiplicative_trend_matches_serial_recursion(spark, damped):
    rng = np.random.default_rng(53)
    size = 4_500
    model = TrendSmoothing("mul", damped)
    task = Task(3)
    rates = 0.002 + 1e-4 * rng.normal(size=size).cumsum()
    shops = {
        "growing": np.exp(rates.cumsum() + 0.01 * rng.normal(size=size)),
        "level": np.append(50, 50 + rng.normal(size=size)),
        "flat": np.full(size, 3.0),
        "short": 1.05 ** np.arange(20),
    }
    input_dfs = make_model_inputs(spark, shops), make_blocks(spark, shops, model.run_in)
    whole, blockwise = run_concurrently(
        spark,
        [
            lambda df=input_df: collect_by_shop(model.fit(df, task))
            for input_df in input_dfs
        ],
    )
    assert blockwise["level"].alpha == 0 < blockwise["growing"].beta
    for shop, fit in blockwise.items():
        assert (fit.alpha, fit.beta, fit.damping) == (
            whole[shop].alpha,
            whole[shop].beta,
            whole[shop].damping,
        )
        expected = reference_multiplicative_smoothing(
            shops[shop], fit.alpha, fit.beta, fit.damping
        )
        assert (fit.final_level, fit.final_slope, fit.sse) == pytest.approx(
            expected, rel=1e-9
        )


def test_chain_runs_flags_state_mismatch_between_consecutive_blocks(spark):
    entry_states = {
        "joined": (5, 1.1),
        "level": (5.001, 1.1),
        "slope": (5, 1),
        "overflowed": (float("nan"), 1.1),
    }
    rows = [
        row
        for name, state in entry_states.items()
        for row in ((name, 0, 1, 1, 5, 1.1, 2), (name, 9, *state, 7, 1, 3))
    ]
    state_schema = "entry_level double, entry_slope double, final_level double, final_slope double, sse double"
    actual = chain_runs(
        make_df(spark, f"name string, start long, {state_schema}", rows), ["name"]
    ).collect()
    assert {name: rest for name, *rest in actual} == {
        name: [7, 1, 5, name != "joined"] for name in entry_states
    }
