"""Test helpers for simulating long time series and splitting them into blocks."""

from itertools import pairwise

import numpy as np

from morrowcast.operators.frames import derive
from tests.builders import make_df


def simulate_arma(
    rng: np.random.Generator, size: int, ar: float, ma: float, lag: int = 1
) -> np.ndarray:
    innovations = rng.normal(size=size)
    values = innovations.copy()
    for t in range(lag, size):
        values[t] += ar * values[t - lag] + ma * innovations[t - lag]
    return values


def make_blocks(
    spark,
    series_by_shop: dict,
    overlap: int,
    features: dict | None = None,
    first_size: int = 3,
):
    """Split each series into 400-period blocks, after an initial block that differencing may consume entirely."""
    rows = []
    for shop, values in series_by_shop.items():
        for start, end in pairwise(
            [0, *range(first_size, len(values), 400), len(values)]
        ):
            first_index = max(start - overlap, 0)
            feature_values = [
                feature[first_index:end] for feature in (features or {}).get(shop, [])
            ]
            rows.append(
                (
                    {"shop": shop},
                    list(map(float, values[first_index:end])),
                    feature_values,
                    first_index,
                    start - first_index,
                    len(values),
                )
            )
    schema = (
        "series struct<shop: string>, target_values array<double>, feature_values array<array<double>>, "
        "first_index long, overlap int, series_length long"
    )
    return derive(
        make_df(spark, schema, rows).repartition(3), target_name="'sold'", cut="0"
    )
