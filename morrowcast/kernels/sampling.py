"""Random sampling from each series' history."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from morrowcast.kernels.ragged import Ragged, nested_lists


def sample_from_history(horizon: int, n_samples: int):
    """Return a UDF that draws ``n_samples`` samples per future period, given values, a cycle, a rate and a seed.

    Candidates lie a whole number of cycles before the period, and their weights grow by ``exp(rate)`` per
    period. The weights form a geometric series, so inverse transform sampling has a closed form.
    """

    @arrow_udf("array<array<double>>")
    def draw_samples(
        values: pa.Array, cycles: pa.Array, rates: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        series = Ragged.of(values)
        samples = np.empty((len(values), horizon, n_samples))
        params = zip(series.starts, series.lengths, cycles.to_numpy(), rates.to_numpy())
        for out, seed, (start, length, cycle, rate) in zip(
            samples, seeds.to_numpy().view(np.uint64), params
        ):
            phase = (length + np.arange(horizon)[:, None]) % cycle
            n_candidates = -((phase - length) // cycle)
            growth = rate * cycle
            uniform = np.random.default_rng(seed).random(out.shape)
            indices = (
                np.log1p(uniform * np.expm1(growth * n_candidates)) / growth
                if growth
                else uniform * n_candidates
            )
            out[:] = series.values[
                start
                + phase
                + cycle * np.minimum(indices.astype(int), n_candidates - 1)
            ]
        return nested_lists(samples)

    return draw_samples
