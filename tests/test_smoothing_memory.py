import tracemalloc

import numpy as np
import pyarrow as pa

from morrowcast.kernels.ragged import nested_lists
from morrowcast.kernels.smoothing import block_transfers


def test_smoothing_peak_memory_does_not_grow_with_batch_size(spark):
    peak_bytes, output_prefixes = [], []
    for batch_size in (500, 2_000):
        blocks = nested_lists(np.random.default_rng(0).normal(size=(batch_size, 1_024)))
        candidates = pa.array([[[0.2, 0.05]]] * batch_size)
        tracemalloc.start()
        try:
            output_prefixes.append(block_transfers().func(blocks, candidates)[:500])
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert (
        output_prefixes[0] == output_prefixes[1] and peak_bytes[1] < 1.2 * peak_bytes[0]
    )
