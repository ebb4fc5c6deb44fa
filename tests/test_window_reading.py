import numpy as np
import pyarrow as pa
import pytest

from morrowcast.kernels.batches import Windows, WindowShape, read_windows


def test_windows_are_zero_copy_and_batch_reads_match_single_reads():
    rng = np.random.default_rng(0)
    lengths = [9, 2, 9, 4, 9]
    shape = WindowShape(9, 2, 3, 1, 2)
    table = pa.table(
        {
            "context_values": [rng.random(length) for length in lengths],
            "target_values": rng.random((5, 2)).tolist(),
            "feature_values": [
                rng.random((2, length + 2)).tolist() for length in lengths
            ],
            "scale": [0.5] * 5,
            "next_position": [-4, 2, 10, 4, 33],
        }
    )
    windows = Windows(table, shape)
    row_indices = np.array([4, 1, 1, 0, 3])
    assert np.shares_memory(
        windows.context.values, table["context_values"].chunk(0).values.to_numpy()
    )
    batch = windows.read(row_indices, np.float64)
    for position, row_index in enumerate(row_indices):
        for actual, expected in zip(
            batch.take([position]),
            read_windows(table.slice(row_index, 1), shape, np.float64),
        ):
            assert actual == pytest.approx(expected, abs=1e-12)
        angles = (
            2
            * np.pi
            * (table["next_position"][row_index].as_py() + np.arange(-9, 2))
            / 3
        )
        assert batch.known[position, :, 4] == pytest.approx(np.sin(angles), abs=1e-12)
