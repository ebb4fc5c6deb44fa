import numpy as np
import pytest

from morrowcast.kernels import networks
from morrowcast.kernels.batches import Batch, WindowShape


@pytest.mark.parametrize("kind", networks.CELLS)
def test_backprop_stack_and_concatenate_calls_do_not_grow_with_context_length(
    monkeypatch, kind
):
    calls, call_counts = [], []

    def make_spy(func):
        return lambda *args, **kwargs: calls.append(func) or func(*args, **kwargs)

    for name in ("stack", "concatenate"):
        monkeypatch.setattr(np, name, make_spy(getattr(np, name)))
    for context_length in (5, 50):
        shape = WindowShape(context_length, 1, 1, 1, 0)
        ones = np.ones((2, 1))
        network = networks.RecurrentNetwork(shape, 2, [4], kind, 0)
        network.use(network.starting_weights(0))
        batch = Batch(
            np.ones((2, context_length)),
            ones,
            np.ones((2, context_length + 1, shape.known_inputs)),
            ones,
            ones,
        )
        calls.clear()
        network.backward(network.forward(batch))
        call_counts.append(len(calls))
    assert call_counts[0] == call_counts[1]
