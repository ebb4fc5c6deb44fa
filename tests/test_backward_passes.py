import numpy as np
import pytest

from morrowcast.kernels import networks
from morrowcast.kernels.batches import Batch
from morrowcast.models import MQCNN, DeepAR, FeedForward, Task


@pytest.mark.parametrize(
    "model",
    [FeedForward(), DeepAR(num_layers=2), MQCNN()],
    ids=lambda model: model.label,
)
def test_first_layer_computes_weight_gradient_without_input_gradient(
    monkeypatch, model
):
    called_layers = []
    original_backward = networks.Dense.backward
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        networks.Dense,
        "backward",
        lambda layer, grad_output: called_layers.append(layer)
        or original_backward(layer, grad_output),
    )
    learner = model.learner(Task(3, season=3))
    ones = np.ones((4, 1))
    network, shape = learner.network(), learner.shape
    network.use(rng.normal(0, 0.2, len(network.starting_weights(0))))
    covariates = rng.random((4, shape.context + 3, shape.known_inputs))
    network.backward(
        network.forward(
            Batch(
                rng.random((4, shape.context)),
                rng.random((4, 3)),
                covariates,
                ones,
                ones,
            )
        )
    )
    assert network.layers[0].gradient.any() and network.layers[0] not in called_layers
