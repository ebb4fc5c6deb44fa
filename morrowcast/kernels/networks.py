"""Forward and backward passes of four small forecasting networks.

Every network maps a ``Batch`` to ``num_outputs`` values per future period, and keeps all its weights
in one flat vector, so that Spark can store and average them as an array column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from morrowcast.kernels.batches import Batch, WindowShape

_DECODER_WIDTH = 32
# A cell's arrays are so small that converting a Python scalar costs more than the arithmetic itself.
_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)


@lru_cache(32)
def _constant_array(
    value: int, shape: int | tuple[int, ...], precision: np.dtype
) -> np.ndarray:
    """Return a cached constant array, which callers must not modify.

    ``np.maximum`` is much faster on two arrays than on an array and a scalar.
    """
    return np.full(shape, value, precision)


class Dense:
    """A fully connected layer over the last axis, with optional ReLU. The last row of weights is the bias."""

    def __init__(self, num_inputs: int, num_outputs: int, use_relu: bool) -> None:
        self.shape = (num_inputs + 1, num_outputs)
        self.rectified = use_relu

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        self.seen = inputs.reshape(-1, inputs.shape[-1])
        self.result = self.seen @ self.weights[:-1]
        self.result += self.weights[-1]
        if self.rectified:
            np.maximum(
                self.result,
                _constant_array(0, self.result.shape, self.result.dtype),
                out=self.result,
            )
        return self.result.reshape(*inputs.shape[:-1], -1)

    def learn(self, grad_output: np.ndarray) -> np.ndarray:
        """Set the weight gradient from the output gradient, and return the pre-activation gradient."""
        grad = grad_output.reshape(len(self.seen), -1)
        if self.rectified:
            grad = grad * (self.result > 0).astype(grad.dtype)
        np.matmul(self.seen.T, grad, out=self.gradient[:-1])
        np.matmul(
            _constant_array(1, len(grad), grad.dtype), grad, out=self.gradient[-1]
        )
        return grad

    def backward(self, grad_output: np.ndarray) -> np.ndarray:
        """Like ``learn``, but return the gradient with respect to the layer's input."""
        return (self.learn(grad_output) @ self.weights[:-1].T).reshape(
            *grad_output.shape[:-1], -1
        )


class Network:
    """A context encoder, defined by subclasses, followed by dense decoder layers."""

    # Random generator for dropout, set only during training.
    noise: np.random.Generator | None = None

    def __init__(self) -> None:
        self.layers: list[Dense] = []

    def dense(self, num_inputs: int, num_outputs: int, use_relu: bool = True) -> Dense:
        self.layers.append(Dense(num_inputs, num_outputs, use_relu))
        return self.layers[-1]

    def add_decoder(self, *widths: int) -> None:
        self.decoder = [self.dense(*dims) for dims in pairwise(widths[:-1])] + [
            self.dense(*widths[-2:], False)
        ]

    def starting_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights, with the last layer zeroed so training starts from the seasonal mean."""
        rng = np.random.default_rng(seed)
        layer_weights = [
            rng.normal(0, layer.shape[0] ** -0.5, layer.shape).ravel()
            for layer in self.layers
        ]
        return np.concatenate([*layer_weights[:-1], 0 * layer_weights[-1]])

    def use(self, weights: np.ndarray) -> np.ndarray:
        """Bind the layers to views of ``weights``, and return the gradient vector that ``backward`` fills."""
        gradient = np.zeros_like(weights)
        ends = np.cumsum([np.prod(layer.shape) for layer in self.layers])
        for layer, layer_weights, layer_grad in zip(
            self.layers, np.split(weights, ends), np.split(gradient, ends)
        ):
            layer.weights, layer.gradient = layer_weights.reshape(
                layer.shape
            ), layer_grad.reshape(layer.shape)
        return gradient

    def decode(self, encoded: np.ndarray, covariates: np.ndarray) -> np.ndarray:
        self.encoded_width = encoded.shape[-1]
        activations = np.concatenate([encoded, covariates], axis=-1)
        for layer in self.decoder:
            activations = layer.forward(activations)
        return activations

    def decode_backward(self, grad: np.ndarray) -> np.ndarray:
        for layer in reversed(self.decoder):
            grad = layer.backward(grad)
        return grad[..., : self.encoded_width]


def _past_steps(batch: Batch) -> np.ndarray:
    return np.concatenate([batch.past[..., None], batch.known_past], axis=-1)


class FeedForwardNetwork(Network):
    """A multilayer perceptron that predicts the whole horizon at once from the context values alone."""

    def __init__(
        self, shape: WindowShape, num_outputs: int, widths: Sequence[int]
    ) -> None:
        super().__init__()
        self.outputs = num_outputs
        self.add_decoder(2 * shape.context + 3, *widths, shape.horizon * num_outputs)

    def forward(self, batch: Batch) -> np.ndarray:
        return self.decode(batch.past, batch.context_summary).reshape(
            len(batch.past), -1, self.outputs
        )

    def backward(self, grad: np.ndarray) -> None:
        grad = grad.reshape(len(grad), -1)
        for layer in reversed(self.decoder[1:]):
            grad = layer.backward(grad)
        self.decoder[0].learn(grad)


class _GatedCell:
    """A recurrent cell whose single update gate interpolates between the previous state and a candidate."""

    parts, memories, activations, adds_inputs = 2, 1, 2, True

    @staticmethod
    def step(
        x_proj: np.ndarray,
        h_proj: np.ndarray,
        state: np.ndarray,
        next_state: np.ndarray,
        acts: np.ndarray,
    ):
        np.tanh(np.add(x_proj, h_proj, acts), acts)
        hidden = state[0]
        next_hidden = np.add(acts[0], _ONE, next_state[0])
        next_hidden *= _HALF
        next_hidden *= acts[1] - hidden
        next_hidden += hidden

    @staticmethod
    def undoing(states: np.ndarray, acts: np.ndarray) -> Callable:
        (update, candidate), partials = acts.swapaxes(0, 1).copy(), np.empty_like(acts)
        partials[:, 0], partials[:, 1] = candidate - states[:-1, 0], update + 1
        partials *= 0.5
        tanh_deriv = 1 - acts**2
        forget_gate = (1 - update) * 0.5

        def backward_step(
            t: int,
            grad_state: np.ndarray,
            grad_x_proj: np.ndarray,
            grad_h_proj: np.ndarray,
        ) -> None:
            grad = partials[t]
            grad *= grad_state
            grad *= tanh_deriv[t]
            grad_x_proj[...] = grad
            grad_state *= forget_gate[t]

        return backward_step


class _GruCell:
    """A GRU cell, whose reset gate scales the state's contribution to the candidate (Cho et al., 2014)."""

    parts, memories, activations, adds_inputs = 3, 1, 4, False

    @staticmethod
    def step(
        x_proj: np.ndarray,
        h_proj: np.ndarray,
        state: np.ndarray,
        next_state: np.ndarray,
        acts: np.ndarray,
    ):
        acts[:3] = h_proj
        gates, hidden = acts[:2], state[0]
        np.multiply(np.tanh(x_proj[:2] + gates) + 1, 0.5, out=gates)
        candidate = np.tanh(x_proj[2] + acts[1] * acts[2], out=acts[3])
        np.add(hidden, acts[0] * (candidate - hidden), out=next_state[0])

    @staticmethod
    def undoing(states: np.ndarray, acts: np.ndarray) -> Callable:
        update_gate, reset_gate, candidate_h_proj, candidate = acts.swapaxes(0, 1)
        tanh_deriv = 1 - candidate**2
        state_delta = candidate - states[:-1, 0]
        doubled_gates = 2 * acts[:, :2]
        one_minus_gates = 1 - acts[:, :2]
        grad_gates = np.empty_like(acts[0, :2])

        def backward_step(
            t: int,
            grad_state: np.ndarray,
            grad_x_proj: np.ndarray,
            grad_h_proj: np.ndarray,
        ) -> None:
            grad_hidden = grad_state[0]
            grad_x_proj[2] = grad_preactivation = (
                grad_hidden * update_gate[t] * tanh_deriv[t]
            )
            grad_h_proj[2] = grad_preactivation * reset_gate[t]
            np.multiply(grad_hidden, state_delta[t], out=grad_gates[0])
            np.multiply(grad_preactivation, candidate_h_proj[t], out=grad_gates[1])
            grad_x_proj[:2] = grad_h_proj[:2] = (
                grad_gates * doubled_gates[t] * one_minus_gates[t]
            )
            grad_hidden *= one_minus_gates[t, 0]

        return backward_step


class _LstmCell:
    """An LSTM cell with input, forget and output gates (Hochreiter and Schmidhuber, 1997).

    Its state holds the hidden state followed by the cell state.
    """

    parts, memories, activations, adds_inputs = 4, 2, 4, True

    @staticmethod
    def step(
        x_proj: np.ndarray,
        h_proj: np.ndarray,
        state: np.ndarray,
        next_state: np.ndarray,
        acts: np.ndarray,
    ):
        np.tanh(np.add(x_proj, h_proj, out=acts), out=acts)
        input_gate, forget_gate, output_gate = (acts[:3] + 1) * 0.5
        next_state[1] = forget_gate * state[1] + input_gate * acts[3]
        next_state[0] = output_gate * np.tanh(next_state[1])

    @staticmethod
    def undoing(states: np.ndarray, acts: np.ndarray) -> Callable:
        (input_gate, forget_gate, output_gate), tanh_c = (
            acts[:, :3].swapaxes(0, 1) + 1
        ) * 0.5, np.tanh(states[1:, 1])
        partials = (
            np.stack([acts[:, 3], states[:-1, 1], tanh_c, 2 * input_gate], axis=1) * 0.5
        )
        tanh_deriv = 1 - acts**2
        tanh_c_deriv = 1 - tanh_c**2

        def backward_step(
            t: int,
            grad_state: np.ndarray,
            grad_x_proj: np.ndarray,
            grad_h_proj: np.ndarray,
        ) -> None:
            grad_cell = grad_state[1] + grad_state[0] * output_gate[t] * tanh_c_deriv[t]
            grad_x_proj[:] = (
                np.array([grad_cell, grad_cell, grad_state[0], grad_cell])
                * partials[t]
                * tanh_deriv[t]
            )
            grad_state[0], grad_state[1] = 0, grad_cell * forget_gate[t]

        return backward_step


# Each cell type declares its number of projection blocks (``parts``), state vectors (``memories``) and cached
# ``activations``. ``step`` takes the input and recurrent projections (``x_proj``, ``h_proj``) and writes the next
# state and the activations in place. ``undoing`` takes the states and activations of all periods and returns the
# backward step, which propagates the state gradient back one period in place and writes the projections' gradients.
# Those two gradients share one array if the cell only sums the projections (``adds_inputs``).
CELLS = {"gated": _GatedCell, "gru": _GruCell, "lstm": _LstmCell}


class _RecurrentLayer:
    """A recurrent layer. Its output is the hidden state, the first of its state vectors."""

    def __init__(
        self, network: Network, kind: str, num_inputs: int, width: int
    ) -> None:
        self.kind, self.width = CELLS[kind], width
        self.entry, self.loop = (
            network.dense(size, self.kind.parts * width, False)
            for size in (num_inputs, width)
        )

    def _parts(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(*values.shape[:-1], -1, self.width).swapaxes(-3, -2)

    def forward(
        self, inputs: np.ndarray, initial_state: np.ndarray | int
    ) -> np.ndarray:
        """Return the hidden state after each period. Each block of each period is contiguous in memory for speed."""
        (periods, batch_size), kind = inputs.shape[:2], self.kind
        input_weights = self._parts(self.entry.weights)
        recurrent_weights = self._parts(self.loop.weights[:-1])
        self.states = np.empty(
            (periods + 1, kind.memories, batch_size, self.width), inputs.dtype
        )
        self.active = np.empty(
            (periods, kind.activations, batch_size, self.width), inputs.dtype
        )
        self.states[0], h_proj = initial_state, np.empty(
            (kind.parts, batch_size, self.width), inputs.dtype
        )
        self.entry.seen = inputs.reshape(-1, inputs.shape[-1])
        x_projs = (
            self.entry.seen.reshape(periods, 1, batch_size, -1) @ input_weights[:, :-1]
        )
        x_projs += input_weights[:, -1:].repeat(batch_size, axis=1)
        for x_proj, (state, next_state), acts in zip(
            x_projs, pairwise(self.states), self.active
        ):
            kind.step(
                x_proj,
                np.matmul(state[0], recurrent_weights, h_proj),
                state,
                next_state,
                acts,
            )
        return self.states[1:, 0]

    def backward(self, grad_output: np.ndarray) -> np.ndarray:
        """Set the recurrent weight gradient, and return the gradient with respect to the ``entry`` layer's output."""
        grad_state = np.zeros_like(self.states[0])
        backward_step = self.kind.undoing(self.states, self.active)
        grad_x_proj = np.empty(
            (*grad_output.shape[:2], self.loop.shape[1]), grad_output.dtype
        )
        grad_h_proj = (
            grad_x_proj if self.kind.adds_inputs else np.empty_like(grad_x_proj)
        )
        grad_x_blocks = self._parts(grad_x_proj)
        grad_h_blocks = self._parts(grad_h_proj)
        grad_hidden = grad_state[0]
        recurrent_weights = self.loop.weights[:-1].T
        for t in reversed(range(len(grad_output))):
            grad_hidden += grad_output[t]
            backward_step(t, grad_state, grad_x_blocks[t], grad_h_blocks[t])
            grad_hidden += grad_h_proj[t].dot(recurrent_weights)
        self.loop.gradient[:-1] = self.states[:-1, 0].reshape(
            -1, self.width
        ).T @ grad_h_proj.reshape(-1, grad_h_proj.shape[-1])
        return grad_x_proj


class RecurrentNetwork(Network):
    """An autoregressive RNN over the whole context, fed the previous value at each period (Salinas et al., 2020)."""

    def __init__(
        self,
        shape: WindowShape,
        num_outputs: int,
        widths: Sequence[int],
        kind: str,
        dropout: float,
    ) -> None:
        super().__init__()
        self.dropout = dropout
        self.cells = [
            _RecurrentLayer(self, kind, *dims)
            for dims in pairwise([shape.known_inputs + 1, *widths])
        ]
        self.add_decoder(widths[-1] + shape.known_inputs, _DECODER_WIDTH, num_outputs)

    def read(
        self, values: np.ndarray, covariates: np.ndarray, states: Sequence | None = None
    ) -> np.ndarray:
        """Return the top layer's output for each period, and store each layer's final state in ``last_states``.

        Values are arcsinh-transformed so that the cells remain stable on outliers of any size.
        """
        sequence = np.empty(
            (*values.T.shape, 1 + covariates.shape[-1]), covariates.dtype
        )
        sequence[..., 1:], sequence[..., 0] = covariates.swapaxes(0, 1), np.arcsinh(
            values.T
        )
        for index, cell in enumerate(self.cells):
            sequence, cell.kept = (
                cell.forward(sequence, 0 if states is None else states[index]),
                1,
            )
            if self.dropout and self.noise is not None:
                cell.kept = (
                    self.noise.random(sequence.shape) >= self.dropout
                ) / sequence.dtype.type(1 - self.dropout)
                sequence = sequence * cell.kept
        self.last_states = [cell.states[-1] for cell in self.cells]
        return sequence.swapaxes(0, 1)

    def forward(self, batch: Batch) -> np.ndarray:
        values = np.concatenate([batch.past, batch.standardise(batch.future)], axis=1)
        self.warm_up = batch.past.shape[1] - 1
        states = self.read(values[:, :-1], batch.known[:, :-1])
        return self.decode(states[:, self.warm_up :], batch.known_future)

    def backward(self, grad: np.ndarray) -> None:
        grad_encoded, (first_cell, *upper_cells) = (
            self.decode_backward(grad).swapaxes(0, 1),
            self.cells,
        )
        grad = np.zeros(
            (self.warm_up + len(grad_encoded), *grad_encoded.shape[1:]),
            grad_encoded.dtype,
        )
        grad[self.warm_up :] = grad_encoded
        for cell in reversed(upper_cells):
            grad = cell.entry.backward(cell.backward(grad * cell.kept))
        first_cell.entry.learn(first_cell.backward(grad * first_cell.kept))


class AttentionNetwork(Network):
    """Applies scaled dot-product attention from each future period to the past periods (Vaswani et al., 2017)."""

    def __init__(
        self, shape: WindowShape, num_outputs: int, widths: Sequence[int]
    ) -> None:
        super().__init__()
        (self.width,) = widths
        self.keys, self.values = (
            self.dense(shape.known_inputs + 1, self.width, False) for _ in range(2)
        )
        self.queries = self.dense(shape.known_inputs, self.width, False)
        self.add_decoder(self.width + shape.known_inputs, _DECODER_WIDTH, num_outputs)

    def forward(self, batch: Batch) -> np.ndarray:
        past = _past_steps(batch)
        self.key, self.value = self.keys.forward(past), self.values.forward(past)
        self.query = self.queries.forward(batch.known_future) * self.width**-0.5
        scores = self.query @ self.key.swapaxes(1, 2)
        # Transpose because a max reduction is fast along the first axis and slow along a short last axis.
        scores -= scores.transpose(2, 0, 1).copy().max(axis=0)[..., None]
        self.attention = np.exp(scores, out=scores)
        self.attention /= self.attention.sum(axis=-1, keepdims=True)
        return self.decode(self.attention @ self.value, batch.known_future)

    def backward(self, grad: np.ndarray) -> None:
        grad = self.decode_backward(grad)
        self.values.learn(self.attention.swapaxes(1, 2) @ grad)
        weighted_grad = self.attention * (grad @ self.value.swapaxes(1, 2))
        grad_scores = weighted_grad - self.attention * weighted_grad.sum(
            axis=-1, keepdims=True
        )
        self.keys.learn(grad_scores.swapaxes(1, 2) @ self.query)
        self.queries.learn(grad_scores @ self.key * self.width**-0.5)


class ConvolutionalNetwork(Network):
    """Downsamples the context with stride-2 convolutions to one encoding for all horizons (Wen et al., 2017)."""

    def __init__(
        self, shape: WindowShape, num_outputs: int, widths: Sequence[int]
    ) -> None:
        super().__init__()
        channels = [shape.known_inputs + 1] + [*widths] * max(
            (shape.context - 1).bit_length(), 1
        )
        self.halvings = [
            self.dense(2 * in_channels, width)
            for in_channels, width in pairwise(channels)
        ]
        self.add_decoder(channels[-1] + shape.known_inputs, _DECODER_WIDTH, num_outputs)

    def forward(self, batch: Batch) -> np.ndarray:
        batch_size, context_length = batch.past.shape
        sequence = np.zeros(
            (batch_size, 2 ** len(self.halvings), 1 + batch.known.shape[-1]),
            batch.known.dtype,
        )
        sequence[:, -context_length:, 0], sequence[:, -context_length:, 1:] = (
            batch.past,
            batch.known_past,
        )
        for layer in self.halvings:
            sequence = layer.forward(
                sequence.reshape(len(sequence), sequence.shape[1] // 2, -1)
            )
        return self.decode(
            np.repeat(sequence, batch.known_future.shape[1], axis=1), batch.known_future
        )

    def backward(self, grad: np.ndarray) -> None:
        grad = self.decode_backward(grad).sum(axis=1, keepdims=True)
        for layer in reversed(self.halvings[1:]):
            grad = layer.backward(grad).reshape(len(grad), 2 * grad.shape[1], -1)
        self.halvings[0].learn(grad)
