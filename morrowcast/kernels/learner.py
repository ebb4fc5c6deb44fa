"""Per-task training and inference on one shard of windows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from morrowcast.kernels.batches import Batch, Windows, WindowShape, read_windows
from morrowcast.kernels.networks import Network, RecurrentNetwork

PATH_COUNT = 100
_WINDOWS_PER_CHUNK = 512
_SAMPLED_WINDOWS_PER_CHUNK = 32
# Adam's usual decay rates for the first and second moment of the gradient (Kingma and Ba, 2015).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


class TrainingSchedule(NamedTuple):
    """Training hyperparameters; see ``models.neural.NeuralModel``."""

    epochs: int
    windows_per_horizon: int
    batch_size: int
    num_batches_per_epoch: int
    learning_rate: float
    seed: int

    def pace(self, epoch: int, progress: float) -> float:
        """Return the learning rate, which decays across epochs and anneals to zero over the last third of each."""
        return self.learning_rate / (1 + epoch / 2) * min(1, 3 * (1 - progress))


class Learner(NamedTuple):
    """Trains and runs a network given its architecture, layer widths, output distribution and extra ``options``."""

    architecture: type[Network]
    widths: tuple[int, ...]
    distribution: type
    shape: WindowShape
    options: tuple = ()

    def network(self) -> Network:
        return self.architecture(
            self.shape, self.distribution.outputs, self.widths, *self.options
        )

    def _batches(
        self, windows: Windows, order: np.ndarray, batch_size: int
    ) -> Iterator[Batch]:
        chunk_size = batch_size * max(_WINDOWS_PER_CHUNK // batch_size, 1)
        for chunk_start in range(0, len(order), chunk_size):
            chunk = windows.read(
                order[chunk_start : chunk_start + chunk_size], np.float32
            )
            for batch_start in range(0, len(chunk.past), batch_size):
                yield chunk.take(slice(batch_start, batch_start + batch_size))

    def descend(
        self,
        windows: pa.Table,
        weights: np.ndarray,
        schedule: TrainingSchedule,
        epoch: int,
        shard: int,
        share: float,
    ) -> tuple[np.ndarray, float]:
        """Run one epoch of Adam from ``weights`` and return the updated weights and the mean training loss.

        Every window is visited in shuffled order. The order repeats until the shard has processed at least its
        ``share`` of ``num_batches_per_epoch``.
        """
        network = self.network()
        distribution = self.distribution()
        weights = weights.astype(np.float32)
        gradient = network.use(weights)
        rng = network.noise = np.random.default_rng([schedule.seed, epoch, shard])
        shuffled = rng.permutation(windows["seed"].to_numpy().argsort())
        min_windows = round(
            share * schedule.num_batches_per_epoch * schedule.batch_size
        )
        order = np.resize(shuffled, max(len(windows), min_windows))

        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        losses = []
        for step, batch in enumerate(
            self._batches(Windows(windows, self.shape), order, schedule.batch_size)
        ):
            loss, grad_output = distribution.loss(
                network.forward(batch), batch.anchor, batch
            )
            # Clip the gradient norm to 1. Scale down large output gradients first so backpropagation cannot overflow.
            divisor = max(
                schedule.batch_size * self.shape.horizon, np.abs(grad_output).max()
            )
            network.backward((grad_output / divisor).astype(np.float32, copy=False))
            gradient /= max(np.linalg.norm(gradient), 1)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (
                gradient * gradient - second_moment
            )
            grad_rms = (
                np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM ** (step + 1))) + 1e-8
            )
            weights -= (
                schedule.pace(epoch, step * schedule.batch_size / len(order))
                * first_moment
                / grad_rms
            )
            losses.append(loss)
        return weights, float(np.mean(losses))

    def _chunks(
        self, windows: pa.Table, chunk_size: int, dtype: type
    ) -> Iterator[tuple[Batch, np.ndarray]]:
        for start in range(0, len(windows), chunk_size):
            chunk = windows.slice(start, chunk_size)
            yield read_windows(chunk, self.shape, dtype), chunk["seed"].to_numpy().view(
                np.uint64
            )

    def _paths(self, network: Network, batch: Batch, seeds: np.ndarray) -> np.ndarray:
        sampler = self.distribution().sampler(batch, seeds)
        if not isinstance(network, RecurrentNetwork):
            outputs = np.repeat(network.forward(batch)[:, :, None], PATH_COUNT, axis=2)
            return np.stack(
                [
                    sampler(outputs[:, period], period)
                    for period in range(self.shape.horizon)
                ],
                axis=1,
            )

        network.read(batch.past, batch.known_past)
        states = [np.repeat(state, PATH_COUNT, axis=1) for state in network.last_states]
        samples = []
        for period in range(self.shape.horizon):
            known = np.repeat(batch.known_future[:, period], PATH_COUNT, axis=0)
            samples.append(
                sampler(
                    network.decode(states[-1][0], known).reshape(
                        len(seeds), PATH_COUNT, -1
                    ),
                    period,
                )
            )
            network.read(
                batch.standardise(samples[-1]).reshape(-1, 1), known[:, None], states
            )
            states = network.last_states
        return np.stack(samples, axis=1)

    def sample(self, windows: pa.Table, weights: np.ndarray) -> np.ndarray:
        """Return samples of shape (window, period, path). Recurrent networks sample each path autoregressively."""
        network = self.network()
        network.use(weights.astype(np.float32))
        chunks = self._chunks(windows, _SAMPLED_WINDOWS_PER_CHUNK, np.float32)
        return np.concatenate(
            [self._paths(network, batch, seeds) for batch, seeds in chunks]
        )

    def predict(
        self, windows: pa.Table, weights: np.ndarray, levels: Sequence[float]
    ) -> list[np.ndarray]:
        """Return means of shape (window, period) and quantiles of shape (window, period, level)."""
        if self.architecture is RecurrentNetwork or self.distribution.summarise is None:
            samples = self.sample(windows, weights)
            ranks = np.rint((PATH_COUNT - 1) * np.array(levels)).astype(int)
            return [samples.mean(axis=-1), np.sort(samples, axis=-1)[..., ranks]]
        network = self.network()
        distribution = self.distribution()
        network.use(weights)
        summaries = [
            distribution.summarise(network.forward(batch), batch.anchor, batch, levels)
            for batch, _ in self._chunks(windows, _WINDOWS_PER_CHUNK, np.float64)
        ]
        return [np.concatenate(parts) for parts in zip(*summaries)]
