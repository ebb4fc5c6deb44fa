"""Convert window rows into batches of network inputs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from morrowcast.functions.time_features import TimeFeatures
from morrowcast.kernels.ragged import Ragged, as_single_array

_MIN_SCALE = 1e-3
_BUILT_IN_INPUTS = 7


class WindowShape(NamedTuple):
    context: int
    horizon: int
    season: int
    step: int
    feature_count: int
    time_features: TimeFeatures = TimeFeatures()

    @property
    def min_context(self) -> int:
        """The minimum context length for training. Any series spanning two horizons yields such a window."""
        return min(self.context, self.horizon)

    @property
    def known_inputs(self) -> int:
        calendar_inputs = sum(
            len(_calendar_encoding(cycle)) for cycle in self.time_features.cycles
        )
        return (
            _BUILT_IN_INPUTS
            + 2 * self.feature_count
            + len(self.time_features.lags)
            + calendar_inputs
        )


def _calendar_encoding(cycle: int) -> np.ndarray:
    """Build an (input, calendar code) lookup table: scaled one-hot for cycles up to 7, otherwise sine and cosine."""
    angles = 2 * np.pi * np.arange(cycle) / cycle
    return (
        2 * np.eye(cycle) if cycle <= 7 else np.stack([np.sin(angles), np.cos(angles)])
    )


class Batch(NamedTuple):
    """A batch of windows, each standardised by the mean and standard deviation of its context.

    ``known`` holds the covariates known in advance for every past and future period; ``future`` is unscaled.
    """

    past: np.ndarray
    future: np.ndarray
    known: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def take(self, rows) -> Batch:
        return Batch(*(field[rows] for field in self))

    @property
    def known_past(self) -> np.ndarray:
        return self.known[:, : self.past.shape[1]]

    @property
    def known_future(self) -> np.ndarray:
        return self.known[:, self.past.shape[1] :]

    @property
    def anchor(self) -> np.ndarray:
        """The context's seasonal mean for each future period, a baseline that networks adjust rather than relearn."""
        return self.known_future[..., 0]

    @property
    def context_summary(self) -> np.ndarray:
        """The inputs derived only from the context values, excluding calendar inputs and features."""
        return np.concatenate(
            [self.known_past[:, :, 0], self.known[:, 0, 1:4]], axis=-1
        )

    def standardise(self, values: np.ndarray) -> np.ndarray:
        return (values - self.centre) / self.spread


def _seasonal_mean_matrix(shape: WindowShape) -> np.ndarray:
    """Build the matrix that maps a context to its seasonal mean for every past and future period."""
    periods = np.arange(shape.context + shape.horizon)
    same_phase = (periods[: shape.context, None] - periods) % shape.season == 0
    return same_phase / np.maximum(same_phase.sum(axis=0), 1)


class Windows:
    """Reads any subset of window rows as a batch. Short contexts are left-padded by repeating their seasons."""

    def __init__(self, rows: pa.Table, shape: WindowShape) -> None:
        self.shape = shape
        self.averaging = _seasonal_mean_matrix(shape)
        time_features = shape.time_features
        self.context = Ragged.of(rows["context_values"])
        self.scale = rows["scale"].to_numpy()
        self.future = Ragged.of(rows["target_values"]).values.reshape(len(rows), -1)
        self.first_phases = (
            rows["next_position"].to_numpy() // shape.step - shape.context
        ) % shape.season

        def unpack_column(
            column: str, count: int
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            lists = count and Ragged.of(as_single_array(rows[column]).flatten())
            return [(lists.values, lists.starts[i::count]) for i in range(count)]

        self.calendar = unpack_column("calendar_codes", len(time_features.cycles))
        self.lags = unpack_column("lag_values", len(time_features.lags))
        self.features = unpack_column("feature_values", shape.feature_count)

    def read(self, rows: np.ndarray, dtype: type) -> Batch:
        shape = self.shape
        mean_matrix = self.averaging
        lengths = self.context.lengths[rows, None]
        periods = np.arange(-shape.context, shape.horizon)
        is_full = lengths[:, 0] == shape.context
        full_rows = np.flatnonzero(is_full)
        short_rows = np.flatnonzero(~is_full)
        repeat_lengths = np.where(
            lengths >= shape.season, lengths - lengths % shape.season, lengths
        )
        offsets = periods + lengths[short_rows]
        offsets = np.where(offsets < 0, offsets % repeat_lengths[short_rows], offsets)

        def gather_windows(
            values: np.ndarray, starts: np.ndarray, width: int = len(periods)
        ) -> np.ndarray:
            windows = np.empty((len(rows), width), values.dtype)
            starts = starts[rows]
            if len(full_rows):
                windows[full_rows] = sliding_window_view(values, width)[
                    starts[full_rows]
                ]
            windows[short_rows] = values[starts[short_rows, None] + offsets[:, :width]]
            return windows

        scale = self.scale[rows, None]
        values = (
            gather_windows(self.context.values, self.context.starts, shape.context)
            / scale
        )
        mean = values.mean(axis=1, keepdims=True)
        std = np.maximum(values.std(axis=1, keepdims=True, mean=mean), _MIN_SCALE)
        past = (values - mean) / std
        seasonal_mean = past @ mean_matrix

        angles = (
            2
            * np.pi
            * (np.arange(shape.season + len(periods)) % shape.season)
            / shape.season
        )
        fourier_terms = [
            sliding_window_view(fn(angles), len(periods))[self.first_phases[rows]]
            for fn in (np.sin, np.cos)
        ]
        # All inputs are scaled to roughly [-1, 1].
        seasonal_strength = (
            2 * np.mean(seasonal_mean[:, : shape.context] ** 2, axis=1, keepdims=True)
            - 1
        )
        variability = np.log(std) / 2 + 0.5
        padding_ratio = 1 - lengths / shape.context
        inputs = [
            seasonal_mean,
            seasonal_strength,
            variability,
            padding_ratio,
            *fourier_terms,
            periods / shape.context,
        ]

        for cycle, source in zip(shape.time_features.cycles, self.calendar):
            inputs += list(
                _calendar_encoding(cycle)
                .astype(dtype)
                .take(gather_windows(*source), axis=1)
            )
        for source in self.lags:
            deviation = (gather_windows(*source) / scale - mean) / std - seasonal_mean
            deviation[np.isnan(deviation)] = 0
            inputs.append(np.tanh(deviation * 0.5).astype(dtype))
        for source in self.features:
            feature = gather_windows(*source)
            max_abs = np.abs(feature).max(axis=1, keepdims=True)
            feature /= np.where(max_abs > 0, max_abs, 1)
            feature -= feature[:, : shape.context].mean(axis=1, keepdims=True)
            feature *= 2
            inputs += [
                feature.astype(dtype),
                (feature[:, : shape.context] @ mean_matrix).astype(dtype),
            ]

        known = np.empty((len(rows), len(inputs), len(periods)), dtype)
        for index, column in enumerate(inputs):
            known[:, index] = column.astype(dtype, copy=False)
        known = known.swapaxes(1, 2).copy()
        return Batch(
            past.astype(dtype), self.future[rows], known, mean * scale, std * scale
        )


def read_windows(windows: pa.Table, shape: WindowShape, dtype: type) -> Batch:
    """Convert all window rows into a single batch."""
    return Windows(windows, shape).read(np.arange(len(windows)), dtype)
