"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, copying only if it has multiple chunks."""
    if not isinstance(column, pa.ChunkedArray):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


class Ragged:
    """Variable-length series stored contiguously in one flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = values
        self.lengths = lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def of(cls, list_array: pa.Array | pa.ChunkedArray) -> Ragged:
        list_array = as_single_array(list_array)
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            list_array.value_lengths().to_numpy(),
        )

    def each(self, per_series: np.ndarray) -> np.ndarray:
        """Repeat one value per series for each of its elements."""
        return np.repeat(per_series, self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each element within its series."""
        return np.arange(self.lengths.sum()) - self.each(self.starts)

    def elements_of(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the indices into ``values`` of the selected series, in the given order."""
        selected = Ragged(self.values, self.lengths[row_indices])
        return selected.each(self.starts[row_indices]) + selected.places

    def take(self, row_indices: np.ndarray) -> Ragged:
        return Ragged(
            self.values[self.elements_of(row_indices)], self.lengths[row_indices]
        )

    def minus(self, per_series: np.ndarray) -> Ragged:
        return Ragged(self.values - self.each(per_series), self.lengths)

    def columns(self, *, align_ends: bool = True) -> np.ndarray:
        """Return a matrix with one series per column, zero-padded at the top if ``align_ends``, else at the bottom."""
        max_length = self.lengths.max(initial=0)
        matrix = np.zeros((max_length, len(self.lengths)))
        padding = self.each(max_length - self.lengths) if align_ends else 0
        matrix[self.places + padding, self.each(np.arange(len(self.lengths)))] = (
            self.values
        )
        return matrix

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(self.values)).astype(np.int32), self.values
        )


def chunks_by_length(lengths: np.ndarray, target_size: int) -> Iterator[np.ndarray]:
    """Yield the indices of similar-length series in chunks of about ``target_size`` elements after padding."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        num_series = max(target_size // max(lengths[remaining[0]], 1), 1)
        yield remaining[:num_series]
        remaining = remaining[num_series:]


def nested_lists(values: np.ndarray) -> pa.Array:
    """Convert an array of any rank to Arrow, with one nested list per index of its first axis."""
    list_array = pa.array(np.ascontiguousarray(values).ravel())
    for size in reversed(values.shape[1:]):
        list_array = pa.ListArray.from_arrays(
            np.arange(0, len(list_array) + 1, size, dtype=np.int32), list_array
        )
    return list_array


def structs(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], names=list(fields)
    )
