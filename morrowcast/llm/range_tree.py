"""A range min-max tree with vectorised searches (Navarro and Sadakane, 2014)."""

from __future__ import annotations

from functools import reduce

import numpy as np

_BLOCK_SIZE = 8
_SEARCHES_PER_STEP = 1 << 15


class RangeTree:
    """A tree in which each level stores the minimum and maximum of every block in the level below."""

    def __init__(self, values: np.ndarray) -> None:
        self._size, self._levels = len(values), []
        mins = values
        maxs = values
        limits = np.iinfo(values.dtype)
        while len(mins) > 1:
            # Pad the last block with empty ranges (min > max) so that searches never match the padding.
            mins = _pad_to_blocks(mins, limits.max)
            maxs = _pad_to_blocks(maxs, limits.min)
            self._levels.append((mins, maxs))
            mins = reduce(np.minimum, mins.T)
            maxs = reduce(np.maximum, maxs.T)

    def next_below(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each position, return the next index with a value below its bound, or the array length if none."""
        return self._search(
            positions, bounds, lambda mins, _, blocks, bound: mins[blocks] < bound
        )

    def next_equal(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Like ``next_below`` for equality. Adjacent values must differ by at most 1 so block ranges have no gaps."""
        return self._search(
            positions,
            targets,
            lambda mins, maxs, blocks, target: (mins[blocks] <= target)
            & (target <= maxs[blocks]),
        )

    def _search(
        self, positions: np.ndarray, targets: np.ndarray, predicate
    ) -> np.ndarray:
        """Ascend until a later entry in the same block satisfies the predicate, then descend into the first match."""
        results = np.full(len(positions), self._size)
        for batch_start in range(0, len(positions), _SEARCHES_PER_STEP):
            pending = np.arange(
                batch_start, min(batch_start + _SEARCHES_PER_STEP, len(positions))
            )
            blocks = positions[pending]
            for height, level in enumerate(self._levels):
                blocks, offsets = np.divmod(blocks, _BLOCK_SIZE)
                matches = predicate(*level, blocks, targets[pending, None]) & (
                    np.arange(_BLOCK_SIZE) > offsets[:, None]
                )
                has_match = matches.any(axis=1)
                resolved = pending[has_match]
                entries = (blocks * _BLOCK_SIZE + matches.argmax(axis=1))[has_match]
                for lower_level in reversed(self._levels[:height]):
                    entries = entries * _BLOCK_SIZE + predicate(
                        *lower_level, entries, targets[resolved, None]
                    ).argmax(axis=1)
                results[resolved] = entries
                pending = pending[~has_match]
                blocks = blocks[~has_match]
        return np.minimum(results, self._size)


def _pad_to_blocks(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.pad(
        values, (0, -len(values) % _BLOCK_SIZE), constant_values=fill_value
    ).reshape(-1, _BLOCK_SIZE)
