"""An enhanced suffix array: a sequence's suffix array, its inverse, and its longest common prefix (LCP) intervals."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from morrowcast.llm.range_tree import RangeTree
from morrowcast.llm.words import run_starts


class ChildIntervals(NamedTuple):
    """Child intervals of LCP intervals, as half-open ranges of rows in the suffix array.

    The suffixes from ``parent_start`` to ``parent_stop`` share a prefix of ``depth`` symbols, and those from
    ``start`` to ``stop`` also share the next symbol.
    """

    depth: np.ndarray
    parent_start: np.ndarray
    parent_stop: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class SuffixArray:
    """A suffix array built by prefix doubling. The first and last symbols must each occur only once.

    ``order`` holds the suffix start positions in sorted order, and ``inverse`` the rank of each position. Each
    iteration sorts only the groups that are still tied, so text without repeats needs just two or three.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.order = np.arange(size)
        self.inverse = np.zeros(size, np.int32)
        # Ranks by level: at level n, two positions have equal rank if and only if their next 2 ** n symbols match.
        self._names: list[np.ndarray] = []
        tied, keys = np.arange(size), symbols
        while len(tied):
            by_key = np.argsort(keys)
            self.order[tied] = self.order[tied[by_key]]
            group_starts = run_starts(keys[by_key])
            group_sizes = np.diff(group_starts, append=len(tied))
            self.inverse[self.order[tied]] = np.repeat(tied[group_starts], group_sizes)
            tied = tied[np.repeat(group_sizes > 1, group_sizes)]
            width = 1 << len(self._names)
            self._names.append(self.inverse.copy())
            keys = (
                self.inverse[self.order[tied]] * np.int64(size)
                + self.inverse[self.order[tied] + width]
            )

    def agreement(
        self, left: np.ndarray, right: np.ndarray, *, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common extension of each pair of distinct positions, or just before if ``backwards``."""
        lengths = np.zeros(len(left), np.int64)

        def filter_matching(pairs: np.ndarray, level: int) -> np.ndarray:
            ranks = self._names[level]
            shift = -lengths[pairs] - (1 << level) if backwards else lengths[pairs]
            # A window starting before the first symbol wraps around to one containing the last, so it is unique.
            return pairs[
                ranks.take(left[pairs] + shift, mode="wrap")
                == ranks.take(right[pairs] + shift, mode="wrap")
            ]

        pairs_by_level = [np.arange(len(left))]
        for level in range(len(self._names)):
            pairs_by_level.append(filter_matching(pairs_by_level[-1], level))
        for level in reversed(range(len(self._names))):
            lengths[filter_matching(pairs_by_level.pop(), level)] += 1 << level
        return lengths

    def smaller_children(self) -> ChildIntervals:
        """Return all but the largest child of every LCP interval. A suffix belongs to at most log2(n) of them."""
        size = len(self.order)
        lcp = np.pad(self.agreement(self.order[:-1], self.order[1:]), 1).astype(
            np.int32
        )
        # Each non-zero LCP entry separates two children of the interval bounded by the nearest smaller entries.
        splits = np.flatnonzero(lcp)
        stops = RangeTree(lcp).next_below(splits, lcp[splits])
        by_interval = np.argsort(stops * size - lcp[splits], kind="stable")
        splits = splits[by_interval]
        stops = stops[by_interval]
        offsets = run_starts(stops, lcp[splits])
        depths = lcp[splits[offsets]]
        stops = stops[offsets]
        starts = size - RangeTree(lcp[::-1]).next_below(size - splits[offsets], depths)

        counts = np.diff(offsets, append=len(splits))
        parents = np.repeat(np.arange(len(offsets)), counts + 1)
        lows = np.insert(splits, offsets, starts)
        highs = np.insert(splits, offsets + counts, stops)
        size_keys = (highs - lows) * size + lows
        is_smaller = (
            size_keys
            < np.maximum.reduceat(size_keys, offsets + np.arange(len(offsets)))[parents]
        )
        parents = parents[is_smaller]
        return ChildIntervals(
            depths[parents],
            starts[parents],
            stops[parents],
            lows[is_smaller],
            highs[is_smaller],
        )
