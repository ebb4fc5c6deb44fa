"""A run-length Burrows-Wheeler (BWT) index for matching statistics, with suffix array samples at run boundaries.

The index follows Gagie, Navarro and Prezza (2018), and the streaming algorithm follows Boucher et al. (2021).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.words import run_starts

_SYMBOL_BITS = 9
_ROW_BITS = 31


def encode_by_collection(passages: Ragged, collection_ids: np.ndarray) -> Ragged:
    """Encode bytes as positive symbols, with a separate alphabet per collection so that many can share one index."""
    return Ragged(
        passages.each((collection_ids << _SYMBOL_BITS) + 1) + passages.values,
        passages.lengths,
    )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. The text must end with the separator 0; separators sort by position."""
    rows = np.arange(len(text))
    order = rows.copy()
    rank = rows.copy()
    suffixes = rows
    keys = np.where(text == 0, rows - len(text), text)
    prefix_length = 1
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(rows))
        rank[suffixes] = np.repeat(rows[group_starts], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] << _ROW_BITS | rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class RunLengthIndex:
    """An index over passages from ``encode_by_collection`` that measures matches of up to ``limit`` symbols.

    Only the BWT runs are stored, sorted by symbol, rather than the full BWT and suffix array. Each run records
    its first row, its length, its LF-mapping target and the text positions of its first and last rows.
    """

    def __init__(self, passages: Ragged, limit: int) -> None:
        text = np.insert(passages.values, passages.starts + passages.lengths, 0)
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        heads = run_starts(bwt)
        keys = bwt[heads] << _ROW_BITS | heads
        # Duplicate the last run under an unreachable sentinel key so that every run has a successor.
        by_symbol = np.pad(np.argsort(keys), (0, 1), "edge")
        self.keys = np.append(keys[by_symbol[:-1]], np.iinfo(np.int64).max)
        self.lengths = np.diff(heads, append=len(text))[by_symbol]
        self.targets = np.cumsum(self.lengths) - self.lengths
        self.head_samples = suffixes[heads[by_symbol]]
        self.tail_samples = suffixes[heads[by_symbol] + self.lengths - 1]
        byte_symbols = (text % (1 << _SYMBOL_BITS)).astype(np.uint16)
        self.limit = limit
        self._contexts = sliding_window_view(
            np.pad(byte_symbols, (0, limit + 1)), limit + 1
        )

    def matching_statistics(self, patterns: Ragged) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern, capped at ``limit``.

        All patterns are scanned backwards in lockstep. Each tracks a BWT row, that row's text position
        and its current match length.
        """
        # Sort patterns by collection so that consecutive lookups access neighbouring runs.
        order = np.argsort(patterns.values[patterns.starts])
        starts = patterns.starts[order]
        positions = (patterns.starts + patterns.lengths)[order]
        rows, samples, match_lengths = np.zeros((3, len(positions)), np.int64)
        statistics = np.zeros(len(patterns.values), np.int32)
        for _ in range(patterns.lengths.max(initial=0)):
            is_active = positions > starts
            starts = starts[is_active]
            positions = positions[is_active] - 1
            rows = rows[is_active]
            samples = samples[is_active]
            match_lengths = match_lengths[is_active]
            symbols = patterns.values[positions]
            lookup_keys = symbols << _ROW_BITS | rows
            runs = self.keys.searchsorted(lookup_keys, "right") - 1
            run_offsets = lookup_keys - self.keys[runs]
            mismatches = np.flatnonzero(
                (run_offsets >= self.lengths[runs]) | (match_lengths == 0)
            )
            if len(mismatches):
                jumps = self._jump(
                    runs[mismatches],
                    symbols[mismatches],
                    samples[mismatches],
                    match_lengths[mismatches],
                )
                (
                    runs[mismatches],
                    run_offsets[mismatches],
                    samples[mismatches],
                    match_lengths[mismatches],
                ) = jumps
            rows = self.targets[runs] + run_offsets
            samples = samples - 1
            match_lengths = np.minimum(match_lengths + 1, self.limit)
            statistics[positions] = match_lengths
        return statistics

    def _jump(
        self,
        prev_runs: np.ndarray,
        symbols: np.ndarray,
        samples: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple:
        """Move to the previous or next BWT row containing the symbol, whichever preserves the longer match.

        Both rows are run boundaries, so their text positions are sampled. The match length is -1 if neither exists.
        """
        width = match_lengths.max() + 1
        current_contexts = self._contexts[samples, :width]

        def compute_common_prefix_lengths(
            runs: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            differs = current_contexts != self._contexts[positions, :width]
            differs[:, -1] = True
            return np.where(
                self.keys[runs] >> _ROW_BITS == symbols,
                np.minimum(differs.argmax(axis=1), match_lengths),
                -1,
            )

        tails = self.tail_samples[prev_runs]
        heads = self.head_samples[prev_runs + 1]
        prev_lcp = compute_common_prefix_lengths(prev_runs, tails)
        next_lcp = compute_common_prefix_lengths(prev_runs + 1, heads)
        use_next = next_lcp > prev_lcp
        run_offsets = np.where(use_next, 0, self.lengths[prev_runs] - 1)
        return (
            prev_runs + use_next,
            run_offsets,
            np.where(use_next, heads, tails),
            np.maximum(prev_lcp, next_lcp),
        )
