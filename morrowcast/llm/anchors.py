"""Content-defined anchors for byte windows, selected by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is its minimiser: the fixed-length substring with the smallest hash. Identical windows have
the same anchor, and adjacent windows usually share one, so a few anchors can partition all windows of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.words import GOLDEN_GAMMA, run_starts, mix64

WORD_BYTES = 8
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_WINDOWS = 256


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. A run can contain duplicates only if ``recurs`` is true."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def segment_windows(texts: Ragged, window_size: int, anchor_length: int) -> Segments:
    """Group the sliding windows of byte strings into segments. Each string must be at least one window long."""
    words = np.ndarray(
        len(texts.values) - WORD_BYTES + 1, "<u8", texts.values, strides=1
    )
    offsets = [
        *range(0, anchor_length - WORD_BYTES, WORD_BYTES),
        anchor_length - WORD_BYTES,
    ]
    positions = _minimiser_positions(
        words,
        offsets,
        len(texts.values) - window_size + 1,
        window_size - anchor_length + 1,
    )

    stops = texts.starts + texts.lengths - window_size + 1
    boundaries = np.sort(np.concatenate([run_starts(positions), texts.starts, stops]))
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_indices = np.searchsorted(texts.starts, starts, "right") - 1
    is_valid = (counts > 0) & (starts < stops[text_indices])
    starts = starts[is_valid]
    counts = counts[is_valid]
    text_indices = text_indices[is_valid]
    anchors = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        anchors = mix64(anchors + GOLDEN_GAMMA + words[positions[starts] + offset])

    # Merge consecutive segments with the same anchor. In periodic text it can repeat as often as once per byte.
    first = run_starts(anchors, text_indices)
    counts = np.add.reduceat(counts, first)
    recurs = np.diff(first, append=len(anchors)) > 1
    splits = Ragged(counts, -(-counts // _MAX_WINDOWS))
    first = splits.each(first)
    split_offsets = splits.places * _MAX_WINDOWS
    return Segments(
        text_indices[first],
        (starts[first] + split_offsets - texts.starts[text_indices[first]]).astype(
            np.int32
        ),
        np.minimum(splits.each(counts) - split_offsets, _MAX_WINDOWS).astype(np.int32),
        anchors[first].view(np.int64),
        splits.each(recurs),
    )


def _minimiser_positions(
    words: np.ndarray, offsets: list[int], n_windows: int, n_candidates: int
) -> np.ndarray:
    """Return the start position of each window's leftmost minimiser. Work is chunked to fit in the CPU cache."""
    multipliers = mix64(np.arange(1, len(offsets) + 1, dtype=np.uint64)) | np.uint64(1)
    positions = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, _CHUNK_WINDOWS):
        count = min(_CHUNK_WINDOWS, n_windows - start) + n_candidates - 1
        chunk = words[start : start + count + offsets[-1]].copy()
        hashes = sum(
            chunk[offset : offset + count] * factor
            for offset, factor in zip(offsets, multipliers)
        )
        minima = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions[start : start + len(minima)] = (minima & _POSITION_MASK) + start
    return positions
