"""Bin packing on a histogram of lengths: Martello and Toth's reduction, then best fit decreasing.

Items of the same length are interchangeable, so identical bins are processed as a group. Running time and
output size depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """``copies`` identical bins, each with free capacity ``room``. ``contents`` holds (length, count per bin) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    copies: int


def plan_bins(counts: np.ndarray) -> list[Bins]:
    """Pack ``counts[length]`` items of each length from 1 up to the capacity, which is the last index."""
    fixed, remaining = fix_dominant_sets(counts)
    return fixed + best_fit(remaining)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[Bins], np.ndarray]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining item counts.

    A set dominates another if the other's items can be grouped so that each group fits in the place of
    one of its own. Removing items only eliminates competing sets, so a dominant set is fixed as often as possible.
    """
    counts, capacity, fixed = counts.copy(), len(counts) - 1, []
    while True:
        previous_count = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (companions := _dominant_companions(counts, length)) is not None
            ):
                contents = Counter((length, *companions))
                copies = int(
                    min(counts[item] // per_bin for item, per_bin in contents.items())
                )
                for item, per_bin in contents.items():
                    counts[item] -= per_bin * copies
                fixed.append(
                    Bins(
                        capacity - length - sum(companions),
                        tuple(contents.items()),
                        copies,
                    )
                )
        if len(fixed) == previous_count:
            return fixed, counts


def _dominant_companions(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the dominant set of lengths to pack with an item, or ``None`` if dominance is not proven."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return ()
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each candidate with the longest preceding one that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    paired_lengths = np.where(pair_indices >= 0, candidates[pair_indices], 0)
    if (candidates + paired_lengths).max() == longest:
        return (longest,)
    return (
        (longest, int(paired_lengths[-1]))
        if paired_lengths[-1] == paired_lengths.max()
        else None
    )


def best_fit(counts: np.ndarray) -> list[Bins]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    capacity, open_bins = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_bins, length, key=lambda bins: bins.room)
            best = (
                open_bins.pop(index)
                if index < len(open_bins)
                else Bins(capacity, (), remaining)
            )
            # A bin remains the best fit after taking an item, so fill it before moving on to the next one.
            per_bin = min(best.room // length, remaining)
            n_filled = min(best.copies, remaining // per_bin)
            insort(
                open_bins,
                Bins(
                    best.room - per_bin * length,
                    (*best.contents, (length, per_bin)),
                    n_filled,
                ),
            )
            if best.contents and n_filled < best.copies:
                insort(open_bins, best._replace(copies=best.copies - n_filled))
            remaining -= per_bin * n_filled
    return open_bins
