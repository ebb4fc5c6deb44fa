"""Split blocks of texts into NumPy word arrays, and compute 64-bit fingerprints of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 21
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split an Arrow batch into blocks of whole texts to keep intermediate arrays small."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def fingerprints(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def distinct_per_text(
    values: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct values per text, with their text indices and counts. ``text_indices`` must be sorted."""
    values = values.copy()
    for group in np.split(values, run_starts(text_indices)[1:]):
        group.sort()
    starts = run_starts(values, text_indices)
    return values[starts], text_indices[starts], np.diff(starts, append=len(values))


class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace. Texts must not be null.

    ``ids`` holds every word's index in ``vocabulary``, ``owners`` the index of its text, and
    ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def windows(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of every n-gram of ``width`` words. A shorter text is one n-gram.

        ``word_hashes`` has one entry per vocabulary word.
        """
        n_words = len(self.ids)
        remaining = np.cumsum(self.counts)[self.owners] - np.arange(n_words)
        hashes = np.append(word_hashes[self.ids], np.zeros(width, np.uint64))
        ngram_hashes = np.zeros(n_words, np.uint64)
        for offset in range(width):
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + hashes[
                offset : offset + n_words
            ] * (remaining > offset)
        starts = np.flatnonzero(
            remaining >= np.minimum(self.counts, width)[self.owners]
        )
        return starts, mix64(ngram_hashes[starts])
