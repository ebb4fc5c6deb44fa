"""TF-IDF weighted word shingles, weighted MinHash signatures and exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.words import (
    GOLDEN_GAMMA,
    Words,
    distinct_per_text,
    fingerprints,
    run_starts,
    mix64,
    batch_slices,
)

NO_SAMPLE = np.uint64(2**64 - 1)

_LOW_BITS = np.uint64(2**32 - 1)
_SHINGLES_IN_CACHE = 1 << 14
# Weights are quantised to multiples of this, so their sums are exact in any order.
_WEIGHT_UNIT = 2.0**-10
# A shingle found in more than this fraction of the compared texts is cheaper in a dense matrix than a posting list.
_DENSITY_THRESHOLD = 1 / 4


class Shingles(NamedTuple):
    """The distinct shingles of each text, grouped by text, with their term and inverse document frequencies."""

    hashes: np.ndarray
    owners: np.ndarray
    tf: np.ndarray
    idf: np.ndarray

    def packed_idf(self, n_texts: int) -> pa.Array:
        """Serialise each text's inverse document frequencies, using two bytes per shingle."""
        units = np.rint(self.idf / _WEIGHT_UNIT).astype("<u2")
        ends = np.searchsorted(self.owners, range(1, n_texts))
        return pa.array(
            [text_units.tobytes() for text_units in np.split(units, ends)], pa.binary()
        )


class ShingleWeighter(NamedTuple):
    """TF-IDF weighting for shingles of ``width`` words. ``texts`` is the number of distinct texts in the corpus."""

    width: int
    texts: int
    smoothing: float

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into shingles and return their hashes, text indices and term frequencies."""
        words = Words(texts)
        starts, hashes = words.windows(
            fingerprints(pc.utf8_lower(words.vocabulary)), self.width
        )
        return distinct_per_text(hashes.view(np.int64), words.owners[starts])

    def idf(self, doc_freq: np.ndarray | int) -> np.ndarray:
        """Return the quantised IDF: ``1 + ln((1 + smoothing) / (doc_freq / texts + smoothing))``."""
        idf = 1 + np.log(
            (1 + self.smoothing) / (doc_freq / self.texts + self.smoothing)
        )
        return np.rint(idf / _WEIGHT_UNIT) * _WEIGHT_UNIT

    def restore(self, texts: pa.Array, packed_idf: pa.Array) -> Shingles:
        """Rebuild shingles from their texts and the weights serialised by ``Shingles.packed_idf``."""
        return Shingles(
            *self.split(texts),
            np.frombuffer(b"".join(packed_idf.to_pylist()), "<u2") * _WEIGHT_UNIT,
        )


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Map 32 random bits to a finite, positive, standard exponential variate that increases with the input."""
    return -np.log1p(
        (bits.view(np.int64).astype(np.float32) + 0.5) * np.float32(2.0**-55 - 2.0**-32)
    )


def _sampling_keys(hashes: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack Ioffe's ``ln a = ln c - r * (t - beta + 1)`` into a key, followed by hash bits that identify the shingle.

    Three exponentials give the independent variates: ``c = exp1 + exp2`` and ``r = exp3 + ln(c / exp1)``
    are Gamma(2, 1), and ``beta = exp3 / r`` is uniform. The formula simplifies to ``ln a = ln exp1 - r * t``.
    """
    rehashed = mix64(hashes)
    exp1, exp2, exp3 = map(
        _exponential, (hashes >> 32, rehashed >> 32, rehashed & _LOW_BITS)
    )
    r = exp3 + np.log1p(exp2 / exp1)
    t = np.floor((log_weights + exp3) / r)
    # The offset keeps the float positive, so its bit pattern sorts in numeric order.
    return (64 + np.log(exp1) - r * t).view(np.uint32).astype(
        np.uint64
    ) << 32 | hashes & _LOW_BITS


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two texts match on a sample with probability equal to their weighted Jaccard similarity. The variates for
    each (shingle, sample) pair are derived from its hash, such that at ``base_weight`` the sampling key increases
    with the hash. Of a text's many shingles with that weight, only the one with the minimum hash needs a key computed.
    """

    def __init__(self, count: int, base_weight: float, seed: int) -> None:
        self._usual_weight = base_weight
        self._multipliers = np.random.default_rng(seed).integers(
            0, 2**64, count, np.uint64
        ) | np.uint64(1)

    def sample(self, shingles: Shingles, n_texts: int) -> np.ndarray:
        """Return one signature per text. Each entry encodes the sampled shingle and its level, or is ``NO_SAMPLE``."""
        log_weights = np.log(shingles.tf * shingles.idf / self._usual_weight).astype(
            np.float32
        )
        min_hash = self._least(
            shingles, log_weights == 0, n_texts, lambda hashes, _: hashes
        )
        min_key = self._least(
            shingles,
            log_weights != 0,
            n_texts,
            lambda h, idx: _sampling_keys(h, log_weights[idx]),
        )
        return np.where(
            min_hash == NO_SAMPLE,
            min_key,
            np.minimum(_sampling_keys(min_hash, np.float32(0)), min_key),
        )

    def _least(
        self, shingles: Shingles, selected: np.ndarray, n_texts: int, key_func: Callable
    ) -> np.ndarray:
        """Return the minimum of ``key_func(hashes, indices)`` over the selected shingles, per text and sample."""
        result = np.full((n_texts, len(self._multipliers)), NO_SAMPLE)
        selected = np.flatnonzero(selected)
        bounds = np.append(run_starts(shingles.owners[selected]), len(selected))
        for batch in batch_slices(np.diff(bounds), _SHINGLES_IN_CACHE):
            indices, starts = (
                selected[bounds[batch.start] : bounds[batch.stop]],
                bounds[batch] - bounds[batch.start],
            )
            hashes = shingles.hashes[indices].view(np.uint64)
            minima = [
                np.minimum.reduceat(key_func(hashes * factor, indices), starts)
                for factor in self._multipliers
            ]
            result[shingles.owners[indices[starts]]] = np.transpose(minima)
        return result


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per text and band. Two texts share a key if all their samples in that band match."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for column in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + column)
    return keys.view(np.int64)


def weighted_jaccard_similarities(
    shingles: Shingles, n_texts: int, probes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each probe text's exact weighted Jaccard similarity to every text.

    The n-th occurrence of a shingle is treated as a separate element, so the sum of the minimum weights
    equals the weight of the intersection. Shared elements are looked up in an inverted index.
    """
    occurrences = Ragged(shingles.hashes, shingles.tf)
    text_ids = occurrences.each(shingles.owners)
    weights = occurrences.each(shingles.idf)
    _, elements, counts = np.unique(
        occurrences.each(shingles.hashes) + occurrences.places,
        return_inverse=True,
        return_counts=True,
    )
    totals = np.bincount(text_ids, weights, n_texts)

    is_dense = counts > max(n_texts * _DENSITY_THRESHOLD, 1)
    in_matrix = is_dense[elements]
    matrix = np.zeros((n_texts, is_dense.sum()))
    matrix[text_ids[in_matrix], (np.cumsum(is_dense) - 1)[elements[in_matrix]]] = (
        weights[in_matrix]
    )
    postings = Ragged(text_ids[np.argsort(elements)], counts)
    sparse_idx = np.flatnonzero(~in_matrix & (counts[elements] > 1))
    bounds = np.searchsorted(text_ids[sparse_idx], np.arange(n_texts + 1))
    for probe in probes:
        indices = sparse_idx[bounds[probe] : bounds[probe + 1]]
        matches = postings.take(elements[indices])
        overlap = matrix @ np.sign(matrix[probe]) + np.bincount(
            matches.values, matches.each(weights[indices]), n_texts
        )
        overlap[probe] = totals[probe]
        yield overlap / np.maximum(totals[probe] + totals - overlap, _WEIGHT_UNIT)
