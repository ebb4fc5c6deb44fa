"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from morrowcast.llm.words import run_starts


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a vocabulary file in which each line is a Base64-encoded piece followed by its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class PieceTrie(NamedTuple):
    """A byte trie in which ``edges[n]`` encodes the edge into node ``n`` as ``256 * parent + byte``. The root is -1.

    ``pieces[n]`` is the id of the piece that ends at node ``n``, or -1 if there is none.
    """

    edges: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie with piece ids in input order, appending missing single bytes so any text can be segmented."""
        unique_pieces = dict.fromkeys(
            filter(None, [*pieces, *(bytes([byte]) for byte in range(256))])
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(unique_pieces)}
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], -1)}
        edges = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        return cls(
            np.array(edges),
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32),
        )

    @property
    def size(self) -> int:
        return int(self.pieces.max()) + 1


class _ForwardPass:
    """The forward algorithm over arcs between ``size + 1`` byte positions.

    Positions that no arc spans are cut points, which every segmentation passes through. The segments between
    them (``stretches``) are independent, so the pass is vectorised across segments, one byte per step.
    """

    def __init__(self, starts: np.ndarray, stops: np.ndarray, size: int) -> None:
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )
        self.cuts = np.flatnonzero(span_counts == 0)
        self.stretches = np.cumsum(span_counts == 0)[starts] - 1
        steps = stops - self.cuts[self.stretches]
        self._order = np.argsort(steps * (size + 1) + stops, kind="stable")
        # Arcs at the start of a segment read from position 0, whose log probability is always 0.
        self.sources = np.where(span_counts[starts] == 0, 0, starts)
        self._firsts = np.append(run_starts(stops[self._order]), len(stops))
        self._stops = stops[self._order[self._firsts[:-1]]]
        self._steps = np.append(
            run_starts(steps[self._order[self._firsts[:-1]]]), len(self._stops)
        )

    def sums(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute per-segment forward log sums of shape (models, positions) from (models, arcs) log weights."""
        log_alpha = np.zeros((len(log_weights), self.cuts[-1] + 1))
        sources = self.sources[self._order]
        for low, high in pairwise(self._steps):
            arcs = slice(self._firsts[low], self._firsts[high])
            path_scores = log_alpha.take(sources[arcs], axis=1) + log_weights.take(
                self._order[arcs], axis=1
            )
            log_alpha[:, self._stops[low:high]] = np.logaddexp.reduceat(
                path_scores, self._firsts[low:high] - arcs.start, axis=1
            )
        return log_alpha


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    Every occurrence of a piece is an *arc*, with its piece id in ``pieces`` and its word index in ``owners``.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        lengths = pc.binary_length(words).to_numpy() + 1
        text_bytes = np.frombuffer(
            b" ".join([b"", *words.cast(pa.large_binary()).to_numpy(False)]), np.uint8
        )
        self._size = len(text_bytes)
        self._word_starts = np.cumsum(lengths) - lengths
        word_indices = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        edge_index = pd.Index(trie.edges)

        arcs = []
        starts = np.arange(self._size)
        nodes = np.full(self._size, -1)
        while len(starts):
            length = len(arcs) + 1
            nodes = edge_index.get_indexer(
                256 * nodes + text_bytes[starts + length - 1]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_piece = trie.pieces[nodes] >= 0
            arcs.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    trie.pieces[nodes[is_piece]],
                )
            )
            in_same_word = word_indices[starts + length] == word_indices[starts]
            starts = starts[in_same_word]
            nodes = nodes[in_same_word]
        self._starts, self._stops, self.pieces = map(np.concatenate, zip(*arcs))
        self.owners = word_indices[self._starts]

    @cached_property
    def _forward(self) -> _ForwardPass:
        return _ForwardPass(self._starts, self._stops, self._size)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute marginal log-likelihoods of shape (models, words) from (models, pieces) log probabilities."""
        cuts = self._forward.cuts
        segment_scores = self._forward.sums(log_probs.take(self.pieces, axis=1))[
            :, cuts[1:]
        ]
        return np.add.reduceat(
            segment_scores, np.searchsorted(cuts, self._word_starts), axis=1
        )

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability from the arcs' log probabilities, using forward-backward."""
        forward = self._forward
        backward = _ForwardPass(
            self._size - self._stops, self._size - self._starts, self._size
        )
        (log_alpha,), (log_beta,) = forward.sums(log_weights[None]), backward.sums(
            log_weights[None]
        )
        log_normalisers = log_alpha[forward.cuts[forward.stretches + 1]]
        return np.exp(
            log_alpha[forward.sources]
            + log_weights
            + log_beta[backward.sources]
            - log_normalisers
        )
