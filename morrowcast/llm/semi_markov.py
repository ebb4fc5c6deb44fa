"""A semi-Markov conditional random field over all segments of a text (Sarawagi and Cohen, 2004).

A labelling splits a text into entities of bounded length and single outside (O) tokens. Its score is the
sum of each entity's span-level feature weights, plus a transition weight for each pair of adjacent entities.
Label 0 is the outside label, whose weights are fixed at 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from morrowcast.llm.segments import FEATURE_SLOTS, MAX_TOKENS, SegmentForms, Tokens

Span = tuple[str, int, int]

_TOKENS_PER_STEP = 1 << 15
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.5


class Example(NamedTuple):
    """A training example: a short text and all its entity spans, as ``(kind, start, end)``."""

    text: str
    spans: Sequence[Span]


class Tagger(NamedTuple):
    """A fixed-size entity tagger, with ``weights`` by hashed feature and kind, and ``transitions`` between kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(
        self, openings: np.ndarray, closings: np.ndarray, forms: Iterable[SegmentForms]
    ) -> Iterator[np.ndarray]:
        """Yield a score matrix for each segment length, indexed by first token and entity kind."""
        start_scores = self._summed(openings)
        end_scores = self._summed(closings)
        for offset, (form_ids, features, is_candidate) in enumerate(forms):
            scores = np.where(
                is_candidate[:, None], self._summed(features), -np.inf
            ).take(form_ids, axis=0)
            scores += start_scores
            scores += end_scores[offset : offset + len(form_ids)]
            yield scores

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of each text's highest-scoring labelling, ordered by position."""
        tokens, spans = Tokens(texts), [[] for _ in texts]
        for text_idx, candidates in groupby(
            self._viable(tokens), lambda entity: tokens.owners[entity[0]]
        ):
            for first, stop, kind in viterbi_decode(list(candidates), self.transitions):
                spans[text_idx].append(
                    (
                        self.kinds[kind],
                        int(tokens.starts[first]),
                        int(tokens.ends[stop - 1]),
                    )
                )
        return spans

    def _summed(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(feature, axis=0) for feature in features)

    def _viable(self, tokens: Tokens) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored candidates by first token, pruning those that cannot beat the outside label in any context."""
        threshold = np.float32(-2 * self.transitions.max(initial=0))
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            candidates = []
            features = _extract_features(
                tokens, start, min(start + _TOKENS_PER_STEP, len(tokens))
            )
            for length, scores in enumerate(self.scores(*features), 1):
                rows, kinds = np.divmod(
                    np.flatnonzero(scores > threshold), max(len(self.kinds), 1)
                )
                columns = (
                    start + rows,
                    start + rows + length,
                    kinds,
                    scores[rows, kinds],
                )
                candidates += zip(*(column.tolist() for column in columns))
            yield from sorted(candidates)


def _extract_features(
    tokens: Tokens, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, list[SegmentForms]]:
    """Extract features for all segments that start in the given token range."""
    first_tokens = np.arange(start, stop)
    last_tokens = np.arange(start, stop + MAX_TOKENS - 1)
    return (
        tokens.openings(first_tokens),
        tokens.closings(last_tokens),
        list(tokens.forms(first_tokens)),
    )


def viterbi_decode(
    entities: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run Viterbi decoding over ``(first token, stop, kind, score)`` entities, sorted by first token.

    A path is a score and a linked list of entities. ``frontier`` holds the best path for each stop and
    kind not yet passed, and ``best_closed`` the best path that is followed by an outside token.
    """
    best_closed, frontier = (0.0, ()), {}

    def best(paths) -> tuple:
        return max(paths, key=lambda path: path[0])

    for first, stop, kind, score in entities:
        for passed_stop in [pos for pos in frontier if pos < first]:
            best_closed = best([best_closed, *frontier.pop(passed_stop).values()])
        adjacent = (
            (total + transitions[prev, kind], node)
            for prev, (total, node) in frontier.get(first, {}).items()
        )
        total, node = best([best_closed, *adjacent])
        paths_by_kind, path = frontier.setdefault(stop, {}), (
            total + score,
            ((first, stop, kind), node),
        )
        paths_by_kind[kind] = best([paths_by_kind.get(kind, path), path])
    node, decoded = (
        best(
            [
                best_closed,
                *(path for paths in frontier.values() for path in paths.values()),
            ]
        )[1],
        [],
    )
    while node:
        entity, node = node
        decoded.append(entity)
    return decoded[::-1]


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over ``scores``, indexed by first token, length - 1, sequence and label.

    Returns each segment's marginal probability in the same shape, and the expected transition counts.
    """
    seq_len, max_length, batch_size, num_labels = scores.shape
    alpha, beta = np.full(
        (2, seq_len + max_length + 1, batch_size, num_labels), -np.inf
    )
    alpha_start, beta_start = np.empty((2, seq_len, batch_size, num_labels))
    alpha[0, :, 0] = beta[seq_len] = 0
    for pos in range(seq_len):
        offsets = np.arange(min(max_length, pos + 1))
        alpha_start[pos] = _log_sum_exp(alpha[pos].T[:, :, None] + transitions[:, None])
        alpha[pos + 1] = _log_sum_exp(
            alpha_start[pos - offsets] + scores[pos - offsets, offsets]
        )
    log_z = _log_sum_exp(alpha[seq_len].T)[:, None]
    probs = np.empty_like(scores)
    for pos in reversed(range(seq_len)):
        suffix_scores = scores[pos] + beta[pos + 1 : pos + max_length + 1]
        probs[pos] = _exp(alpha_start[pos] + suffix_scores - log_z)
        beta_start[pos] = _log_sum_exp(suffix_scores)
        beta[pos] = _log_sum_exp(beta_start[pos].T[:, :, None] + transitions.T[:, None])
    return probs, _exp(
        (alpha[:seq_len] - log_z)[..., None] + transitions + beta_start[:, :, None]
    ).sum(axis=(0, 1))


def _exp(values: np.ndarray) -> np.ndarray:
    """Compute the exponential, clipping the input to avoid the slow path for results near 0."""
    return np.exp(np.maximum(values, -100))


def _log_sum_exp(values: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis."""
    max_values = values.max(axis=0)
    return max_values + np.log(
        _exp(values - np.maximum(max_values, -1e300)).sum(axis=0)
    )


def fit_tagger(examples: Sequence[Example], epochs: int = 2) -> Tagger:
    """Maximise conditional likelihood with AdaGrad. Entities that are not valid segments are treated as outside."""
    kinds = tuple(
        sorted({kind for example in examples for kind, _, _ in example.spans})
    )
    tagger = Tagger(
        kinds,
        np.zeros((FEATURE_SLOTS, len(kinds)), np.float32),
        np.zeros((len(kinds),) * 2),
    )
    accumulators = [np.full_like(parameters, 0.01) for parameters in tagger[1:]]
    for start in [*range(0, len(examples), _EXAMPLES_PER_STEP)] * epochs:
        for parameters, accumulator, (rows, gradient) in zip(
            tagger[1:],
            accumulators,
            _compute_gradients(tagger, examples[start : start + _EXAMPLES_PER_STEP]),
        ):
            accumulator[rows] += gradient**2
            parameters[rows] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return tagger


def _compute_gradients(tagger: Tagger, examples: Sequence[Example]) -> list[tuple]:
    """Compute gradients (expected minus observed counts) for the active weight rows and the transitions."""
    tokens = Tokens([example.text for example in examples])
    if not len(tokens) or not tagger.kinds:
        return []
    openings, closings, forms = _extract_features(tokens, 0, len(tokens))
    positions = np.arange(len(tokens)) - np.searchsorted(tokens.owners, tokens.owners)
    entity_idx = positions, slice(None), tokens.owners, slice(1, None)
    scores = np.full(
        (positions.max() + 1, MAX_TOKENS, len(examples), len(tagger.kinds) + 1), -np.inf
    )
    scores[:, 0, :, 0], scores[entity_idx] = 0, np.stack(
        list(tagger.scores(openings, closings, forms)), axis=1
    )
    probs, expected_transitions = marginals(scores, np.pad(tagger.transitions, (1, 0)))
    span_grad = probs[entity_idx]
    transition_grad = expected_transitions[1:, 1:]

    by_start, by_end = (
        {
            bound: token
            for token, bound in enumerate(zip(tokens.owners.tolist(), bounds.tolist()))
        }
        for bounds in (tokens.starts, tokens.ends)
    )
    for text_idx, example in enumerate(examples):
        preceding_kind = {}
        for name, start, end in sorted(example.spans, key=lambda span: span[1]):
            kind = tagger.kinds.index(name)
            first = by_start.get((text_idx, start))
            last = by_end.get((text_idx, end))
            if None in (first, last) or last - first >= MAX_TOKENS:
                continue
            if np.isfinite(scores[positions[first], last - first, text_idx, kind + 1]):
                span_grad[first, last - first, kind] -= 1
                preceding_kind[last + 1] = kind
                if first in preceding_kind:
                    transition_grad[preceding_kind[first], kind] -= 1

    def scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.transpose([np.bincount(indices, column, size) for column in values.T])

    last_tokens = np.add.outer(np.arange(len(tokens)), np.arange(MAX_TOKENS)).ravel()
    end_grad = scatter_add(
        last_tokens, span_grad.reshape(len(last_tokens), -1), closings.shape[1]
    )
    terms = [(openings, span_grad.sum(axis=1)), (closings, end_grad)]
    terms += [
        (f.features, scatter_add(f.numbers, span_grad[:, n], f.features.shape[1]))
        for n, f in enumerate(forms)
    ]
    rows, inverse = np.unique(
        np.concatenate([features.ravel() for features, _ in terms]), return_inverse=True
    )
    feature_grads = np.vstack(
        [np.tile(grad, (len(features), 1)) for features, grad in terms]
    )
    return [
        (rows, scatter_add(inverse, feature_grads, len(rows))),
        (slice(None), transition_grad),
    ]
