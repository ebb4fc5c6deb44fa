"""Balanced-parentheses tree encoding: each node is an opening bit, its children in order, and a closing bit."""

from __future__ import annotations

import numpy as np

from morrowcast.llm.range_tree import RangeTree


def encode_paths(lengths: np.ndarray, lcp_lengths: np.ndarray) -> bytes:
    """Encode the trie of sorted paths at two bits per node, given their lengths and longest common prefix array."""
    close_counts = np.append(0, lengths[:-1]) - lcp_lengths
    counts = np.concatenate(
        [
            [0, 1],
            np.column_stack([close_counts, lengths - lcp_lengths]).ravel(),
            [lengths[-1] + 1],
        ]
    )
    return np.packbits(np.repeat(np.arange(len(counts)) % 2, counts)).tobytes()


class BalancedParentheses:
    """Navigate an encoded tree. Nodes are identified by their opening bit position; ``opens`` lists them in preorder.

    The *excess* is the number of nodes still open before a position. At an opening bit it equals the node's depth.
    """

    def __init__(self, encoded: bytes, n_nodes: int) -> None:
        bits = np.unpackbits(np.frombuffer(encoded, np.uint8), count=2 * n_nodes).view(
            np.int8
        )
        self.opens = np.flatnonzero(bits)
        self.excess = np.pad(np.cumsum(2 * bits - 1, dtype=np.int32), (1, 0))
        self._leaf_ranks = np.pad(np.cumsum(bits[:-1] > bits[1:]), (1, 0))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Find each node's closing bit: the first position after which the excess returns to the node's depth."""
        return RangeTree(self.excess).next_equal(opens, self.excess[opens]) - 1

    def enclose(self, opens: np.ndarray) -> np.ndarray:
        """Find each node's parent with a backward excess search. Return -1 for the root."""
        last = len(self.excess) - 1
        return last - RangeTree(self.excess[::-1]).next_equal(
            last - opens, self.excess[opens] - 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes that open before each position. For a node, this is its preorder index."""
        return (positions + self.excess[positions]) // 2

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves (``()`` pairs) that open before each position."""
        return self._leaf_ranks[positions]
