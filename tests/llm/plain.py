"""Naive reference implementations used to verify the library's corpus operators."""

from collections import defaultdict

import numpy as np

from tests.llm.corpora import WORD_PATTERN


def reference_runs(
    text: str | None, min_words: int = 24, min_periods: int = 3
) -> tuple[list[tuple], str]:
    """Return the (start, length, period) of every repeated run, found by brute force, and the collapsed text."""
    words = WORD_PATTERN.findall(text or "")
    periods = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], word_ids[period:] != word_ids[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for run_index in np.flatnonzero(
            lengths >= max(min_words, min_periods * period)
        ):
            periods.setdefault(
                (int(boundaries[run_index]), int(lengths[run_index])), period
            )
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return runs, " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return every node of the prefix trie, built from a dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def get_subtree(prefix: tuple) -> list[tuple]:
        return [
            prefix,
            *(
                node
                for turn in children[prefix]
                for node in get_subtree((*prefix, turn))
            ),
        ]

    def count_bytes(prefix: tuple) -> int:
        return len(prefix[-1][1].encode()) if prefix else 0

    return [
        {
            "conv_id": conv_ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_bytes": count_bytes(prefix),
            "n_convs": len(conv_ids),
            "n_children": len(children[prefix]),
            "n_leaves": sum(not children[node] for node in get_subtree(prefix)),
            "saved_bytes": sum(
                (len(ids_by_prefix[node]) - 1) * count_bytes(node)
                for node in get_subtree(prefix)
            ),
            "ends": [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(prefix)
            ],
        }
        for prefix, conv_ids in ids_by_prefix.items()
    ]
