"""Detect and collapse periodic repetition in text, as found in scraped lists and degenerate model output.

A *run* is a maximal periodic span of words, described by its smallest period. Its last two periods
form a square that cannot be shifted right: a branching tandem repeat (Stoye and Gusfield, 2002).
The two halves of such a square start suffixes in different children of the LCP interval whose depth is
the period. It is therefore enough to probe the inverse suffix array at plus and minus that depth for the
suffixes of all but the largest child (Abouelhoda, Kurtz and Ohlebusch, 2004). Left-rotating each square
recovers its run. This finds runs of any period exactly, with O(n log n) checks and no suffix tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from morrowcast.errors import require_integer
from morrowcast.kernels.ragged import Ragged, structs
from morrowcast.llm.suffixes import SuffixArray
from morrowcast.llm.tables import TEXT, with_struct_fields
from morrowcast.llm.words import Words, blocks, run_starts, batch_slices

_BLOCK_BYTES = 1 << 19
_TESTS_PER_STEP = 1 << 18
_FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def find_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Add ``n_words``, the ``runs`` that meet ``min_words`` and ``min_periods``, and ``collapsed_text``.

    Each run has a ``start``, ``length`` and ``period`` measured in words, which are matched exactly. Runs may
    overlap or nest, and are sorted by start and then period. The collapsed text drops the words after the
    first period of every run and joins the rest with single spaces.

    Null or empty text has no runs and collapses to an empty string. Rows are processed independently,
    so duplicate rows get the same result and no shuffle is needed.
    """
    require_integer("min_words", min_words, 2)
    require_integer("min_periods", min_periods, 2)

    def detect_runs(texts: pa.Array) -> pa.Array:
        chunks = (
            _summarise_runs(Words(texts[block]), min_words, min_periods)
            for block in blocks(texts, _BLOCK_BYTES)
        )
        return pa.concat_arrays(list(chunks))

    return with_struct_fields(docs, arrow_udf(detect_runs, _FIELDS)(expr(TEXT)))


def strongest_run(runs: str = "runs") -> str:
    """Build SQL for the run with the most periods, or null if none. Comparison is exact; ties keep the first run."""
    has_more_periods = (
        "best IS NULL OR run.length * best.period > best.length * run.period"
    )
    return f"aggregate({runs}, get({runs}, 0), (best, run) -> if({has_more_periods}, run, best))"


def _summarise_runs(words: Words, min_words: int, min_periods: int) -> pa.StructArray:
    # Give each text a disjoint alphabet and a unique sentinel on either side to prevent matches across texts.
    n_texts = len(words.counts)
    boundaries = np.append(0, np.cumsum(words.counts + 1))
    scoped_word_ids = words.owners * len(words.vocabulary) + words.ids
    symbols = np.insert(
        scoped_word_ids,
        boundaries - np.arange(n_texts + 1),
        -1 - np.arange(n_texts + 1),
    )
    starts, stops, periods = _find_periodic_runs(
        SuffixArray(symbols), min_words, min_periods
    )

    text_indices = np.searchsorted(boundaries, starts) - 1
    runs = structs(
        start=starts - boundaries[text_indices] - 1,
        length=stops - starts,
        period=periods,
    )
    deltas = np.bincount(starts + periods, minlength=len(symbols)) - np.bincount(
        stops, minlength=len(symbols)
    )
    keep_mask = np.delete(np.cumsum(deltas), boundaries) == 0
    collapsed_words = Ragged(
        words.vocabulary.take(words.ids[keep_mask]),
        np.bincount(words.owners[keep_mask], minlength=n_texts),
    )
    return structs(
        n_words=words.counts,
        runs=Ragged(runs, np.bincount(text_indices, minlength=n_texts)).to_arrow(),
        collapsed_text=pc.binary_join(
            collapsed_words.to_arrow(), pa.scalar(" ", words.vocabulary.type)
        ),
    )


def _find_periodic_runs(
    suffixes: SuffixArray, min_words: int, min_periods: int
) -> np.ndarray:
    """Return the starts, stops and smallest periods of runs that meet both thresholds, sorted by start and period."""
    chunks = [np.zeros((3, 0), np.int64)]
    for squares, periods in _branching_squares(suffixes):
        starts = squares - suffixes.agreement(
            squares, squares + periods, backwards=True
        )
        stops = squares + 2 * periods
        is_long_enough = stops - starts >= np.maximum(min_periods * periods, min_words)
        chunks.append(np.stack([starts, stops, periods])[:, is_long_enough])
    runs = np.concatenate(chunks, axis=1)
    # Squares at a multiple of the period yield the same span, so deduplicate spans and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0], runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _branching_squares(
    suffixes: SuffixArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and periods of squares that the next symbol does not extend. A square may appear twice."""
    children = suffixes.smaller_children()
    sizes = children.stop - children.start
    for batch in batch_slices(sizes, _TESTS_PER_STEP):
        members = Ragged(suffixes.order, sizes[batch])
        depth, parent_start, parent_stop, start, stop = (
            members.each(field[batch]) for field in children
        )
        positions = suffixes.order[start + members.places]
        for candidates in (positions + depth, positions - depth):
            rank = suffixes.inverse.take(candidates, mode="clip")
            is_sibling = ((parent_start <= rank) & (rank < start)) | (
                (stop <= rank) & (rank < parent_stop)
            )
            yield np.minimum(positions, candidates)[is_sibling], depth[
                is_sibling
            ].astype(np.int64)
