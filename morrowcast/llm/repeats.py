"""Exact substring deduplication: remove every byte of a long substring that occurs earlier in the corpus.

The corpus is indexed in many small buckets, chosen so that identical windows are always colocated:

1. Compute an anchor for every window. Windows whose anchor is unique in the corpus cannot be duplicates.
2. Shuffle the remaining windows, as whole passages, to their anchor's bucket (the ``home`` column). The bucket
   key is the anchor's position in the document with the smallest hash, so each bucket collects the exact and
   near duplicates of one span of text.
3. In each bucket, build a run-length Burrows-Wheeler index of the earlier passages and stream the later ones
   against it. A matching statistic equal to the window length marks a duplicate.

An anchor that is too frequent for one bucket is treated as a skewed key and gets dedicated buckets. Its identical
passages are combined before the shuffle, and the distinct ones are salted across as many buckets as needed. Windows
left unmatched in their own bucket are then deduplicated across those buckets, so task size does not depend on how
often any text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from morrowcast.errors import require_integer
from morrowcast.functions.sql import aliased
from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.anchors import WORD_BYTES, segment_windows
from morrowcast.llm.run_index import RunLengthIndex, encode_by_collection
from morrowcast.llm.tables import (
    DOCUMENT_KEY,
    join_facts,
    scratch_store,
    unused_column_prefix,
    materialise_shared,
    with_struct_fields,
)
from morrowcast.llm.words import blocks, run_starts, batch_slices
from morrowcast.operators.frames import derive, stack, summarise

_TEXT_BYTES_EXPR = "binary(coalesce(text, ''))"
_BUCKET_BYTES = 512
_INDEX_BYTES = 1 << 21
_SPAN_COLUMNS = ["id", "variant", "start", "windows"]
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_bytes": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, min_length: int = 100, anchor_length: int = 32, crowded: int = 256
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges) and the deduplicated ``kept_bytes`` and ``kept_text``.

    A byte is removed if it belongs to a substring of ``min_length`` bytes that also starts earlier, either in a
    document with a smaller id or at a lower offset in the same document. Matches may overlap but never cross
    documents. In ``kept_text``, the remainder of a partially removed character becomes U+FFFD.

    Nothing is removed from null or short texts. Duplicate rows count as one document and get the same result.
    Different texts with the same id, or with a null id, are ordered by content hash. ``anchor_length`` and
    ``crowded`` (the count above which an anchor is treated as skewed) affect only partitioning, never the result.
    """
    require_integer("min_length", min_length, WORD_BYTES, 1 << 16)
    require_integer("anchor_length", anchor_length, WORD_BYTES, min_length)
    require_integer("crowded", crowded, 1)
    texts = docs.selectExpr(
        *aliased(DOCUMENT_KEY), f"{_TEXT_BYTES_EXPR} AS bytes"
    ).filter(f"length(bytes) >= {min_length}")
    edges_column = unused_column_prefix(docs)
    with scratch_store(docs.sparkSession) as store:
        with scratch_store(docs.sparkSession) as temp_store:
            segments = temp_store(_compute_anchors(texts, min_length, anchor_length))
            candidates = store(
                _merge_adjacent_segments(
                    segments.join(
                        temp_store(_assign_buckets(segments, crowded)), "anchor"
                    )
                )
            )
        spans_by_doc = summarise(
            candidates,
            DOCUMENT_KEY,
            passages="collect_list(struct(home, crowd, turn, start, windows))",
        )
        passages = store(_extract_passages(texts, store(spans_by_doc), min_length))
        salted = _salt_skewed_buckets(passages.filter("home IS NULL"), crowded, store)
        single_pass = stack(
            [passages.filter("home IS NOT NULL"), salted.filter("is_final")]
        )
        locally_unmatched = _find_unmatched_by_bucket(
            salted.filter("NOT is_final"), min_length, with_bytes=True
        )
        first_occurrences = _find_unmatched_by_bucket(
            single_pass, min_length
        ).unionByName(_earliest_windows(locally_unmatched, min_length))
        boundaries = materialise_shared(
            _find_repeat_boundaries(candidates, first_occurrences).withColumnRenamed(
                "edges", edges_column
            )
        )

    def remove_spans_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_spans(text.as_py(), doc_edges, min_length)
                for text, doc_edges in zip(texts, edges.to_pylist())
            ),
            _REMOVAL_RESULT_TYPE,
        )

    remove_spans_udf = arrow_udf(
        remove_spans_batch,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    result = with_struct_fields(
        join_facts(docs, boundaries, DOCUMENT_KEY),
        remove_spans_udf(expr(_TEXT_BYTES_EXPR), edges_column),
    ).drop(edges_column)
    return derive(result, kept_text="make_valid_utf8(string(kept_bytes))")


def _byte_strings(strings: pa.Array) -> Ragged:
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
    )


def _compute_anchors(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["bytes"]):
                doc_indices, *segment_columns = segment_windows(
                    _byte_strings(batch["bytes"][block]), min_length, anchor_length
                )
                keys = batch[block].drop_columns("bytes").take(doc_indices)
                yield pa.record_batch(
                    [*keys.columns, *segment_columns],
                    [*_SPAN_COLUMNS, "anchor", "recurs"],
                )

    return texts.mapInArrow(
        segment_batches,
        "id long, variant long, start int, windows int, anchor long, recurs boolean",
    )


def _assign_buckets(segments: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the anchors that occur more than once, each with its bucket key in ``home``.

    An anchor that is skewed or recurs consecutively gets a skew key in ``crowd`` instead, which is odd if it recurs.
    """
    bucket_expr = f"xxhash64(id, variant) ^ (start DIV {_BUCKET_BYTES})"
    counts = summarise(
        segments,
        ["anchor"],
        uses="count(*)",
        recurs="bool_or(recurs)",
        home=f"min({bucket_expr})",
    )
    is_skewed = f"uses > {skew_threshold} OR recurs"
    return counts.filter("uses > 1 OR recurs").selectExpr(
        "anchor",
        f"if({is_skewed}, NULL, home) AS home",
        f"if({is_skewed}, anchor & -2 | int(recurs), NULL) AS crowd",
    )


def _merge_adjacent_segments(candidates: DataFrame) -> DataFrame:
    """Merge a document's adjacent segments that share a bucket and an anchor occurrence number (``turn``).

    No window occurs twice under the same document and occurrence number, and a higher number is later in the text.
    """
    segments = (
        candidates.select(*_SPAN_COLUMNS, "anchor", "home", "crowd")
        .distinct()
        .repartition("id", "variant")
    )
    numbered = derive(
        segments,
        turn="row_number() OVER (PARTITION BY id, variant, anchor ORDER BY start)",
    )
    cumulative_gap = "start + windows - sum(windows) OVER (PARTITION BY id, variant, home, turn ORDER BY start)"
    with_span_ids = derive(
        numbered, stretch=f"if(home IS NULL, start, {cumulative_gap})"
    )
    keys = ["id", "variant", "home", "crowd", "turn", "stretch"]
    return summarise(
        with_span_ids, keys, start="min(start)", windows="int(sum(windows))"
    ).drop("stretch")


def _extract_passages(
    texts: DataFrame, spans_by_doc: DataFrame, min_length: int
) -> DataFrame:
    passages = texts.join(spans_by_doc, list(DOCUMENT_KEY)).selectExpr(
        *texts.columns, "inline(passages)"
    )
    return derive(
        passages, bytes=f"substr(bytes, start + 1, windows + {min_length - 1})"
    )


def _salt_skewed_buckets(
    passages: DataFrame, skew_threshold: int, store: Store
) -> DataFrame:
    """Salt each skew key into one bucket per ``skew_threshold`` distinct passages, keeping their first and last copies.

    ``is_final`` marks buckets that need no second pass: the key has only one, and no passage can repeat within itself.
    """
    position_expr = "struct(id, variant, start)"
    distinct = store(
        summarise(
            passages,
            ["crowd", "bytes"],
            first=f"min({position_expr})",
            last=f"max({position_expr})",
        )
    )
    bucket_counts = store(
        summarise(distinct, ["crowd"], homes=f"ceil(count(*) / {skew_threshold})")
    )
    salted = distinct.join(bucket_counts, "crowd").selectExpr(
        "xxhash64(crowd, pmod(xxhash64(bytes), homes)) AS home",
        "homes = 1 AND crowd % 2 = 0 AS is_final",
        "bytes",
        "inline(array_distinct(array(first, last)))",
    )
    return derive(salted, turn="start")


def _earliest_windows(passages: DataFrame, min_length: int) -> DataFrame:
    """Return the first occurrence of each distinct window. Windows are shuffled as 128-bit hashes."""
    windows = passages.selectExpr("*", "explode(sequence(0, windows - 1)) AS shift")
    hash_exprs = [
        f"xxhash64({seed}, substr(bytes, shift + 1, {min_length}))" for seed in (0, 1)
    ]
    earliest = summarise(
        windows, hash_exprs, place="min(struct(id, variant, start + shift AS start))"
    )
    return earliest.selectExpr("place.*", "1 AS windows")


def _find_unmatched_by_bucket(
    passages: DataFrame, min_length: int, with_bytes: bool = False
) -> DataFrame:
    """Return the spans of windows that do not occur in any earlier passage in the same bucket."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            collapsed, sizes = _collapse_duplicates(batch["passages"])
            for chunk in batch_slices(sizes, _INDEX_BYTES):
                buckets = collapsed[chunk]
                ids, variants, occurrences, starts, strings = (
                    buckets.flatten().flatten()
                )
                buckets_and_ranks = _rank_within_buckets(
                    buckets.value_lengths().to_numpy(),
                    ids.to_numpy(),
                    variants.to_numpy(),
                    occurrences.to_numpy(),
                )
                passage_indices, offsets, window_counts = find_unmatched_spans(
                    _byte_strings(strings), *buckets_and_ranks, min_length
                )
                span_arrays = (starts.to_numpy()[passage_indices] + offsets).astype(
                    np.int32
                ), window_counts.astype(np.int32)
                unmatched = pa.record_batch(
                    [
                        ids.take(passage_indices),
                        variants.take(passage_indices),
                        *span_arrays,
                    ],
                    _SPAN_COLUMNS,
                )
                if with_bytes:
                    unmatched = unmatched.append_column(
                        "bytes", strings.take(passage_indices)
                    ).append_column("skip", pa.array(offsets))
                yield unmatched

    passages_expr = "sort_array(collect_set(struct(id, variant, turn, start, bytes)))"
    buckets = summarise(passages, ["home"], passages=passages_expr)
    schema = "id long, variant long, start int, windows int"
    if not with_bytes:
        return buckets.mapInArrow(match_batches, schema)
    return derive(
        buckets.mapInArrow(match_batches, f"{schema}, bytes binary, skip long"),
        bytes="substr(bytes, int(skip) + 1)",
    )


def _collapse_duplicates(homes: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
    """Keep at most two copies of each passage per bucket, and return the buckets and their sizes in bytes.

    All duplicates of a passage follow its first occurrence, so streaming gives the same result for each of them.
    """
    passages = homes.flatten()
    bucket_indices = np.repeat(np.arange(len(homes)), homes.value_lengths().to_numpy())
    dedup_keys = (
        bucket_indices << 32
        | passages.field("bytes").dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(dedup_keys, kind="stable")
    keep_mask = np.ones(len(dedup_keys), bool)
    keep_mask[order[2:]] = dedup_keys[order[2:]] != dedup_keys[order[:-2]]
    passages = passages.filter(keep_mask)
    bucket_indices = bucket_indices[keep_mask]
    bounds = np.searchsorted(bucket_indices, np.arange(len(homes) + 1)).astype(np.int32)
    sizes = np.bincount(
        bucket_indices, _byte_strings(passages.field("bytes")).lengths
    ).astype(np.int64)
    return pa.ListArray.from_arrays(bounds, passages), sizes


def _rank_within_buckets(
    bucket_sizes: np.ndarray, *order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's bucket and its zero-based dense rank in that bucket by the presorted ``order`` columns."""
    buckets = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    ranks = np.searchsorted(
        run_starts(buckets, *order), np.arange(len(buckets)), "right"
    )
    return buckets, ranks - ranks[np.cumsum(bucket_sizes) - bucket_sizes][buckets]


def find_unmatched_spans(
    passages: Ragged, homes: np.ndarray, ranks: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the passage index, offset and window count of every span with no lower-ranked match in its bucket.

    All higher ranks are first streamed against rank 0, which eliminates most of its duplicates. Adjacent ranks
    are then paired as in a merge sort: the lower is indexed, the upper is streamed against it, and the unmatched
    spans are merged into the lower. All buckets (``homes``) and pairs share one index per step.
    """
    spans = np.stack(
        [np.arange(len(homes)), np.zeros_like(homes), passages.lengths - min_length + 1]
    )

    def encode_spans(mask: np.ndarray, pair_ids: np.ndarray) -> Ragged:
        passage_indices, offsets, window_counts = spans[:, mask]
        layout = Ragged(passages.values, window_counts + min_length - 1)
        data = passages.values[
            layout.each(passages.starts[passage_indices] + offsets) + layout.places
        ]
        return encode_by_collection(Ragged(data, layout.lengths), pair_ids[mask])

    # After the first step, rank 0 stays unpaired and the other ranks are shifted to start at a power of two.
    num_steps = int(max(ranks.max() - 1, 0)).bit_length()
    shifted_ranks = np.where(ranks > 0, ranks - 1 + (2 << num_steps), 0)
    for merged_ranks in (
        np.minimum(ranks, 1),
        *(shifted_ranks >> step for step in range(num_steps)),
    ):
        span_ranks = merged_ranks[spans[0]]
        pair_ids, is_upper = (
            np.unique(homes[spans[0]] << 32 | span_ranks >> 1, return_inverse=True)[1],
            span_ranks % 2 == 1,
        )
        is_indexed = ~is_upper & np.isin(pair_ids, pair_ids[is_upper])
        is_streamed = is_upper & np.isin(pair_ids, pair_ids[~is_upper])
        if not is_streamed.any():
            continue
        patterns = encode_spans(is_streamed, pair_ids)
        statistics = RunLengthIndex(
            encode_spans(is_indexed, pair_ids), min_length
        ).matching_statistics(patterns)
        passage_indices, offsets, window_counts = spans[:, is_streamed]
        is_unmatched = (statistics < min_length) & (
            patterns.places < patterns.each(window_counts)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_unmatched, prepend=False)).reshape(-1, 2).T
        )
        pattern_indices = np.searchsorted(patterns.starts, starts, "right") - 1
        unmatched = (
            passage_indices[pattern_indices],
            offsets[pattern_indices] + starts - patterns.starts[pattern_indices],
            ends - starts,
        )
        spans = np.hstack([spans[:, ~is_streamed], unmatched])
    return spans


def _find_repeat_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the boundaries of each document's spans of duplicate windows: the candidates minus first occurrences."""

    def to_boundary_deltas(spans: DataFrame, sign: int) -> DataFrame:
        return spans.selectExpr(
            "id",
            "variant",
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (edge, step)",
        )

    net_deltas = summarise(
        to_boundary_deltas(candidates, 1).union(
            to_boundary_deltas(first_occurrences, -1)
        ),
        [*DOCUMENT_KEY, "edge"],
        step="sum(step)",
    )
    return summarise(
        net_deltas.filter("step != 0"),
        DOCUMENT_KEY,
        edges="sort_array(collect_list(edge))",
    )


def _remove_spans(
    text: bytes, edges: list[int] | None, min_length: int
) -> tuple[list[tuple[int, int]], bytes]:
    if not edges:
        return [], text
    spans = []
    for start, stop in zip(edges[::2], edges[1::2]):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + min_length - 1))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return spans, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
