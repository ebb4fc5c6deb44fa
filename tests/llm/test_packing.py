import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from morrowcast.llm.bins import best_fit, fix_dominant_sets, plan_bins
from morrowcast.llm.packing import assemble_sequences, pack_documents
from morrowcast.llm.queries import packed_pieces, word_vocabulary
from morrowcast.llm.training_order import pack_in_training_order
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    load_docs,
)

CAPACITY = 30


def count_lengths(lengths) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_bin_contents(plan) -> list[list[int]]:
    return [
        [length for length, count in bins.contents for _ in range(count)]
        for bins in plan
        for _ in range(bins.copies)
    ]


def min_bin_count(lengths: list[int], free_capacities: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(free_capacities)
    *rest, length = sorted(lengths)
    choices = {
        tuple(sorted((*free_capacities[:n], free - length, *free_capacities[n + 1 :])))
        for n, free in enumerate((*free_capacities, CAPACITY))
    }
    return min(min_bin_count(rest, choice) for choice in choices if choice[0] >= 0)


def reference_chunks(docs: list[Doc], capacity: int):
    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    for doc in docs:
        token_ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc.doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def assert_packed_tightly(rows: list, docs: list[Doc], capacity: int) -> None:
    assert Counter(tuple(row[:5]) for row in rows) == Counter(
        reference_chunks(docs, capacity)
    )
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / capacity + 2


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(5, 14), max_size=9))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = fix_dominant_sets(count_lengths(lengths))
    bins = expand_bin_contents(fixed_bins)
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(bins, remaining_lengths)) == sorted(lengths) and all(
        sum(items) <= CAPACITY for items in bins
    )
    assert len(bins) + min_bin_count(remaining_lengths) == min_bin_count(lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    bins = expand_bin_contents(best_fit(count_lengths(lengths)))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        lengths
    )


def test_reduction_fixes_pairs_and_triples_and_plan_size_is_bounded():
    fixed_bins, remaining_counts = fix_dominant_sets(
        count_lengths([30, 29, 20, 10, 16, 7, 6])
    )
    assert (
        expand_bin_contents(fixed_bins) == [[30], [29], [20, 10], [16, 7, 6]]
        and not remaining_counts.any()
    )
    assert len(plan_bins(count_lengths(range(1, 12)) * 10**12)) < 3 * CAPACITY


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_contain_token_ids_of_every_row(spark, by_word):
    docs = [
        Doc(i, make_random_text(i, i % 70)) for i in range(200)
    ] + make_edge_case_docs()
    docs += [
        Doc(300, "It's <|endoftext|>a<|startoftext|> 12,5 'll İ"),
        Doc(301, "a " * 127),
        Doc(302, "a " * 128),
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, docs),
        replace(word_vocabulary(), splits_at_spaces=by_word),
        128,
    )
    rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_packed_tightly(rows, docs, 128)
    for row in rows:
        assert (
            zlib.crc32(
                np.array(sequences[row.sequence_id][row.offset :][: row.length], "<u4")
            )
            == row.ids_crc32
        )


@pytest.mark.parametrize("docs", [[], [Doc(None, None)]])
def test_packs_empty_corpus_and_null_text(spark, docs):
    assert_packed_tightly(
        pack_documents(make_corpus_df(spark, docs), word_vocabulary(), 8).collect(),
        docs,
        8,
    )


def test_packed_pieces_query_packs_stored_documents_tightly(spark):
    assert_packed_tightly(
        packed_pieces(spark, get_data_dir("sf0.01")).collect(),
        load_docs("sf0.01"),
        2048,
    )


@pytest.mark.parametrize("end_id", [0, 65_535, 65_536])
def test_training_order_preserves_small_and_large_token_ids(spark, end_id):
    vocabulary = replace(word_vocabulary(), end_id=end_id)
    text = f"{make_random_text(1, 200)} <|startoftext|>"
    packed_df = pack_in_training_order(
        make_corpus_df(spark, [Doc(1, text)]), vocabulary, 64
    )
    expected = (
        Tokenizer.from_file(vocabulary.path).encode(text, add_special_tokens=False).ids
    )
    assert max(expected) > 1 << 15 and dict(packed_df.dtypes)["ids"] == "array<int>"
    assert [
        token for row in packed_df.orderBy("piece").collect() for token in row.ids
    ] == [*expected, end_id]
