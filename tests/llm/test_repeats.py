import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowcast.kernels.ragged import Ragged
from morrowcast.llm import repeats
from morrowcast.llm.anchors import segment_windows
from morrowcast.llm.queries import repeated_passages
from morrowcast.llm.repeats import remove_repeats
from morrowcast.llm.run_index import RunLengthIndex, encode_by_collection
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    replace_words,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
    load_docs,
)

PASSAGES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(bytes),
        st.integers(0, 2),
    ),
    min_size=1,
)


def make_ragged(strings) -> Ragged:
    return Ragged(
        np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))
    )


def make_tagged_symbols(passages) -> Ragged:
    strings, collections = zip(*passages)
    return encode_by_collection(make_ragged(strings), np.array(collections))


def reference_removal(docs: list[Doc], window_length: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_length + 1):
            if (window := data[start : start + window_length]) in seen:
                duplicate_mask[start : start + window_length] = b"\1" * window_length
            seen.add(window)
        kept_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(PASSAGES, PASSAGES, st.integers(1, 12))
def test_matching_statistics_match_brute_force(indexed, patterns, limit):
    expected = [
        sum(
            any(
                pattern[start:end] in text
                for text, text_collection in indexed
                if text_collection == collection
            )
            for end in range(start + 1, min(start + limit, len(pattern)) + 1)
        )
        for pattern, collection in patterns
        for start in range(len(pattern))
    ]
    assert (
        RunLengthIndex(make_tagged_symbols(indexed), limit)
        .matching_statistics(make_tagged_symbols(patterns))
        .tolist()
        == expected
    )


def test_duplicates_add_no_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex(
            make_tagged_symbols([(make_random_text(1).encode(), 0)] * copies), 10
        )
        for copies in (1, 50)
    )
    assert len(duplicated_index.head_samples) == len(single_index.head_samples)


def test_segments_cover_all_windows_with_consistent_anchors():
    texts = [
        text.encode()
        for text in (
            make_random_text(1, 9000),
            make_random_text(2, 9) + make_random_text(1, 9000),
            "ab" * 900,
            "b" * 100,
            "ba" * 70,
        )
    ]
    anchors, covered = {}, []
    for text_index, start, num_windows, anchor, _ in zip(
        *segment_windows(make_ragged(texts), 100, 32)
    ):
        for offset in range(start, start + num_windows):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + 100], anchor)
                == anchor
            )
            covered.append((text_index, offset))
    assert covered == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]


@pytest.mark.parametrize(
    ("length", "anchor_length", "crowded"), [(100, 32, 256), (12, 8, 6)]
)
def test_remove_repeats_matches_brute_force(spark, length, anchor_length, crowded):
    rng = random.Random(0)
    original = make_random_text(1, 400)
    texts = [
        original,
        original,
        *(
            replace_words(original, rng.sample(range(400), 6), variant)
            for variant in range(20)
        ),
    ]
    texts += [
        f"{make_random_text(100 + n, 20)} {make_random_text(2, 25 if n % 3 else 10)} {make_random_text(500 + n, 20)}"
        for n in range(300)
    ]
    texts += [
        "a" * 3000,
        "a" * 100,
        "a" * 99,
        "xyz" * 500,
        (make_random_text(3, 30) + " ") * 7,
        "é" * 49 + "è" + "é" * 60,
    ]
    texts += ["".join(rng.choices("01", k=300)) for _ in range(8)]
    texts += [
        f"<{make_random_text(4, 50)[:size]}{size}".replace("ü", "u")
        for size in (98, 99, 100, 101)
    ]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in zip(rng.sample(range(-50, 900), len(texts)), texts)
    ]
    docs += [*make_edge_case_docs(), docs[5], Doc(None, original)]
    expected = reference_removal(docs, length)
    for row in check_and_collect_rows(
        remove_repeats(make_corpus_df(spark, docs), length, anchor_length, crowded),
        docs,
    ):
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["doc_id"], row["text"]]
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")


@pytest.mark.parametrize("copies", [300, 30_000])
def test_high_frequency_passage_is_deduplicated_by_index(spark, monkeypatch, copies):
    non_index_duplicate_counts = []
    original_earliest_windows = repeats._earliest_windows

    def spy_earliest_windows(passages_df, length):
        earliest_df = original_earliest_windows(passages_df, length)
        non_index_duplicate_counts.append(
            (passages_df.groupBy().sum("windows").first()[0] or 0) - earliest_df.count()
        )
        return earliest_df

    monkeypatch.setattr(repeats, "_earliest_windows", spy_earliest_windows)
    passage = make_random_text(0, 80)
    prefixes = [make_random_text(1 + i, 3) for i in range(1000)]
    docs = [
        Doc(doc_id, f"{prefixes[doc_id % 1000]} {passage}") for doc_id in range(copies)
    ]
    expected = reference_removal(docs, 100)
    actual = dict(
        remove_repeats(make_corpus_df(spark, docs))
        .select("doc_id", "kept_bytes")
        .collect()
    )
    assert actual == {
        doc_id: kept_bytes for (doc_id, _), (_, kept_bytes) in expected.items()
    }
    assert non_index_duplicate_counts[0] < 0.01 * copies * (len(passage.encode()) - 99)


def test_tie_break_is_deterministic_for_texts_sharing_doc_id(spark):
    docs = [Doc(7, f"{prefix}{make_random_text(1, 40)}") for prefix in "<[{"]
    result_dfs = (
        remove_repeats(make_corpus_df(spark, rows, len(rows)))
        for rows in (docs, docs[::-1] * 2)
    )
    intact_texts, rerun_intact_texts = (
        {row.text for row in df.collect() if not row.removed_spans} for df in result_dfs
    )
    assert len(intact_texts) == 1 and intact_texts == rerun_intact_texts


def test_handles_empty_corpus(spark):
    assert remove_repeats(make_corpus_df(spark, [])).select("kept_text").collect() == []


def test_repeated_passages_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in reference_removal(
            load_docs("sf0.01"), 100
        ).items()
    ]
    assert (
        sorted(map(tuple, repeated_passages(spark, get_data_dir("sf0.01")).collect()))
        == expected
    )
