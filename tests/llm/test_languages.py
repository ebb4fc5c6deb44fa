import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from morrowcast import DataError
from morrowcast.llm import queries
from morrowcast.llm.languages import LanguageModel, fit_languages, identify_languages
from morrowcast.llm.lattice import PieceTrie
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    check_and_collect_rows,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b"c",
    b" a",
    b"ab",
    b"ba",
    b"aa",
    b"abc",
    b" aba",
    b"a a",
    "é".encode(),
    b"\xc3",
    b"\xa9",
]
LABELLED_DOCS = [
    Doc(1, "abc ABC abab", "one"),
    Doc(2, "aa aaa éa", "two"),
    Doc(2, "aa aaa éa", "two"),
    Doc(3, "ba", "two"),
]


def enumerate_segmentations(suffix: bytes) -> list[list[int]]:
    if not suffix:
        return [[]]
    heads = [
        piece_id for piece_id, piece in enumerate(PIECES) if suffix.startswith(piece)
    ]
    return [
        [head, *tail]
        for head in heads
        for tail in enumerate_segmentations(suffix[len(PIECES[head]) :])
    ]


def enumerate_weighted_segmentations(
    word: str, log_probs: np.ndarray
) -> list[tuple[float, list[int]]]:
    return [
        (math.exp(math.fsum(log_probs[ids])), ids)
        for ids in enumerate_segmentations(f" {word.lower()}".encode())
    ]


def test_likelihoods_sum_over_all_segmentations():
    trie, rng = PieceTrie.of(PIECES), random.Random(0)
    model = LanguageModel(
        tuple("abcdefghij"),
        np.log(np.random.default_rng(0).dirichlet([1] * trie.size, 10)),
        *trie,
    )
    texts = [
        "".join(rng.choices("aaabbcÉ \n", k=rng.randint(0, 10))) for _ in range(100)
    ]
    for text, actual in zip(texts, model.log_likelihoods(pa.array(texts))):
        by_language = [
            [enumerate_weighted_segmentations(word, log_probs) for word in text.split()]
            for log_probs in model.log_chances
        ]
        assert actual == pytest.approx(
            [
                sum(
                    math.log(sum(w for w, _ in segmentations))
                    for segmentations in by_word
                )
                for by_word in by_language
            ]
        )


def test_very_long_word_does_not_underflow():
    trie = PieceTrie.of([b"a", b"aa"])
    model = LanguageModel(("any",), np.full((1, trie.size), math.log(0.25)), *trie)
    shorter, longer = model.log_likelihoods(pa.array(["a" * 20_000, "a" * 20_001]))[
        :, 0
    ]
    # Each extra character scales the likelihood by the larger root of x * x = x / 4 + 1 / 4.
    assert longer - shorter == pytest.approx(math.log((1 + math.sqrt(17)) / 8))


def test_training_matches_reference_expectation_maximisation(spark):
    docs = [*LABELLED_DOCS, Doc(4, "cccc", None), Doc(5, None, "silent")]
    model = fit_languages(make_corpus_df(spark, docs), PIECES, "source", steps=3)
    vocab_size = PieceTrie.of(PIECES).size
    log_probs = np.full((2, vocab_size), -math.log(vocab_size))
    for _ in range(3):
        counts = np.zeros((2, vocab_size))
        for lang_index, word in (
            (int(doc.source == "two"), word)
            for doc in LABELLED_DOCS
            for word in doc.text.split()
        ):
            segmentations = enumerate_weighted_segmentations(
                word, log_probs[lang_index]
            )
            for weight, piece_ids in segmentations:
                np.add.at(
                    counts[lang_index],
                    piece_ids,
                    weight / sum(w for w, _ in segmentations),
                )
        probs = counts / counts.sum(axis=1, keepdims=True)
        log_probs = np.log(
            0.99 * probs + 0.005 * probs.mean(axis=0) + 0.005 / vocab_size
        )
    assert model.languages == ("one", "two")
    assert model.log_chances == pytest.approx(log_probs, abs=1e-4)


def test_trains_on_edge_cases_and_predicts_language_only_for_text_with_letters(spark):
    docs = [*LABELLED_DOCS, *make_edge_case_docs(), Doc(7, "12 + 3 🙂"), Doc(8, "語")]
    df = make_corpus_df(spark, docs).selectExpr(
        "*", "'taken' AS score", "1 AS language", "2 AS word"
    )
    model = fit_languages(df, PIECES, "source")
    for row in check_and_collect_rows(identify_languages(df, model), docs):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 1 / 3 <= row["score"] <= 1 if has_letter else row["score"] == 0


def test_tie_picks_first_language_and_empty_training_set_predicts_undetermined(spark):
    tied_df = make_corpus_df(spark, [Doc(1, "abc", "y"), Doc(2, "abc", "x")])
    empty_df = make_corpus_df(spark, [])
    for train_df, expected in ((tied_df, ("x", 0.5)), (empty_df, ("und", 0))):
        model = fit_languages(train_df, PIECES, "source", steps=1)
        assert (
            identify_languages(tied_df, model).select("lang_pred", "score").collect()
            == [expected] * 2
        )
        assert identify_languages(empty_df, model).isEmpty()


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(DataError, match="over 2 values"):
        fit_languages(
            make_corpus_df(spark, LABELLED_DOCS), PIECES, "doc_id", max_languages=2
        )


def test_identifies_language_of_held_out_documents(spark):
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(
            f"{get_data_dir('sf0.01')}/documents.parquet"
        ).to_pylist()
    }
    predictions = queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    match_counts = Counter(
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    )
    assert match_counts[True] >= 0.97 * match_counts.total()
