import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowcast import SettingsError
from morrowcast.llm.periodic import find_runs, strongest_run
from morrowcast.llm.range_tree import RangeTree
from morrowcast.llm.suffixes import SuffixArray
from tests.llm.corpora import (
    WORD_PATTERN,
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
)
from tests.llm.plain import reference_runs


def get_runs_and_collapsed_text(row: dict) -> tuple[list[tuple], str]:
    return [tuple(run.values()) for run in row["runs"]], row["collapsed_text"]


def make_nested_repeats(seed: int) -> str:
    rng, words = random.Random(seed), []
    for _ in range(5):
        words += rng.choices("abc", k=rng.randint(1, 4))
        words += words[-rng.randint(1, 25) :] * rng.randint(0, 5)
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted_and_smaller_children_span_at_most_half_of_parent(letters):
    symbols = [-1, *letters, -2]
    suffixes = SuffixArray(np.array(symbols))
    assert suffixes.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert suffixes.inverse[suffixes.order].tolist() == list(range(len(symbols)))
    children = suffixes.smaller_children()
    assert (
        2 * (children.stop - children.start)
        <= children.parent_stop - children.parent_start
    ).all()


@pytest.mark.parametrize("size", [1, 7, 8, 9, 64, 700])
def test_range_searches_match_linear_scan(size):
    values = np.random.default_rng(size).choice([-1, 1], size).cumsum()
    positions = np.arange(size)
    for targets in (values - 9, values, values + 3):
        suffixes = [list(enumerate(values))[position + 1 :] for position in positions]
        expected_below = [
            next((i for i, value in suffix if value < target), size)
            for suffix, target in zip(suffixes, targets)
        ]
        expected_equal = [
            next((i for i, value in suffix if value == target), size)
            for suffix, target in zip(suffixes, targets)
        ]
        assert (
            RangeTree(values).next_below(positions, targets).tolist() == expected_below
        )
        assert (
            RangeTree(values).next_equal(positions, targets).tolist() == expected_equal
        )


@pytest.mark.parametrize("limits", [(2, 2), (6, 3), (24, 3)])
def test_runs_match_reference(spark, limits):
    fibonacci = ["b", "a"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(letters)
        for letters in [*itertools.product("ab", repeat=10), *fibonacci]
    ]
    docs = [
        Doc(*pair)
        for pair in enumerate([*texts, *map(make_nested_repeats, range(200))])
    ]
    for row in check_and_collect_rows(
        find_runs(make_corpus_df(spark, docs), *limits), docs
    ):
        assert get_runs_and_collapsed_text(row) == reference_runs(row["text"], *limits)


def test_finds_very_long_runs_with_short_and_long_periods(spark):
    passage = make_random_text(1, 20_000)
    docs = [
        Doc(1, "go " * 300_000),
        Doc(2, f"first\n{passage}\t{passage}  {passage} last"),
        Doc(3, f"{passage} " * 2),
    ]
    actual = {
        row["doc_id"]: get_runs_and_collapsed_text(row)
        for row in check_and_collect_rows(find_runs(make_corpus_df(spark, docs)), docs)
    }
    assert actual[1] == ([(0, 300_000, 1)], "go")
    assert actual[2] == ([(1, 60_000, 20_000)], f"first {passage} last")
    assert actual[3] == ([], f"{passage} {passage}")


@pytest.mark.parametrize(
    "docs", [make_edge_case_docs(), [Doc(1, None)], [Doc(1, "la " * 12)] * 3, []]
)
def test_texts_without_runs_keep_their_words_and_no_run_spans_two_rows(spark, docs):
    for row in check_and_collect_rows(
        find_runs(make_corpus_df(spark, docs, 1).selectExpr("*", "'taken' AS runs")),
        docs,
    ):
        words = WORD_PATTERN.findall(row["text"] or "")
        assert (row["n_words"], *get_runs_and_collapsed_text(row)) == (
            len(words),
            [],
            " ".join(words),
        )


def test_strongest_run_returns_first_run_with_most_periods(spark):
    docs = [
        Doc(1, "a b " * 12 + "c d e " * 12),
        Doc(2, "a b " * 12 + "c d e " * 12 + "c"),
        Doc(3, "a"),
    ]
    result_df = find_runs(make_corpus_df(spark, docs)).selectExpr(
        "doc_id", strongest_run()
    )
    assert dict(result_df.collect()) == {1: (0, 24, 2), 2: (24, 37, 3), 3: None}


def test_rejects_min_periods_below_two(spark):
    with pytest.raises(SettingsError, match="min_periods"):
        find_runs(make_corpus_df(spark, []), min_periods=1)
