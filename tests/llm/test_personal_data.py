"""Tests for PII detection and masking. All names, numbers and addresses are synthetic."""

import hashlib
import re
from itertools import chain, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowcast.llm.personal_data import (
    find_base_spans,
    find_personal_data,
    fit_corpus_tagger,
    mask_personal_data,
)
from morrowcast.llm.personal_examples import (
    HARD_NEGATIVES,
    FORMATS,
    generate_synthetic_examples,
)
from morrowcast.llm.queries import personal_data_spans
from morrowcast.llm.segments import Tokens
from morrowcast.llm.semi_markov import viterbi_decode, marginals
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
    load_docs,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+-( é٣0",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0255",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "9999",
]
UNSEEN_FORMATS = {
    "email": ("<{w}-{w}@{w}.co.uk>", "<{w}##@{w}.{w}.edu>"),
    "card": ("<4### #### #### #>", "<######## ########>"),
    "phone": ("<+## ### ### ####>", "<(###) ### ####>"),
    "iban": ("<{K}## #### #### #### ####>", "<{K}######################>"),
    "birth_date": ("DOB: <19##-1#-2#>", "born <# {M} 19##>"),
    "address": ("<##### {W} {S}>", "<##A {W} {W} {S}>"),
    "name": ("signed <{G} {W}>", "({T} <{G} {W}>)"),
}
UNSEEN_NEGATIVES = (
    "invoice ###-######",
    "##.## EUR",
    "20##/0#/1#",
    "{M} 19##",
    "{W} of {W}",
    "id ####################",
)


def reference_spans(text: str):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_sum = sum(
                map(
                    int,
                    "".join(
                        str(int(digit) * (1 + i % 2))
                        for i, digit in enumerate(digits[::-1])
                    ),
                )
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def enumerate_labellings(num_tokens: int, start: int = 0):
    """Yield every segmentation into single non-entity tokens and entity spans (two types, up to three tokens)."""
    if start == num_tokens:
        yield ()
    for stop in range(start + 1, min(start + 3, num_tokens) + 1):
        for label in range(stop > start + 1, 3):
            yield from (
                ((start, stop, label), *rest)
                for rest in enumerate_labellings(num_tokens, stop)
            )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_corpus_tagger(
        make_corpus_df(
            spark,
            [Doc(i, make_random_text(i)) for i in range(300)] + make_edge_case_docs(),
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(find_base_spans(text)) == list(reference_spans(text))


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1, (6, 3, 1, 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))
    scores[:, 0, :, 0], scores[:, 1:, :, 0] = 0, -np.inf
    weights = {
        path: np.exp(
            sum(
                scores[start, stop - start - 1, 0, label] for start, stop, label in path
            )
            + sum(transitions[prev[2], curr[2]] for prev, curr in pairwise(path))
        )
        for path in enumerate_labellings(6)
    }
    segment_probs = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    total_weight = sum(weights.values())
    for path, weight in weights.items():
        for (_, _, prev_label), (start, stop, label) in pairwise([(0, 0, 0), *path]):
            segment_probs[start, stop - start - 1, 0, label] += weight / total_weight
            transition_counts[prev_label, label] += weight / total_weight
    assert all(
        map(
            np.allclose,
            marginals(scores, transitions),
            (segment_probs, transition_counts),
        )
    )

    entities = sorted(
        {
            (a, b, label - 1, scores[a, b - a - 1, 0, label])
            for path in weights
            for a, b, label in path
            if label
        }
    )
    best_spans = [
        (start, stop, label - 1)
        for start, stop, label in max(weights, key=weights.get)
        if label
    ]
    assert viterbi_decode(entities, transitions[1:, 1:]) == best_spans


def precision_and_recall(tagger, examples) -> tuple[float, float]:
    predicted = {
        (n, span)
        for n, spans in enumerate(tagger.tag([example.text for example in examples]))
        for span in spans
    }
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [make_random_text(i) for i in range(1000, 1100)], 600, seed=7
    )
    assert min(precision_and_recall(tagger, examples)) > 0.96


def test_tagger_generalises_to_unseen_formats(tagger):
    assert not set(chain(*UNSEEN_FORMATS.values(), UNSEEN_NEGATIVES)) & set(
        chain(*FORMATS.values(), HARD_NEGATIVES)
    )
    examples = generate_synthetic_examples(
        [make_random_text(i) for i in range(1000, 1100)],
        900,
        7,
        UNSEEN_FORMATS,
        UNSEEN_NEGATIVES,
    )
    precision, recall = precision_and_recall(tagger, examples)
    assert precision > 0.75 and recall > 0.5


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aÉ7٣_ \n.\x00\x1c\xa0🙂語", max_size=12), max_size=4))
def test_tokens_cover_all_non_whitespace_characters(texts):
    tokens = Tokens(texts)
    expected = [
        (n, *match.span())
        for n, text in enumerate(texts)
        for match in re.finditer(r"[^\W_]+|\S", text)
    ]
    assert list(zip(tokens.owners, tokens.starts, tokens.ends)) == expected


def test_finds_names_anywhere_in_long_text_regardless_of_other_texts_in_batch(tagger):
    words = make_random_text(5, 70_000).split()
    # Tokens are scored in chunks, and the second name crosses a chunk boundary.
    for position in (0, 2**15 - 1, len(words) - 2):
        words[position : position + 2] = "John", "Smith"
    text = " ".join(words)
    expected = [("name", *match.span()) for match in re.finditer("John Smith", text)]
    assert (
        tagger.tag(["born on", text, "Street"])[1] == tagger.tag([text])[0] == expected
    )


def test_masks_base_and_tagger_spans_and_preserves_other_text(spark, tagger):
    masked_by_text = {
        "🙂 write to ann.lee@example.org or +1 (555) 010-9999 today": "🙂 write to [EMAIL] or [PHONE] today",
        "ask Dr. Ann Lee at (555) 010-9999 or ann [at] example [dot] com": "ask Dr. [NAME] at [PHONE] or [EMAIL]",
        "born on 1980-02-13, lives at 12 Maple Street now": "born on [BIRTH_DATE], lives at [ADDRESS] now",
        "filed under 078-05-1120": "filed under [NATIONAL_ID]",
        "from 192.0.2.7 came 4111 1111 1111 1112 again": "from [IP] came 4111 1111 1111 1112 again",
        "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
        "ask John Smith, born on March 3, 1985": "ask [NAME], born on [BIRTH_DATE]",
        "Maria Garcia, 221B Baker Street, London": "[NAME], [ADDRESS], London",
    }
    clean_texts = [
        "Version 2.0. came out on 2021-03-14 for $1,250.00, on page 112",
        "x" * 300_000 + "@",
        "7" * 300_000,
    ]
    clean_texts += [
        "order 1234567890123456 left New York at 20240131123058 on March 3, 1985",
        "DE88 3704 0044 0532 0130 00",
    ]
    docs = [
        Doc(i, text)
        for i, text in enumerate([*masked_by_text, *clean_texts, "1, " * 20_000])
    ] + make_edge_case_docs()
    tagged_df = find_personal_data(make_corpus_df(spark, docs), tagger)
    assert {
        row["text"]
        for row in check_and_collect_rows(tagged_df, docs)
        if row["personal_data"]
    } == set(masked_by_text)
    assert {row.text for row in mask_personal_data(tagged_df).collect()} == {
        masked_by_text.get(doc.text, doc.text) for doc in docs
    }


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus_df(spark, [])
    assert (
        find_personal_data(empty_df, fit_corpus_tagger(empty_df, examples=40)).collect()
        == []
    )


def test_query_includes_base_spans_and_excludes_cards_with_invalid_checksums(spark):
    rows = {
        row.doc_id: row
        for row in personal_data_spans(spark, get_data_dir("sf0.01")).collect()
    }
    for doc in load_docs("sf0.01"):
        row, base_spans = rows[doc.doc_id], [
            "{}:{}:{}".format(*span) for span in reference_spans(doc.text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or base_spans or re.search("[0-9]{16}|555-", doc.text)
        for start, end in re.findall("card:([0-9]+):([0-9]+)", row.spans):
            assert [
                kind for kind, _, _ in reference_spans(doc.text[int(start) : int(end)])
            ] == ["card"]
