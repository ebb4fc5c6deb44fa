"""Tests for secret scanning and masking. All credentials here are fake."""

import hashlib
import random
import re
from collections import defaultdict

from morrowcast.llm.credentials import mask_live_secrets, scan_secrets
from morrowcast.llm.queries import secret_findings
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    check_and_collect_rows,
    load_docs,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: \"'\n🙂.",
    "token=",
    "API_KEY",
    "paſſword=",
    "Secret: ",
    "abc",
    "AKIA",
    "Q7Q7Q7Q7",
    "0123456789ab",
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 14 + [4, 4], k=40)) for _ in range(300)
    ]
    texts += ["token=token: abcdefgh", "a" * 300_000, "é passwd=qwerty12 " * 3000]
    docs = [
        Doc(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_docs()
    docs += [
        docs[0],
        docs[1]._replace(source=None),
        Doc(None, texts[2]),
        Doc(None, texts[3]),
        Doc(4, texts[5]),
    ]
    for row in check_and_collect_rows(
        scan_secrets(make_corpus_df(spark, docs)), docs, replaced=("secrets",)
    ):
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] in PATTERNS
        ]
        assert base_spans == reference_spans(row["text"])


def test_treats_widely_shared_values_as_examples_and_masks_single_owner_secrets(spark):
    shared_text = "use token=k3Jd81Lq and Bearer t0p5ecretFromTheManual"
    private_text = "🙂 password = 'v9Xw27Rt' at db://me:h4nt3r99@host"
    docs = [Doc(i, shared_text, f"owner{i % 4}") for i in range(8)]
    docs += [Doc(i, private_text, "owner0") for i in range(10, 30)] + [
        Doc(40, "api_key: your_key_here", None)
    ] * 9
    docs += [Doc(50, "key zQ3vLm8Rk2Xw9Tb4Nc7Yd1Hf5 ends")]
    rows = mask_live_secrets(scan_secrets(make_corpus_df(spark, docs))).collect()
    assert {
        (row.text, *((span.kind, *span[-3:]) for span in row.secrets)) for row in rows
    } == {
        (shared_text, ("assign", "example", 8, 4)),
        (
            "🙂 password = '[SECRET]' at db://me:[SECRET]@host",
            ("assign", "live", 20, 1),
            ("url", "live", 20, 1),
        ),
        ("api_key: your_key_here", ("assign", "placeholder", 1, 1)),
        ("key [SECRET] ends", ("random", "live", 1, 1)),
    }


def test_masks_bare_checksum_only_if_some_document_labels_it_a_key(spark):
    commit, key = (
        hashlib.sha256(name).hexdigest()[:40] for name in (b"commit", b"key")
    )
    docs = [
        Doc(1, f"the key\nwas fixed in {commit}"),
        Doc(2, f"Auth header {key}"),
        Doc(3, f"see {key}"),
    ]
    rows = mask_live_secrets(scan_secrets(make_corpus_df(spark, docs))).collect()
    expected = {
        (docs[0].text, "digest"),
        ("Auth header [SECRET]", "live"),
        ("see [SECRET]", "live"),
    }
    assert {
        (row.text, *(span.verdict for span in row.secrets)) for row in rows
    } == expected


def test_ownership_counts_match_reference_across_documents_and_witnesses(spark):
    rng = random.Random(1)

    def make_doc() -> Doc:
        text = " ".join(
            f"token=k{int(rng.expovariate(1 / 30))}Jd81Lq"
            for _ in range(rng.randrange(3))
        )
        return Doc(
            rng.choice([None, *range(40)]), text, rng.choice([None, *"aaaaaabcd"])
        )

    docs = [make_doc() for _ in range(200)]
    witnesses = [make_doc() for _ in range(100)]
    occurrences = defaultdict(set)
    for doc in docs + witnesses:
        for match in doc.text.split():
            occurrences[match].add((doc.source, doc.doc_id))
    scanned_df = scan_secrets(
        make_corpus_df(spark, docs),
        witnesses=make_corpus_df(spark, docs[:50] + witnesses),
    )
    verdicts = set()
    for row in check_and_collect_rows(scanned_df, docs, replaced=("secrets",)):
        for match, span in zip(row["text"].split(), row["secrets"], strict=True):
            num_repositories = len(occurrences[match])
            num_owners = len({owner for owner, _ in occurrences[match]})
            verdict = "example" if num_owners >= 3 and num_repositories >= 5 else "live"
            assert (span["repositories"], span["owners"], span["verdict"]) == (
                num_repositories,
                num_owners,
                verdict,
            )
            verdicts.add(verdict)
    assert verdicts == {"example", "live"}


def test_empty_corpus_returns_no_rows(spark):
    assert mask_live_secrets(scan_secrets(make_corpus_df(spark, []))).collect() == []


def test_secret_findings_query_includes_base_spans(spark):
    rows_by_id = {
        row.doc_id: row
        for row in secret_findings(spark, get_data_dir("sf0.01")).collect()
    }
    for doc in load_docs("sf0.01"):
        row, base_spans = rows_by_id[doc.doc_id], [
            "{}:{}:{}".format(*span) for span in reference_spans(doc.text)
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
