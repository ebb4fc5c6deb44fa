from collections import Counter

import numpy as np
import pytest

from morrowcast.llm.quality import (
    METRICS,
    check_rules,
    fit_prior,
    extract_host,
    with_host_quality,
)
from morrowcast.llm.queries import quality_verdicts
from tests.compare import connect
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    WORD_PATTERN,
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
    load_docs,
)


def reference_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        repeated_words,
        len(words) < 20 or 100 * repeated_words > 30 * len(words),
    )


def get_measures(row) -> tuple:
    return tuple(row[name] for name in (*METRICS[:5], "base_failed"))


def test_quality_metrics_match_reference(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a b c",
        "a b c",
        f"{make_random_text(1, 8)} x {make_random_text(1, 8)}",
        f"{make_random_text(2, 9)} {make_random_text(3)} {make_random_text(2, 12)}",
        "x\n \n \nx\nx \n\nx\r",
        "# * $ % & | < > ! " * 3,
        *(make_random_text(4, 10) + "\n" + make_random_text(n, 30) for n in range(3)),
    ]
    docs = [
        Doc(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_docs()
    for row in check_and_collect_rows(check_rules(make_corpus_df(spark, docs)), docs):
        assert get_measures(row) == reference_measures(row["text"])


def test_rejects_all_pages_of_low_quality_host_unless_host_is_small(spark):
    def make_pages(source, num_good, num_bad):
        return [
            Doc(
                doc_id, make_random_text(doc_id, 30 if doc_id < num_good else 3), source
            )
            for doc_id in range(num_good + num_bad)
        ]

    docs = [
        page for host_id in range(30) for page in make_pages(f"host{host_id}", 19, 1)
    ]
    docs += (
        make_pages("spam", 5, 45) + make_pages("small", 1, 2) + make_pages(None, 1, 30)
    )
    docs += [Doc(1, make_random_text(1).replace(" ", "## "), "host0")]
    rows = check_and_collect_rows(
        with_host_quality(check_rules(make_corpus_df(spark, docs))),
        docs,
        replaced=("Kept",),
    )
    assert {row["source"] for row in rows if not row["host_kept"]} == {"spam"}
    kept_counts = Counter(row["source"] for row in rows if row["kept"])
    assert (
        kept_counts["spam"],
        kept_counts["small"],
        kept_counts[None],
        kept_counts["host0"],
    ) == (0, 1, 1, 19)


def test_host_quality_matches_reference_shrinkage_estimate(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 25, 80)
    failures = rng.binomial(sizes, rng.beta(2, 4, 80))
    docs = [
        Doc(
            100 * host + page,
            make_random_text(page, 3 if page < failures[host] else 30),
            str(host),
        )
        for host, size in enumerate(sizes)
        for page in range(size)
    ]
    prior_mean = failures.sum() / sizes.sum()
    dof = len(sizes) - 1
    chi_square = np.sum(sizes * (failures / sizes - prior_mean) ** 2) / (
        prior_mean * (1 - prior_mean)
    )
    prior_strength = (np.sum(sizes * (1 - sizes / sizes.sum())) - dof) / (
        chi_square - dof
    ) - 1
    posterior_rates = (failures + prior_mean * prior_strength) / (
        sizes + prior_strength
    )
    host_kept = np.minimum(posterior_rates, failures / sizes) <= 0.5
    assert not host_kept.all() and (host_kept & (failures / sizes > 0.5)).any()
    for row in with_host_quality(check_rules(make_corpus_df(spark, docs))).collect():
        host, page = divmod(row.doc_id, 100)
        assert row.host_failure_rate == pytest.approx(posterior_rates[host])
        assert row.kept == (host_kept[host] and page >= failures[host])


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, 4000))
    hosts_df = spark.createDataFrame(
        list(zip(doc_counts.tolist(), failures.tolist())),
        "documents long, failures long",
    )
    assert fit_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = spark.sql(
        "VALUES ('https://WWW.Example.org/a?b'), ('http://m.example.org'), ('no url'), (NULL) AS pages(url)"
    )
    assert [row[0] for row in urls_df.selectExpr(extract_host("url")).collect()] == [
        "example.org",
        "example.org",
        None,
        None,
    ]


def test_handles_empty_corpus(spark):
    assert (
        with_host_quality(check_rules(make_corpus_df(spark, [])))
        .select("kept")
        .collect()
        == []
    )


def test_quality_verdicts_query_keeps_documents_labelled_good(spark):
    data_dir = get_data_dir("sf0.01")
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()
    }
    assert all(
        get_measures(rows_by_id[doc.doc_id]) == reference_measures(doc.text)
        for doc in load_docs("sf0.01")
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = connect(data_dir).execute("SELECT doc_id, quality FROM labels").fetchall()
    assert (
        np.mean(
            [
                rows_by_id[doc_id].kept
                for doc_id, is_good in labels
                if is_good and not rows_by_id[doc_id].base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean([rows_by_id[doc_id].kept for doc_id, is_good in labels if not is_good])
        < 0.4
    )
