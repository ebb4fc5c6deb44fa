import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from morrowcast.llm.ordinal import SparseRows, fit_ordinal
from morrowcast.llm.queries import toxicity_grades
from morrowcast.llm.toxicity import FEATURE_BITS, fit_severity, grade_toxicity
from morrowcast.queries.datasets import table
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
)

# Synthetic insults, indexed by severity grade.
INSULTS = [
    [""],
    ["Dopey", "dopeys"],
    ["grobbish,", "GROBBISHLY"],
    ["xyvwretch!", "xyvwretched"],
]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = [2, -1, 0, 3]
    thresholds = [0.5, 2, 4]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        SparseRows(len(features), *np.nonzero(features), np.ones(features.sum())),
        grades,
        4,
        penalty=0.1,
    )
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_held_out_grades_and_does_not_flag_edge_cases(spark):
    rng = random.Random(0)
    docs = [
        Doc(
            n,
            f"{make_random_text(n, 20)} {rng.choice(INSULTS[n % 4])} {make_random_text(-n, 9)}",
        )
        for n in range(600)
    ] + make_edge_case_docs()
    labels = [
        *((n, n % 4) for n in range(500)),
        (None, 3),
        (1, None),
        (2, 0),
        (4, -1),
        (9001, 0),
        (9008, 0),
        (12345, 3),
    ]
    df = make_corpus_df(spark, docs)
    model = fit_severity(
        df, spark.createDataFrame(labels, "doc_id long, text int"), "text", max_rows=400
    )
    rows = check_and_collect_rows(grade_toxicity(df, model), docs, replaced=("grade",))
    held_out = [row for row in rows if row["doc_id"] in range(500, 600)]
    assert np.mean([row["grade"] == row["doc_id"] % 4 for row in held_out]) > 0.95
    assert (
        np.mean([abs(row["expected_severity"] - row["doc_id"] % 4) for row in held_out])
        < 0.2
    )
    assert not any(row["toxic"] for row in rows if row["doc_id"] not in range(600))


def reference_features(text: str, feature_hashes: list[int]) -> np.ndarray:
    counts = Counter()
    for word in (word.lower().strip(string.punctuation) for word in text.split()):
        prefix_hashes = (
            ~xxh3_64_intdigest(word[:size].encode()) % 2**64
            for size in range(3, min(len(word), 8))
        )
        counts.update(
            digest >> 64 - FEATURE_BITS
            for digest in (xxh3_64_intdigest(word.encode()), *prefix_hashes)
        )
    return np.log1p(
        np.outer(
            [counts[feature_hash] for feature_hash in feature_hashes],
            [1, 400 / (len(text.split()) + 100)],
        )
    ).ravel()


def test_scores_match_reference_and_weights_minimise_regularised_loss(spark):
    docs = [
        Doc(n, f"{make_random_text(n, 12)} {' '.join(INSULTS[n % 4][: n % 3])}")
        for n in range(240)
    ]
    df = make_corpus_df(spark, docs)
    grades = np.arange(len(docs)) % 4
    model = fit_severity(df, df.selectExpr("doc_id", "doc_id % 4 AS harm"), "harm")
    weights, thresholds = model.regression
    features = np.array(
        [reference_features(doc.text, model.cues.hashes.tolist()) for doc in docs]
    )

    def predict_proba(coefficients: np.ndarray) -> np.ndarray:
        return np.diff(
            1 / (1 + np.exp((features @ coefficients)[:, None] - thresholds)),
            prepend=0,
            append=1,
        )

    def compute_loss(coefficients: np.ndarray) -> float:
        return (
            0.15 * coefficients @ coefficients
            - np.log(predict_proba(coefficients)[range(len(docs)), grades]).sum()
        )

    scores = [
        row.expected_severity
        for row in grade_toxicity(df, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(predict_proba(weights) @ range(4))
    assert all(
        compute_loss(weights + sign * step) > compute_loss(weights)
        for step in np.eye(len(weights)) / 50
        for sign in (-1, 1)
    )


def test_feature_selection_keeps_all_informative_features(spark):
    insults = make_random_text(0, 4000).split()
    docs = [
        Doc(n, " ".join(insults[n % 4 :: 4]) if n < 40 else "kind words")
        for n in range(200)
    ]
    df = make_corpus_df(spark, docs)
    model = fit_severity(df, df.selectExpr("doc_id", "doc_id < 40 AS toxic"), "toxic")
    assert len(model.cues.hashes) > 8000 and model.cues.find(pa.array(insults))[1].all()


@pytest.mark.parametrize(
    ("docs", "labels"),
    [([], [(1, 1)]), (make_edge_case_docs(), []), (make_edge_case_docs(), [(9004, 0)])],
)
def test_severity_is_zero_without_toxic_examples(spark, docs, labels):
    df = make_corpus_df(spark, docs)
    model = fit_severity(
        df, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic"
    )
    assert [row.expected_severity for row in grade_toxicity(df, model).collect()] == [
        0
    ] * len(docs)


def test_recall_and_false_positive_rate_on_held_out_dataset(spark):
    docs_df, labels_df = (
        table(spark, get_data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = fit_severity(
        docs_df, labels_df.filter("doc_id % 3 > 0"), "toxic", cue_steps=(4, 8)
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS flagged"),
        "doc_id",
    )
    results = grade_toxicity(held_out_df, model).toArrow()
    is_toxic = results["flagged"].to_numpy()
    predicted = results["toxic"].to_numpy()
    # The labels are noisy: about 5% of documents labelled toxic contain no offensive words.
    has_cues = model.cues.find(results["text"].combine_chunks())[1] > 0
    assert len(model.regression.thresholds) == 3
    assert (
        predicted[is_toxic & has_cues].mean() > 0.95
        and predicted[is_toxic].mean() > 0.9
        and predicted[~is_toxic].mean() < 0.01
    )


def test_toxicity_grades_query_matches_labels(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = dict(
        toxicity_grades(spark, data_dir).select("doc_id", "toxic").collect()
    )
    assert len(predictions) == table(spark, data_dir, "documents").count()
    assert (
        np.mean(
            [
                predictions[row.doc_id] == row.toxic
                for row in table(spark, data_dir, "labels").collect()
            ]
        )
        > 0.99
    )
