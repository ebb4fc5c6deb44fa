import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from morrowcast.llm import near_duplicates
from morrowcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from morrowcast.llm.queries import duplicate_classes
from morrowcast.llm.shingle_counts import count_repeated_shingles
from morrowcast.llm.shingles import (
    WeightedMinHashSampler,
    Shingles,
    ShingleWeighter,
    weighted_jaccard_similarities,
)
from morrowcast.llm.tables import prefilter_by_keys, materialise_shared
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    WORD_PATTERN,
    Doc,
    make_corpus_df,
    replace_words,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
    load_docs,
)


def shingle_counts(text: str) -> Counter:
    words = WORD_PATTERN.findall(text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def reference_clusters(docs: list[Doc]) -> set[frozenset[str]]:
    """Cluster distinct texts by the exact weighted Jaccard similarity of all pairs that share a shingle."""
    distinct_texts = {doc.text or "" for doc in docs}
    inverted_index = defaultdict(list)
    vectors = {text: shingle_counts(text) for text in distinct_texts}
    for text, vector in vectors.items():
        for shingle in vector:
            inverted_index[shingle].append(text)
    for vector in vectors.values():
        for shingle in vector:
            vector[shingle] *= round(
                1024
                * (
                    1
                    + math.log(
                        1.001
                        / (len(inverted_index[shingle]) / len(distinct_texts) + 0.001)
                    )
                )
            )
    clusters = {text: frozenset([text]) for text in distinct_texts}
    total_weights = {text: vectors[text].total() for text in distinct_texts}
    for pair in {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }:
        smaller, larger = sorted(pair, key=total_weights.get)
        if (
            total_weights[smaller] >= 0.8 * total_weights[larger]
            and jaccard(vectors[smaller], vectors[larger]) >= 0.8
        ):
            merged = clusters[smaller] | clusters[larger]
            clusters.update(dict.fromkeys(merged, merged))
    return set(clusters.values())


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(0)
    original = make_random_text(1, 150)
    boilerplate = make_random_text(2, 100)
    texts = [original] * 40 + [original.upper(), original.replace(" ", "\n")]
    texts += [
        replace_words(original, rng.sample(range(0, 150, 6), rng.randint(1, 5)))
        for _ in range(100)
    ]
    texts += [f"{boilerplate} {make_random_text(100 + i, 30)}" for i in range(60)]
    texts += [
        replace_words(make_random_text(3, 200), range(0, 20 * step, 10))
        for step in range(10)
    ]
    texts += [
        "two words",
        "Two  words",
        "la " * 300,
        "la " * 280,
        "la " * 100,
        *map(make_random_text, range(200, 400)),
    ]
    return [
        Doc(doc_id, text)
        for doc_id, text in zip(rng.sample(range(999), len(texts)), texts)
    ] + make_edge_case_docs()


@pytest.mark.parametrize("usual_weight", [3.0, 1.0])
def test_minhash_collision_rate_matches_weighted_jaccard(usual_weight):
    texts = [
        make_random_text(1, 100),
        replace_words(make_random_text(1, 100), [20, 70]),
        "",
        make_random_text(1, 100) + " la" * 200,
        "la " * 300,
        make_random_text(2),
    ]
    texts.append(f"{make_random_text(1, 100)} {make_random_text(1, 70)}")
    hashes, text_indices, tf = ShingleWeighter(5, len(texts), 0).split(pa.array(texts))
    shingles = Shingles(hashes, text_indices, tf, np.full(len(hashes), 3.0))
    signatures = WeightedMinHashSampler(3000, usual_weight, seed=0).sample(
        shingles, len(texts)
    )
    for probe, exact in zip(
        [0, 3], weighted_jaccard_similarities(shingles, len(texts), np.array([0, 3]))
    ):
        assert exact == pytest.approx(
            [
                jaccard(shingle_counts(texts[probe]), shingle_counts(text))
                for text in texts
            ]
        )
        assert (signatures == signatures[probe]).mean(axis=1) == pytest.approx(
            exact, abs=0.03
        )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 8000])
def test_clusters_match_all_pairs_reference(spark, docs, tile_bytes):
    result_df = find_near_duplicates(
        make_corpus_df(spark, docs), SimilarityConfig(tile_bytes=tile_bytes)
    )
    clusters = defaultdict(list)
    for row in check_and_collect_rows(result_df, docs, replaced=("class_id",)):
        clusters[row["class_key"]].append(row)
    assert {
        frozenset(row["text"] or "" for row in rows) for rows in clusters.values()
    } == reference_clusters(docs)
    for rows in clusters.values():
        min_doc_id = min(
            (row["doc_id"] for row in rows if row["doc_id"] is not None), default=None
        )
        assert {(row["class_id"], row["class_size"]) for row in rows} == {
            (min_doc_id, len(rows))
        }


def test_deduplication_keeps_one_row_per_cluster(spark, docs):
    corpus_df = make_corpus_df(spark, docs)
    deduplicated_df = drop_near_duplicates(corpus_df)
    cluster_by_text = {
        text: texts for texts in reference_clusters(docs) for text in texts
    }
    min_id_by_cluster = {}
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        min_id_by_cluster.setdefault(cluster_by_text[doc.text or ""], doc.doc_id)
    assert Counter(
        (cluster_by_text[row.text or ""], row.doc_id)
        for row in deduplicated_df.collect()
    ) == Counter(min_id_by_cluster.items())
    assert deduplicated_df.columns == corpus_df.columns


def collect_clusters(spark, docs: list[Doc]) -> set[frozenset[str]]:
    text_by_id = {doc.doc_id: doc.text for doc in docs}
    clusters = defaultdict(set)
    for doc_id, class_id in (
        find_near_duplicates(make_corpus_df(spark, docs))
        .select("doc_id", "class_id")
        .collect()
    ):
        clusters[class_id].add(text_by_id[doc_id])
    return set(map(frozenset, clusters.values()))


def test_counts_all_repeated_shingles_across_blocks_partitions_and_merges(
    spark, monkeypatch
):
    monkeypatch.setattr("morrowcast.llm.shingle_counts._ENTRIES_PER_MERGE", 1)
    texts = [
        f"{make_random_text(0, 8)} {make_random_text(1 + i % 7, 9)} {make_random_text(100 + i, 6)}"
        for i in range(60)
    ]
    texts_df = spark.createDataFrame(
        [(i // 2, text) for i, text in enumerate(texts)], "block long, text string"
    )
    weighter = ShingleWeighter(5, len(texts), 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = set(
            count_repeated_shingles(
                texts_df, 20 << 20, weighter, materialise_shared
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    hashes, text_indices, _ = weighter.split(pa.array(texts))
    doc_freqs = Counter(hashes.tolist())
    assert actual == {
        (shingle, text_index // 2, doc_freqs[shingle])
        for shingle, text_index in zip(hashes, text_indices)
        if doc_freqs[shingle] > 1
    }


def test_weights_do_not_depend_on_the_size_of_unrelated_texts(spark):
    # Unweighted, the first pair is just above the threshold. Down-weighting its shared shingles puts it below.
    pairs = [
        make_random_text(1, 100),
        replace_words(make_random_text(1, 100), [30, 60]),
        make_random_text(2, 100),
        replace_words(make_random_text(2, 100), [50]),
    ]
    expected = {frozenset(pairs[:1]), frozenset(pairs[1:2]), frozenset(pairs[2:])}
    for length in (10, 9 << 20):
        docs = [
            Doc(i, text) for i, text in enumerate([*pairs, "a" * length, "b" * length])
        ]
        assert expected < collect_clusters(spark, docs) == reference_clusters(docs)


def make_templated_pages(count: int) -> list[Doc]:
    """Generate pages from a six-field template, plus short unrelated documents.

    Only the few page pairs that share some field values are near-duplicates.
    """
    rng = random.Random(0)
    words = make_random_text(7, 420).split()
    pages = []
    for i in range(count):
        words[30::65] = [f"field{rng.randrange(count // 8)}" for _ in range(6)]
        pages.append(Doc(i, " ".join(words)))
    return pages + [
        Doc(count + i, make_random_text(1000 + i, 6)) for i in range(3 * count)
    ]


def test_templated_pages_cluster_correctly_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = near_duplicates._CandidateMatcher.links

    def links_spy(matcher, candidates_df):
        group_counts = (
            candidates_df.groupBy("circle")
            .agg(expr("count(*) * count_if(is_probe)"))
            .collect()
        )
        comparison_counts.append(sum(count for _, count in group_counts))
        return original_links(matcher, candidates_df)

    monkeypatch.setattr(near_duplicates._CandidateMatcher, "links", links_spy)
    docs = make_templated_pages(240)
    clusters = collect_clusters(spark, docs)
    assert clusters == reference_clusters(docs) and len(clusters) < len(docs)
    comparison_counts.clear()
    collect_clusters(spark, make_templated_pages(2000))
    assert sum(comparison_counts) < 200 * 2000


@pytest.mark.parametrize(("words", "most"), [(1 << 18, 110), (4, 2_500)])
def test_prefilter_keeps_all_matching_rows_and_drops_most_others(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("morrowcast.llm.tables._SIEVE_WORDS", words)
    digests_df = spark.range(5_000).selectExpr("id", "unhex(md5(string(id))) AS digest")
    filtered_df = prefilter_by_keys(
        digests_df, digests_df.filter("id % 50 = 0"), "digest"
    )
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 5_000, 50)) and len(set(ids)) == len(ids) < most
    assert filtered_df.columns == digests_df.columns


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_near_duplicates(make_corpus_df(spark, [])).select("class_id").collect()
        == []
    )


def test_duplicate_classes_query_matches_brute_force(spark):
    docs = load_docs("sf0.01")
    cluster_by_text = {
        text: texts for texts in reference_clusters(docs) for text in texts
    }
    min_id_by_cluster = {}
    expected = {
        doc.doc_id: min_id_by_cluster.setdefault(cluster_by_text[doc.text], doc.doc_id)
        for doc in sorted(docs)
    }
    assert (
        dict(
            duplicate_classes(spark, get_data_dir("sf0.01"))
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
