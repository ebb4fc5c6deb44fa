from collections import Counter, defaultdict, deque

import pytest

from morrowcast.errors import SettingsError
from morrowcast.llm.mixing import mix_sources, shuffle_key
from morrowcast.llm.queries import source_mix
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    WORD_PATTERN,
    Doc,
    row_to_doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    load_docs,
)

SOURCES = ["big"] * 6 + ["Zed", "é", "a", None]
DOCS = (
    [Doc(n, make_random_text(n, 5 + n % 40), SOURCES[n % 10]) for n in range(400)]
    + make_edge_case_docs()[:-1]
    + [Doc(999, "", "void")]
)


def count_words(doc: Doc) -> int:
    return len(WORD_PATTERN.findall(doc.text or ""))


def reference_targets(docs: list[Doc]) -> dict:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += count_words(doc)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, remaining_budget, targets = (
        {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted_sources)},
        1.5 * sizes.total(),
        {},
    )
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name], remaining_budget = (
                2 * sizes[name],
                remaining_budget - 2 * sizes[name],
            )
            del weights[name]
    return targets | {
        name: remaining_budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(report: list, docs: list[Doc]) -> None:
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (doc.doc_id, count_words(doc)) for doc in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    targets = reference_targets(docs)
    max_doc_size = max(map(count_words, docs))
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            max_doc_size, 0.02 * target
        )
    assert (
        0
        <= sum(targets.values()) + 1e-6 - sum(row.taken for row in report)
        < max_doc_size
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_corpus_df(spark, DOCS), (5, 2, 1), 1.5, 2)


def test_sources_meet_capped_targets_within_tolerance(mix):
    assert_meets_targets(mix.report().collect(), DOCS)


def test_stream_is_sorted_by_virtual_finish_time_with_epochs_in_order(mix):
    stream = mix.stream.orderBy("position").collect()
    served_words = Counter()
    epochs = Counter()
    targets = {row.source_rank: row.target for row in mix.sources.collect()}
    for row in stream:
        served_words[row.source_rank] += row.size
        assert row.finish == pytest.approx(
            served_words[row.source_rank] / targets[row.source_rank]
        )
        assert row.epoch >= epochs[row.source_rank]
        epochs[row.source_rank] = row.epoch
    assert [row.position for row in stream] == list(range(len(stream)))
    assert [row.finish for row in stream] == sorted(row.finish for row in stream)


def test_stream_matches_fair_queueing_simulation(mix):
    epochs_df = mix.sizes.filter("size > 0").selectExpr(
        "*", "explode(array(0, 1)) AS epoch"
    )
    queues = defaultdict(deque)
    targets = reference_targets(DOCS)
    served_words = Counter()
    for row in sorted(
        epochs_df.selectExpr("epoch", shuffle_key(0), "source", "id", "size").collect(),
        key=lambda r: r[:2],
    ):
        queues[row.source].append(row)
    budget = 1.5 * sum(map(count_words, DOCS))
    expected = []
    while queue_heads := [queue[0] for queue in queues.values() if queue]:
        row = min(
            queue_heads,
            key=lambda head: (served_words[head.source] + head.size)
            / targets[head.source],
        )
        served_words[row.source] += queues[row.source].popleft().size
        if served_words.total() > budget:
            break
        expected.append(
            (
                round(served_words[row.source] / targets[row.source], 9),
                row.id,
                row.epoch,
            )
        )
    stream = [
        (round(row.finish, 9), row.id, row.epoch)
        for row in mix.stream.orderBy("position").collect()
    ]
    assert sorted(stream) == sorted(expected) and [row[0] for row in stream] == [
        row[0] for row in expected
    ]


def test_finish_time_ties_are_broken_by_source_order(spark):
    docs = [Doc(i, "two words", [None, "b", "a"][i % 3]) for i in range(12)]
    sampled_df = (
        mix_sources(make_corpus_df(spark, docs), [1]).documents().orderBy("position")
    )
    assert [row.source for row in sampled_df.collect()] == ["a", "b", None] * 4


def test_documents_appear_once_per_draw_regardless_of_partitioning(spark, mix):
    sampled_rows = (
        mix_sources(make_corpus_df(spark, DOCS[::-1], 5), (5, 2, 1), 1.5, 2)
        .documents()
        .collect()
    )
    expected = Counter(
        row.doc_id
        for row in mix.report().filter("size > 0").collect()
        for _ in range(row.taken // row.size)
    )
    assert Counter(row.doc_id for row in sampled_rows) == expected
    assert set(map(row_to_doc, sampled_rows)) <= set(DOCS) and {
        row["size"] for row in sampled_rows
    } == {"size"}


def test_draws_of_heavily_duplicated_row_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicate_doc = Doc(None, make_random_text(1), None)
    skewed_mix = mix_sources(
        make_corpus_df(session, [*DOCS, *[duplicate_doc] * 200]), [1], 2, 2
    )
    unsplit_df = skewed_mix.documents()
    split_rows = (
        skewed_mix.documents(part_draws=10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(repr(row[:-1]) for row in split_rows) == sorted(
        repr(tuple(row)) for row in unsplit_df.collect()
    )
    rows_per_partition = Counter(
        row.task for row in split_rows if row_to_doc(row) == duplicate_doc
    )
    assert rows_per_partition.total() == 400 and len(rows_per_partition) > 2


def test_named_weights_exclude_other_sources_and_long_text_is_fully_counted(spark):
    docs = [*DOCS, Doc(7777, make_random_text(1, 60_000), "long")]
    report = (
        mix_sources(make_corpus_df(spark, docs), {"a": 3, None: 1}, 0.01)
        .report()
        .collect()
    )
    assert {row.source for row in report if row.taken} == {"a", None}
    assert max(row.size for row in report) == 60_000


def test_accepts_empty_corpus_and_rejects_negative_weights(spark):
    empty_mix = mix_sources(make_corpus_df(spark, []), [1])
    assert empty_mix.report().count() == empty_mix.documents().count() == 0
    with pytest.raises(SettingsError):
        mix_sources(make_corpus_df(spark, []), [1, -1])


def test_source_mix_query_meets_targets_on_stored_documents(spark):
    assert_meets_targets(
        source_mix(spark, get_data_dir("sf0.01")).collect(), load_docs("sf0.01")
    )
