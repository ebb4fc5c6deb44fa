import random
from itertools import accumulate, product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from morrowcast.llm.components import connected_components
from morrowcast.llm.tables import (
    look_up,
    masked_text,
    running_totals,
    scratch_store,
    materialise_shared,
)
from tests.llm.corpora import Doc, make_corpus_df, check_and_collect_rows


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "id * 37 % 500 AS place", "id * 37 % 500 % 7 AS amount"
    )
    totals_df = running_totals(df, ["place"], total="amount").orderBy("place")
    assert [row.total for row in totals_df.collect()] == list(
        accumulate(position % 7 for position in range(500))
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("10m", True), ("-1", False)])
def test_lookup_joins_hot_and_null_keys_with_and_without_broadcast(
    spark, limit, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    docs = [
        *(Doc(doc_id, "", "hot") for doc_id in range(40)),
        Doc(None, "", None),
        Doc(1, "", "unknown"),
    ]
    lookup_df = materialise_shared(
        session.sql("VALUES ('hot', 1), (NULL, 2) AS facts(name, fact)")
    )
    joined_df = look_up(make_corpus_df(session, docs), lookup_df, "name", "source")
    assert {
        (row["source"], row["fact"]) for row in check_and_collect_rows(joined_df, docs)
    } == {("hot", 1), (None, 2), ("unknown", None)}
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_scratch_tables_are_deleted_on_exit_and_shared_tables_persist(spark):
    with scratch_store(spark) as store:
        scratch_df = store(spark.range(3))
        shared_df = materialise_shared(scratch_df)
    assert not Path(urlparse(scratch_df.inputFiles()[0]).path).exists()
    assert shared_df.count() == 3


def test_materialise_shared_limits_batch_size_and_restores_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    texts_df = session.range(0, 40, 1, 1).selectExpr(
        "repeat(string(id % 10), 1 << 20) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert max(row.rows for row in materialise_shared(batch_sizes_df).collect()) <= 8
    assert session.conf.getAll == original_conf


def test_overlapping_spans_merge_into_one_mask(spark):
    spans_sql = ", ".join(
        f"named_struct('kind', '{k}', 'start', {s}, 'end', {e})"
        for k, s, e in ["b35", "a14", "c78"]
    )
    df = spark.sql(f"SELECT '🙂123456789' AS text, array({spans_sql}) AS spans")
    assert df.selectExpr(masked_text("spans")).first()[0] == "🙂[A]56[C]89"


def reference_masked_text(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_masking_matches_reference_for_nested_adjacent_and_disjoint_spans(spark):
    rng, cases = random.Random(0), []
    for length, num_spans in [
        *product((1, 9, 256, 512, 2000), range(12)),
        (1_000_000, 100_000),
    ]:
        starts = rng.choices(range(length), k=num_spans)
        spans = [
            (start, min(start + rng.choice((1, 2, 20)), length), rng.choice("ab"))
            for start in starts
        ]
        cases.append(("".join(rng.choices("ab \n\ré語🙂", k=length)), spans))
    schema = "text string, spans array<struct<start: long, end: long, kind: string>>"
    df = spark.createDataFrame([*cases, (None, []), ("", []), ("a", None)], schema)
    masked = [row[0] for row in df.selectExpr(masked_text("spans")).collect()]
    assert masked == [*(reference_masked_text(*case) for case in cases), None, "", "a"]


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = [i * 29 % 64 for i in range(64)]
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    with scratch_store(spark) as store:
        roots = connected_components(
            spark.createDataFrame(edges, "one long, other long"), store
        ).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, 0) for node in range(1, 64)),
        *((node, 100) for node in range(101, 200)),
    ]
