from collections import defaultdict
from pathlib import Path

import pytest

from morrowcast.llm.queries import document_shards
from morrowcast.llm.sharding import assign_shards, write_shards
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    make_random_text,
    check_and_collect_rows,
    load_docs,
)

DOCS = [
    Doc(doc_id, make_random_text(doc_id % 200, 10 + doc_id % 50))
    for doc_id in range(300)
]


def sizes_by_shard(rows) -> dict[str, list[int]]:
    shards = defaultdict(list)
    for row in rows:
        assert row["n_bytes"] == len((row["text"] or "").encode())
        shards[row["shard"]].append(row["n_bytes"])
    return shards


@pytest.mark.parametrize("limit", [300, 4000])
def test_shards_respect_size_limit_and_only_oversized_buckets_are_split(spark, limit):
    docs = [*DOCS, *make_edge_case_docs(), *[Doc(5000, "the same row " * 5)] * 150]
    shards = sizes_by_shard(
        check_and_collect_rows(
            assign_shards(make_corpus_df(spark, docs), limit), docs, replaced=("shard",)
        )
    )
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in shards.values())
    buckets = {shard.partition("-")[0] for shard in shards}
    assert len(buckets) < len(shards) and (limit > 300 or max(map(len, buckets)) > 13)
    for bucket in buckets:
        assert not any(other.startswith(bucket) for other in buckets - {bucket})
        assert (
            sum(
                sum(sizes)
                for shard, sizes in shards.items()
                if shard.startswith(bucket[:-1])
            )
            > limit
        )


def reference_split(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if len(rows) < 2 or sum(len(row.text.encode()) for row in rows) <= max_bytes:
        return {row.doc_id: f"b{prefix}" for row in rows}
    left, right = (
        [row for row in rows if row.bits[len(prefix)] == bit] for bit in "01"
    )
    return reference_split(left, max_bytes, f"{prefix}0") | reference_split(
        right, max_bytes, f"{prefix}1"
    )


def test_shards_match_reference_recursive_split(spark):
    sharded_df = assign_shards(make_corpus_df(spark, DOCS), 700)
    rows = sharded_df.selectExpr(
        "doc_id", "text", "shard", "lpad(bin(xxhash64(doc_id, text)), 64, '0') AS bits"
    ).collect()
    assert {row.doc_id: row.shard for row in rows} == reference_split(rows, 700)


def test_output_is_partitioned_by_shard_and_new_documents_only_split_shards(
    spark, folder
):
    written_rows = check_and_collect_rows(
        write_shards(make_corpus_df(spark, DOCS[:150]), f"{folder}/shards", 8000),
        DOCS[:150],
        ("shard",),
    )
    partition_dirs = {path.name for path in Path(folder, "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={row['shard']}" for row in written_rows}
    full_corpus_shards = dict(
        assign_shards(make_corpus_df(spark, DOCS), 8000)
        .select("doc_id", "shard")
        .collect()
    )
    assert all(
        full_corpus_shards[row["doc_id"]].startswith(row["shard"])
        for row in written_rows
    )


def test_empty_corpus_has_no_shards(spark, folder):
    assert write_shards(make_corpus_df(spark, []), f"{folder}/shards", 10).count() == 0


def test_document_shards_query_assigns_every_document(spark):
    rows = (
        document_shards(spark, get_data_dir("sf0.001"))
        .select("doc_id", "n_bytes")
        .collect()
    )
    assert sorted(map(tuple, rows)) == sorted(
        (doc.doc_id, len(doc.text.encode())) for doc in load_docs("sf0.001")
    )
