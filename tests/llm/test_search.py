import math

import numpy as np
import pytest

from morrowcast.llm import search as searching
from morrowcast.llm.queries import nearest_vectors
from morrowcast.llm.queries_sql import NEAREST_VECTORS
from morrowcast.llm.search import build_index, quantise, search, search_blocks
from tests.compare import assert_same_rows, connect, collect_rows
from tests.conftest import get_data_dir


def make_quantised_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantise(
        df.selectExpr("*", "'x' AS id", "0 AS vector"), "vec_id", "embedding", 64
    )


def reference_search(rows, k):
    int64_max = 2**63 - 1
    valid_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {row for row in valid_rows if row[0] % 5 == 0}:
        scores = [
            (
                max(-int64_max, min(-sum(map(int.__mul__, query, vector)), int64_max)),
                vec_id,
            )
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("k", [7, 500])
def test_search_matches_brute_force_across_shards_and_batches(spark, k):
    rng = np.random.default_rng(0)
    rows = [(vec_id, (rng.integers(-3, 4, 6) / 64).tolist()) for vec_id in range(150)]
    rows += [(vec_id, [0.03] * 6) for vec_id in range(150, 230)]
    rows += [
        (300, None),
        (305, [1.0, None]),
        (310, [math.nan]),
        (315, [math.inf, 0.0]),
        (None, [1.0]),
        (320, []),
    ]
    rows += [
        (325, [1.0] * 9),
        (-5, [-0.5]),
        rows[0],
        rows[1],
        (330, [1e7] * 6),
        (335, [1e15] * 6),
        (340, [-1e15] * 6),
    ]
    vectors_df = make_quantised_vectors(spark, rows)
    result_df = search(
        build_index(vectors_df, block_size=4, shard_size=60),
        vectors_df.filter("id % 5 = 0"),
        k,
        batch_size=20,
    )
    assert_same_rows(collect_rows(result_df), list(reference_search(rows, k)))


def make_clustered_rows() -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(1)
    points = np.repeat(np.eye(16), 64, axis=0) + rng.normal(0, 0.02, (1024, 16))
    return list(enumerate(rng.permutation(points).tolist()))


def test_search_prunes_most_blocks_of_clustered_vectors(spark):
    vectors_df = make_quantised_vectors(spark, make_clustered_rows())
    queries = (
        vectors_df.filter("id < 20").selectExpr("*", "-1000000L AS least").toArrow()
    )
    blocks = build_index(vectors_df).blocks.toArrow()
    results, num_scored = search_blocks(queries, blocks, 5, skip_own_id=True)
    assert len(results) == 100 and num_scored < 0.25 * len(queries) * len(blocks)


def test_search_prunes_most_shards_of_clustered_vectors(spark, monkeypatch):
    routed_dfs, original_route = [], searching.route
    monkeypatch.setattr(
        searching,
        "route",
        lambda *args: routed_dfs.append(original_route(*args)) or routed_dfs[0],
    )
    vectors_df = make_quantised_vectors(spark, make_clustered_rows())
    index = build_index(vectors_df, shard_size=32)
    queries_df = vectors_df.filter("id % 5 = 0")
    assert_same_rows(
        collect_rows(search(index, queries_df, 5)),
        list(reference_search(make_clustered_rows(), 5)),
    )
    assert index.shards.count() == 32 and routed_dfs[0].count() == queries_df.count()
    assert dict(index.blocks.dtypes)["forward"] == "array<tinyint>"


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors_df = make_quantised_vectors(spark, rows)
    assert search(build_index(vectors_df), vectors_df, 3).collect() == []


def test_nearest_vectors_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        collect_rows(nearest_vectors(spark, data_dir)),
        connect(data_dir).execute(NEAREST_VECTORS).fetchall(),
    )
