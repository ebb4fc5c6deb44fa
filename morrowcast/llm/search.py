"""Exact top-k inner product search with block-max pruning.

The index splits each shard into small blocks of documents. A block stores their vectors as a forward
index, along with the maximum value of each term. Each dimension maps to two terms, one per sign, so that
negative weights are bounded too. A query scans blocks in descending order of their score upper bound (the
weighted sum of term maxima) and stops when that bound falls below its k-th best score.

Shards are pruned in the same way. Rows are sharded by their largest term, and each query first searches a home
shard with the same largest term. It is then routed only to shards whose upper bound reaches the k-th score found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.functions.sql import is_finite, literal, quote
from morrowcast.kernels.ragged import Ragged, nested_lists
from morrowcast.llm.tables import with_row_ids, running_totals, materialise_shared
from morrowcast.operators.frames import derive, summarise, column_type
from morrowcast.operators.skew import top_rows

_INT64_INFO = np.iinfo(np.int64)
_BISECTION_STEPS = 3
# Number of queries scored per batch, and number of shards considered per routing group.
_QUERIES_AT_ONCE, _SHARDS_AT_ONCE = 512, 1024
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_LARGEST_TERM = (
    "if(double(array_max(vector)) + array_min(vector) < 0, "
    "-array_position(vector, array_min(vector)), coalesce(array_position(vector, array_max(vector)), 0))"
)


def quantise(
    rows: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Return ``id`` and an integer ``vector`` with each component quantised to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or if their vector contains a null, NaN or infinity.
    """
    projected = rows.selectExpr(
        f"bigint({quote(id_column)}) AS id", f"{quote(vector_column)} AS vector"
    )
    valid_rows = projected.where(
        f"id IS NOT NULL AND forall(vector, x -> {is_finite('x')})"
    )
    return derive(
        valid_rows,
        vector=f"transform(vector, x -> floor({literal(float(scale))} * double(x)))",
    )


class Index(NamedTuple):
    """A block-max index. ``blocks`` holds each block's ``shard``, ``ids``, ``forward`` index and term ``maxima``.

    ``shards`` holds per-shard ``maxima``, and ``homes`` maps each largest ``term`` to its ``first`` and ``last`` shard.
    """

    blocks: DataFrame
    shards: DataFrame
    homes: DataFrame


def build_index(
    vectors: DataFrame, block_size: int = 16, shard_size: int = 16_384
) -> Index:
    """Index the output of ``quantise``. Shards are ranges of ``shard_size`` rows, even with duplicate ids or vectors."""
    require_integer("block_size", block_size, 1)
    require_integer("shard_size", shard_size, 1)
    rows = _downcast_vectors(
        with_row_ids(vectors.selectExpr("id", "vector", f"{_LARGEST_TERM} AS term"))
    )
    sharded = derive(
        running_totals(rows, ["term", "serial"], shard="1"),
        shard=f"(shard - 1) DIV {shard_size}",
    )
    vector_type = column_type(rows, "vector")

    def index_shard(shard: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(shard["vector"]).astype(
            shard["vector"].type.value_type.to_pandas_dtype()
        )
        order = _order_by_similarity(matrix, np.arange(len(matrix)), block_size)
        sizes = np.diff(np.arange(0, len(order), block_size), append=len(order))
        forward = matrix[np.pad(order, (0, -len(order) % block_size), "edge")].reshape(
            len(sizes), block_size, -1
        )
        maxima = np.hstack([forward.max(axis=1), -forward.min(axis=1)])
        return pa.table(
            {
                "shard": shard["shard"][: len(sizes)],
                "ids": Ragged(shard["id"].to_numpy()[order], sizes).to_arrow(),
                "forward": nested_lists(forward.reshape(len(sizes), -1)),
                "maxima": nested_lists(maxima),
                "overall": nested_lists(maxima.max(axis=0)[None]).take(
                    [0] + [None] * (len(sizes) - 1)
                ),
            }
        )

    schema = f"shard long, ids array<long>, forward {vector_type}, maxima {vector_type}, overall {vector_type}"
    blocks = materialise_shared(
        sharded.groupBy("shard").applyInArrow(index_shard, schema)
    )
    return Index(
        blocks.drop("overall"),
        blocks.where("overall IS NOT NULL").selectExpr("shard", "overall AS maxima"),
        materialise_shared(
            summarise(sharded, ["term"], first="min(shard)", last="max(shard)")
        ),
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    batch_size: int = 16_384,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Queries must come from ``quantise``. Each task gets one shard and about ``batch_size`` of the queries routed
    to it, so neither side is broadcast. Ties go to the smaller id. Shorter vectors are zero-padded, and scores
    are clamped to the 64-bit range. Duplicate indexed rows are each returned, duplicate queries are answered
    once, and different queries with the same id share one ranking.
    """
    require_integer("k", k, 1)
    require_integer("batch_size", batch_size, 1)

    def search_shards(routed_queries: DataFrame) -> DataFrame:
        batch_counts = materialise_shared(
            summarise(
                routed_queries, ["shard"], batches=f"ceil(count(*) / {batch_size})"
            )
        )
        num_partitions = min(
            2 * (batch_counts.groupBy().sum("batches").first()[0] or 1),
            _get_shuffle_partitions(batch_counts),
        )
        batched_queries = derive(
            routed_queries.join(batch_counts, "shard"),
            batch="pmod(hash(id, vector), batches)",
        ).drop("batches")
        blocks = derive(
            index.blocks.join(batch_counts, "shard"),
            batch="explode(sequence(0L, batches - 1))",
        ).drop("batches")
        batched_queries, blocks = (
            df.repartition(num_partitions, "shard", "batch").groupBy("shard", "batch")
            for df in (batched_queries, blocks)
        )
        return batched_queries.cogroup(blocks).applyInArrow(
            search_batch, "query_id long, id long, score long"
        )

    def search_batch(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
        return pa.concat_tables(
            search_blocks(chunk, blocks, k, skip_own_id)[0]
            for chunk in _batch_queries(query_batch)
        )

    queries = _downcast_vectors(
        materialise_shared(
            queries.selectExpr("id", "vector", f"{_LARGEST_TERM} AS term").distinct()
        )
    )
    home_shard_expr = "coalesce(first + pmod(xxhash64(id), last - first + 1), 0)"
    assigned_queries = queries.join(index.homes, "term", "left").selectExpr(
        "id", "vector", f"{home_shard_expr} AS shard"
    )
    initial_results = materialise_shared(
        search_shards(derive(assigned_queries, least=f"{_INT64_INFO.min}L"))
    )
    thresholds = summarise(
        initial_results,
        ["query_id AS id"],
        least=f"if(count(*) >= {k}, min(score), NULL)",
    )
    with_thresholds = derive(
        assigned_queries.join(thresholds, "id", "left"),
        least=f"coalesce(least, {_INT64_INFO.min}L)",
    )
    candidates = initial_results.union(
        search_shards(route(materialise_shared(with_thresholds), index.shards))
    )
    return top_rows(candidates, ["query_id"], "score DESC, id", k, "rank").select(
        "query_id", "rank", "id", "score"
    )


def route(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Replicate each query to every non-home ``shard`` whose upper bound reaches its score threshold, ``least``."""
    num_batches = queries.count() // _QUERIES_AT_ONCE + 1
    num_shard_groups = shards.count() // _SHARDS_AT_ONCE + 1

    def select_shards(query_batch: pa.Table, shard_group: pa.Table) -> pa.Table:
        shard_ids = shard_group["shard"].to_numpy()
        is_candidate = np.zeros((len(query_batch), len(shard_group)), bool)
        widths = Ragged.of(shard_group["maxima"]).lengths // 2
        for width in np.unique(widths) if len(query_batch) else ():
            width_mask = widths == width
            bounds, _ = _score_upper_bounds(
                _to_padded_matrix(query_batch["vector"], width),
                _to_padded_matrix(shard_group["maxima"].filter(width_mask)),
            )
            is_candidate[:, width_mask] = (
                bounds >= query_batch["least"].to_numpy()[:, None]
            )
        is_candidate &= shard_ids != query_batch["shard"].to_numpy()[:, None]
        target_shards = Ragged(
            shard_ids[np.nonzero(is_candidate)[1]], is_candidate.sum(axis=1)
        ).to_arrow()
        return query_batch.select(["id", "vector", "least"]).append_column(
            "shards", target_shards
        )

    replicated_queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(id, vector), {num_batches}) AS batch",
        f"explode(sequence(0L, {num_shard_groups - 1})) AS part",
    )
    replicated_shards = shards.selectExpr(
        "*",
        f"shard % {num_shard_groups} AS part",
        f"explode(sequence(0L, {num_batches - 1})) AS batch",
    )
    schema = f"id long, vector {column_type(queries, 'vector')}, least long, shards array<long>"
    routed_queries = (
        replicated_queries.groupBy("batch", "part")
        .cogroup(replicated_shards.groupBy("batch", "part"))
        .applyInArrow(select_shards, schema)
    )
    return routed_queries.selectExpr(
        "id", "vector", "least", "explode(shards) AS shard"
    )


def search_blocks(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> tuple[pa.Table, int]:
    """Return each query's top-k rows in one shard that meet its ``least`` threshold, and the number of blocks scored."""
    top_k = _TopK(queries["least"].to_numpy(), k)
    query_ids = queries["id"].to_numpy()
    blocks_scored = 0
    if not len(queries) or not len(blocks):
        return top_k.table(query_ids), blocks_scored

    maxima = _to_padded_matrix(blocks["maxima"])
    width = maxima.shape[1] // 2
    weights = _to_padded_matrix(queries["vector"], width)
    forward = _to_padded_matrix(blocks["forward"]).reshape(len(blocks), -1, width)
    ids = _to_padded_matrix(blocks["ids"], forward.shape[1])
    is_valid_row = np.arange(ids.shape[1]) < Ragged.of(blocks["ids"]).lengths[:, None]
    bounds, score_dtype = _score_upper_bounds(weights, maxima)
    weights = weights.astype(score_dtype)
    forward = forward.astype(score_dtype)

    active = np.arange(len(queries))
    for next_blocks in np.argsort(bounds, axis=1).T[::-1]:
        active = active[bounds[active, next_blocks[active]] >= top_k.bars(active)]
        if not len(active):
            break
        block_indices = next_blocks[active]
        scores = _to_int64(
            np.einsum("qrd,qd->qr", forward[block_indices], weights[active])
        )
        is_eligible = is_valid_row[block_indices] & ~(
            skip_own_id & (ids[block_indices] == query_ids[active, None])
        )
        top_k.offer(
            active, np.where(is_eligible, scores, _INT64_INFO.min), ids[block_indices]
        )
        blocks_scored += len(active)
    return top_k.table(query_ids), blocks_scored


class _TopK:
    """The running top-k rows for each query, in rank order. The minimum int64 value marks an empty slot."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.least = least
        self.scores = np.full((len(least), k), _INT64_INFO.min)
        self.ids = np.zeros((len(least), k), np.int64)

    def bars(self, queries: np.ndarray) -> np.ndarray:
        """Return the score threshold a row must reach to enter each query's top k."""
        return np.maximum(self.scores[queries, -1], self.least[queries])

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        meets_threshold = scores.max(axis=1) >= self.bars(queries)
        queries = queries[meets_threshold]
        scores = np.hstack([self.scores[queries], scores[meets_threshold]])
        ids = np.hstack([self.ids[queries], ids[meets_threshold]])
        order = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)

    def table(self, query_ids: np.ndarray) -> pa.Table:
        valid_slots = np.nonzero(
            (self.scores > _INT64_INFO.min) & (self.scores >= self.least[:, None])
        )
        return pa.table(
            {
                "query_id": query_ids[valid_slots[0]],
                "id": self.ids[valid_slots],
                "score": self.scores[valid_slots],
            }
        )


def _score_upper_bounds(
    weights: np.ndarray, maxima: np.ndarray
) -> tuple[np.ndarray, type]:
    """Return a score upper bound per query and row of ``maxima``, and the narrowest dtype that avoids overflow."""
    max_abs_score = (
        weights.shape[1]
        * max(int(np.abs(weights).max()), 1)
        * max(int(np.abs(maxima).max()), 1)
    )
    score_dtype = (
        np.int32
        if max_abs_score < 2**31
        else np.int64 if max_abs_score < 2**63 else object
    )
    return (
        _to_int64(
            np.maximum(np.hstack([weights, -weights]), 0).astype(score_dtype)
            @ maxima.astype(score_dtype).T
        ),
        score_dtype,
    )


def _downcast_vectors(rows: DataFrame) -> DataFrame:
    """Cast the vectors of materialised rows to the narrowest integer type that fits every component and its negation."""
    max_magnitude = (
        summarise(
            rows,
            [],
            size="max(greatest(array_max(vector), -double(array_min(vector))))",
        )
        .first()
        .size
    )
    element_type = next(
        (
            sql_type
            for sql_type, bits in _INTEGER_BITS.items()
            if (max_magnitude or 0) < 2 ** (bits - 1)
        ),
        "bigint",
    )
    return derive(rows, vector=f"cast(vector AS array<{element_type}>)")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _batch_queries(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, max(len(queries), 1), _QUERIES_AT_ONCE)
    )


def _to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, -_INT64_INFO.max, _INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def _to_padded_matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` and clamped so negation cannot overflow."""
    rows = Ragged.of(lists)
    matrix = np.zeros((len(lists), max(rows.lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = np.maximum(
        rows.values.astype(np.int64), -_INT64_INFO.max
    )
    return matrix[:, :width]


def _order_by_similarity(
    matrix: np.ndarray, rows: np.ndarray, block_size: int
) -> np.ndarray:
    """Order rows by recursive balanced 2-means bisection to tighten the block upper bounds."""
    if len(rows) <= block_size:
        return rows
    points = matrix[rows].astype(float)
    middle = -(-len(rows) // (2 * block_size)) * block_size
    order = np.argsort(points[:, points.var(axis=0).argmax()])
    for _ in range(_BISECTION_STEPS):
        order = np.argsort(
            points
            @ (
                points[order[middle:]].mean(axis=0)
                - points[order[:middle]].mean(axis=0)
            )
        )
    return np.concatenate(
        [
            _order_by_similarity(matrix, half, block_size)
            for half in np.split(rows[order], [middle])
        ]
    )
