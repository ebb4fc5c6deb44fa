"""Build a trie of conversations to find shared prefixes and measure how much text a prefix cache would save.

1. Encode each conversation as a *path* of turn fingerprints and sizes, so no text is shuffled.
2. Range-partition and sort the paths, breaking ties by ID, then split them into shards of bounded size. Skew
   from a common first turn or a heavily duplicated conversation only produces more shards.
3. Store each shard's trie as balanced parentheses. A subtree is the range up to its closing bit, so
   its leaf count, member count and savings are differences of ranks and prefix sums.
4. Only nodes on a shard's first and last paths, its *spines*, can also appear in other shards. Each shard
   subtracts what the previous shard already counted, so Spark can merge those nodes by summing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.parentheses import BalancedParentheses, encode_paths
from morrowcast.llm.tables import scratch_store, materialise_shared
from morrowcast.llm.words import batch_slices
from morrowcast.operators.frames import derive, stack, summarise

NODE_KEY = ["conv_id", "depth"]

# One turn in a path: the first 128 bits of the SHA-256 of its role and text, followed by the text size in bytes.
_TURN_DTYPE = np.dtype([("high", ">u8"), ("low", ">u8"), ("n_bytes", ">u4")])
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "n_ends", "saved_bytes")
_COUNT_COLUMNS = (*NODE_KEY, "parent_conv_id", "n_bytes", *_SUM_COLUMNS)
_SHARD_SCHEMA = (
    "part int, shard long, parentheses binary, n_bytes array<long>, n_ends array<long>, members array<long>, "
    "path_before binary, first_path binary, last_path binary"
)
_FRAGMENT_SCHEMA = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "shard"))
_FRAGMENT_SCHEMA += ", spine binary, parent_spine binary, conv_ids array<long>"
_NODES_PER_BATCH = 10_000


class Trie(NamedTuple):
    """A trie of conversation prefixes. Each node is keyed by its members' minimum ``conv_id`` and its ``depth``.

    ``nodes`` has one row per node, with ``parent_conv_id``, ``n_bytes`` (text size of its last turn), ``n_convs``,
    ``n_children``, ``n_ends`` (conversations that end there), and two subtree totals: ``n_leaves`` and
    ``saved_bytes``, the savings from storing each text once instead of once per conversation.

    ``endings`` lists the ``conv_ids`` that end at each node, in ascending order. Long lists span multiple rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 16
) -> Trie:
    """Build a trie from a table with ``conv_id`` (integer), ``turn``, ``role`` and ``text`` columns.

    Args:
        conversations: A table of ``conv_id`` that may include conversations without turns. These end at the root.
        shard_turns: Maximum turns per shard, unless a single conversation exceeds it. Does not affect the result.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls first), then by role and
    fingerprint. Duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped, and extra
    columns are ignored. With no conversations the trie is empty and has no root. Task memory scales with
    the number of turns in the longest conversation, regardless of text size.
    """
    require_integer("shard_turns", shard_turns, 1)
    with scratch_store(turns.sparkSession) as store:
        shards = store(_encode_shards(_paths(turns, conversations), shard_turns))
        fragments = materialise_shared(
            _with_previous_path(shards).mapInArrow(_measure_shards, _FRAGMENT_SCHEMA)
        )

    spine_fragments = fragments.filter("spine IS NOT NULL")
    local_nodes = fragments.filter("spine IS NULL")
    min_aggs = {name: f"min({name})" for name in ("conv_id", "shard")}
    sum_aggs = {name: f"sum({name})" for name in _SUM_COLUMNS}
    spine_nodes = materialise_shared(
        summarise(
            spine_fragments,
            ["spine", "parent_spine", "depth", "n_bytes"],
            **min_aggs,
            **sum_aggs,
        )
    )
    keyed_fragments = spine_fragments.drop("conv_id").join(
        spine_nodes.select("spine", "conv_id"), "spine"
    )
    # Include the shard in the join key to avoid skew, since most first turns would otherwise join on the root alone.
    parents = keyed_fragments.selectExpr(
        "shard", "spine AS parent_spine", "conv_id AS parent_conv_id"
    )
    children = stack(
        [
            spine_nodes,
            local_nodes.filter("parent_spine IS NOT NULL").select(*spine_nodes.columns),
        ]
    )
    nodes = stack(
        [
            local_nodes.filter("parent_spine IS NULL"),
            children.join(parents, ["shard", "parent_spine"], "left"),
        ]
    )
    return Trie(
        nodes.select(*_COUNT_COLUMNS),
        stack([local_nodes, keyed_fragments])
        .filter("n_ends > 0")
        .select(*NODE_KEY, "conv_ids"),
    )


def with_ending_checksums(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the ascending, comma-joined IDs that end at each node.

    Partial checksums cannot be merged, so ID lists that span multiple rows are hashed incrementally in order.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer = []
        for node_key, node_rows in groupby(rows, lambda row: row[:-1]):
            checksum = hashlib.sha256()
            for i, row in enumerate(node_rows):
                checksum.update(b"," * bool(i) + row[-1])
            buffer.append(
                dict(zip(NODE_KEY, node_key), ends_sha256=checksum.hexdigest())
            )
            if len(buffer) == _NODES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    id_lists = trie.endings.selectExpr(*NODE_KEY, "conv_ids[0] AS first", "conv_ids")
    sorted_lists = id_lists.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "first"
    )
    serialised_ids = sorted_lists.selectExpr(
        *NODE_KEY, "binary(array_join(cast(conv_ids AS array<string>), ',')) AS ids"
    )
    checksums = serialised_ids.mapInArrow(
        compute_checksums, "conv_id long, depth long, ends_sha256 string"
    )
    return derive(
        trie.nodes.join(checksums, NODE_KEY, "left"),
        ends_sha256="coalesce(ends_sha256, sha2('', 256))",
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    fingerprint = (
        f"left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), 32)"
    )
    step_expr = f"struct(turn, {role} AS role, {fingerprint} || lpad(hex(octet_length({text})), 8, '0') AS code) AS step"
    steps = turns.selectExpr("bigint(conv_id) AS conv_id", step_expr)
    if conversations is not None:
        steps = stack([steps, conversations.selectExpr("bigint(conv_id) AS conv_id")])
    path_expr = "unhex(array_join(sort_array(collect_list(step)).code, ''))"
    return summarise(steps.filter("conv_id IS NOT NULL"), ["conv_id"], path=path_expr)


def _common_prefix_lengths(paths: Ragged) -> np.ndarray:
    """Return the length, in turns, of each path's longest common prefix (LCP) with the previous path."""
    prev_lengths = np.append(0, paths.lengths[:-1])
    lcp_lengths = np.minimum(paths.lengths, prev_lengths)
    path_indices = paths.each(np.arange(len(prev_lengths)))
    is_mismatch = (
        paths.values
        != paths.values[np.arange(len(path_indices)) - prev_lengths[path_indices]]
    )
    np.minimum.at(lcp_lengths, path_indices[is_mismatch], paths.places[is_mismatch])
    return lcp_lengths


def _decode_turns(paths: list[bytes]) -> Ragged:
    return Ragged(
        np.frombuffer(b"".join(paths), _TURN_DTYPE),
        np.array(list(map(len, paths))) // _TURN_DTYPE.itemsize,
    )


def _encode_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Encode the paths as one row per shard, keyed by its first ``conv_id``. Arrays are in preorder."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_path = None
        for batch in batches:
            for shard_slice in batch_slices(
                pc.binary_length(batch["path"]).to_numpy() // _TURN_DTYPE.itemsize,
                shard_turns,
            ):
                shard_paths = batch["path"][shard_slice].to_pylist()
                conv_ids = batch["conv_id"][shard_slice].to_numpy()
                turns = _decode_turns(shard_paths)
                lcp_lengths = _common_prefix_lengths(turns)
                shard = {
                    "part": batch["part"][:1],
                    "shard": conv_ids[:1],
                    "parentheses": [encode_paths(turns.lengths, lcp_lengths)],
                    "n_bytes": [
                        np.append(
                            0,
                            turns.values["n_bytes"][
                                turns.places >= turns.each(lcp_lengths)
                            ],
                        )
                    ],
                    # Each path ends at the most recently opened node.
                    "n_ends": [np.bincount(np.cumsum(turns.lengths - lcp_lengths))],
                    "members": [conv_ids],
                    "path_before": pa.array([prev_path], pa.binary()),
                    "first_path": shard_paths[:1],
                    "last_path": shard_paths[-1:],
                }
                yield pa.record_batch(shard)
                prev_path = shard_paths[-1]

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return derive(sorted_paths, part="spark_partition_id()").mapInArrow(
        encode, _SHARD_SCHEMA
    )


def _with_previous_path(shards: DataFrame) -> DataFrame:
    """Fill ``path_before`` for each partition's first shard. The global window has one row per shuffle partition."""
    last_paths = summarise(shards, ["part"], last_path="max(last_path)")
    prev_paths = last_paths.selectExpr(
        "part", "lag(last_path) OVER (ORDER BY part) AS range_before"
    )
    return derive(
        shards.join(prev_paths, "part"),
        path_before="coalesce(path_before, range_before)",
    ).drop("range_before")


def _measure_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield from _compute_node_fragments(shard).to_batches(_NODES_PER_BATCH)


def _compute_node_fragments(shard: pa.StructScalar) -> pa.Table:
    """Compute one shard's partial aggregates for each of its nodes."""
    n_bytes, n_ends, conv_ids = (
        shard[name].values.to_numpy() for name in ("n_bytes", "n_ends", "members")
    )
    prev_path, first_path, last_path = (
        shard[name].as_py() for name in ("path_before", "first_path", "last_path")
    )
    tree = BalancedParentheses(shard["parentheses"].as_py(), len(n_bytes))
    nodes = np.arange(len(n_bytes))
    closes = tree.find_close(tree.opens)
    depths = tree.excess[tree.opens].astype(np.int64)
    stops = tree.rank(closes)
    parents = pa.array(tree.rank(tree.enclose(tree.opens)), mask=nodes == 0)

    # Nodes on the first path down to this depth were opened in an earlier shard. If that shard's last path
    # ends at one of them, it counted that node as a leaf, and this shard must subtract the overcount.
    shared_depth = (
        -1
        if prev_path is None
        else _common_prefix_lengths(_decode_turns([prev_path, first_path]))[1]
    )
    is_new = nodes > shared_depth
    extends_prev_path = prev_path is not None and first_path.startswith(prev_path)

    offsets = np.append(0, np.cumsum(n_ends))
    n_convs = offsets[stops] - offsets[nodes]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0),
        np.column_stack([offsets[nodes], offsets[stops]]).ravel(),
    )[::2]
    cumulative_savings = np.append(0, np.cumsum((n_convs - is_new) * n_bytes))
    spines = np.full(len(nodes), None)
    spines[~is_new] = _prefix_fingerprints(first_path, shared_depth)
    spines[stops == len(nodes)] = _prefix_fingerprints(last_path, depths[-1])
    spines = pa.array(spines, pa.binary())
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids).take(parents),
            "n_bytes": n_bytes,
            "n_convs": n_convs,
            "n_children": np.bincount(
                parents.filter(is_new).drop_null().to_numpy(), minlength=len(nodes)
            ),
            "n_leaves": tree.leaf_rank(closes)
            - tree.leaf_rank(tree.opens)
            - (~is_new & extends_prev_path),
            "n_ends": n_ends,
            "saved_bytes": cumulative_savings[stops] - cumulative_savings[nodes],
            "shard": np.full(len(nodes), shard["shard"].as_py()),
            "spine": spines,
            "parent_spine": spines.take(parents),
            "conv_ids": Ragged(conv_ids, n_ends).to_arrow(),
        }
    )


def _prefix_fingerprints(path: bytes, depth: int) -> np.ndarray:
    """Return a fingerprint for each prefix of the path, from zero to ``depth`` turns inclusive."""
    fingerprints = np.full(depth + 1, None)
    hasher = hashlib.blake2b(digest_size=16)
    for i in range(depth + 1):
        fingerprints[i] = hasher.digest()
        hasher.update(path[i * _TURN_DTYPE.itemsize : (i + 1) * _TURN_DTYPE.itemsize])
    return fingerprints
