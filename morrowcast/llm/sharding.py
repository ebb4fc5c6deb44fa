"""Partition a corpus into shards of bounded size using extendible hashing.

A bucket holds the documents whose hash starts with its prefix. A bucket is split on the next bit only if it
exceeds the byte limit. As a result, shards are evenly mixed, a document's shard can be looked up from its hash,
and as the corpus grows, documents move only from a bucket to its child buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.llm.tables import (
    join_facts,
    with_row_ids,
    running_totals,
    scratch_store,
    unused_column_prefix,
    materialise_shared,
)
from morrowcast.operators.frames import derive, stack, summarise
from morrowcast.sources.tables import rebalance_for_write, write_table

_HASH_BITS = 60
_BITS_PER_PASS = 12
_HASH = f"shiftrightunsigned(xxhash64(bigint(doc_id), text), {64 - _HASH_BITS})"
_BYTES = "bigint(coalesce(octet_length(text), 0))"


def _hash_prefix(hash_expr: str, depth: object) -> str:
    return f"shiftright({hash_expr}, {_HASH_BITS} - {depth})"


def build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty buckets, with their ``depth``, ``prefix``, ``documents`` count and text ``bytes``.

    Each pass computes bucket sizes for twelve successive depths, so two passes suffice for millions of
    shards. A bucket exceeds the limit only if all its rows share the same hash and so cannot be split.
    """
    require_integer("max_bytes", max_bytes, 1)
    aggs = {
        "documents": "sum(documents)",
        "bytes": "sum(bytes)",
        "low": "min(low)",
        "high": "max(high)",
    }
    by_parent = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    with scratch_store(docs.sparkSession) as store:
        pending, leaves = (
            store(docs.selectExpr(f"{_HASH} AS hash", f"{_BYTES} AS bytes")),
            [],
        )
        for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
            prefixed = derive(
                pending,
                prefix=_hash_prefix("hash", max_depth),
                documents="1",
                low="hash",
                high="hash",
            )
            depth_expr = (
                f"explode(sequence({max_depth - _BITS_PER_PASS}, {max_depth})) AS depth"
            )
            prefix_stats = summarise(prefixed, ["prefix"], **aggs).selectExpr(
                "*", depth_expr
            )
            buckets = summarise(
                prefix_stats,
                ["depth", f"shiftright(prefix, {max_depth} - depth) AS prefix"],
                **aggs,
            )
            parent_splits = f"sum(bytes) {by_parent} > {max_bytes} AND min(low) {by_parent} < max(high) {by_parent}"
            buckets = store(
                derive(
                    buckets,
                    splits=f"bytes > {max_bytes} AND low < high",
                    exists=f"depth = 0 OR {parent_splits}",
                )
            )
            leaves.append(
                buckets.filter("`exists` AND NOT splits").select(
                    "depth", "prefix", "documents", "bytes"
                )
            )
            oversized = buckets.filter(f"splits AND depth = {max_depth}")
            if oversized.isEmpty():
                break
            pending = store(
                prefixed.join(oversized, "prefix", "left_semi").select("hash", "bytes")
            )
        return materialise_shared(stack(leaves).hint("rebalance"))


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes``, the bucket's ``depth``, and ``shard``: the letter b followed by the bucket's prefix bits.

    No shard exceeds ``max_bytes`` of UTF-8 text unless it holds a single oversized document. The hash
    covers both id and text, so duplicate texts, duplicate ids and null ids do not cause skew. Rows that share
    both id and text and together exceed the limit go to overflow shards, named like ``b0110-3``. A null or
    empty text counts as zero bytes and is assigned like any other.
    """
    directory = build_shard_directory(docs, max_bytes)
    overflows = f"bytes > {max_bytes} AND documents > 1"
    count, overflow_count = summarise(
        directory, [], buckets="count(*)", overflowing=f"count_if({overflows})"
    ).first()

    # Size the directory at roughly one slot per bucket. The few deeper buckets share a slot.
    bits = count.bit_length()
    bucket_col = unused_column_prefix(docs)
    first_slot = (
        f"shiftright(shiftleft(prefix, {_HASH_BITS} - depth), {_HASH_BITS - bits})"
    )
    slots = directory.selectExpr(
        f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({bits} - depth, 0)) - 1)) AS slot",
        f"struct(depth, prefix, {overflows} AS overflows) AS bucket",
    )
    slots = summarise(slots, ["slot"], **{bucket_col: "collect_list(bucket)"})
    df = join_facts(
        docs, materialise_shared(slots), {"slot": _hash_prefix(_HASH, bits)}
    )
    df = derive(
        df,
        **{
            bucket_col: f"filter({bucket_col}, b -> b.prefix = {_hash_prefix(_HASH, 'b.depth')})[0]"
        },
    )
    shard_name = f"concat('b', lpad(bin({bucket_col}.prefix), {bucket_col}.depth, '0'))"
    df = derive(df, n_bytes=_BYTES, depth=f"{bucket_col}.depth", shard=shard_name)
    if not overflow_count:
        return df.drop(bucket_col)
    overflow_df = _split_oversized_buckets(
        df.filter(f"{bucket_col}.overflows").drop(bucket_col), max_bytes
    )
    return (
        df.filter(f"NOT {bucket_col}.overflows")
        .drop(bucket_col)
        .unionByName(overflow_df)
    )


def _split_oversized_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket's equally sized rows across as many numbered overflow shards as needed."""
    row_id_col = unused_column_prefix(df)
    position_col = f"{row_id_col}place"
    numbered = running_totals(
        with_row_ids(df, row_id_col), ["shard", row_id_col], **{position_col: "1"}
    )
    shard_idx = f"({position_col} - 1) DIV greatest({max_bytes} DIV n_bytes, 1)"
    return derive(numbered, shard=f"concat(shard, '-', {shard_idx})").drop(
        row_id_col, position_col
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write the documents to a new path as Parquet partitioned by ``shard``, and return the table read back."""
    sharded = rebalance_for_write(assign_shards(docs, max_bytes), ["shard"])
    return write_table(sharded, path, partition_by=["shard"], compression="zstd")
