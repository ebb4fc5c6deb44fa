"""Exact shingle document frequencies and the IDF weights derived from them.

Counts are stored in a table and joined back, so nothing is broadcast and no count is dropped at any scale.
Texts are processed in blocks, and each block emits a shingle once, however many of its texts contain it. Most
shingles occur in a single text; these are counted but excluded from the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from morrowcast.kernels.ragged import Ragged
from morrowcast.llm.shingles import Shingles, ShingleWeighter
from morrowcast.llm.tables import Store
from morrowcast.llm.words import blocks, run_starts

# Each aggregation group receives the shingles from about this many bytes of text. This does not affect the result.
_BYTES_PER_PART = 1 << 23
_ENTRIES_PER_MERGE = 1 << 21


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a ``block`` id (a prefix of its first ``digest``) to distinct texts. Callers must materialise the result."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                block_id = np.frombuffer(
                    batch["digest"][block.start].as_py(), np.int64, 1
                )
                yield batch[block].append_column(
                    "block", pa.array(block_id.repeat(block.stop - block.start))
                )

    return texts.select("digest", "text").mapInArrow(
        add_block_ids, "digest binary, text string, block long"
    )


def count_repeated_shingles(
    texts: DataFrame, text_bytes: int, weighter: ShingleWeighter, store: Store
) -> DataFrame:
    """Return each ``block``'s shingles found in multiple texts, with corpus-wide document frequency as ``holders``."""
    num_partitions = text_bytes // _BYTES_PER_PART + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            starts = run_starts(block_ids)
            for start, stop in zip(starts, [*starts[1:], len(block_ids)]):
                hashes, counts = np.unique(
                    weighter.split(batch["text"][start:stop])[0], return_counts=True
                )
                partition_ids = ((hashes >> 32) + 2**31) * num_partitions >> 32
                offsets = run_starts(partition_ids)
                sizes = np.diff(offsets, append=len(partition_ids))
                lists = (
                    Ragged(values, sizes).to_arrow()
                    for values in (hashes, counts.astype(np.int32))
                )
                columns = [
                    partition_ids[offsets],
                    np.full(len(offsets), block_ids[start]),
                    *lists,
                ]
                yield pa.record_batch(columns, ["part", "block", "shingles", "holders"])

    block_counts = texts.select("block", "text").mapInArrow(
        partition_shingles,
        "part long, block long, shingles array<long>, holders array<int>",
    )
    repeated = store(
        block_counts.groupBy("part").applyInArrow(
            _count_part, "shingle long, block long, holders long"
        )
    )
    counts = repeated.filter("holders IS NOT NULL").select("shingle", "holders")
    filled = (
        repeated.filter("holders IS NULL")
        .drop("holders")
        .join(counts.hint("shuffle_hash"), "shingle")
    )
    return repeated.filter("holders IS NOT NULL").unionByName(filled)


def map_weighted_shingles(
    texts: DataFrame,
    repeated: DataFrame,
    weighter: ShingleWeighter,
    func: Callable[[pa.Array, Shingles], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the digests and weighted shingles of each block."""

    def process_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        hashes, text_ids, tf = weighter.split(block["text"].combine_chunks())
        indices = (
            pc.index_in(hashes, counts["shingle"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        idf = weighter.idf(np.append(counts["holders"].to_numpy(), 1))[indices]
        return func(
            block["digest"].combine_chunks(), Shingles(hashes, text_ids, tf, idf)
        )

    return (
        texts.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _count_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per repeated shingle and block. Only the first block's row has the total, and it comes last.

    Entries are streamed and state is kept per distinct shingle, so a shingle found in every block uses no extra memory.
    """
    shingles, first_blocks, doc_freqs = np.zeros((3, 0), np.int64)
    column_names = ["shingle", "block", "holders"]
    for entries in _coalesce_batches(batches):
        new = Ragged.of(entries["shingles"])
        shingles = np.append(shingles, new.values)
        order = np.argsort(shingles)
        shingles, block_ids = (
            shingles[order],
            np.append(first_blocks, new.each(entries["block"].to_numpy()))[order],
        )
        starts = run_starts(shingles)
        doc_freqs = np.add.reduceat(
            np.append(doc_freqs, Ragged.of(entries["holders"]).values)[order], starts
        )
        duplicates = [np.delete(column, starts) for column in (shingles, block_ids)]
        yield pa.record_batch(
            [*duplicates, pa.nulls(len(duplicates[0]), pa.int64())], column_names
        )
        shingles, first_blocks = shingles[starts], block_ids[starts]
    yield pa.record_batch([shingles, first_blocks, doc_freqs], column_names).filter(
        doc_freqs > 1
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch["shingles"].flatten())
        if num_entries >= _ENTRIES_PER_MERGE:
            yield pa.Table.from_batches(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
