"""Pack tokenised documents into as few training sequences as possible, without splitting documents that fit.

Spark counts the pieces by length. Bin packing runs on that histogram, whose size is the sequence capacity,
giving one global plan rather than one per partition. Spark then ranks the pieces by length, and a piece's rank
determines its sequence and offset. Token ids are left out of these steps and joined back at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from morrowcast.llm.bins import Bins, plan_bins
from morrowcast.llm.tables import with_row_ids, running_totals
from morrowcast.llm.tokens import Vocabulary, tokenise_into_pieces
from morrowcast.operators.frames import derive, summarise

_SLOT_COLUMNS = (
    "lane",
    "length",
    "first_sequence",
    "first_offset",
    "per_sequence",
    "items",
    "first_rank",
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, with_ids: bool = True
) -> DataFrame:
    """Return the rows of ``tokenise_into_pieces``, each with its ``sequence_id`` and ``offset`` in that sequence.

    Sets of up to three pieces that provably belong to an optimal packing are assigned first, and the rest
    are packed by best fit. Sequences are numbered from 0 and filled without gaps. Pieces of equal length
    are placed in id order, so the result is deterministic. Duplicate rows are packed once per occurrence.
    """
    pieces = with_row_ids(tokenise_into_pieces(docs, vocabulary, capacity, with_ids))
    placed = place_pieces(
        derive(pieces.drop("ids"), lane="0"), capacity, ["doc_id", "piece", "ids_crc32"]
    )
    if with_ids:
        placed = placed.join(pieces.select("serial", "ids"), "serial")
    return placed.select(*pieces.drop("serial").columns, "sequence_id", "offset")


def place_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str]
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised pieces that have ``length``, ``serial`` and ``lane`` columns.

    ``lane`` is a low-cardinality key, and each lane is packed separately. Ties in length are broken by ``order_by``.
    """
    histograms = defaultdict(lambda: np.zeros(capacity + 1, np.int64))
    for lane, length, count in pieces.groupBy("lane", "length").count().collect():
        histograms[lane][length] = count
    # The slot table stays small: a plan has only a few packing patterns per length, regardless of the piece count.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            {lane: plan_bins(histograms[lane]) for lane in sorted(histograms)}
        )
    )
    ranked = running_totals(pieces, ["lane", "length", *order_by, "serial"], rank="1")
    return derive(
        ranked.join(broadcast(slots), ["lane", "length"]).filter(
            "rank >= first_rank AND rank < first_rank + items"
        ),
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    ).select(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    grouped = summarise(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_slot_table(plans: Mapping[int, list[Bins]]) -> pa.Table:
    """Build a lookup table with one row per lane, packing pattern and piece length, and the rank range it covers."""
    slots, sequence_id = [], 0
    for lane, plan in plans.items():
        for bins in plan:
            offset = 0
            for length, per_sequence in bins.contents:
                slots.append(
                    (
                        lane,
                        length,
                        sequence_id,
                        offset,
                        per_sequence,
                        per_sequence * bins.copies,
                    )
                )
                offset += length * per_sequence
            sequence_id += bins.copies
    columns = np.array(sorted(slots), np.int64).reshape(-1, len(_SLOT_COLUMNS) - 1).T
    return pa.table([*columns, 1 + np.cumsum(columns[-1]) - columns[-1]], _SLOT_COLUMNS)
