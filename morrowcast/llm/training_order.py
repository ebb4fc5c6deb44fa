"""Pack a mixed corpus so that reading sequences in id order preserves the source proportions throughout.

Stored tables are unordered, and packing sorts by length. The mix's fair queuing is therefore reapplied to give
each piece a virtual finish time, and sequences are ordered by the finish time of their longest piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from morrowcast.errors import require_integer
from morrowcast.functions.sql import aliased, quote
from morrowcast.llm.mixing import shuffle_key, row_key
from morrowcast.llm.packing import place_pieces
from morrowcast.llm.tables import (
    look_up,
    with_row_ids,
    running_totals,
    materialise_shared,
)
from morrowcast.llm.tokens import Vocabulary, tokenise_into_pieces
from morrowcast.operators.frames import derive, summarise

_SMALLINT_RANGE = 1 << 16


def pack_in_training_order(
    mixed_docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_epochs: int = 1,
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Like ``pack_documents``, for a mix with one row per sampled copy. ``sequence_id`` is the training order.

    Pass the ``max_epochs`` and ``seed`` used to build the mix. Up to ``max_epochs`` copies of a row are packed
    separately so that they never share a sequence; each additional epoch costs about one extra sequence. A null
    source is treated as a separate source, and a null or empty text counts as one token.
    """
    require_integer("max_epochs", max_epochs, 1)
    key_exprs = row_key(mixed_docs) | {"queue": f"xxhash64({quote(source_column)})"}
    keyed = mixed_docs.selectExpr("doc_id", "text", *aliased(key_exprs))
    pieces = with_row_ids(
        tokenise_into_pieces(keyed, vocabulary, capacity, carried=list(key_exprs))
    )
    scheduled = _with_finish_times(_with_epochs(pieces.drop("ids"), max_epochs), seed)
    # Offset the lane from the epoch so that every lane has the same source proportions.
    with_lanes = materialise_shared(
        derive(scheduled, lane=f"pmod(shiftright(variant, 1) + epoch, {max_epochs})")
    )
    packed = materialise_shared(place_pieces(with_lanes, capacity, ["finish", "queue"]))

    sequences = summarise(
        packed, ["sequence_id"], finish="max(struct(length, -offset, finish)).finish"
    )
    positions = running_totals(sequences, ["finish", "sequence_id"], position="1").drop(
        "finish"
    )
    ordered = derive(packed.join(positions, "sequence_id"), sequence_id="position - 1")
    columns = pieces.drop("serial", *key_exprs).columns
    return _with_token_ids(ordered, pieces, vocabulary).select(
        *columns, "sequence_id", "offset"
    )


def _with_token_ids(
    packed: DataFrame, pieces: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Join the token ``ids`` back on. They dominate the shuffle size, so they are shuffled as smallints if they fit."""
    if vocabulary.largest_id() >= _SMALLINT_RANGE:
        return packed.join(pieces.select("serial", "ids"), "serial")
    downcast = pieces.selectExpr(
        "serial",
        f"transform(ids, token -> smallint(token - {_SMALLINT_RANGE // 2})) AS ids",
    )
    return derive(
        packed.join(downcast, "serial"),
        ids=f"transform(ids, token -> token + {_SMALLINT_RANGE // 2})",
    )


def _with_epochs(pieces: DataFrame, max_epochs: int) -> DataFrame:
    """Assign the copies of each piece to epochs round-robin. Range partitioning splits heavily repeated keys."""
    key = ["id", "variant", "piece"]
    numbered = running_totals(pieces, [*key, "serial"], number="1")
    offsets = summarise(numbered, key, first="min(number)")
    return derive(
        numbered.join(offsets, key), epoch=f"int((number - first) % {max_epochs})"
    ).drop("number", "first")


def _with_finish_times(pieces: DataFrame, seed: int) -> DataFrame:
    """Add the virtual ``finish`` time: the cumulative fraction of the source's tokens at the end of each piece."""
    shuffled = materialise_shared(derive(pieces, lot=shuffle_key(seed)))
    cumulative = running_totals(
        shuffled, ["queue", "epoch", "lot", "piece", "serial"], served="length"
    )
    queues = materialise_shared(
        summarise(
            cumulative, ["queue"], ahead="min(served - length)", total="sum(length)"
        )
    )
    scheduled = derive(
        look_up(cumulative, queues, "queue", "queue"), finish="(served - ahead) / total"
    )
    return scheduled.drop("lot", "served", "ahead", "total")
