"""Serialise rows as compressed Arrow batches, which Spark can shuffle and persist without unpacking their arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PAYLOAD_COLUMNS = "parcel binary, parcel_bytes bigint"
# Buffer this many bytes before flushing, so that payloads hold several rows even when there are thousands of keys.
_WAITING_BYTES = 48 << 20
_PARCEL_BYTES = 1 << 20
_CODEC = "zstd"


def wrap(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Group rows by ``key`` and serialise the other columns into one or more compressed payloads per key.

    The output batches contain ``key`` and the ``PAYLOAD_COLUMNS``.
    """
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _WAITING_BYTES:
            rows = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield _serialise_by_key(rows, key)
    if buffer:
        yield _serialise_by_key(pa.concat_batches(buffer), key)


def _serialise_by_key(rows: pa.RecordBatch, key: str) -> pa.RecordBatch:
    keys = rows[key].dictionary_encode("encode")
    values = rows.drop_columns(key)
    codec = pa.Codec(_CODEC)
    key_codes = keys.indices.to_numpy()
    max_rows = _PARCEL_BYTES * len(rows) // rows.nbytes + 1
    first_indices, payloads, sizes = [], [], []
    for group_indices in np.split(
        np.argsort(key_codes, kind="stable"), np.cumsum(np.bincount(key_codes))[:-1]
    ):
        for start in range(0, len(group_indices), max_rows):
            message = values.take(group_indices[start : start + max_rows]).serialize()
            first_indices.append(group_indices[start])
            payloads.append(codec.compress(message, asbytes=True))
            sizes.append(len(message))
    return pa.record_batch(
        {key: rows[key].take(first_indices), "parcel": payloads, "parcel_bytes": sizes}
    )


def deserialise_payloads(payloads: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress the payloads into one table, using the ``schema`` they were serialised with."""
    codec = pa.Codec(_CODEC)
    sizes = payloads["parcel_bytes"].to_pylist()
    messages = (
        codec.decompress(payload.as_buffer(), size)
        for payload, size in zip(payloads["parcel"], sizes)
    )
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(msg, schema) for msg in messages], schema
    ).combine_chunks()
