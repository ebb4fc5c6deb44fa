"""DataFrame helpers shared by the corpus operators: materialisation, lookup joins and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from morrowcast.functions.sql import quote_all, struct_of
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.skew import LOOKUP_SALTS
from morrowcast.runtime import estimated_bytes, shared_folder, work_folder
from morrowcast.sources.files import FileSystem
from morrowcast.sources.tables import write_table

Store = Callable[[DataFrame], DataFrame]
Model = TypeVar("Model", bound=tuple)

TEXT = "make_valid_utf8(coalesce(text, ''))"
# Composite key that identifies and orders documents, even with null or duplicate ids. Neither part is ever null.
DOCUMENT_KEY = {
    "id": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "variant": "xxhash64(doc_id IS NULL, text)",
}

_CHUNK_LENGTH = 256
_SIEVE_WORDS = 1 << 18
_WRITE_CONF = {
    # Shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are long, and several copies of each batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write a table, temporarily applying any ``_WRITE_CONF`` settings that the session has not set."""
    conf = rows.sparkSession.conf
    unset_keys = [name for name in _WRITE_CONF if conf.get(name, None) is None]
    for name in unset_keys:
        conf.set(name, _WRITE_CONF[name])
    try:
        return write_table(rows, path, compression="zstd")
    finally:
        for name in unset_keys:
            conf.unset(name)


def materialise_shared(rows: DataFrame) -> DataFrame:
    """Materialise rows in the shared folder, where they are retained for downstream results."""
    return _write(rows, work_folder(rows.sparkSession, "corpus"))


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialise_shared`` that writes to a temporary folder, which is deleted on exit."""
    parent = f"{shared_folder(spark)}/morrowcast"
    with FileSystem(spark, parent).staging_folder(parent) as folder:
        yield lambda rows: _write(rows, f"{folder}/{uuid.uuid4().hex}")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a named tuple of bounded size, and return a function that retrieves it within a task."""
    # Broadcast only the fields, since executors may not have the class installed.
    fields = spark.sparkContext.broadcast(tuple(model))
    model_cls = type(model)
    return lambda: model_cls(*fields.value)


def unused_column_prefix(rows: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_work_"
    while any(column.lower().startswith(prefix) for column in rows.columns):
        prefix += "_"
    return prefix


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column for each field of a struct."""
    name = unused_column_prefix(rows)
    packed = rows.withColumn(name, struct)
    return derive(
        packed,
        **{field: f"{name}.{field}" for field in packed.schema[name].dataType.names},
    ).drop(name)


def other_columns_hash(docs: DataFrame) -> str:
    """Return a SQL expression that hashes every column except ``text``, regardless of data type."""
    return f"xxhash64(to_json(struct({', '.join(quote_all(name for name in docs.columns if name != 'text'))})))"


def join_facts(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, str],
    how: str = "left",
    *,
    once: bool = False,
) -> DataFrame:
    """Join a lookup table to rows of any schema. Its non-key columns are added, replacing any of the same name.

    ``keys`` maps the lookup table's join columns to expressions over ``rows``. With ``once``, rows are
    deduplicated by join key, with duplicates dropped before the shuffle.
    """
    prefix = unused_column_prefix(rows)
    join_cols = [prefix + name for name in keys]
    keyed = derive(rows, **dict(zip(join_cols, keys.values())))
    if once:
        row_number = f"row_number() OVER (PARTITION BY {', '.join(join_cols)} ORDER BY {other_columns_hash(rows)})"
        keyed = (
            derive(keyed, **{prefix: row_number}).filter(f"{prefix} = 1").drop(prefix)
        )
    temp_cols = [prefix + name for name in lookup_df.columns]
    joined = keyed.join(lookup_df.toDF(*temp_cols), join_cols, how)
    return derive(
        joined,
        **{name: prefix + name for name in lookup_df.columns if name not in keys},
    ).drop(*temp_cols)


def look_up(
    docs: DataFrame, lookup_df: DataFrame, key: str, key_expr: str
) -> DataFrame:
    """Left join the single lookup row whose ``key`` equals ``key_expr``, which may be null or heavily skewed.

    ``lookup_df`` must be materialised. Uses a broadcast join within the session's threshold, or else a salted join.
    """
    can_broadcast = (
        estimated_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    # Wrap the keys in arrays to make the join null-safe.
    lookup_df = derive(lookup_df, **{key: f"array({key})"})
    keys = {key: f"array({key_expr})"}
    if can_broadcast:
        return join_facts(docs, broadcast(lookup_df), keys)
    salted_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {LOOKUP_SALTS - 1})) AS salt"
    )
    return join_facts(
        docs, salted_df, keys | {"salt": f"pmod(hash(doc_id), {LOOKUP_SALTS})"}
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling the rows.

    This removes most of the input to an exact join. Keys are hashed into a fixed-size bitmap, which is broadcast.
    More keys only raise the false positive rate, which is about one in sixteen at a million keys.
    """
    word = f"pmod(shiftright(xxhash64({key}), 6), {_SIEVE_WORDS})"
    bit = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    mask = unused_column_prefix(rows)
    bitmap = summarise(keys_df, [f"{word} AS word"], **{mask: f"bit_or({bit})"})
    return (
        join_facts(rows, broadcast(bitmap), {"word": word}, "inner")
        .filter(f"({mask} & {bit}) != 0")
        .drop(mask)
    )


def with_row_ids(rows: DataFrame, id_col: str = "serial") -> DataFrame:
    """Add a unique id that distinguishes even identical rows, and materialise the result to keep the ids stable."""
    return materialise_shared(derive(rows, **{id_col: "monotonically_increasing_id()"}))


def sample_by_hash(rows: DataFrame, sample_size: int, hash_expr: str) -> DataFrame:
    """Sample about ``sample_size`` rows with the lowest 64-bit hashes, leaving an exact top-k little to merge."""
    count = rows.count()
    return (
        rows
        if count <= sample_size
        else rows.filter(f"{hash_expr} < {2**64 * sample_size // count - 2**63}")
    )


def running_totals(rows: DataFrame, order: Sequence[str], **values: str) -> DataFrame:
    """Add the inclusive cumulative sum of each expression in ``values``, ordered by the ``order`` columns.

    Rows are range-partitioned and summed within each partition. Only the partition totals, one row per
    shuffle partition, are accumulated in a single partition and broadcast.
    """
    part_col = unused_column_prefix(rows)
    partitioned = materialise_shared(
        derive(rows.repartitionByRange(*order), **{part_col: "spark_partition_id()"})
    )
    totals = summarise(
        partitioned,
        [part_col],
        **{name: f"sum({value})" for name, value in values.items()},
    )
    offsets = totals.selectExpr(
        part_col,
        *(
            f"sum({name}) OVER (ORDER BY {part_col}) - {name} AS {part_col}{name}"
            for name in values
        ),
    )
    window = (
        f"PARTITION BY {part_col} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    sums = {
        name: f"{part_col}{name} + sum({value}) OVER ({window})"
        for name, value in values.items()
    }
    return derive(partitioned.join(broadcast(offsets), part_col), **sums).drop(
        *offsets.columns
    )


def format_spans(spans: str) -> str:
    """Return a SQL expression that formats an array of spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def masked_text(spans: str) -> str:
    """Return a SQL expression that replaces each span with ``[KIND]``. Overlapping spans share the first one's mask.

    With starts and ends sorted separately, a span overlaps an earlier one if and only if it starts before the
    previous end. The text between spans is read from chunks, since locating a code point requires scanning up to it.
    This keeps the running time linear, however many spans a long text has.
    """
    fields = {
        "spans": f"sort_array(transform({spans}, s -> struct(int(s.start) AS start, s.end AS end, s.kind AS kind)))",
        "ends": f"sort_array(array_prepend(transform({spans}, s -> int(s.end)), 0))",
        "chunks": f"regexp_extract_all({TEXT}, '(?s).{{1,{_CHUNK_LENGTH}}}', 0)",
    }
    chunk_indices = (
        f"sequence(own.ends[n] DIV {_CHUNK_LENGTH}, span.start DIV {_CHUNK_LENGTH})"
    )
    chunks = f"array_join(transform({chunk_indices}, number -> get(own.chunks, int(number))), '')"
    gap = (
        f"substr({chunks}, own.ends[n] % {_CHUNK_LENGTH} + 1, span.start - own.ends[n])"
    )
    segment = (
        f"if(span.start < own.ends[n], '', concat({gap}, '[', upper(span.kind), ']'))"
    )
    masked = f"array_join(transform(own.spans, (span, n) -> {segment}), '') || substr({TEXT}, array_max(own.ends) + 1)"
    return f"if(size({spans}) > 0, transform(array({struct_of(fields)}), own -> {masked})[0], text)"
