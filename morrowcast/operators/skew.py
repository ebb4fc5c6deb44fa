"""Skew-resistant aggregations, joins and rankings that stay parallel when the data has hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from morrowcast.functions.sql import is_in, partition_by, quote, quote_all
from morrowcast.operators.frames import derive, stack, summarise
from morrowcast.runtime import estimated_bytes, repartition_by_size
from morrowcast.sources.tables import materialise

LOOKUP_SALTS = 16
TOP_ROWS_SALTS = 256
CROWDED_ROWS = 20_000
_SAMPLE_FRACTION = 1 / 200
_MAX_HOT_KEYS = 256


def estimate_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the row count of the most frequent key from a small sample of the key columns."""
    key_hash = f"xxhash64({', '.join(quote_all(keys)) or 'true'}) AS _key"
    key_counts = summarise(
        df.sample(_SAMPLE_FRACTION, seed=0), [key_hash], _rows="count(*)"
    )
    return round(
        (key_counts.selectExpr("max(_rows)").first()[0] or 0) / _SAMPLE_FRACTION
    )


def split_off_crowded(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split a DataFrame into rows with regular keys and rows with hot keys.

    Every row goes to exactly one output, and an empty output is ``None``. Row counts per key are estimated
    from a small sample of the key columns, which only affects how a key is classified. A key with twice
    ``CROWDED_ROWS`` rows is misclassified as regular with probability below 1e-14. If there are too many hot
    keys to list, or no key columns, all rows are treated as hot.
    """
    if not keys:
        return None, df
    key_hash = f"xxhash64({', '.join(quote_all(keys))})"
    key_counts = summarise(
        df.sample(_SAMPLE_FRACTION, seed=0), [f"{key_hash} AS _key"], _rows="count(*)"
    )
    hot_keys = key_counts.filter(f"_rows >= {CROWDED_ROWS * _SAMPLE_FRACTION}").take(
        _MAX_HOT_KEYS + 1
    )
    if not hot_keys:
        return df, None
    if len(hot_keys) > _MAX_HOT_KEYS:
        return None, df
    is_hot_key = is_in(key_hash, [row["_key"] for row in hot_keys])
    return df.filter(f"NOT {is_hot_key}"), df.filter(is_hot_key)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows like ``distinct``, while keeping task size bounded.

    When most rows are unique, map-side aggregation only makes each task hold its entire input split in
    memory, uncompressed. It is therefore used only for heavily duplicated rows.
    """
    regular_df, hot_df = split_off_crowded(df, df.columns)
    repartitioned = (
        None
        if regular_df is None
        else repartition_by_size(regular_df, *quote_all(df.columns))
    )
    return stack(
        part.distinct() for part in (repartitioned, hot_df) if part is not None
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Left-join ``df``, which may have hot keys, with ``lookup_df``, which has one row per key.

    The lookup table is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise ``df``
    is salted with a hash of the ``salt_by`` columns, and the lookup table is replicated for each salt.
    Adaptive query execution can split the salted partitions further, which it cannot do when one side
    comes directly from an aggregation on the join keys.
    """
    if (
        estimated_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    salted = derive(
        df, _salt=f"pmod(hash({', '.join(quote_all(salt_by))}), {LOOKUP_SALTS})"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {LOOKUP_SALTS - 1})) AS _salt"
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank: str
) -> DataFrame:
    """Return the top ``limit`` rows per group under the total ordering ``order_by``, numbered in column ``rank``.

    Up to a configured threshold, Spark applies the group limit map-side, before the shuffle. Above it,
    the limit is first applied to salted subgroups, so no task has to sort an entire hot group.
    """

    def limit_per_group(candidates: DataFrame, group_exprs: Sequence[str]) -> DataFrame:
        partition_clause = (
            f"PARTITION BY {', '.join(group_exprs)}" if group_exprs else ""
        )
        ranked = derive(
            candidates,
            **{rank: f"row_number() OVER ({partition_clause} ORDER BY {order_by})"},
        )
        return ranked.filter(f"{rank} <= {limit}")

    group_exprs = quote_all(keys)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = f"pmod(hash({', '.join(quote_all(df.columns))}), {TOP_ROWS_SALTS})"
        df = limit_per_group(df, [*group_exprs, salt]).drop(rank)
    return limit_per_group(df, group_exprs)


def rank_descending(
    df: DataFrame, key: str, value: str, bucket_expr: str, rank: str
) -> DataFrame:
    """Dense-rank each key's values in descending order, without moving all of a key's rows to one task.

    ``bucket_expr`` must be non-decreasing in ``value``. Values are ranked within their bucket, and only
    the buckets' distinct counts are accumulated per key.
    """
    bucketed = derive(df, _bucket=bucket_expr)
    bucket_sizes = summarise(
        bucketed, [key, "_bucket"], _size=f"count(DISTINCT {value})"
    )
    offsets = bucket_sizes.selectExpr(
        key,
        "_bucket",
        f"sum(_size) OVER (PARTITION BY {key} ORDER BY _bucket DESC) - _size AS _ahead",
    )
    local_rank = (
        f"dense_rank() OVER (PARTITION BY {key}, _bucket ORDER BY {value} DESC)"
    )
    ranked = derive(
        bucketed.join(offsets, [key, "_bucket"]), **{rank: f"_ahead + {local_rank}"}
    )
    return ranked.drop("_bucket", "_ahead")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number per key, sorted by ``order_by``, without moving all of a key's rows to one task."""
    return derive(
        running_sum(df, keys, order_by, "1L", output_column),
        **{output_column: f"{quote(output_column)} - 1"},
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of a positive ``value`` per key, sorted by ``order_by``.

    Rows are range-partitioned, then materialised to keep their partition assignments stable. Running sums are
    computed within each partition, and only the partition totals are accumulated per key.
    """
    keys, order_by, partition_clause = (
        list(keys),
        ", ".join(quote_all(order_by)),
        partition_by(["_range", *keys]),
    )
    partitioned = df.repartitionByRange(*quote_all(keys), expr(f"struct({order_by})"))
    partitioned = materialise(
        derive(partitioned, _range="spark_partition_id()"), "ranges"
    )
    # Only the first key in a range partition can have rows in earlier partitions.
    key = f"struct({', '.join(['true', *quote_all(keys)])})"
    subtotals = summarise(
        partitioned, ["_range", f"{key} AS _key"], _sum=f"sum({value})"
    )
    preceding_window = "PARTITION BY _key ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = subtotals.selectExpr(
        "_range", "_key", f"sum(_sum) OVER ({preceding_window}) AS _ahead"
    )
    with_offsets = partitioned.join(
        broadcast(offsets.filter("_ahead > 0")), "_range", "left"
    )
    sum_expr = f"if(_key <=> {key}, _ahead, 0) + sum({value}) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return derive(with_offsets, **{output_column: sum_expr}).drop(
        "_range", "_key", "_ahead"
    )
