"""Jobs that prepare a history table for training."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from morrowcast.errors import DataError, EmptyInputError
from morrowcast.functions.calendar import Frequency
from morrowcast.functions.sql import all_not_null, quote, quote_all
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.series import (
    accepted,
    pack_series,
    point_columns,
    unpack_in_order,
)
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.validation import (
    check_schema,
    check_week_end,
    raise_if_rejected,
    require_columns,
    time_expr,
)
from morrowcast.runtime import checkpoint, run_concurrently
from morrowcast.sources.files import require_paths_absent
from morrowcast.sources.tables import materialise, write_table
from morrowcast.sources.versioned import VersionedTable
from morrowcast.spec import SeriesSpec

_log = logging.getLogger(__name__)

_MONTHS = Frequency("M")


class PreparedHistory(NamedTuple):
    prepared: DataFrame
    rejected_rows: DataFrame
    identifiers: DataFrame
    changes: DataFrame


def preparation_changes(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Summarise a series table per partition: timestamps changed by alignment, and lengths before and after capping."""
    original_length, kept_length = (
        f"if(reason IS NULL, {periods}, NULL)"
        for periods in ("period_count", spec.kept_periods)
    )
    return summarise(
        series,
        spec.key_columns[: len(spec.partitions)],
        row_count="sum(row_count)",
        truncated_count="sum(truncated_count)",
        accepted_series="count_if(reason IS NULL)",
        rejected_series="count(reason)",
        capped_rows=f"coalesce(sum({original_length} - {kept_length}), 0)",
        min_length=f"min({original_length})",
        max_length=f"max({original_length})",
        min_kept_length=f"min({kept_length})",
        max_kept_length=f"max({kept_length})",
    )


def log_changes(series: DataFrame, spec: SeriesSpec) -> None:
    """Log warnings for data that was modified or dropped during preparation, totalled across partitions."""
    totals = preparation_changes(series, spec.but(partitions=())).first()
    if totals.truncated_count:
        _log.warning(
            "Alignment changed %d of %d times.",
            totals.truncated_count,
            totals.row_count,
        )
    if totals.rejected_series:
        _log.warning(
            "%d series were set aside, and %d accepted.",
            totals.rejected_series,
            totals.accepted_series,
        )
    if totals.capped_rows:
        _log.warning(
            "'max_length' removed %d rows; the longest series had %d.",
            totals.capped_rows,
            totals.max_length,
        )


def prepare_history(
    history: DataFrame, spec: SeriesSpec, output_dir: str, *, strict: bool = False
) -> PreparedHistory:
    """Validate and align a history, and write four tables to ``output_dir``.

    ``prepared`` contains the sorted rows of the valid series, with ``period_index`` and
    ``series_length``; ``rejected_rows`` contains the input rows of the rejected series, with a ``reason``;
    ``identifiers`` lists the valid series; and ``changes`` summarises the effects of alignment and length capping.
    With ``strict``, any rejected series fails the job.
    """
    require_paths_absent(
        history.sparkSession,
        *(f"{output_dir}/{name}" for name in PreparedHistory._fields),
    )
    check_schema(history.schema, spec)
    if "reason" in history.columns:
        raise DataError(
            "The rejected rows get their own column named 'reason'. Rename it in the input."
        )
    check_week_end(history, spec)
    series = checkpoint(pack_series(history, spec))
    if series.isEmpty():
        raise EmptyInputError("The history table has no rows.")
    reasons = materialise(
        series.filter("reason IS NOT NULL").selectExpr("series AS _series", "reason"),
        "reasons",
    )
    if strict:
        raise_if_rejected(reasons)

    valid_series = derive(accepted(series), series_length="bigint(size(points))")
    columns = [
        *point_columns(spec, spec.values),
        "bigint(point_index) AS period_index",
        "series_length",
    ]
    with_reasons = lookup_join(
        derive(history, _series=spec.series_key),
        reasons,
        ["_series"],
        [spec.time_column],
    )
    tables = PreparedHistory(
        prepared=unpack_in_order(
            valid_series, spec, columns, spec.identifiers, newest_first=False
        ),
        rejected_rows=with_reasons.filter("reason IS NOT NULL").drop("_series"),
        identifiers=valid_series.selectExpr(*spec.key_columns, "series_length"),
        changes=preparation_changes(series, spec),
    )
    writes = [
        partial(write_table, df, f"{output_dir}/{name}")
        for name, df in tables._asdict().items()
    ]
    *written_tables, _ = run_concurrently(
        history.sparkSession, [*writes, partial(log_changes, series, spec)]
    )
    return PreparedHistory(*written_tables)


def _period_expr(df: DataFrame, spec: SeriesSpec) -> str:
    return spec.frequency.align(time_expr(df, spec))


def history_table(spark: SparkSession, path: str, spec: SeriesSpec) -> VersionedTable:
    """Return a versioned history table segmented by month, so that a merge rewrites only the affected months."""
    return VersionedTable(
        spark, path, segment_by=lambda df: _MONTHS.position(_period_expr(df, spec))
    )


def store_history(table: VersionedTable, history: DataFrame) -> None:
    """Write the initial history. The ``origin`` column tracks changes from later merges and starts as ``kept``."""
    table.create(derive(history, origin="'kept'"))


def merge_feed(
    table: VersionedTable,
    feed: DataFrame,
    spec: SeriesSpec,
    version_column: str,
    rejected_path: str,
) -> None:
    """Atomically upsert a feed of new records and corrections into a stored history.

    For each series and period, the feed row with the highest ``version_column`` replaces all matching stored rows
    (``origin`` is ``updated``) or is added (``inserted``). Rows with a null key are written to ``rejected_path``.
    """
    columns = [name for name in table.read().columns if name != "origin"]
    require_columns(feed.schema, [*columns, version_column], "feed")
    merge_keys = [*spec.keys, "_period"]
    period = _period_expr(feed, spec)
    has_key = f"({all_not_null(spec.keys)} AND {time_expr(feed, spec)} IS NOT NULL)"
    latest_row = (
        f"max_by(struct({', '.join(quote_all(columns))}), {quote(version_column)})"
    )
    deduplicated = summarise(
        derive(feed.filter(has_key), _period=period),
        quote_all(merge_keys),
        _row=latest_row,
    ).select("_row.*")

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        target = derive(existing, _period=_period_expr(existing, spec))
        source = derive(updates, _period=period)
        existing_keys = target.selectExpr(
            *quote_all(merge_keys), "'updated' AS origin"
        ).distinct()
        upserts = derive(
            source.join(existing_keys, merge_keys, "left"),
            origin="coalesce(origin, 'inserted')",
        )
        return (
            target.join(source, merge_keys, "anti")
            .unionByName(upserts)
            .selectExpr(*quote_all(existing.columns))
        )

    write_rejected = partial(write_table, feed.filter(f"NOT {has_key}"), rejected_path)
    run_concurrently(
        feed.sparkSession, [write_rejected, partial(table.merge, deduplicated, upsert)]
    )
