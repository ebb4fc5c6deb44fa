"""Split series of arbitrary length into overlapping time blocks.

A *block table* has one row per time range of a valid series:

* ``series`` and ``series_length``: the series key and its length in periods;
* ``points``: the block's periods, of which the first ``overlap`` repeat the end of the previous block;
* ``first_index``: the index of the block's first point within the series.

The overlap ensures that every bounded lag or window fits within the block that owns its last period.
Series-level results are merged from per-block partial aggregates. The corresponding series table
holds only the latest points of each series, which is all that forecasting needs.

An unsplit series is equivalent to a single block, so code written for blocks handles both layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.sql import literal, quote_all
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.series import (
    RECORD_KEY,
    accepted,
    gather_series,
    series_records,
    with_rejection_reasons,
)
from morrowcast.operators.validation import check_schema, time_expr
from morrowcast.sources.tables import materialise
from morrowcast.spec import SeriesSpec

BLOCK_COLUMNS = ("first_index", "overlap", "series_length")
# Index within the series of the first period a block owns, i.e. the first after the overlap.
OWN_START = "(first_index + overlap)"

# Approximate upper bound on the periods of one series that share a join key, to limit skew.
_PERIODS_PER_PART = 1 << 18


class BlockSpec(NamedTuple):
    """Block length and overlap with the previous block, in periods. The overlap must not exceed the length."""

    length: int
    overlap: int


class BlockedHistory:
    """A history materialised once as blocks, from which its series table and block table are derived."""

    def __init__(
        self, history: DataFrame, spec: SeriesSpec, blocking: BlockSpec
    ) -> None:
        check_schema(history.schema, spec)
        self._spec, self._blocking = spec, blocking
        df = history.selectExpr(*quote_all(spec.columns))
        df = derive(
            df, _block=self._block_of(spec.frequency.align(time_expr(history, spec)))
        )
        # Validate each block as a separate series; the results are merged later.
        grouped, self._merged = gather_series(
            df, spec.but(identifiers=(*spec.identifiers, "_block"), max_length=None)
        )
        series_key = (
            "named_struct('_whole_table', true)"
            if not spec.keys
            else f"struct({', '.join(spec.key_columns)})"
        )
        tail_points = arrays.take_last("points", blocking.overlap)
        self._gathered = materialise(
            derive(grouped, series=series_key, block="series._block", ends=tail_points),
            "blocks",
        )

    def _block_of(self, aligned_time: str) -> str:
        """Return SQL for the block ID: the number of periods from the grid origin to the block's start."""
        grid = self._spec.frequency
        length = self._blocking.length
        return (
            f"(floor({grid.position(aligned_time)} / {length * grid.step}) * {length})"
        )

    def series(self, min_length: int = 1) -> DataFrame:
        """Return the same table as ``pack_series``, keeping only the latest ``overlap`` points of each series.

        These points fall in the last two blocks: the latest even-numbered and the latest odd-numbered one.
        """
        parity = f"pmod(block DIV {self._blocking.length}, 2)"
        even, odd = (
            f"coalesce(max_by(ends, if({parity} = {remainder}, block, NULL)), array())"
            for remainder in (0, 1)
        )
        latest_points = f"if(max_by({parity}, block) = 0, concat({odd}, {even}), concat({even}, {odd}))"
        merged = summarise(
            self._gathered, ["series"], **self._merged, points=latest_points
        )
        max_points = min(
            self._blocking.overlap, self._spec.max_length or self._blocking.overlap
        )
        return with_rejection_reasons(
            derive_once(merged, points=arrays.take_last("points", max_points)),
            self._spec,
            min_length,
        )

    def blocks(self, series: DataFrame) -> DataFrame:
        """Return the block table for the accepted series in a series table."""
        grid = self._spec.frequency
        bounds = accepted(series).selectExpr(
            "series",
            f"{self._spec.kept_periods} AS series_length",
            f"{grid.position('last_time')} - ({self._spec.kept_periods} - 1) * {grid.step} AS origin",
            f"{self._block_of('first_time')} AS first_block",
            f"{self._block_of('last_time')} AS last_block",
        )
        overlaps = self._gathered.selectExpr(
            "series", f"block + {self._blocking.length} AS block", "ends"
        )
        with_overlap = self._gathered.select("series", "block", "points").join(
            overlaps, ["series", "block"], "left"
        )
        with_bounds = join_in_parts(
            with_overlap, bounds, ["series"], "block", "first_block", "last_block"
        )
        points = "concat(coalesce(ends, array()), points)"
        if self._spec.max_length is not None:
            points = f"filter({points}, p -> p._position >= origin)"
        return (
            derive_once(with_bounds, points=points, owned="size(points)")
            .filter("size(points) > 0")
            .selectExpr(
                "series",
                f"(points[0]._position - origin) DIV {grid.step} AS first_index",
                "greatest(size(points) - owned, 0) AS overlap",
                "series_length",
                "points",
            )
        )


def join_in_parts(
    blocks: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    position: str = OWN_START,
    first: str = "0",
    last: str = "period_count",
) -> DataFrame:
    """Join blocks to their series' single ``lookup`` row, salting the join key by time range to avoid skew.

    A block's ``position`` must be between the lookup row's ``first`` and ``last``, all measured in periods.
    Lookup rows are replicated once per bucket of that range, so short series need no replication.
    """

    def bucket_expr(periods: str) -> str:
        return f"floor({periods} / {_PERIODS_PER_PART})"

    replicated = lookup.selectExpr(
        "*", f"explode(sequence({bucket_expr(first)}, {bucket_expr(last)})) AS _part"
    )
    return (
        derive(blocks, _part=bucket_expr(position))
        .join(replicated, [*keys, "_part"])
        .drop("_part")
    )


def is_block_table(df: DataFrame) -> bool:
    return "first_index" in df.columns


def as_blocks(df: DataFrame) -> DataFrame:
    """Convert each unsplit series or record to a single block. Block tables are returned unchanged."""
    if is_block_table(df):
        return df
    values_column = "target_values" if "target_values" in df.columns else "points"
    return derive(
        df,
        first_index="0L",
        overlap="0",
        series_length=f"bigint(size({values_column}))",
    )


def own_points(blocks: DataFrame, condition: str = "true") -> DataFrame:
    """Select ``series`` and each block's non-overlap ``points`` that match a condition on ``{age}`` (1 = latest)."""
    predicate = condition.format(age="(series_length - first_index - place)")
    return as_blocks(blocks).selectExpr(
        "series",
        f"filter(points, (p, place) -> place >= overlap AND ({predicate})) AS points",
    )


def reassemble_records(blocks: DataFrame, feature_count: int) -> DataFrame:
    """Reassemble full records from their blocks. Use only for series whose length is known to be bounded."""
    owned_values = f"transform(array_append(feature_values, target_values), own -> {arrays.drop_first('own', 'overlap')})"
    grouped = summarise(
        blocks,
        RECORD_KEY,
        parts=f"sort_array(collect_list(struct({OWN_START}, {owned_values} AS own))).own",
    )
    *features, target = (
        f"flatten(transform(parts, part -> part[{i}]))"
        for i in range(feature_count + 1)
    )
    features = f"cast(array({', '.join(features)}) AS array<array<double>>)"
    return derive_once(grouped, target_values=target, feature_values=features).drop(
        "parts"
    )


def trim_halos(
    records: DataFrame,
    halo: int,
    overlap: int = 0,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Trim ``halo`` values from each interior edge of blocks that overlap by ``2 * halo + overlap``.

    Intended for two-sided filters. The trimmed blocks share only ``overlap`` values, and the first block of a
    series has at least ``halo`` values unless the series is shorter. ``passthrough_columns`` are kept unchanged.
    """

    def boundary_expr(index: str) -> str:
        return f"if({index} < {2 * halo}, 0, {index} - {halo})"

    end = "(first_index + size(target_values))"
    with_bounds = derive(
        records,
        _start=boundary_expr(OWN_START),
        _stop=f"if({end} = series_length, series_length, {boundary_expr(end)})",
    )
    return derive_once(
        derive(
            with_bounds.filter("_start < _stop"),
            _first=f"greatest(_start - {overlap}, 0)",
        ),
        target_values="slice(target_values, int(_first - first_index) + 1, int(_stop - _first))",
        first_index="_first",
        overlap="int(_start - _first)",
    ).select(*RECORD_KEY, *BLOCK_COLUMNS, "target_values", *passthrough_columns)


def block_records(
    blocks: DataFrame, spec: SeriesSpec, cuts: Sequence[int] = (0,)
) -> DataFrame:
    """Convert each block to one record per target and cut, dropping the last ``cut`` periods of its series."""
    records = series_records(as_blocks(blocks), spec, *BLOCK_COLUMNS)
    exploded = records.drop("cut").selectExpr(
        "*", f"explode({literal(list(cuts))}) AS cut"
    )
    slice_length = "int(least(size(target_values), series_length - cut - first_index))"
    return derive_once(
        exploded.filter(f"{OWN_START} < series_length - cut"),
        target_values=f"slice(target_values, 1, {slice_length})",
        feature_values=f"transform(feature_values, feature -> slice(feature, 1, {slice_length}))",
        next_position=f"next_position - (size(target_values) - {slice_length}) * {spec.grid.step}",
        series_length="series_length - cut",
    )


def seasonal_errors(records: DataFrame, season: int) -> DataFrame:
    """Compute each full record's ``length`` and ``seasonal_error`` (see ``metrics``) from per-block partial sums."""
    abs_diff = "abs(target_values[v] - target_values[v - lag])"
    partial_sum = arrays.total(
        arrays.places("target_values", "greatest(overlap, lag)"), abs_diff
    )
    return summarise(
        derive_once(records, lag=f"if(series_length > {season}, {season}, 1)"),
        RECORD_KEY,
        length="max(series_length)",
        seasonal_error=f"try_divide(sum({partial_sum}), max(series_length - lag))",
    )
