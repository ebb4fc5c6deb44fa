"""Evaluate linear recurrences in parallel over series that span many tasks.

Each block applies an affine map to the state of a linear recurrence, and its sum of squared errors is a
quadratic form in its initial state. Both can be computed without knowing that state, and these *transfers*
compose associatively (Blelloch, 1990). All blocks are therefore summarised in parallel and then folded.

A transfer is a struct of ``origin``, ``move`` and ``cost``. For a state ``s = (level - origin, slope, 1)``,
the first two elements become ``move @ s`` and the sum of squared errors is ``s @ cost @ s``. Both matrices are
stored in row-major order. Offsetting each block by its first value keeps small errors precise at large levels.

A nonlinear recurrence has no transfer. If the effect of its initial state decays, each block can instead estimate
that state with a warm-up over its overlap. Convergence is then checked at the block boundaries (see ``chain_runs``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions import arrays
from morrowcast.functions.sql import struct_of, sum_of
from morrowcast.operators.frames import derive, derive_once, summarise

PERIODS_PER_FOLD = 1 << 22
_BOUNDARY_TOLERANCE = 1e-9

Matrix = list[list[str]]


def _matrix(elements: str, num_rows: int) -> Matrix:
    return [
        [f"{elements}[{3 * row + column}]" for column in range(3)]
        for row in range(num_rows)
    ]


def _matmul(left: Matrix, right: Matrix) -> Matrix:
    def dot(row: Sequence[str], column: Sequence[str]) -> str:
        return sum_of([f"{a} * {b}" for a, b in zip(row, column) if "0" not in (a, b)])

    return [[dot(row, column) for column in zip(*right)] for row in left]


def _compose_transfers(first: str, second: str) -> str:
    """Return an expression for the combined transfer of two consecutive blocks."""
    transition = [*_matrix(f"{first}.move", 2), ["0", "0", "1"]]
    transition[0][2] = f"({transition[0][2]} + ({first}.origin - {second}.origin))"
    move = _matmul(_matrix(f"{second}.move", 2), transition)
    move[0][2] += f" + ({second}.origin - {first}.origin)"
    added_cost = _matmul(
        list(zip(*transition)), _matmul(_matrix(f"{second}.cost", 3), transition)
    )
    cost = [
        [f"{a} + {b}" for a, b in zip(*rows)]
        for rows in zip(_matrix(f"{first}.cost", 3), added_cost)
    ]
    flattened = {
        name: f"array({', '.join(map(', '.join, rows))})"
        for name, rows in (("move", move), ("cost", cost))
    }
    return struct_of({"origin": f"{first}.origin", **flattened})


def fold_transfers(
    blocks: DataFrame, keys: Sequence[str], periods_per_fold: int = PERIODS_PER_FOLD
) -> DataFrame:
    """Fold block transfers into ``final_level``, ``final_slope`` and ``sse`` per group of ``keys``.

    Each block has a ``transfer`` and a ``start`` offset in periods. The recurrence begins at the first
    origin with zero slope. Adjacent blocks are pre-aggregated, so no task receives all blocks of a series.
    """
    merge_lambda = f"(so_far, next) -> {_compose_transfers('so_far', 'next')}"
    fold = (
        f"aggregate({arrays.drop_first('transfers', 1)}, transfers[0], {merge_lambda})"
    )
    for grouping in ([*keys, f"start DIV {periods_per_fold} AS stretch"], keys):
        sorted_transfers = "sort_array(collect_list(struct(start, transfer))).transfer"
        blocks = derive_once(
            summarise(blocks, grouping, start="min(start)", transfers=sorted_transfers),
            transfer=fold,
        )
    return blocks.selectExpr(
        *keys,
        "transfer.origin + transfer.move[2] AS final_level",
        "transfer.move[5] AS final_slope",
        "greatest(transfer.cost[8], 0D) AS sse",
    )


def chain_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``fold_transfers``, but combine blocks that each ran from their own ``entry_level`` and ``entry_slope``.

    The result matches a serial run unless ``strays`` is true, which flags a state mismatch at a block boundary.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY start)"
    relative_errors = [
        f"abs(try_divide(entry_{name}, lag(final_{name}) {window}) - 1)"
        for name in ("level", "slope")
    ]
    return summarise(
        derive(runs, gap=f"greatest({', '.join(relative_errors)}, 0D)"),
        keys,
        final_level="max_by(final_level, start)",
        final_slope="max_by(final_slope, start)",
        sse="sum(sse)",
        strays=f"max(gap) > {_BOUNDARY_TOLERANCE}",
    )
