"""Write tables with one directory per partition, and build partition paths for external tools."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError, require_choice
from morrowcast.functions.calendar import to_timestamp_ntz
from morrowcast.functions.sql import all_not_null, literal, quote
from morrowcast.operators.frames import derive
from morrowcast.operators.validation import require_columns
from morrowcast.runtime import run_concurrently
from morrowcast.sources.tables import rebalance_for_write, write_table

# Time components from coarsest to finest, each mapped to its path placeholder and zero-padded width.
_TIME_PARTS = {
    "year": ("%Y", 4),
    "month": ("%M", 2),
    "day": ("%D", 2),
    "hour": ("%H", 2),
}
_PLACEHOLDER = re.compile(r"(%[YMDH]|%\{[^}]*\})")


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme based on ``dimensions`` and, optionally, a ``period`` of ``time_column``."""

    dimensions: Sequence[str] = ()
    time_column: str | None = None
    period: str = "month"

    def __post_init__(self) -> None:
        require_choice("period", self.period, _TIME_PARTS)

    @property
    def label_column(self) -> str:
        """The name of the column that holds the period label, such as ``2024-03``."""
        return f"{self.period}_label"

    @property
    def columns(self) -> list[str]:
        return [*self.dimensions, *([self.label_column] if self.time_column else [])]

    @property
    def _time_parts(self) -> list[str]:
        parts = list(_TIME_PARTS)
        return parts[: parts.index(self.period) + 1] if self.time_column else []

    def _time(self, df: DataFrame) -> str:
        return to_timestamp_ntz(
            quote(self.time_column), df.schema[self.time_column].dataType
        )

    def has_partition(self, df: DataFrame) -> str:
        """Return a predicate for non-null partition keys. It uses the source columns to allow predicate pushdown."""
        return all_not_null(self.dimensions) + (
            f" AND {self._time(df)} IS NOT NULL" if self.time_column else ""
        )

    def with_label(self, df: DataFrame) -> DataFrame:
        require_columns(
            df.schema,
            [*self.dimensions, *filter(None, [self.time_column])],
            "partitioned",
        )
        if not self.time_column:
            return df
        part_exprs = [
            f"lpad({part}({self._time(df)}), {_TIME_PARTS[part][1]}, '0')"
            for part in self._time_parts
        ]
        return derive(df, **{self.label_column: " || '-' || ".join(part_exprs)})

    def path(self, pattern: str | None = None) -> str:
        """Return a SQL expression for the partition path.

        In ``pattern``, ``%{name}`` is replaced by a dimension value, and ``%Y``, ``%M``, ``%D`` and ``%H``
        by the period's components. The file name wildcard ``.*`` is removed. By default, the path is
        the dimensions followed by the period's components, separated by slashes.
        """
        exprs = {f"%{{{name}}}": f"string({quote(name)})" for name in self.dimensions}
        for position, part in enumerate(self._time_parts, 1):
            exprs[_TIME_PARTS[part][0]] = (
                f"split_part({self.label_column}, '-', {position})"
            )
        tokens = _PLACEHOLDER.split(
            "/".join(exprs) if pattern is None else pattern.replace(".*", "")
        )
        if unknown := [token for token in tokens[1::2] if token not in exprs]:
            raise SettingsError(
                f"The path pattern uses {unknown}, but the partitioning has only {list(exprs)}."
            )
        return f"concat({', '.join(exprs.get(token) or literal(token) for token in tokens)})"


def write_partitions(
    df: DataFrame, partitioning: Partitioning, path: str, rejected_path: str
) -> DataFrame:
    """Write and return a partitioned table. Rows with a null partition key go to ``rejected_path``."""
    labelled_df = partitioning.with_label(df)
    partition_columns = partitioning.columns
    valid_df = rebalance_for_write(
        labelled_df.filter(partitioning.has_partition(df)), partition_columns
    )
    rejected_df = df.filter(f"NOT ({partitioning.has_partition(df)})")
    writes = [
        lambda: write_table(valid_df, path, partition_by=partition_columns),
        lambda: write_table(rejected_df, rejected_path),
    ]
    return run_concurrently(df.sparkSession, writes)[0]
