"""Column roles for a history table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from morrowcast.errors import SettingsError, require_integer
from morrowcast.functions.calendar import Frequency, FrequencyColumn, Grid
from morrowcast.functions.sql import aliased, quote, struct_of

SMALLEST_MAX_LENGTH = 4


@dataclass(frozen=True)
class SeriesSpec:
    """The layout of a history table in wide or long format.

    Attributes:
        time_column: A timestamp, date or parseable string column; an integer column if the frequency is ``step``.
        frequency: The grid that times are aligned to; a code such as ``"D"`` is parsed.
        targets: Numeric columns to forecast. Each is a separate series.
        identifiers: Columns that identify a series in long format; empty for wide format.
        features: Numeric columns known for both past and future periods.
        partitions: Columns that split the table into independent runs.
        checked: Numeric columns that are not model inputs but must still have no missing values.
        passthrough: Columns retained without validation. Training adds every column that has no other role.
        max_length: Maximum number of most recent periods to keep per series. By default all are kept.
        may_be_crowded: If false, assume no series has tens of thousands of rows and skip the scan for skewed keys.
    """

    time_column: str
    frequency: Grid | str
    targets: Sequence[str] = ()
    identifiers: Sequence[str] = ()
    features: Sequence[str] = ()
    partitions: Sequence[str] = ()
    checked: Sequence[str] = ()
    passthrough: Sequence[str] = ()
    max_length: int | None = None
    may_be_crowded: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.frequency, str):
            object.__setattr__(self, "frequency", Frequency.parse(self.frequency))
        for role in (
            "targets",
            "identifiers",
            "features",
            "partitions",
            "checked",
            "passthrough",
        ):
            names = getattr(self, role)
            object.__setattr__(
                self, role, (names,) if isinstance(names, str) else tuple(names)
            )
        duplicates = sorted(
            {name for name in self.columns if self.columns.count(name) > 1}
        )
        if duplicates:
            raise SettingsError(
                f"Each column can have only one role, but {duplicates} have several."
            )
        if self.max_length is not None:
            require_integer("max_length", self.max_length, SMALLEST_MAX_LENGTH)

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that together identify a series."""
        return (*self.partitions, *self.identifiers)

    @property
    def measures(self) -> tuple[str, ...]:
        """The columns that must hold a finite number in every row."""
        return (*self.targets, *self.features, *self.checked)

    @property
    def values(self) -> tuple[str, ...]:
        """The columns stored for each data point in a series."""
        return (*self.measures, *self.passthrough)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.time_column, *self.keys, *self.values)

    @property
    def grid(self) -> Grid:
        """The frequency resolved against a packed table, where keys are nested in the ``series`` struct."""
        if isinstance(self.frequency, FrequencyColumn):
            return replace(self.frequency, column=f"series.{self.frequency.column}")
        return self.frequency

    @property
    def series_key(self) -> str:
        """A SQL struct of the key columns, with a placeholder if there are none, as Parquet forbids empty structs."""
        return struct_of(
            {name: quote(name) for name in self.keys} or {"_whole_table": "true"}
        )

    @property
    def key_columns(self) -> list[str]:
        """Select expressions that flatten the ``series`` struct into key columns."""
        return aliased({name: f"series.{quote(name)}" for name in self.keys})

    @property
    def kept_periods(self) -> str:
        """A SQL expression over a series table for the number of periods retained from a valid series."""
        return (
            "period_count"
            if self.max_length is None
            else f"least(period_count, {self.max_length})"
        )

    def run_key(self, prefix: str = "series.") -> str:
        """Return a SQL expression for the partition key: JSON, or an empty string if the table is unpartitioned."""
        fields = {name: prefix + quote(name) for name in self.partitions}
        return f"to_json({struct_of(fields)})" if fields else "''"

    def without_values(self) -> SeriesSpec:
        """Return a copy with no value columns or length limit, for operations that only need keys and times."""
        return self.but(
            targets=(), features=(), checked=(), passthrough=(), max_length=None
        )

    def but(self, **changes) -> SeriesSpec:
        """Return a copy with the given fields replaced."""
        return replace(self, **changes)
