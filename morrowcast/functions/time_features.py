"""Calendar and lag features for each period in a window, with defaults based on frequency."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from morrowcast.errors import SettingsError, require_choice, require_integer
from morrowcast.functions.calendar import Frequency

# Calendar field -> (SQL template for its zero-based value, cardinality).
CALENDAR_FIELDS = {
    "minute": ("minute({})", 60),
    "hour": ("hour({})", 24),
    "weekday": ("weekday({})", 7),
    "day": ("day({}) - 1", 31),
    "week": ("weekofyear({}) - 1", 53),
    "month": ("month({}) - 1", 12),
}
# Default calendar fields and seasonal cycle lengths for each frequency unit.
_DEFAULT_FIELDS = {
    "min": ("minute", "hour", "weekday"),
    "H": ("hour", "weekday"),
    "D": ("weekday",),
    "B": ("weekday",),
    "W": ("week",),
    "M": ("month",),
}
_DEFAULT_CYCLES = {
    "min": (60, 1_440, 10_080),
    "H": (24, 168),
    "D": (7, 364),
    "B": (5, 260),
    "W": (52,),
    "M": (12, 24),
}


@dataclass(frozen=True)
class TimeFeatures:
    """The calendar ``fields`` and ``lags`` (in periods) that a model uses alongside its context window."""

    frequency: Frequency | None = None
    fields: tuple[str, ...] = ()
    lags: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        for name in self.fields:
            require_choice("time_features", name, CALENDAR_FIELDS)
        for lag in self.lags:
            require_integer("lags_seq", lag, 1)

    @classmethod
    def of(
        cls,
        frequency: Frequency | None,
        fields: Sequence[str] | None,
        lags: Sequence[int] | None,
    ) -> TimeFeatures:
        """Create time features, using the frequency's defaults when ``fields`` or ``lags`` is ``None``.

        Default lags come from the seasonal cycles that are longer than the step and divisible by it.
        """
        unit, step = (frequency.unit, frequency.step) if frequency else (None, 1)
        if fields and unit not in _DEFAULT_FIELDS:
            raise SettingsError(
                f"'time_features' needs a frequency with a calendar, to read {list(fields)} from."
            )
        if lags is None:
            lags = [
                cycle // step
                for cycle in _DEFAULT_CYCLES.get(unit, ())
                if cycle % step == 0 and cycle > step
            ]
        return cls(
            frequency,
            tuple(_DEFAULT_FIELDS.get(unit, ()) if fields is None else fields),
            tuple(lags),
        )

    @property
    def cycles(self) -> tuple[int, ...]:
        return tuple(CALENDAR_FIELDS[name][1] for name in self.fields)

    @property
    def reach(self) -> int:
        return max(self.lags, default=0)

    def of_record(self, history_length: str, horizon: int) -> dict[str, str]:
        """Build the columns that ``of_window`` slices, for the last ``history_length`` periods plus the horizon."""
        columns = {}
        for name in self.fields:
            code = CALENDAR_FIELDS[name][0].format(
                self.frequency.time_at(f"next_position + t * {self.frequency.step}")
            )
            columns[f"_{name}_codes"] = (
                f"transform(sequence(-{history_length}, {horizon - 1}), t -> tinyint({code}))"
            )
        if self.lags:
            columns["_padded_values"] = (
                f"concat(array_repeat(double('nan'), {self.reach}), target_values)"
            )
        return columns

    def of_window(
        self, origin: str, context_length: str, horizon: int
    ) -> dict[str, str]:
        """Build a window's ``calendar_codes`` and ``lag_values``, if configured, with one array per field or lag.

        The window has ``context_length`` periods before index ``origin`` of ``target_values``. To prevent target
        leakage, a lookup at or after the origin moves back by further multiples of the lag until it precedes the
        origin. A lookup before the start of the series returns NaN.
        """

        def build_lag_values(lag: int) -> str:
            start = f"{origin} + {self.reach - lag + 1}"
            cycles = f"array_repeat(slice(_padded_values, {start}, {min(lag, horizon)}), {math.ceil(horizon / lag)})"
            return f"concat(slice(_padded_values, {start} - {context_length}, {context_length}), slice(flatten({cycles}), 1, {horizon}))"

        offset_from_end = (
            f"{origin} - {context_length} - size(target_values) - {horizon}"
        )
        columns = {
            "calendar_codes": [
                f"slice(_{name}_codes, {offset_from_end}, {context_length} + {horizon})"
                for name in self.fields
            ],
            "lag_values": [build_lag_values(lag) for lag in self.lags],
        }
        return {
            name: f"array({', '.join(values)})"
            for name, values in columns.items()
            if values
        }
