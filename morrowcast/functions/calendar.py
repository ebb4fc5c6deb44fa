"""Calendar grids.

A grid maps a time to its period label (``align``) and a label to an integer (``position``), so that
consecutive periods are ``step`` apart. Gaps, lags and future dates can then be computed
arithmetically, without sorting. All expressions use wall-clock time and are independent of the
session time zone and daylight saving. Series without a calendar use integer steps instead of times.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import DataType, StringType, TimestampType

from morrowcast.errors import SettingsError
from morrowcast.functions.sql import is_in

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAYS = tuple(name[:3].upper() for name in WEEKDAY_NAMES)
WEEKLY_CODES = tuple(f"W-{day}" for day in WEEKDAYS)
CALENDAR_CODES = ("B", *WEEKLY_CODES, "M", "3M", "6M", "12M")

# Default season length for each unit at a step of 1.
_SEASON_LENGTHS = {"min": 1, "H": 24, "D": 7, "B": 5, "W": 52, "M": 12, "step": 1}
# Display names for units and common month multiples.
_UNIT_NAMES = {
    "min": "minute",
    "H": "hour",
    "D": "day",
    "B": "business day",
    "W": "week",
    "M": "month",
    "step": "step",
}
_MONTH_STEP_NAMES = {1: "end of month", 3: "quarter", 6: "semester", 12: "year"}

_CLOCK_UNITS = {"min": "MINUTE", "H": "HOUR"}
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_EPOCH_WEEKDAY = WEEKDAYS.index("THU")
_CODE = re.compile(
    rf"(?P<step>[1-9][0-9]*)?(?:(?P<unit>min|H|D|B|M|step)|W(?:-(?P<day>{'|'.join(WEEKDAYS)}))?)"
)


def to_timestamp_ntz(value: str, data_type: DataType) -> str:
    """Convert a value to ``timestamp_ntz``.

    Strings keep their wall-clock time and drop any time zone; unparseable strings become null.
    ``TimestampType`` values are converted in UTC.
    """
    if isinstance(data_type, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({value}), {_EPOCH})"
    cast = "try_cast" if isinstance(data_type, StringType) else "cast"
    return f"{cast}({value} AS timestamp_ntz)"


@dataclass(frozen=True)
class Frequency:
    """A grid with periods of ``step`` minutes, hours, days, business days, weeks, months or integer steps."""

    unit: str
    step: int = 1
    week_end: str = "SUN"

    @classmethod
    def parse(cls, code: str) -> Frequency:
        """Parse a frequency code such as ``15min``, ``2H``, ``D``, ``B``, ``W-TUE``, ``M``, ``3M`` or ``step``."""
        match = _CODE.fullmatch(code)
        if match is None:
            raise SettingsError(
                f"Unsupported frequency {code!r}. Use an optional count and one of min, H, D, B, "
                "W-MON to W-SUN, M or step; quarters are 3M and years 12M."
            )
        return cls(match["unit"] or "W", int(match["step"] or 1), match["day"] or "SUN")

    @property
    def code(self) -> str:
        unit = f"W-{self.week_end}" if self.unit == "W" else self.unit
        return unit if self.step == 1 else f"{self.step}{unit}"

    @property
    def label(self) -> str:
        """The human-readable frequency name, for messages."""
        if self.unit == "M" and self.step in _MONTH_STEP_NAMES:
            return _MONTH_STEP_NAMES[self.step]
        name = _UNIT_NAMES[self.unit]
        description = name if self.step == 1 else f"{self.step} {name}s"
        return (
            f"{description} ending on {WEEKDAY_NAMES[self.weekday]}"
            if self.unit == "W"
            else description
        )

    @property
    def weekday(self) -> int:
        """The index of the week-ending day, with Monday as 0."""
        return WEEKDAYS.index(self.week_end)

    @property
    def season(self) -> int:
        """The default season length in periods, or 1 if the step does not divide the season evenly."""
        periods, remainder = divmod(_SEASON_LENGTHS[self.unit], self.step)
        return 1 if remainder else periods

    @property
    def is_numbered(self) -> bool:
        """Whether the series is indexed by integer steps rather than calendar times."""
        return self.unit == "step"

    @property
    def _first_week_end(self) -> int:
        return (self.weekday - _EPOCH_WEEKDAY) % 7

    def align(self, time: str) -> str:
        """Return the period label for ``time``: a timestamp for sub-daily units, a date for other calendar units.

        Minutes, hours and days are floored to a multiple of the step since the Unix epoch. Weeks and months
        round up to their last day regardless of the step, so quarters may start in any month. Weekend dates
        are left unchanged at business-day frequency; ``is_off_grid`` flags them.
        """
        if self.is_numbered:
            return f"({time} - pmod({time}, {self.step}))"
        if self.unit in _CLOCK_UNITS:
            return self.time_at(
                f"floor({self.position(time)} / {self.step}) * {self.step}"
            )
        day = f"date({time})"
        if self.unit == "M":
            return f"last_day({day})"
        if self.unit == "W":
            return (
                f"date_add({day}, pmod({self._first_week_end} - unix_date({day}), 7))"
            )
        if self.unit == "D" and self.step > 1:
            return f"date_sub({day}, pmod(unix_date({day}), {self.step}))"
        return day

    def position(self, aligned: str) -> str:
        """Return the offset of an aligned time from a fixed origin, in base units."""
        if self.is_numbered:
            return f"bigint({aligned})"
        if self.unit in _CLOCK_UNITS:
            # Avoid timestampdiff: it uses the session time zone and miscounts across DST transitions.
            hours = f"(unix_date(date({aligned})) * 24L + hour({aligned}))"
            return hours if self.unit == "H" else f"({hours} * 60 + minute({aligned}))"
        if self.unit == "M":
            return f"bigint(year({aligned}) * 12 + month({aligned}) - 1)"
        if self.unit == "W":
            return f"((unix_date({aligned}) - {self._first_week_end}) DIV 7)"
        if self.unit == "B":
            return f"(5 * floor((unix_date({aligned}) + {_EPOCH_WEEKDAY}) / 7) + weekday({aligned}))"
        return f"bigint(unix_date({aligned}))"

    def time_at(self, position: str) -> str:
        """Convert a position to its period label; the inverse of ``position``."""
        position = f"({position})"
        if self.is_numbered:
            return f"bigint{position}"
        if self.unit in _CLOCK_UNITS:
            return f"timestampadd({_CLOCK_UNITS[self.unit]}, {position}, {_EPOCH})"
        if self.unit == "M":
            return f"last_day(make_date(int(floor({position} / 12)), int(pmod({position}, 12)) + 1, 1))"
        epoch_days_by_unit = {
            "W": f"7 * {position} + {self._first_week_end}",
            "B": f"7 * floor({position} / 5) + pmod({position}, 5) - {_EPOCH_WEEKDAY}",
            "D": position,
        }
        return f"date_from_unix_date(int({epoch_days_by_unit[self.unit]}))"

    def is_off_grid(self, aligned: str) -> str:
        """Check for a weekend date at business-day frequency, the only label without a valid position."""
        return f"(weekday({aligned}) >= 5)" if self.unit == "B" else "false"


@dataclass(frozen=True)
class FrequencyColumn:
    """A per-row grid, where ``column`` holds each row's frequency code.

    Provides the same expressions as ``Frequency``. They evaluate to null for codes not in ``codes``.
    """

    column: str
    codes: tuple[str, ...] = CALENDAR_CODES
    is_numbered = False

    def _by_code(self, build_expression: Callable[[Frequency], object]) -> str:
        codes_by_expression: dict[object, list[str]] = {}
        for code in self.codes:
            codes_by_expression.setdefault(
                build_expression(Frequency.parse(code)), []
            ).append(code)
        branches = [
            f"WHEN {is_in(self.column, codes)} THEN {sql}"
            for sql, codes in codes_by_expression.items()
        ]
        return f"(CASE {' '.join(branches)} END)"

    @property
    def is_known(self) -> str:
        return is_in(self.column, self.codes)

    @property
    def step(self) -> str:
        return self._by_code(lambda frequency: frequency.step)

    @property
    def season(self) -> str:
        return self._by_code(lambda frequency: frequency.season)

    @property
    def weekday(self) -> str:
        return self._by_code(lambda frequency: frequency.weekday)

    def align(self, time: str) -> str:
        return self._by_code(lambda frequency: frequency.align(time))

    def position(self, aligned: str) -> str:
        return self._by_code(lambda frequency: frequency.position(aligned))

    def time_at(self, position: str) -> str:
        return self._by_code(lambda frequency: frequency.time_at(position))

    def is_off_grid(self, aligned: str) -> str:
        return self._by_code(lambda frequency: frequency.is_off_grid(aligned))


Grid = Frequency | FrequencyColumn


def shift(grid: Grid, aligned: str, periods: int | str) -> str:
    """Shift an aligned time forward by ``periods`` steps."""
    return grid.time_at(f"{grid.position(aligned)} + ({periods}) * {grid.step}")
