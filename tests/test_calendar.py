from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from morrowcast import Frequency, SettingsError
from morrowcast.functions.calendar import FrequencyColumn, shift, to_timestamp_ntz
from tests.builders import make_df

FREQUENCY_CODES = (
    "min",
    "20min",
    "H",
    "7H",
    "D",
    "3D",
    "B",
    "3B",
    "W-SUN",
    "W-TUE",
    "2W-FRI",
    "M",
    "4M",
    "12M",
)


@pytest.fixture(scope="module")
def times() -> list[datetime]:
    """Return random timestamps before and after the Unix epoch, plus New York DST transitions and edge cases."""
    microseconds = np.random.default_rng(1).integers(-(10**15), 2 * 10**15, 200)
    dst_transitions = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3),
        datetime(2024, 11, 3, 1, 30),
    ]
    edge_cases = [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 2, 29, 23, 59),
    ]
    return [
        *pd.to_datetime(microseconds, unit="us").to_pydatetime(),
        *dst_transitions,
        *edge_cases,
    ]


def to_pandas_offset(frequency: Frequency, count: int) -> pd.DateOffset:
    if frequency.unit == "W":
        return pd.offsets.Week(count, weekday=frequency.weekday)
    offset_names = {
        "min": "Minute",
        "H": "Hour",
        "D": "Day",
        "B": "BusinessDay",
        "M": "MonthEnd",
    }
    return getattr(pd.offsets, offset_names[frequency.unit])(count)


@pytest.mark.parametrize("code", FREQUENCY_CODES)
def test_align_and_shift_match_pandas(spark, times, code):
    frequency = Frequency.parse(code)
    aligned = frequency.align("t")
    df = make_df(spark, "t timestamp_ntz", [(time,) for time in times])
    for time, label, shifted, is_off_grid in df.selectExpr(
        "t", aligned, shift(frequency, aligned, 5), frequency.is_off_grid(aligned)
    ).collect():
        if frequency.unit in ("W", "M"):
            expected = to_pandas_offset(frequency, 1).rollforward(
                pd.Timestamp(time.date())
            )
        else:
            floor_freq = (
                "D"
                if frequency.unit == "B"
                else to_pandas_offset(frequency, frequency.step)
            )
            expected = pd.Timestamp(time).floor(floor_freq)
        assert pd.Timestamp(label) == expected
        assert is_off_grid == (frequency.unit == "B" and time.weekday() >= 5)
        if not is_off_grid:
            assert pd.Timestamp(shifted) == expected + to_pandas_offset(
                frequency, 5 * frequency.step
            )


@pytest.mark.parametrize(
    ("code", "time", "label", "following"),
    [
        ("15min", "2021-01-01 12:17:42", "2021-01-01 12:15:00", "2021-01-01 12:30:00"),
        ("B", "2021-01-15 09:00:00", "2021-01-15", "2021-01-18"),
        ("W-SUN", "2021-01-05 00:00:00", "2021-01-10", "2021-01-17"),
        ("W-TUE", "2021-01-26 23:00:00", "2021-01-26", "2021-02-02"),
        ("3M", "2020-12-15 00:00:00", "2020-12-31", "2021-03-31"),
        ("4M", "2021-05-31 00:00:00", "2021-05-31", "2021-09-30"),
        ("6M", "2024-02-10 00:00:00", "2024-02-29", "2024-08-31"),
    ],
)
def test_align_and_shift_return_expected_period_labels(
    spark, code, time, label, following
):
    frequency = Frequency.parse(code)
    aligned = frequency.align(f"TIMESTAMP_NTZ'{time}'")
    assert list(
        map(str, spark.sql(f"SELECT {aligned}, {shift(frequency, aligned, 1)}").first())
    ) == [label, following]


@pytest.mark.parametrize("code", ["Q", "MS", "Y", "0D", "w-sun", "M ", "W-XYZ", ""])
def test_parse_rejects_unsupported_frequency_codes(code):
    with pytest.raises(SettingsError, match="Unsupported frequency"):
        Frequency.parse(code)


@pytest.mark.parametrize(
    ("code", "season", "label"),
    [
        ("15min", 1, "15 minutes"),
        ("H", 24, "hour"),
        ("6H", 4, "6 hours"),
        ("7H", 1, "7 hours"),
        ("D", 7, "day"),
        ("B", 5, "business day"),
        ("2W-TUE", 26, "2 weeks ending on Tuesday"),
        ("M", 12, "end of month"),
        ("3M", 4, "quarter"),
        ("12M", 1, "year"),
    ],
)
def test_frequency_season_length_and_label(code, season, label):
    frequency = Frequency.parse(code)
    assert (frequency.code, frequency.season, frequency.label) == (code, season, label)


def test_frequency_column_aligns_using_per_row_code(spark):
    df = make_df(spark, "code string", [("B",), ("W-MON",), ("6M",), ("Q",), (None,)])
    aligned = df.selectExpr(
        FrequencyColumn("code").align("TIMESTAMP_NTZ'2024-02-10 08:00:00'")
    ).collect()
    assert [str(row[0]) for row in aligned] == [
        "2024-02-10",
        "2024-02-12",
        "2024-02-29",
        "None",
        "None",
    ]


def test_to_timestamp_ntz_ignores_string_offsets_and_reads_timestamps_in_utc(spark):
    wall_time = datetime(2025, 3, 9, 2, 30)
    row = (
        "2025-03-09T02:30:00+09:00",
        "soon",
        wall_time.replace(tzinfo=UTC),
        wall_time.date(),
    )
    df = make_df(
        spark, "zoned string, junk string, instant timestamp, plain date", [row]
    )
    actual = df.selectExpr(
        *(to_timestamp_ntz(field.name, field.dataType) for field in df.schema)
    ).first()
    assert list(actual) == [wall_time, None, wall_time, datetime(2025, 3, 9)]
