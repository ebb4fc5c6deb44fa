from datetime import date, datetime
from decimal import Decimal

import pytest

from morrowcast import DataError, SeriesSpec, SettingsError
from morrowcast.operators import series as packed
from morrowcast.operators.skew import CROWDED_ROWS
from morrowcast.operators.windows import RollingWindows, sliding_windows
from tests.builders import (
    INF,
    NAN,
    SALES,
    SALES_SCHEMA,
    day_at,
    collect_by_shop,
    day,
    make_df,
    make_model_inputs,
    make_sales_df,
    make_sales_rows,
)

DIRTY_ROWS = [
    *make_sales_rows(
        {
            "sound": [-1, 0, 2, 3, 4, 5],
            "short": [1, 2],
            "null": [1, None, 3],
            "nan": [1, NAN, 3],
        }
    ),
    *make_sales_rows(
        {
            "infinite": [1, -INF, 3],
            None: [1, 2, 3],
            "copied": [1, 2, 3],
            "rivals": [1, 2, 3],
        }
    ),
    *make_sales_rows({"timeless": [1, 2, 3], "gap": [1, 2], "masked": [1, 2]}),
    ("copied", day_at(1), 2.0),
    ("rivals", day_at(1.5), 9.0),
    ("timeless", None, 4.0),
    ("gap", day_at(3), 4.0),
    ("masked", day_at(1.25), 3.0),
    ("masked", day_at(3), 4.0),
]
EXPECTED_REASONS = {
    "sound": None,
    "short": "too_short",
    "null": "missing_value",
    "nan": "missing_value",
    "infinite": "missing_value",
    None: "missing_value",
    "timeless": "missing_value",
    "copied": "duplicate_time",
    "rivals": "duplicate_period",
    "masked": "duplicate_period",
    "gap": "gap",
}


@pytest.fixture(params=["ordinary", "crowded"])
def either_plan(request, monkeypatch):
    """Run the test once as it is, and once with every series sent down the cautious plan."""
    if request.param == "crowded":
        monkeypatch.setattr(
            packed, "split_off_crowded", lambda rows, keys: (None, rows)
        )


@pytest.mark.parametrize("max_length", [None, 4])
def test_each_series_gets_the_first_reason_that_applies(spark, either_plan, max_length):
    history = make_df(spark, SALES_SCHEMA, reversed(DIRTY_ROWS))
    found = collect_by_shop(
        packed.pack_series(
            history, SALES.but(max_length=max_length), 3, compare_times=True
        )
    )
    assert {shop: row.reason for shop, row in found.items()} == EXPECTED_REASONS
    assert sum(row.row_count for row in found.values()) == len(DIRTY_ROWS)
    assert [point.sold for point in found["sound"].points] == [-1, 0, 2, 3, 4, 5][
        -(max_length or 6) :
    ]
    assert (found["gap"].first_time, found["gap"].last_time, found["gap"].points) == (
        day(0),
        day(3),
        None,
    )


def test_the_cap_keeps_the_latest_periods_but_all_are_checked(spark, either_plan):
    histories = {str(length): range(length) for length in range(4, 24)} | {
        "early_fault": [None, *range(30)]
    }
    found = collect_by_shop(
        packed.pack_series(make_sales_df(spark, histories), SALES.but(max_length=5))
    )
    assert found.pop("early_fault").reason == "missing_value"
    for shop, row in found.items():
        assert [point.sold for point in row.points] == list(histories[shop])[-5:]


def test_crowded_and_ordinary_series_come_out_together(spark):
    many = spark.range(3 * CROWDED_ROWS)
    start = "TIMESTAMP_NTZ'2021-01-04 00:00:00'"
    copies = many.selectExpr("'copies' AS shop", f"{start} AS day", "1D AS sold")
    long = many.selectExpr(
        "'long' AS shop", f"timestampadd(DAY, id, {start}) AS day", "double(id) AS sold"
    )
    found = collect_by_shop(
        packed.pack_series(
            make_sales_df(spark, {"plain": [1, 2]}).union(copies).union(long), SALES
        )
    )
    assert (found["copies"].reason, found["copies"].row_count) == (
        "duplicate_period",
        3 * CROWDED_ROWS,
    )
    assert [point.sold for point in found["long"].points] == list(
        range(3 * CROWDED_ROWS)
    )
    assert len(found["plain"].points) == 2


@pytest.mark.parametrize(
    ("code", "times", "reason"),
    [
        (
            "10min",
            ["2020-01-12 06:30:30", "2020-01-12 06:40:30", "2020-01-12 06:59:00"],
            None,
        ),
        (
            "10min",
            ["2020-01-12 06:30:30", "2020-01-12 06:40:30", "2020-01-12 07:00:00"],
            "gap",
        ),
        (
            "H",
            ["2025-03-09 01:00:00", "2025-03-09 02:00:00", "2025-03-09 03:00:00"],
            None,
        ),
        ("2B", ["2021-01-13", "2021-01-15", "2021-01-19"], None),
        ("B", ["2021-01-15", "2021-01-16", "2021-01-18"], "weekend"),
        ("3M", ["2020-11-02", "2021-02-28", "2021-05-11"], None),
        ("3M", ["2020-11-02", "2021-01-28", "2021-05-11"], "gap"),
        ("D", ["2021-01-13", "not a date"], "missing_value"),
    ],
)
def test_grids_are_checked_on_text_times_without_identifiers(
    spark, code, times, reason
):
    history = make_df(spark, "day string, sold int", [(time, 1) for time in times])
    assert (
        packed.pack_series(history, SeriesSpec("day", code, "sold", max_length=None))
        .first()
        .reason
        == reason
    )


def test_schema_faults_are_named(spark):
    with pytest.raises(DataError, match=r"lacks the columns \['sold'\]"):
        packed.pack_series(make_df(spark, "shop string, day date, Sold int", []), SALES)
    with pytest.raises(
        DataError,
        match="time column 'day'.*target column 'sold'.*identifier column 'shop'",
    ):
        packed.pack_series(
            make_df(spark, "shop array<int>, day int, sold string", []), SALES
        )


@pytest.mark.parametrize(
    "change", [{"max_length": 3}, {"features": "sold"}, {"identifiers": "day"}]
)
def test_contradictory_specs_are_refused(change):
    with pytest.raises(SettingsError):
        SALES.but(**change)


def test_records_hold_each_target_with_the_shared_features(spark):
    rows = [(date(2021, 1, 1 + t), 7, t, Decimal(t) / 2, t % 2) for t in (2, 0, 3, 1)]
    history = make_df(
        spark, "day date, shop int, sold int, earned decimal(9, 2), promo tinyint", rows
    )
    spec = SALES.but(targets=("sold", "earned"), features="promo")
    cut = packed.hold_out(
        packed.series_records(packed.valid_series(history, spec), spec),
        [2, 0],
        horizon=1,
        step=1,
    )
    found = {
        (row.target_name, row.cut): (
            row.target_values,
            row.held_out,
            row.feature_values,
        )
        for row in cut.collect()
    }
    assert found == {
        ("sold", 2): ([0, 1], [2], [[0, 1, 0]]),
        ("sold", 0): ([0, 1, 2, 3], [], [[0, 1, 0, 1]]),
        ("earned", 2): ([0, 0.5], [1], [[0, 1, 0]]),
        ("earned", 0): ([0, 0.5, 1, 1.5], [], [[0, 1, 0, 1]]),
    }


def test_rolling_windows():
    assert RollingWindows(2, 3, 1).cuts == [4, 3, 2]
    assert (RollingWindows(14, 3).cuts, RollingWindows(14, 3).min_length) == (
        [28, 21, 14],
        56,
    )
    assert RollingWindows(1, 2).cuts == [2, 1]
    with pytest.raises(SettingsError):
        RollingWindows(2, 3, 0)


def test_sliding_windows_end_with_the_record_and_never_mix_series(spark):
    cut = sliding_windows(
        make_model_inputs(spark, {"a": [0, 0, 3, -4, 5, 6, 7], "short": [1, 2, 3]}),
        3,
        2,
        3,
        1,
        min_context=2,
    )
    found = [
        (row.context_values, row.target_values, row.scale, row.next_position)
        for row in cut.collect()
    ]
    assert found == [([3, -4, 5], [6, 7], 4, 5), ([0, 0], [3, -4], 1, 2)]


def test_unpacking_restores_aligned_rows(spark):
    history = make_df(
        spark,
        SALES_SCHEMA,
        [("a", datetime(2020, 1, 7, 17, 6), 1), ("a", datetime(2020, 1, 7, 18, 6), 2)],
    )
    spec = SALES.but(frequency="2H")
    rows = packed.unpack_series(packed.valid_series(history, spec), spec).collect()
    assert [tuple(row) for row in rows] == [
        (datetime(2020, 1, 7, 16), "a", 1),
        (datetime(2020, 1, 7, 18), "a", 2),
    ]
