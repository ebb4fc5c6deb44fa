import pytest

from morrowcast import SettingsError
from morrowcast.operators import resample
from tests.builders import NAN, SALES, SALES_SCHEMA, day_at, collect_by_shop, make_df

SPEC = SALES.but(max_length=None)


def resample_totals(spark, sales_by_shop, spec=SPEC):
    rows = [
        (shop, day_at(offset), sold)
        for shop, sales in sales_by_shop.items()
        for offset, sold in sales.items()
    ]
    return resample.resample(
        make_df(spark, SALES_SCHEMA, rows), spec, {"sold": "sum(sold)"}
    )


def values(series_df) -> dict:
    return {
        shop: [point.sold for point in row.points]
        for shop, row in collect_by_shop(series_df).items()
    }


@pytest.fixture(scope="module")
def gappy(spark):
    return resample_totals(spark, {"a": {0: 1, 0.5: 2, 3: 9, 4: 5}, "lone": {2: 7}})


def test_missing_periods_are_zero_filled(gappy):
    assert values(resample.fill_with_zeros(gappy, SPEC)) == {
        "a": [3, 0, 0, 9, 5],
        "lone": [7],
    }


def test_fill_common_range_pads_both_ends(gappy):
    assert values(resample.fill_common_range(gappy, SPEC))["lone"] == [0, 0, 7, 0, 0]


def test_repair_history_deduplicates_averages_conflicts_and_interpolates_gaps(spark):
    observations = [
        (0, 2),
        (0, 2),
        (0.5, 4),
        (1, None),
        (2, NAN),
        (3, 9),
        (4, 5),
        (5, None),
    ]
    history = make_df(
        spark,
        SALES_SCHEMA,
        [("a", day_at(offset), sold) for offset, sold in observations]
        + [(None, day_at(0), 1)],
    )
    points = resample.repair_history(history, SPEC).orderBy("day").collect()
    assert [point.sold for point in points] == [3, 5, 7, 9, 5]
    assert [point.is_filled for point in points] == [False, True, True, False, False]


def test_the_last_run_starts_after_the_last_gap(gappy):
    assert values(resample.keep_last_run(gappy, SPEC)) == {"a": [9, 5], "lone": [7]}


def test_zero_fill_respects_max_length_with_early_outlier_timestamp(spark):
    spec = SALES.but(max_length=5)
    filled_df = resample.fill_with_zeros(
        resample_totals(spark, {"a": {-18_000: 1, 2: 4, 4: 6}}, spec), spec
    )
    assert values(filled_df) == {"a": [0, 0, 4, 0, 6]}


def test_partial_weeks_are_dropped(spark):
    spec = SPEC.but(frequency="W-SUN")
    weekly_df = resample_totals(
        spark,
        {"whole": {0: 1, 20: 2}, "ragged": {1: 1, 8: 5, 19: 2}, "none": {1: 1, 3: 1}},
        spec,
    )
    assert values(resample.fill_whole_periods(weekly_df, spec)) == {
        "whole": [1, 0, 2],
        "ragged": [5],
        "none": [],
    }


def test_keep_last_rows_returns_latest_rows_using_tie_breaker(spark):
    history = make_df(
        spark,
        SALES_SCHEMA,
        [("a", day_at(i // 2), i) for i in range(7)] + [("b", day_at(0), 0)],
    )
    latest_df = resample.keep_last_rows(history, SALES, 4, tie_breaker="sold").select(
        "shop", "record_index", "sold"
    )
    assert sorted(map(tuple, latest_df.collect())) == [
        ("a", 0, 3),
        ("a", 1, 4),
        ("a", 2, 5),
        ("a", 3, 6),
        ("b", 0, 0),
    ]
    with pytest.raises(SettingsError):
        resample.keep_last_rows(history, SALES, 3, tie_breaker="sold")


def test_repair_history_partition_count_scales_with_input_size(spark):
    def count_partitions(num_rows: int) -> int:
        columns = (
            "string(id DIV 50) AS shop",
            "date_from_unix_date(int(id % 50)) AS day",
            "1D AS sold",
        )
        return resample.repair_history(
            spark.range(num_rows).selectExpr(*columns), SPEC
        ).rdd.getNumPartitions()

    assert count_partitions(3 << 19) == 3 * count_partitions(1 << 19)
