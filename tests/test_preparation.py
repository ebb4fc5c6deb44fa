import pytest

from morrowcast import DataError, StorageError, prepare_history
from morrowcast.plans.preparation import history_table, merge_feed, store_history
from morrowcast.sources.files import FileSystem
from tests.builders import (
    SALES,
    SALES_SCHEMA,
    day_at,
    day,
    make_df,
    make_sales_df,
    make_sales_rows,
)
from tests.compare import assert_same_rows, read_rows_in_file_order, collect_rows


def test_prepare_history_sorts_valid_rows_and_rejects_the_rest(spark, tmp_path):
    rows = [
        *make_sales_rows({"b": [1, 2], "a": [3], None: [4], "twice": [5]}),
        ("twice", day_at(0.5), 6.0),
    ]
    result = prepare_history(
        make_df(spark, SALES_SCHEMA, reversed(rows)), SALES, str(tmp_path)
    )
    prepared = [
        tuple(row.values()) for row in read_rows_in_file_order(tmp_path / "prepared")
    ]
    assert prepared == [
        (day(0), "a", 3, 0, 1),
        (day(0), "b", 1, 0, 2),
        (day(1), "b", 2, 1, 2),
    ]
    reasons = ["missing_value", "duplicate_period", "duplicate_period"]
    assert_same_rows(
        collect_rows(result.rejected_rows),
        [(*row, reason) for row, reason in zip(rows[3:], reasons)],
    )
    assert sorted(collect_rows(result.identifiers)) == [("a", 1), ("b", 2)]


def test_length_cap_is_off_by_default_and_capped_rows_and_aligned_timestamps_are_reported(
    spark, folder, caplog
):
    history = make_df(
        spark,
        SALES_SCHEMA,
        [("a", day_at(t + 0.5 * (t < 7)), 1) for t in range(12_000)],
    )
    uncapped = prepare_history(
        history, SALES.but(may_be_crowded=False), f"{folder}/whole"
    )
    assert (uncapped.prepared.count(), uncapped.changes.first().capped_rows) == (
        12_000,
        0,
    )
    capped = prepare_history(history, SALES.but(max_length=10_000), f"{folder}/capped")
    assert collect_rows(capped.changes) == [
        (12_000, 7, 1, 0, 2_000, 12_000, 12_000, 10_000, 10_000)
    ]
    assert (
        "changed 7 of 12000 times" in caplog.text and "removed 2000 rows" in caplog.text
    )


def test_invalid_input_raises_data_error(spark, folder):
    with pytest.raises(DataError, match="no rows"):
        prepare_history(make_sales_df(spark, {}), SALES, folder)
    with pytest.raises(DataError, match="missing_value"):
        prepare_history(
            make_sales_df(spark, {"a": [1], "b": [None]}), SALES, folder, strict=True
        )
    with pytest.raises(DataError, match="Rename"):
        prepare_history(
            make_sales_df(spark, {"a": [1]}).selectExpr("*", "'returned' AS reason"),
            SALES,
            folder,
        )


def test_merge_feed_is_atomic(spark, folder, monkeypatch):
    unchanged = [
        ("a", day_at(-60), 1.0),
        ("a", day_at(-60), 1.0),
        (None, day_at(0), 2.0),
        ("a", None, 3.0),
    ]
    replaced = [("a", day_at(0), 4.0), ("a", day_at(0.5), 5.0)]
    upserts = [
        ("a", day_at(0.1), 6.0, 1),
        ("a", day_at(0.2), None, 2),
        ("a", day_at(0.2), None, 2),
        ("b", day_at(40), 7.0, 3),
    ]
    feed = make_df(
        spark, f"{SALES_SCHEMA}, version int", [*upserts, (None, day_at(0), 8.0, 4)]
    )
    table = history_table(spark, f"{folder}/history", SALES)
    store_history(table, make_df(spark, SALES_SCHEMA, unchanged + replaced))

    def fail_publish(*_) -> None:
        raise StorageError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StorageError, match="stopped"):
        patch.setattr(FileSystem, "publish", fail_publish)
        merge_feed(table, feed, SALES, "version", f"{folder}/stopped")
    assert_same_rows(
        collect_rows(table.read()), [(*row, "kept") for row in unchanged + replaced]
    )

    merge_feed(table, feed, SALES, "version", f"{folder}/rejected")
    expected = [
        *((*row, "kept") for row in unchanged),
        ("a", day_at(0.2), None, "updated"),
        ("b", day_at(40), 7.0, "inserted"),
    ]
    assert_same_rows(collect_rows(table.read()), expected)
    assert [
        row.version for row in spark.read.parquet(f"{folder}/rejected").collect()
    ] == [4]
    assert table.changes(1)[0].count() == 3

    merge_feed(table, feed, SALES, "version", f"{folder}/again")
    assert_same_rows(
        collect_rows(table.read().drop("origin")), [row[:3] for row in expected]
    )


def test_merge_feed_matches_string_timestamps_by_local_date(spark, folder):
    table = history_table(spark, f"{folder}/history", SALES)
    store_history(
        table,
        make_df(
            spark,
            "shop string, day string",
            [("a", "2021-01-31T23:00:00-09:00"), ("a", "soon")],
        ),
    )
    feed = make_df(
        spark,
        "shop string, day string, version int",
        [("a", "2021-01-31", 1), ("a", "soon", 2)],
    )
    merge_feed(table, feed, SALES, "version", f"{folder}/rejected")
    assert_same_rows(
        collect_rows(table.read()),
        [("a", "2021-01-31", "updated"), ("a", "soon", "kept")],
    )
    assert spark.read.parquet(f"{folder}/rejected").count() == 1
