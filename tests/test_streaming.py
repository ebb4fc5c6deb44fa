"""Streaming tests. Each job processes several micro-batches, is interrupted mid-batch, and is restarted."""

from datetime import UTC

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from morrowcast.errors import SettingsError
from morrowcast.streaming.change_log import COMPACTION_FAN_IN, ChangeLog
from morrowcast.streaming.readings import PeriodSummaries, ReadingRuns
from morrowcast.streaming.records import (
    AccuracyMonitor,
    CurrentHistory,
    RollingForecast,
    SeriesHealth,
)
from morrowcast.streaming.runner import read_stream
from tests.builders import NAN, SALES, SALES_SCHEMA, day_at, day, make_df
from tests.compare import assert_same_rows, collect_rows

SCHEMA = f"id bigint, {SALES_SCHEMA}"
HOUR = 1 / 24

READING_BATCHES = [
    [
        (1, "a", day_at(0), 1),
        (2, "a", day_at(2 * HOUR), 5),
        (3, "a", day_at(3.5 * HOUR), NAN),
        (4, None, day_at(0), 1),
    ],
    [
        (1, "a", day_at(0), 1),
        (5, "a", day_at(0.75 * HOUR), 4),
        (6, "b", day_at(-19_000), 2),
    ],
    [],
    [(5, "a", day_at(0.75 * HOUR), 4), (7, "b", None, 2)],
]
RECORD_BATCHES = [
    [
        (9, "a", day_at(0), 7),
        (2, "a", day_at(2), None),
        (3, "b", day_at(0), 1),
        (4, "b", day_at(1), 2),
        (5, None, day_at(0), 1),
    ],
    [
        (1, "a", day_at(0.5), 1),
        (6, "a", day_at(1), 3),
        (7, "a", day_at(2), 4),
        (9, "a", day_at(0), 7),
    ],
    [],
    [
        (8, "b", day_at(1), None),
        (6, "a", day_at(1), 3),
        (10, "c", day_at(0), 1),
        (11, "c", day_at(3), 1),
    ],
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    def write_batches(batches: list, start_index: int) -> None:
        for index, rows in enumerate(batches, start_index):
            pq.write_table(
                make_df(spark, SCHEMA, rows).toArrow(),
                tmp_path / f"inbox/{index}.parquet",
            )

    def run_job(job_type: type, batches: list, **settings) -> list[tuple]:
        def process_available_batches():
            job = job_type(spark, SALES, f"{tmp_path}/job", "id", **settings)
            return job.catch_up(
                read_stream(spark, f"{tmp_path}/inbox", SCHEMA, files_per_batch=1)
            )

        def merge_then_fail(*args) -> None:
            original_merge(*args)
            raise RuntimeError("stopped after the batch's first table")

        (tmp_path / "inbox").mkdir()
        write_batches(batches[:1], 0)
        process_available_batches()
        write_batches(batches[1:2], 1)
        original_merge = ChangeLog.merge
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after"
        ):
            patch.setattr(ChangeLog, "merge", merge_then_fail)
            process_available_batches()
        write_batches(batches[2:], 2)
        return collect_rows(process_available_batches())

    return run_job


def test_period_summaries(run):
    actual = run(PeriodSummaries, READING_BATCHES)
    assert_same_rows(
        actual,
        [("a", day(0), 3, 10.0, 5.0, 10 / 3), ("b", day(-19_000), 1, 2.0, 2.0, 2.0)],
    )


def test_reading_runs_merge_on_late_data_and_split_at_exact_gap(run):
    expected = [
        ("a", day_at(0), day_at(2 * HOUR), 3),
        ("a", day_at(3.5 * HOUR), day_at(3.5 * HOUR), 1),
        ("b", day_at(-19_000), day_at(-19_000), 1),
    ]
    assert_same_rows(run(ReadingRuns, READING_BATCHES, gap_minutes=90), expected)


def test_current_history_keeps_highest_version_regardless_of_arrival_order(
    spark, run, tmp_path
):
    expected = [
        ("a", day(0), 9, 7.0, 2),
        ("a", day(1), 6, 3.0, 1),
        ("a", day(2), 7, 4.0, 2),
        ("b", day(0), 3, 1.0, 1),
    ]
    expected += [
        ("b", day(1), 8, None, 2),
        ("c", day(0), 10, 1.0, 1),
        ("c", day(3), 11, 1.0, 1),
    ]
    assert_same_rows(run(CurrentHistory, RECORD_BATCHES), expected)
    assert [
        row.id
        for row in CurrentHistory(spark, SALES, f"{tmp_path}/job", "id")
        .rejected.read()
        .collect()
    ] == [5]


def test_series_health_reflects_late_rows_and_corrections(run):
    expected = [
        ("a", day(0), day(2), 3, 0, 0, True),
        ("b", day(0), day(1), 2, 1, 0, False),
    ]
    assert_same_rows(
        run(SeriesHealth, RECORD_BATCHES, min_length=2),
        [*expected, ("c", day(0), day(3), 2, 0, 2, False)],
    )


def test_rolling_forecast_retracts_stale_forecasts(run):
    expected = [
        ("a", day(3), day(1), 3.0),
        ("a", day(4), day(2), 4.0),
        ("a", day(5), day(1), 3.0),
    ]
    assert_same_rows(
        run(RollingForecast, RECORD_BATCHES, horizon=3, season=2), expected
    )


def test_accuracy_monitor_replaces_error_for_corrected_period(spark, run):
    forecasts = [("a", day(0), 5), ("a", day(2), 5), ("b", day(1), 5)]
    issued_df = make_df(spark, "shop string, period date, forecast double", forecasts)
    assert_same_rows(
        run(AccuracyMonitor, RECORD_BATCHES, issued=issued_df),
        [("a", 2, 3.0, -1.0, 3 / 11)],
    )


def test_streamed_timestamps_are_read_in_utc(spark, folder):
    df = make_df(
        spark,
        SCHEMA.replace("timestamp_ntz", "timestamp"),
        [(1, "a", day_at(HOUR).replace(tzinfo=UTC), 2)],
    )
    df.write.parquet(f"{folder}/inbox")
    job = PeriodSummaries(spark, SALES, f"{folder}/job", "id")
    assert job.catch_up(
        read_stream(spark, f"{folder}/inbox", df.schema)
    ).first().period == day(0)


@pytest.mark.parametrize(
    ("job_type", "settings", "tables"),
    [
        (SeriesHealth, {"min_length": 2}, {"periods", "status"}),
        (PeriodSummaries, {}, {"seen", "summaries"}),
    ],
)
def test_small_batch_writes_rows_only_for_affected_keys(
    spark, tmp_path, job_type, settings, tables
):
    job = job_type(spark, SALES, str(tmp_path), "id", **settings)
    initial_rows = [
        (1000 * t + shop, str(shop), day_at(t), 1)
        for shop in range(500)
        for t in range(3)
    ]
    job.process(job.transform(make_df(spark, SCHEMA, initial_rows)), 0)
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.process(
        job.transform(
            make_df(
                spark,
                SCHEMA,
                [(9000 + shop, str(shop), day_at(2), 5) for shop in range(40)],
            )
        ),
        1,
    )
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    for table_name in tables:
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in new_files
                if table_name in path.parts
            )
            == 40
        )
    assert job.output.read().select("shop").distinct().count() == 500


def count_scanned_rows(plan) -> int:
    """Return the total number of rows output by the file scans in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        return plan.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_scanned_rows(
            plan.plan() if node_type.endswith("QueryStageExec") else plan.executedPlan()
        )
    return sum(
        count_scanned_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_lookup_scans_similar_row_count_when_table_grows_tenfold(spark, folder):
    keys_df = spark.range(0, 30_000, 100).toDF("shop")
    scanned_counts = []
    for size in (200_000, 2_000_000):
        table = ChangeLog(spark, f"{folder}/{size}", ["shop"], "xxhash64(shop)")
        table.add(spark.range(size).selectExpr("id AS shop", "id % 7 AS sold"), 0)
        matched_df = table.look_up(keys_df, 0)
        assert dict(matched_df.collect()) == {
            shop: shop % 7 for shop in range(0, 30_000, 100)
        }
        scanned_counts.append(
            count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
        )
    # Each key reads one page. Each of the 1,024 buckets adds at most one more, where a file's range
    # spans the bucket without containing it.
    assert 300 <= scanned_counts[1] < 1.5 * scanned_counts[0] < 128 * (300 + 1024)


def test_lookup_rejects_mismatched_bucketing_expression(spark, folder):
    df = spark.range(3).toDF("shop")
    ChangeLog(spark, folder, ["shop"], "shop").add(df, 0)
    with pytest.raises(SettingsError, match="another rule"):
        ChangeLog(spark, folder, ["shop"], "xxhash64(shop)").look_up(df, 0)


def test_rejected_rows_from_one_batch_are_read_across_partitions(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = CurrentHistory(session, SALES, folder, "id")
    for batch_id, count in enumerate([400, 1]):
        job.process(
            make_df(session, SCHEMA, [(1, None, day_at(0), 1)] * count), batch_id
        )
    partition_sizes = (
        job.rejected.read()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == 401
        and max(count for _, count in partition_sizes) < 100
    )


def test_compaction_keeps_latest_rows_and_does_not_restore_deleted_keys(spark, folder):
    table, expected = ChangeLog(spark, folder, ["shop"], "shop % 2"), {}
    for version in range(COMPACTION_FAN_IN + 1):
        rows = [
            (version, version),
            (version // 3 - 5, version if version % 2 else None),
        ]
        table.refresh(
            make_df(spark, "shop int, sold int", rows),
            version,
            lambda df: df.filter("sold IS NOT NULL"),
        )
        expected |= rows
    assert dict(table.read().collect()) == {
        shop: sold for shop, sold in expected.items() if sold is not None
    }
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
