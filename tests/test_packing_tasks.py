from morrowcast import runtime
from morrowcast.models import SeasonalNaive
from morrowcast.operators.series import pack_series
from morrowcast.plans.retraining import retrain_drifted
from morrowcast.plans.training import train_evaluate
from morrowcast.settings import TrainingSettings
from morrowcast.sources.tables import write_table
from morrowcast.spec import SeriesSpec
from tests.builders import SALES, SALES_SCHEMA, day_at, make_df, make_sales_df

STEP_SPEC = SeriesSpec("number", "step", "sold", "shop", may_be_crowded=False)


def test_packing_task_count_scales_with_history_size(spark, folder, monkeypatch):
    monkeypatch.setattr(runtime, "_BYTES_PER_SORTING_TASK", 20_000, raising=False)
    task_counts = []
    for shop_count in (50, 400):
        history_df = spark.range(shop_count * 100).selectExpr(
            "id DIV 100 AS shop", "id % 100 AS number", "rand(0) AS sold"
        )
        series_df = pack_series(
            write_table(history_df, f"{folder}/{shop_count}"), STEP_SPEC
        )
        packed_rows = series_df.selectExpr(
            "spark_partition_id() AS task", "size(points) AS length"
        ).collect()
        assert [row.length for row in packed_rows] == [100] * shop_count
        task_counts.append(len({row.task for row in packed_rows}))
    assert task_counts[1] >= 4 * task_counts[0]


def test_packing_extended_history_can_exceed_configured_shuffle_partitions(
    spark, folder, monkeypatch
):
    train_evaluate(
        make_sales_df(spark, {"a": [4] * 8}),
        TrainingSettings(SALES, 2, [SeasonalNaive()], 3),
        folder,
    )
    updates_df = make_df(
        spark,
        f"{SALES_SCHEMA}, version long",
        [("a", day_at(8), 4, 1), ("a", day_at(9), 4, 2)],
    )
    extended_df = retrain_drifted(updates_df, folder, "version").history
    monkeypatch.setattr(runtime, "_BYTES_PER_SORTING_TASK", 20, raising=False)
    series_df = pack_series(extended_df, SALES)
    assert [row.period_count for row in series_df.collect()] == [10]
    assert series_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
