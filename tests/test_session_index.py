"""Tests for indexed model directories: arbitrary partition and session counts, shuffle-free joins and retraining on drift."""

from pathlib import Path

import pytest

from morrowcast import (
    ForecastSettings,
    TrainingSettings,
    open_sessions,
    train_evaluate,
)
from morrowcast.models import SeasonalTrend
from morrowcast.operators.series import series_records
from tests.builders import SALES, day_at, day

SHOP_PARTITIONED_SPEC = SALES.but(identifiers=(), partitions="shop")
NO_HISTORY = ForecastSettings(include_history=False)


def make_shop_sales(spark, start_shop: int, stop_shop: int, sold: int):
    columns = (
        "string(id DIV 20) AS shop",
        "date_add(DATE'2021-01-04', int(id % 20)) AS day",
        f"{sold}D AS sold",
    )
    return spark.range(20 * start_shop, 20 * stop_shop, 1, 2).selectExpr(*columns)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_bucketed_series_join_fitted_parameters_without_a_shuffle(spark, tmp_path):
    model_dir = f"{tmp_path}/a b"
    model = SeasonalTrend()
    settings = TrainingSettings(SALES, 2, [model], buckets=3)
    train_evaluate(make_shop_sales(spark, 0, 9, 4), settings, model_dir)
    (session,) = open_sessions(spark, model_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        records = series_records(session.series(), SALES)
        forecasts = model.forecast(
            records, session.fitted(model.label), settings.task, [0.5]
        )
        plan = get_executed_plan(forecasts)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" in plan and "Exchange" not in plan
    assert [row.mean for row in forecasts.collect()] == [pytest.approx([4, 4])] * 9
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]
