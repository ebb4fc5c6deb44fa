"""Builders for small test DataFrames. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowcast import SeriesSpec
from morrowcast.kernels.arma_fit import FitResults, fit_orders, innovation_weights
from morrowcast.kernels.ragged import Ragged

NAN, INF = float("nan"), float("inf")
START = datetime(2021, 1, 4)
SALES = SeriesSpec("day", "D", targets="sold", identifiers="shop")
SALES_SCHEMA = "shop string, day timestamp_ntz, sold double"
_MODEL_INPUT_SCHEMA = (
    "series struct<shop: string>, run string, target_name string, target_values array<double>, "
    "feature_values array<array<double>>, next_position bigint, cut int"
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def day_at(days: float) -> datetime:
    return START + timedelta(days=days)


def day(days: int) -> date:
    return day_at(days).date()


def make_sales_rows(
    values_by_shop: Mapping[str | None, Iterable[float]],
) -> list[tuple]:
    return [
        (shop, day_at(i), value)
        for shop, values in values_by_shop.items()
        for i, value in enumerate(values)
    ]


def make_sales_df(
    spark: SparkSession, values_by_shop: Mapping[str | None, Iterable[float]]
) -> DataFrame:
    """Build a daily sales history that starts on ``START`` for every shop."""
    return make_df(spark, SALES_SCHEMA, make_sales_rows(values_by_shop))


def make_model_inputs(
    spark: SparkSession,
    values_by_shop: Mapping[str, Sequence],
    features: Mapping | None = None,
) -> DataFrame:
    """Build model inputs directly, without going through a history table."""
    rows = [
        (
            {"shop": shop},
            "",
            "sold",
            list(map(float, values)),
            (features or {}).get(shop, []),
            len(values),
            0,
        )
        for shop, values in values_by_shop.items()
    ]
    return make_df(spark, _MODEL_INPUT_SCHEMA, rows)


def collect_by_shop(df: DataFrame) -> dict:
    return {row.series.shop: row for row in df.collect()}


def make_weekly_series(
    rng: np.random.Generator, length: int, noise: float = 0.1
) -> np.ndarray:
    """Generate a series with a random level, random multiplicative weekly seasonality and Gaussian noise."""
    pattern = np.resize(rng.uniform(0.5, 1.5, 7), length)
    return rng.uniform(10, 100) * (pattern + rng.normal(0, noise, length))


def fit_arma_locally(
    series: Sequence[np.ndarray],
    candidates: np.ndarray,
    season: int,
    max_iterations: int = 200,
) -> FitResults:
    """Fit each series with its candidate [p, q, P, Q, 1 for a constant], without Spark."""
    packed = Ragged(np.concatenate(series), np.array(list(map(len, series))))
    lags = 2 * season + max(season, 5)
    centred = [np.pad(values - values.mean(), (0, lags)) for values in series]
    weights = innovation_weights(
        np.array([np.correlate(values, values[:-lags]) for values in centred])
    )
    intercept_columns = Ragged(packed.each(candidates[:, 4]), packed.lengths).columns()
    return fit_orders(
        packed,
        intercept_columns[None],
        candidates[:, :4],
        weights,
        season,
        max_iterations,
    )
