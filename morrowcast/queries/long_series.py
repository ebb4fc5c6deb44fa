"""Reports on each meter's full reading history, processed in blocks to support series of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.models import SeasonalTrend
from morrowcast.operators.block_sums import SUM_KEY, canova_hansen_in_blocks
from morrowcast.operators.blocks import BlockedHistory, BlockSpec, block_records
from morrowcast.operators.frames import derive
from morrowcast.operators.robust_loess import seasonal_outliers
from morrowcast.operators.series import RECORD_KEY
from morrowcast.operators.stationarity import CanovaHansen
from morrowcast.queries.datasets import (
    READINGS,
    READINGS_PER_BLOCK,
    READINGS_PER_SEASON,
    numbered_readings,
)
from morrowcast.runtime import spread
from morrowcast.sources.tables import materialise


def _build_blocks(readings: DataFrame, overlap: int) -> DataFrame:
    history = BlockedHistory(
        readings, READINGS, BlockSpec(max(READINGS_PER_BLOCK, overlap), overlap)
    )
    records = materialise(
        block_records(history.blocks(history.series()), READINGS), "blocks"
    )
    return spread(records, *RECORD_KEY, "first_index")


def seasonal_stability_long_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Canova-Hansen seasonal stability test per meter, with a 24-reading period at the 5% level.

    Series that have fewer than 53 readings or are exactly periodic have no statistic and need no differencing.
    """
    blocks = _build_blocks(
        numbered_readings(spark, sf_dir), CanovaHansen().reach(READINGS_PER_SEASON)
    )
    input_blocks = derive(blocks, noise="target_values", period_count="series_length")
    return canova_hansen_in_blocks(
        input_blocks, SUM_KEY, READINGS_PER_SEASON
    ).selectExpr(
        "series.meter_id",
        "period_count AS reading_count",
        "ch_lags",
        "ch_statistic",
        "has_root AS needs_differencing",
    )


def outlying_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outlier readings to review before training.

    A reading is an outlier if its absolute robust STL residual exceeds six times the meter's median absolute
    residual. Meters with fewer than two seasons of readings have no outliers.
    """
    readings = materialise(numbered_readings(spark, sf_dir), "readings")
    settings = SeasonalTrend(robust=True).loess_settings(READINGS_PER_SEASON)
    outliers = seasonal_outliers(
        _build_blocks(readings, 2 * settings.halo), settings
    ).selectExpr(
        "series.meter_id",
        "place AS reading_number",
        "expected AS expected_kw",
        "median AS median_distance",
    )
    return readings.join(outliers, ["meter_id", "reading_number"]).select(
        "meter_id",
        "reading_number",
        "reading_id",
        "read_at",
        "load_kw",
        "expected_kw",
        "median_distance",
    )
