"""Data quality checks that detect problems in the input tables before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from morrowcast.functions.calendar import WEEKLY_CODES, Frequency, FrequencyColumn
from morrowcast.functions.sql import all_not_null, literal
from morrowcast.operators import quality
from morrowcast.operators.future import future_coverage
from morrowcast.operators.metrics import AGGREGATED
from morrowcast.operators.rules import Rule, count_violations
from morrowcast.operators.series import pack_series, rejections
from morrowcast.queries.datasets import (
    DEMAND,
    DEMAND_BY_MARKET,
    DEMAND_WITH_FEATURES,
    FEATURES,
    FEED_DAYS,
    FEED_START,
    MIN_FORECAST_HISTORY,
    HORIZON,
    IDS,
    LOAD,
    REPORTS,
    SPLIT,
    THREE_WINDOWS,
    calendar_reports,
    table,
)

# One validation rule of each type for the daily history, named after its rule type.
DEMAND_RULES = tuple(
    Rule(rule_type, rule_type, columns, operand)
    for rule_type, columns, operand in (
        ("exists", "obs_time", None),
        ("in", "is_promo", [0, 1]),
        ("not_in", "market", ["online"]),
        ("eq", "is_holiday", 0),
        ("sup", "price", 1),
        ("inf", "volume", 1_000),
        ("sup_eq", "volume", 0),
        ("inf_eq", "revenue", 10_000),
        ("between", "volume", (1, 500)),
        ("between_strict", "revenue", (0, 5_000)),
        ("is_type", "volume", "int"),
        ("is_castable", "revenue", "int"),
        ("match", "market", "no|so"),
        ("is_subset", ("is_promo", "is_holiday"), [0]),
        (
            "custom",
            ("revenue", "volume", "price"),
            "abs(revenue - volume * price) <= 0.005D",
        ),
    )
)


def _daily_label_expr(column: str) -> str:
    return f"replace({column}, 'duplicate_period', 'duplicate_day') AS {column}"


_DAILY_VALIDATION_COLUMNS = (
    *IDS,
    _daily_label_expr("reason"),
    "row_count",
    "first_time AS first_day",
    "last_time AS last_day",
)


def rejected_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the series that a training run would reject, each with its first failed check."""
    series = pack_series(
        table(spark, sf_dir, "store_demand"),
        DEMAND,
        SPLIT.min_length,
        compare_times=True,
    )
    return rejections(series, DEMAND).selectExpr(*_DAILY_VALIDATION_COLUMNS)


def missing_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values, infinite values and series with missing values per market and column."""
    return quality.missing_values(
        table(spark, sf_dir, "store_demand"), DEMAND_BY_MARKET.but(features=FEATURES)
    )


def duplicate_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings per meter that share a timestamp, 15-minute interval or hour, to detect too coarse a grid."""
    grids = {
        "duplicates_15min": Frequency("min", 15),
        "duplicates_hour": Frequency("H"),
    }
    return quality.duplicate_times(table(spark, sf_dir, "meter_readings"), LOAD, grids)


def irregular_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each account's reports are regularly spaced at their declared calendar frequency."""
    spec = REPORTS.but(targets=())
    series = pack_series(
        quality.filter_keyed_rows(calendar_reports(spark, sf_dir), spec), spec
    )
    status_expr = "CASE reason WHEN 'duplicate_period' THEN 'duplicate' WHEN 'gap' THEN 'irregular' ELSE reason END"
    return series.selectExpr(
        *spec.key_columns,
        "row_count",
        "first_time AS first_date",
        "last_time AS last_date",
        f"coalesce({status_expr}, 'regular') AS verdict",
    )


def missing_date_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing date ranges for each series, up to the latest date in the table."""
    gaps = quality.missing_ranges(table(spark, sf_dir, "store_demand"), DEMAND)
    return gaps.withColumnRenamed("missing_periods", "missing_days")


def feed_grid_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return series in the incremental feed without exactly one row per day over the expected six weeks."""
    feed = table(spark, sf_dir, "fresh_demand")
    return quality.grid_mismatches(feed, DEMAND, lit(FEED_START), FEED_DAYS).selectExpr(
        *_DAILY_VALIDATION_COLUMNS
    )


def unknown_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incremental feed series absent from the history, flagging whether the store and item are known."""
    feed = table(spark, sf_dir, "fresh_demand")
    history = table(spark, sf_dir, "store_demand")
    unknown = quality.unknown_series(
        feed, history, IDS, record_count="count(DISTINCT record_id)"
    )
    return unknown.selectExpr(
        *IDS,
        "record_count",
        "store_id_known AS store_known",
        "item_id_known AS item_known",
    )


def week_anchor_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly series whose dates never match their declared anchor day, with the observed weekday."""
    spec = REPORTS.but(frequency=FrequencyColumn("frequency", WEEKLY_CODES))
    return quality.week_anchors(
        table(spark, sf_dir, "period_reports").filter(spec.frequency.is_known), spec
    )


def future_feature_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each series has future features for exactly the 14 days after its last observation."""
    series = pack_series(
        quality.filter_keyed_rows(table(spark, sf_dir, "store_demand"), DEMAND), DEMAND
    )
    future_features = table(spark, sf_dir, "future_features").filter(all_not_null(IDS))
    coverage = future_coverage(series, future_features, DEMAND_WITH_FEATURES, HORIZON)
    return coverage.selectExpr(
        *IDS, "last_time AS last_day", "future_rows", _daily_label_expr("status")
    )


def rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the history rows checked and the violations found for each rule in ``DEMAND_RULES``."""
    return count_violations(table(spark, sf_dir, "store_demand"), DEMAND_RULES)


def truncation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the report timestamps changed and left unchanged by alignment, per frequency."""
    return quality.alignment_changes(
        calendar_reports(spark, sf_dir), REPORTS, by=["frequency"]
    )


def series_length_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise series lengths per market and count the series that are too short for each run type."""
    min_lengths = {
        "short_for_forecast": MIN_FORECAST_HISTORY,
        "short_for_split": SPLIT.min_length,
        "short_for_three_windows": THREE_WINDOWS.min_length,
    }
    return quality.length_summary(
        table(spark, sf_dir, "store_demand"), DEMAND_BY_MARKET, min_lengths
    )


def approx_series_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and overall series counts per market, to size a run without shuffling the series keys."""
    counts = quality.estimated_series_counts(
        table(spark, sf_dir, "store_demand"), DEMAND_BY_MARKET, Frequency("M")
    )
    month_expr = (
        f"coalesce(left(string(period), 7), {literal(AGGREGATED)}) AS month_label"
    )
    return counts.selectExpr("market", month_expr, "row_count", "series_estimate")
