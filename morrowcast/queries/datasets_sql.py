"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

KNOWN_LABELS = (
    "('TrivialIdentity', 'SeasonalNaive', 'AutoARIMA', 'SeasonalTrend', 'NPTS', "
    "'FeedForward', 'DeepAR', 'Transformer', 'MQ-CNN')"
)


def valid_days_cte(
    min_days: int = 1,
    *,
    features: bool = False,
    keys: str = "store_id, item_id",
    source: str = "store_demand",
    name: str = "days",
) -> str:
    """Build CTEs selecting the rows of valid daily series, with ``obs_day``, day index ``t`` and length ``n``."""
    valid_expr = "store_id IS NOT NULL AND item_id IS NOT NULL AND volume IS NOT NULL AND isfinite(revenue)"
    if features:
        valid_expr += (
            " AND isfinite(price) AND is_promo IS NOT NULL AND is_holiday IS NOT NULL"
        )
    return f"""
{name}_sound AS (
    SELECT {keys}, count(*) AS n, min(obs_time::DATE) AS first_day, max(obs_time::DATE) AS last_day
    FROM {source}
    GROUP BY ALL
    HAVING count(*) FILTER ({valid_expr}) = count(*) AND count(DISTINCT obs_time::DATE) = count(*)
        AND last_day - first_day + 1 = count(*) AND count(*) >= {min_days}
),
{name} AS (
    SELECT *, obs_time::DATE AS obs_day, obs_time::DATE - first_day AS t
    FROM {source} JOIN {name}_sound USING ({keys})
)"""


TARGET_VALUES = """
targets AS (
    SELECT *, 'volume' AS target_column, volume::DOUBLE AS y FROM days
    UNION ALL
    SELECT *, 'revenue', revenue FROM days
)"""


def baseline_backtest(
    cutoff_offsets: str = "[14]", keys: str = "store_id, item_id"
) -> str:
    """Build the ``pairs`` CTE: holdout value ``y``, baseline forecast ``f`` and the window's MASE scale ``s``."""
    return f"""{TARGET_VALUES},
windowed AS (
    SELECT {keys}, target_column, n, t, obs_day, y, unnest({cutoff_offsets}) AS cut,
        abs(y - lag(y, 7) OVER (PARTITION BY {keys}, target_column ORDER BY t)) AS weekly_change
    FROM targets
),
trained AS (
    SELECT {keys}, target_column, cut, avg(weekly_change) AS s, list(y ORDER BY t)[-14:] AS recent
    FROM windowed
    WHERE t < n - cut
    GROUP BY {keys}, target_column, cut
),
pairs AS (
    SELECT {keys}, target_column, cut, obs_day, t - (n - cut) AS ahead, s, y,
        unnest(['TrivialIdentity', 'SeasonalNaive']) AS model,
        unnest([recent[ahead + 1], recent[8 + ahead % 7]]) AS f
    FROM windowed JOIN trained USING ({keys}, target_column, cut)
    WHERE t - (n - cut) BETWEEN 0 AND 13
)"""


def baseline_future(keys: str = "store_id, item_id", source: str = "days") -> str:
    """Build the ``future`` CTE: 14-day ``volume`` and ``revenue`` forecasts from both baseline models."""
    return f"""
ends AS (
    SELECT {keys}, last_day, list(volume::DOUBLE ORDER BY t)[-14:] AS volumes,
        list(revenue ORDER BY t)[-14:] AS revenues
    FROM {source}
    GROUP BY {keys}, last_day
),
future AS (
    SELECT {keys}, ahead, last_day + ahead::INT + 1 AS obs_day, volumes,
        unnest(['TrivialIdentity', 'SeasonalNaive']) AS model,
        unnest([volumes[ahead + 1], volumes[8 + ahead % 7]]) AS volume,
        unnest([revenues[ahead + 1], revenues[8 + ahead % 7]]) AS revenue
    FROM (SELECT *, unnest(range(14)) AS ahead FROM ends)
)"""


POINT_METRICS = """
    avg((y - f) ^ 2) AS mse,
    avg(abs(y - f)) / nullif(max(s), 0) AS mase,
    avg(abs(y - f) / nullif(abs(y), 0)) AS mape,
    avg(2 * abs(y - f) / nullif(abs(y) + abs(f), 0)) AS smape,
    sqrt(avg((y - f) ^ 2)) AS rmse,
    sum(abs(y - f)) / nullif(sum(abs(y)), 0) AS nd"""

ALIGNED_REPORTS = """
coded AS (
    SELECT *, reported_at::DATE AS own_date,
        list_position(['W-MON', 'W-TUE', 'W-WED', 'W-THU', 'W-FRI', 'W-SAT', 'W-SUN'], frequency) AS week_end,
        CASE frequency WHEN 'M' THEN 1 WHEN '3M' THEN 3 WHEN '6M' THEN 6 WHEN '12M' THEN 12 END AS month_step
    FROM period_reports
),
aligned AS (
    SELECT *, CASE
        WHEN frequency = 'B' THEN own_date
        WHEN week_end IS NOT NULL THEN own_date + ((week_end - isodow(own_date) + 7) % 7)::INT
        WHEN month_step IS NOT NULL THEN last_day(own_date)
    END AS aligned_date
    FROM coded
),
stepped AS (
    SELECT *, CASE
        WHEN frequency = 'B' THEN aligned_date + if(isodow(aligned_date) = 5, 3, 1)
        WHEN week_end IS NOT NULL THEN aligned_date + 7
        ELSE last_day(aligned_date + to_months(month_step))
    END <> lead(aligned_date) OVER (PARTITION BY account, frequency ORDER BY aligned_date) AS misses_next,
        frequency = 'B' AND isodow(aligned_date) > 5 AS is_weekend,
        CASE WHEN frequency = 'B' THEN 5 WHEN week_end IS NOT NULL THEN 52 ELSE 12 // month_step END AS season
    FROM aligned
    WHERE account IS NOT NULL AND (frequency = 'B' OR week_end IS NOT NULL OR month_step IS NOT NULL)
)"""

HOURLY_LOAD = """
hours AS (
    SELECT meter_id, date_trunc('hour', read_at) AS hour_start, count(*) AS reading_count,
        if(min(load_kw) = max(load_kw), min(load_kw), avg(load_kw)) AS mean_load, max(load_kw) AS peak_load
    FROM (SELECT DISTINCT reading_id, meter_id, read_at, load_kw FROM meter_readings)
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(load_kw)
    GROUP BY meter_id, hour_start
)"""

CURRENT_RECORDS = """
current_records AS (
    SELECT *, obs_time::DATE AS obs_day, count(*) OVER (PARTITION BY store_id, item_id, obs_time::DATE) AS version_count
    FROM (SELECT DISTINCT * FROM fresh_demand)
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, obs_time::DATE ORDER BY record_id DESC) = 1
)"""
