"""DuckDB reference SQL for the output of the jobs in ``streams`` after all input is processed."""

from morrowcast.queries.datasets_sql import (
    CURRENT_RECORDS,
    HOURLY_LOAD,
    baseline_future,
    valid_days_cte,
)

STREAM_HOURLY_LOAD = f"WITH {HOURLY_LOAD} SELECT * FROM hours"

STREAM_READING_RUNS = """
WITH marked AS (
    SELECT *, coalesce(read_at >= lag(read_at) OVER in_time + INTERVAL 90 MINUTE, true) AS opens_run
    FROM (SELECT DISTINCT reading_id, meter_id, read_at FROM meter_readings)
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY meter_id ORDER BY read_at, reading_id)
)
SELECT meter_id, min(read_at) AS run_start, max(read_at) AS run_end, count(*) AS reading_count
FROM (SELECT *, count_if(opens_run) OVER (PARTITION BY meter_id ORDER BY read_at) AS run_number FROM marked)
GROUP BY meter_id, run_number
"""

STREAM_HISTORY_UPSERT = f"""
WITH {CURRENT_RECORDS}
SELECT store_id, item_id, obs_day, record_id, market, volume, revenue, version_count FROM current_records
"""

STREAM_SERIES_HEALTH = f"""
WITH {CURRENT_RECORDS}
SELECT store_id, item_id, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS day_count,
    last_day - first_day + 1 - day_count AS gap_days, day_count - count(volume) FILTER (isfinite(revenue)) AS bad_days,
    day_count >= 28 AND gap_days = 0 AND bad_days = 0 AS is_ready
FROM current_records
GROUP BY store_id, item_id
"""

STREAM_ROLLING_FORECAST = f"""
WITH {CURRENT_RECORDS},
last_week AS (SELECT * FROM current_records QUALIFY max(obs_day) OVER (PARTITION BY store_id, item_id) - obs_day < 7),
complete AS (
    SELECT store_id, item_id, obs_day AS source_day, volume
    FROM last_week
    QUALIFY count(volume) OVER (PARTITION BY store_id, item_id) = 7
)
SELECT store_id, item_id, source_day + unnest([7, 14]) AS obs_day, source_day, volume::DOUBLE AS forecast_volume
FROM complete
"""

STREAM_ACCURACY_MONITOR = f"""
WITH {valid_days_cte(28)}, {baseline_future()}, {CURRENT_RECORDS},
pairs AS (
    SELECT store_id, item_id, current_records.volume::DOUBLE AS y, future.volume AS f
    FROM future JOIN current_records USING (store_id, item_id, obs_day)
    WHERE model = 'SeasonalNaive' AND current_records.volume IS NOT NULL
)
SELECT store_id, item_id, count(*) AS scored_days, sum(abs(y - f))::BIGINT AS abs_error, sum(f - y)::BIGINT AS bias,
    abs_error / nullif(sum(abs(y)), 0) AS nd
FROM pairs
GROUP BY store_id, item_id
"""
