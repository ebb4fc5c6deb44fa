"""DuckDB reference SQL for the queries in ``preparation``."""

from morrowcast.queries.datasets_sql import (
    ALIGNED_REPORTS,
    CURRENT_RECORDS,
    TARGET_VALUES,
    valid_days_cte,
)

PREPARE_DAILY_HISTORY = f"""
WITH {valid_days_cte()}
SELECT store_id, item_id, obs_day, volume, revenue, t AS day_index, n AS series_length FROM days
"""

INGEST_HISTORY_CSV = r"""
WITH typed AS (
    SELECT file_name, string_split(line_text, ',') AS fields,
        try_cast(fields[2] AS BIGINT) AS store_id,
        try_cast(fields[3] AS BIGINT) AS item_id,
        try_cast(regexp_extract(fields[1], '^.{10}([T ][0-9:.]+)?') AS TIMESTAMP) AS obs_time,
        try_cast(fields[4] AS INT) AS volume,
        try_cast(fields[5] AS DOUBLE) AS revenue
    FROM upload_lines
    WHERE regexp_full_match(
        line_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
        || '(,-?\d+){4}(\.\d+)?'
    )
)
SELECT file_name, store_id, item_id, obs_time, volume, revenue
FROM typed
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND year(obs_time) > 0 AND volume IS NOT NULL AND isfinite(revenue)
"""

UPSERT_HISTORY = f"""
WITH {CURRENT_RECORDS},
history AS (SELECT *, obs_time::DATE AS obs_day FROM store_demand),
occupied AS (SELECT DISTINCT store_id, item_id, obs_day, 'updated' AS origin FROM history)
SELECT store_id, item_id, market, obs_time, volume, revenue, price, is_promo, is_holiday, 'kept' AS origin
FROM history ANTI JOIN current_records USING (store_id, item_id, obs_day)
UNION ALL
SELECT store_id, item_id, market, obs_time, volume, revenue, price, is_promo, is_holiday, coalesce(origin, 'inserted')
FROM current_records LEFT JOIN occupied USING (store_id, item_id, obs_day)
"""

WRITE_PARTITIONED_HISTORY = """
SELECT market, strftime(obs_time, '%Y-%m') AS month_label,
    strftime(obs_time, '%Y/%m/') || market || '/' AS pattern_path,
    market || strftime(obs_time, '/%Y/%m') AS default_path,
    count(*) AS row_count, sum(volume)::BIGINT AS volume_sum
FROM store_demand
WHERE obs_time IS NOT NULL
GROUP BY ALL
"""

REPAIR_DAILY_HISTORY = """
WITH observed AS (
    SELECT store_id, item_id, obs_time::DATE AS seen, avg(volume) AS y
    FROM (SELECT DISTINCT store_id, item_id, obs_time, volume FROM store_demand)
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND obs_time IS NOT NULL AND volume IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT *, coalesce(lead(seen) OVER in_time - seen, 1) AS width, coalesce(lead(y) OVER in_time, y) AS next_y
    FROM observed
    WINDOW in_time AS (PARTITION BY store_id, item_id ORDER BY seen)
)
SELECT store_id, item_id, seen + k::INT AS obs_day, y + (next_y - y) * k / width AS volume, k > 0 AS is_filled
FROM (SELECT *, unnest(range(width)) AS k FROM stretches)
"""


def _floor_time_expr(minutes: int) -> str:
    step_us = minutes * 60_000_000
    return f"make_timestamp(epoch_us(read_at) - (epoch_us(read_at) % {step_us} + {step_us}) % {step_us})"


TRUNCATE_CLOCK_TIMES = f"""
SELECT DISTINCT reading_id, read_at,
    {_floor_time_expr(15)} AS floor_15min,
    {_floor_time_expr(2 * 60)} AS floor_2h,
    {_floor_time_expr(7 * 60)} AS floor_7h,
    {_floor_time_expr(24 * 60)} AS floor_day,
    {_floor_time_expr(72 * 60)} AS floor_3d
FROM meter_readings
"""

TRUNCATE_CALENDAR_DATES = f"""
WITH {ALIGNED_REPORTS}
SELECT account, frequency, reported_at, amount, aligned_date FROM aligned
"""

KEEP_LAST_RECORDS = """
WITH kept AS (
    SELECT *
    FROM (SELECT DISTINCT reading_id, meter_id, read_at, load_kw FROM meter_readings)
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, reading_id DESC) <= 168
)
SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY read_at, reading_id) - 1 AS record_index FROM kept
"""

SERIES_RECORDS = f"""
WITH {valid_days_cte(28, features=True)}, {TARGET_VALUES}
SELECT store_id, item_id, target_column AS target_name, min(obs_day) AS start_day,
    list(y ORDER BY t) AS target_values,
    ['price', 'is_promo', 'is_holiday'] AS feature_names,
    [list(price ORDER BY t), list(is_promo::DOUBLE ORDER BY t), list(is_holiday::DOUBLE ORDER BY t)] AS feature_values
FROM targets
GROUP BY store_id, item_id, target_column
"""

APPEND_FUTURE_FEATURES = f"""
WITH {valid_days_cte(28, features=True)},
planned AS (
    SELECT store_id, item_id, first_day
    FROM future_features JOIN days_sound USING (store_id, item_id)
    GROUP BY ALL
    HAVING count(*) = 14 AND count(DISTINCT obs_time::DATE) FILTER (
        obs_time::DATE - last_day BETWEEN 1 AND 14
        AND isfinite(price) AND is_promo IS NOT NULL AND is_holiday IS NOT NULL
    ) = 14
)
SELECT store_id, item_id, obs_day, t AS day_index, price, is_promo, is_holiday, volume, revenue, false AS is_future
FROM days SEMI JOIN planned USING (store_id, item_id)
UNION ALL
SELECT store_id, item_id, obs_time::DATE, obs_time::DATE - first_day, price, is_promo, is_holiday, NULL, NULL, true
FROM future_features JOIN planned USING (store_id, item_id)
"""

ROLLING_WINDOW_SPLITS = f"""
WITH {valid_days_cte()},
cut AS (
    SELECT *, 7 * (4 - rolling_windows_index) AS test_cut, test_cut + 14 AS train_cut,
        greatest(n - train_cut, 0) AS train_length, train_length >= 28 AS usable,
        usable AND t >= train_length AND t < train_length + 14 AS is_tested
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS rolling_windows_index FROM days)
)
SELECT store_id, item_id, rolling_windows_index, train_cut, test_cut, train_length, usable,
    min(obs_day) FILTER (is_tested) AS test_start,
    max(obs_day) FILTER (is_tested) AS test_end,
    (sum(volume) FILTER (is_tested))::BIGINT AS test_volume
FROM cut
GROUP BY ALL
"""

TRAINING_WINDOWS = f"""
WITH {valid_days_cte(28)}, {TARGET_VALUES},
framed AS (
    SELECT store_id, item_id, target_column AS target_name, obs_day AS window_end,
        list(y) OVER (PARTITION BY store_id, item_id, target_column ORDER BY t ROWS 27 PRECEDING) AS frame
    FROM targets
    QUALIFY t >= 27 AND (n - 1 - t) % 14 = 0
),
scaled AS (SELECT *, coalesce(nullif(list_avg([abs(v) FOR v IN frame[1:14]]), 0), 1) AS scale FROM framed)
SELECT * EXCLUDE (frame),
    [v / scale FOR v IN frame[1:14]] AS context_values, [v / scale FOR v IN frame[15:28]] AS target_values
FROM scaled
"""
