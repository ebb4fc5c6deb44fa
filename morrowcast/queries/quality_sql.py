"""DuckDB reference SQL for the queries in ``quality``."""

from morrowcast.queries.datasets_sql import ALIGNED_REPORTS

_KEYED_DAYS = """
placed AS (
    SELECT *, obs_time::DATE AS obs_day
    FROM store_demand
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND obs_time IS NOT NULL
)"""

REJECTED_SERIES = """
SELECT store_id, item_id, CASE
        WHEN count(*) > count(obs_time) FILTER (
            store_id IS NOT NULL AND item_id IS NOT NULL AND volume IS NOT NULL AND isfinite(revenue)
        ) THEN 'missing_value'
        WHEN count(*) > count(DISTINCT obs_time) THEN 'duplicate_time'
        WHEN count(*) > count(DISTINCT obs_time::DATE) THEN 'duplicate_day'
        WHEN count(*) <= max(obs_time::DATE) - min(obs_time::DATE) THEN 'gap'
        WHEN count(*) < 42 THEN 'too_short'
    END AS reason,
    count(*) AS row_count, min(obs_time::DATE) AS first_day, max(obs_time::DATE) AS last_day
FROM store_demand
GROUP BY store_id, item_id
HAVING reason IS NOT NULL
"""

MISSING_VALUE_COUNTS = """
WITH cells AS (
    SELECT market, store_id, item_id,
        unnest(['store_id', 'item_id', 'obs_time', 'volume', 'revenue', 'price', 'is_promo', 'is_holiday'])
            AS column_name,
        unnest([store_id, item_id, epoch(obs_time), volume, revenue, price, is_promo, is_holiday]::DOUBLE[]) AS cell
    FROM store_demand
)
SELECT market, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR isnan(cell)) AS missing_count,
    count(*) FILTER (isinf(cell)) AS infinite_count,
    count(DISTINCT store_id || '/' || item_id) FILTER (cell IS NULL OR isnan(cell)) AS series_affected
FROM cells
GROUP BY ALL
"""

DUPLICATE_DATES = """
WITH shared AS (
    SELECT meter_id,
        count(*) OVER (PARTITION BY meter_id, read_at) AS at_time,
        count(*) OVER (PARTITION BY meter_id, date_trunc('hour', read_at), minute(read_at) // 15) AS in_quarter,
        count(*) OVER (PARTITION BY meter_id, date_trunc('hour', read_at)) AS in_hour
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
)
SELECT meter_id, count(*) AS row_count, count(*) FILTER (at_time > 1) AS duplicates_raw,
    count(*) FILTER (in_quarter > 1) AS duplicates_15min, count(*) FILTER (in_hour > 1) AS duplicates_hour
FROM shared
GROUP BY ALL
"""

IRREGULAR_SERIES = f"""
WITH {ALIGNED_REPORTS}
SELECT account, frequency, count(*) AS row_count, min(aligned_date) AS first_date, max(aligned_date) AS last_date, CASE
        WHEN count(DISTINCT aligned_date) < count(*) THEN 'duplicate'
        WHEN bool_or(is_weekend) THEN 'weekend'
        WHEN bool_or(misses_next) THEN 'irregular'
        ELSE 'regular'
    END AS verdict
FROM stepped
WHERE reported_at IS NOT NULL
GROUP BY account, frequency
"""

MISSING_DATE_RANGES = f"""
WITH {_KEYED_DAYS},
neighbours AS (
    SELECT *, lead(obs_day) OVER (PARTITION BY store_id, item_id ORDER BY obs_day) AS next_day,
        coalesce(next_day - 1, max(obs_day) OVER ()) AS gap_end
    FROM (SELECT DISTINCT store_id, item_id, obs_day FROM placed)
)
SELECT store_id, item_id, obs_day + 1 AS gap_start, gap_end, gap_end - obs_day AS missing_days,
    next_day IS NULL AS is_trailing
FROM neighbours
WHERE gap_end > obs_day
"""

FEED_GRID_MISMATCHES = """
SELECT store_id, item_id, CASE
        WHEN count(*) > count(DISTINCT obs_time::DATE) THEN 'duplicate_day'
        WHEN count(*) <= max(obs_time::DATE) - min(obs_time::DATE) THEN 'gap'
        WHEN count(*) <> 42 OR min(obs_time::DATE) <> DATE '2025-02-24' THEN 'wrong_range'
    END AS reason,
    count(*) AS row_count, min(obs_time::DATE) AS first_day, max(obs_time::DATE) AS last_day
FROM fresh_demand
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND obs_time IS NOT NULL
GROUP BY store_id, item_id
HAVING reason IS NOT NULL
"""

UNKNOWN_IDENTIFIERS = """
WITH trained AS (SELECT DISTINCT store_id, item_id FROM store_demand WHERE store_id IS NOT NULL AND item_id IS NOT NULL)
SELECT store_id, item_id, count(DISTINCT record_id) AS record_count,
    store_id IN (SELECT store_id FROM trained) AS store_known, item_id IN (SELECT item_id FROM trained) AS item_known
FROM fresh_demand ANTI JOIN trained USING (store_id, item_id)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY store_id, item_id
"""

WEEK_ANCHOR_CHECK = f"""
WITH {ALIGNED_REPORTS},
weekdays AS (
    SELECT account, frequency, isodow(own_date) AS day_number, 'W-' || upper(strftime(own_date, '%a')) AS code,
        count(*) AS n
    FROM coded
    WHERE account IS NOT NULL AND reported_at IS NOT NULL AND week_end IS NOT NULL
    GROUP BY ALL
)
SELECT account, frequency, sum(n)::BIGINT AS row_count, sum(if(code = frequency, n, 0))::BIGINT AS on_anchor,
    on_anchor = 0 AS wrong_anchor, first(code ORDER BY n DESC, day_number) AS likely_frequency
FROM weekdays
GROUP BY account, frequency
"""

FUTURE_FEATURE_COVERAGE = f"""
WITH {_KEYED_DAYS},
ends AS (SELECT store_id, item_id, max(obs_day) AS last_day FROM placed GROUP BY ALL),
plans AS (SELECT *, 1 AS is_planned FROM future_features WHERE store_id IS NOT NULL AND item_id IS NOT NULL)
SELECT store_id, item_id, last_day, count(is_planned) AS future_rows, CASE
        WHEN last_day IS NULL THEN 'unknown_series'
        WHEN future_rows = 0 THEN 'absent'
        WHEN future_rows > count(obs_time) FILTER (isfinite(price) AND is_promo IS NOT NULL AND is_holiday IS NOT NULL)
            THEN 'missing_value'
        WHEN future_rows > count(DISTINCT obs_time::DATE) THEN 'duplicate_day'
        WHEN future_rows <> 14 THEN 'wrong_count'
        WHEN NOT bool_and(obs_time::DATE - last_day BETWEEN 1 AND 14) THEN 'wrong_dates'
        ELSE 'ok'
    END AS status
FROM (SELECT * FROM ends FULL JOIN plans USING (store_id, item_id))
GROUP BY store_id, item_id, last_day
"""

RULE_VIOLATIONS = """
WITH outcomes AS (
    SELECT unnest([
        {rule_name: 'exists', holds: obs_time IS NOT NULL},
        {rule_name: 'in', holds: is_promo IN (0, 1)},
        {rule_name: 'not_in', holds: market <> 'online'},
        {rule_name: 'eq', holds: is_holiday = 0},
        {rule_name: 'sup', holds: price > 1 AND NOT isnan(price)},
        {rule_name: 'inf', holds: volume < 1000},
        {rule_name: 'sup_eq', holds: volume >= 0},
        {rule_name: 'inf_eq', holds: revenue <= 10000},
        {rule_name: 'between', holds: volume BETWEEN 1 AND 500},
        {rule_name: 'between_strict', holds: revenue > 0 AND revenue < 5000},
        {rule_name: 'is_type', holds: volume = floor(volume)},
        {rule_name: 'is_castable', holds: isfinite(revenue)},
        {rule_name: 'match', holds: market[1:2] IN ('no', 'so')},
        {rule_name: 'is_subset', holds: (is_promo | is_holiday) = 0},
        {rule_name: 'custom', holds: abs(revenue - volume * price) <= 0.005::DOUBLE}
    ], recursive := true)
    FROM store_demand
)
SELECT rule_name, count(holds) AS checked_count, count(*) FILTER (NOT holds) AS violation_count
FROM outcomes GROUP BY ALL
"""

TRUNCATION_REPORT = f"""
WITH {ALIGNED_REPORTS}
SELECT frequency, count(*) AS row_count, count(*) FILTER (reported_at = aligned_date::TIMESTAMP) AS kept_count,
    row_count - kept_count AS truncated_count, max(aligned_date - own_date) AS max_shift_days
FROM aligned
WHERE aligned_date IS NOT NULL
GROUP BY frequency
"""

SERIES_LENGTH_SUMMARY = f"""
WITH {_KEYED_DAYS}
SELECT market, count(*) AS series_count, min(n) AS min_length, max(n) AS max_length, avg(n) AS mean_length,
    count(*) FILTER (n < 28) AS short_for_forecast, count(*) FILTER (n < 42) AS short_for_split,
    count(*) FILTER (n < 56) AS short_for_three_windows
FROM (SELECT market, store_id, item_id, count(DISTINCT obs_day) AS n FROM placed GROUP BY ALL)
GROUP BY market
"""

EXACT_SERIES_COUNTS = f"""
WITH {_KEYED_DAYS}
SELECT market, month_label, count(*) AS row_count, count(DISTINCT (store_id, item_id)) AS series_count
FROM (SELECT *, unnest([strftime(obs_day, '%Y-%m'), '__aggregated__']) AS month_label FROM placed)
GROUP BY ALL
"""
