"""DuckDB reference SQL for the queries in ``baselines``."""

from morrowcast.queries.datasets_sql import (
    ALIGNED_REPORTS,
    HOURLY_LOAD,
    TARGET_VALUES,
    baseline_backtest,
    baseline_future,
    valid_days_cte,
)

_VALID_ACCOUNTS = f"""{ALIGNED_REPORTS},
accounts AS (
    SELECT account, frequency, month_step, season, count(*) AS n, max(aligned_date) AS last_date,
        list(amount ORDER BY aligned_date) AS amounts
    FROM stepped
    GROUP BY ALL
    HAVING n >= 12 AND count(DISTINCT aligned_date) FILTER (isfinite(amount)) = n
        AND NOT bool_or(is_weekend) AND NOT bool_or(misses_next)
)"""

FORECAST_CALENDAR_SERIES = f"""
WITH {_VALID_ACCOUNTS}
SELECT account, frequency, k AS horizon_step, CASE
        WHEN frequency = 'B' THEN ([last_date + d::INT FOR d IN range(1, 15) IF isodow(last_date + d::INT) <= 5])[k]
        WHEN month_step IS NULL THEN last_date + 7 * k
        ELSE last_day(last_date + to_months(k * month_step))
    END AS forecast_date,
    amounts[n - 6 + k] AS trivial_identity,
    if(n < season, list_avg(amounts), amounts[n - season + 1 + (k - 1) % season]) AS seasonal_naive
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS k FROM accounts)
"""

BACKTEST_CALENDAR_SERIES = f"""
WITH {_VALID_ACCOUNTS},
trained AS (SELECT *, n - 4 AS known, if(known > season, season, 1) AS gap, list_avg(amounts[1:known]) AS level
    FROM accounts),
scored AS (
    SELECT account, frequency, season AS season_length,
        list_avg([
            abs(amounts[known + k + 1] - if(known < season, level, amounts[known - season + 1 + k % season]))
            FOR k IN range(4)
        ]) AS mae,
        list_avg([abs(amounts[t + 1] - amounts[t + 1 - gap]) FOR t IN range(gap, known)]) AS seasonal_error
    FROM trained
)
SELECT *, mae / nullif(seasonal_error, 0) AS mase FROM scored
"""

METER_HOURLY_BACKTEST = f"""
WITH {HOURLY_LOAD},
last_run AS (
    SELECT meter_id, hour_start, mean_load AS y, row_number() OVER backwards - 1 AS age
    FROM hours
    WINDOW backwards AS (PARTITION BY meter_id ORDER BY hour_start DESC)
    QUALIFY hour_start + to_hours(age) = first(hour_start) OVER backwards
),
errors AS (SELECT *, abs(y - lag(y, 24) OVER (PARTITION BY meter_id ORDER BY hour_start)) AS e FROM last_run)
SELECT meter_id, count(*) AS hour_count, min(hour_start) FILTER (age < 24) AS test_start,
    sqrt(avg(e * e) FILTER (age < 24)) AS rmse,
    avg(e) FILTER (age < 24) / nullif(avg(e) FILTER (age >= 24), 0) AS mase,
    sum(e) FILTER (age < 24) / nullif(sum(abs(y)) FILTER (age < 24), 0) AS nd
FROM errors
GROUP BY meter_id
HAVING hour_count >= 72
"""

WEEKLY_STORE_FORECAST = """
WITH sales AS (
    SELECT store_id, obs_time::DATE AS obs_day, obs_day + ((9 - isodow(obs_day)) % 7)::INT AS week_end, volume
    FROM (SELECT DISTINCT * FROM store_demand)
    WHERE store_id IS NOT NULL AND obs_time IS NOT NULL AND volume IS NOT NULL
),
spans AS (
    SELECT store_id, unnest(generate_series(min(obs_day) + 6, max(obs_day), INTERVAL 1 DAY))::DATE AS week_end
    FROM sales
    GROUP BY store_id
),
weeks AS (
    SELECT store_id, week_end, coalesce(sum(volume), 0)::DOUBLE AS y
    FROM spans LEFT JOIN sales USING (store_id, week_end)
    WHERE isodow(week_end) = 2
    GROUP BY ALL
),
stores AS (
    SELECT store_id, count(*) AS n, max(week_end) AS last_week, list(y ORDER BY week_end) AS sums,
        unnest([1, 2, 3, 4]) AS k
    FROM weeks
    GROUP BY store_id
)
SELECT store_id, last_week + 7 * k AS week_end, n AS week_count, sums[n - 4 + k] AS trivial_identity,
    if(n < 52, list_avg(sums), sums[n - 52 + k]) AS seasonal_naive
FROM stores
WHERE n >= 8
"""

SUPPLIER_MONTHLY_BACKTEST = """
WITH shipped AS (
    SELECT *, date_trunc('month', l_shipdate)::TIMESTAMP AS month_start
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice)
),
grid AS (
    SELECT l_suppkey, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM shipped
    GROUP BY l_suppkey
),
totals AS (
    SELECT l_suppkey, month_start, unnest(['l_quantity', 'l_extendedprice']) AS target_column,
        unnest([coalesce(sum(l_quantity), 0), coalesce(sum(l_extendedprice), 0)]) AS y
    FROM grid LEFT JOIN shipped USING (l_suppkey, month_start)
    GROUP BY l_suppkey, month_start
),
errors AS (
    SELECT *, abs(y - lead(y, 12) OVER backwards) AS e, row_number() OVER backwards <= 12 AS is_held_out
    FROM totals
    WINDOW backwards AS (PARTITION BY l_suppkey, target_column ORDER BY month_start DESC)
),
scored AS (
    SELECT l_suppkey, target_column, count(*) AS month_count, last_day(max(month_start)) AS last_month,
        sqrt(avg(e * e) FILTER (is_held_out)) AS rmse, sum(e) FILTER (is_held_out) AS missed,
        avg(e) FILTER (NOT is_held_out) AS s, sum(abs(y)) FILTER (is_held_out) AS observed
    FROM errors
    GROUP BY l_suppkey, target_column
)
SELECT * EXCLUDE (missed, s, observed),
    if(s < 1e-6, NULL, missed / 12 / s) AS mase, if(observed < 1e-6, NULL, missed / observed) AS nd
FROM scored
WHERE month_count >= 36
"""

EVENT_VOLUME_FORECAST = """
WITH counted AS (
    SELECT event_type, ts::DATE + to_hours(hour(ts) // 6 * 6) AS step_start, count(*) AS n
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL
),
ahead AS (
    SELECT *, max(step_start) OVER () AS last_step, min(step_start) OVER () AS first_step, unnest(range(8)) AS k
    FROM counted
)
SELECT event_type, last_step + to_hours(6 * (k + 1)) AS step_start,
    coalesce(max(n) FILTER (ahead.step_start = last_step - to_hours(6 * (7 - k))), 0) AS trivial_identity,
    coalesce(max(n) FILTER (ahead.step_start = last_step - to_hours(6 * (3 - k % 4))), 0) AS seasonal_naive
FROM ahead
WHERE last_step >= first_step + INTERVAL 90 HOUR
GROUP BY event_type, last_step, k
"""

ACCURACY_BY_STEP = f"""
WITH {valid_days_cte(56)}, {baseline_backtest("[28, 21, 14]")}
SELECT model, target_column, ahead::INT + 1 AS horizon_step, count(*) AS point_count, avg(abs(y - f)) AS mae,
    sqrt(avg((y - f) ^ 2)) AS rmse, avg(f - y) AS bias, sum(abs(y - f)) / nullif(sum(abs(y)), 0) AS nd
FROM pairs
GROUP BY ALL
"""

WORST_SERIES_PER_STORE = f"""
WITH {valid_days_cte(42)}, {baseline_backtest()},
scored AS (
    SELECT store_id, item_id, avg(abs(y - f)) AS mae, mae / max(s) AS mase
    FROM pairs
    WHERE model = 'SeasonalNaive' AND target_column = 'volume' AND s > 0
    GROUP BY store_id, item_id
)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY round(mase, 9) DESC, item_id))::INT AS error_rank,
    item_id, mae, mase
FROM scored
QUALIFY error_rank <= 5
"""

BEST_MODEL_PER_SERIES = f"""
WITH {valid_days_cte(56)}, {baseline_backtest("[28, 21, 14]")}, {baseline_future()},
winners AS (
    SELECT store_id, item_id, model, sum(abs(y - f))::BIGINT AS backtest_error
    FROM pairs
    WHERE target_column = 'volume'
    GROUP BY store_id, item_id, model
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY backtest_error, model <> 'SeasonalNaive') = 1
)
SELECT store_id, item_id, obs_day, model, backtest_error, volume AS forecast_volume
FROM future JOIN winners USING (store_id, item_id, model)
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {valid_days_cte(42)},
origins AS (
    SELECT store_id, item_id, avg(weekly_change) OVER (in_time ROWS UNBOUNDED PRECEDING) AS s,
        list(volume::DOUBLE) OVER (in_time ROWS BETWEEN 13 PRECEDING AND 14 FOLLOWING) AS frame
    FROM (
        SELECT *, abs(volume::DOUBLE - lag(volume, 7) OVER (PARTITION BY store_id, item_id ORDER BY t)) AS weekly_change
        FROM days
    )
    WINDOW in_time AS (PARTITION BY store_id, item_id ORDER BY t)
    QUALIFY t + 1 BETWEEN 28 AND n - 14
),
scored AS (
    SELECT store_id, item_id, s, unnest(['TrivialIdentity', 'SeasonalNaive']) AS model, unnest([
        list_avg([abs(frame[15 + k] - frame[1 + k]) FOR k IN range(14)]),
        list_avg([abs(frame[15 + k] - frame[8 + k % 7]) FOR k IN range(14)])
    ]) AS mae
    FROM origins
)
SELECT store_id, item_id, model, count(*) AS window_count, avg(mae) AS mean_mae, max(mae) AS worst_mae,
    avg(mae / nullif(s, 0)) AS mean_mase
FROM scored
GROUP BY ALL
"""

WEEKLY_ERRORS = f"""
WITH {valid_days_cte(28)}, {TARGET_VALUES}
SELECT market, target_column,
    y - lag(y, 7) OVER (PARTITION BY store_id, item_id, target_column ORDER BY t) AS error_value
FROM targets
QUALIFY error_value IS NOT NULL
"""
