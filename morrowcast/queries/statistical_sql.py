"""DuckDB reference SQL for the non-iterative queries in ``statistical``."""

from morrowcast.queries.datasets_sql import HOURLY_LOAD, valid_days_cte

SEASONAL_STRENGTH = f"""
WITH {valid_days_cte()},
detrended AS (
    SELECT store_id, item_id, t,
        volume - avg(volume) OVER (PARTITION BY store_id, item_id ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
            AS d
    FROM days
    QUALIFY n >= 14 AND t BETWEEN 3 AND n - 4
),
measured AS (
    SELECT store_id, item_id, if(var_pop(d) < 1e-9, 0, 1 - var_pop(r) / var_pop(d)) AS strength
    FROM (SELECT *, d - avg(d) OVER (PARTITION BY store_id, item_id, t % 7) AS r FROM detrended)
    GROUP BY store_id, item_id
)
SELECT store_id, item_id, n >= 14 AS season_ok, strength, strength > 0.64 AS needs_differencing
FROM days_sound LEFT JOIN measured USING (store_id, item_id)
"""

DECOMPOSE_CLASSICAL = f"""
WITH {HOURLY_LOAD},
trended AS (
    SELECT meter_id, hour_start, mean_load,
        if(len(frame) = 25, (list_sum(frame) - (frame[1] + frame[25]) / 2) / 24, NULL) AS trend
    FROM (
        SELECT *, list(mean_load) OVER (
            PARTITION BY meter_id ORDER BY hour_start
            RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
        ) AS frame
        FROM hours
    )
),
effects AS (SELECT meter_id, hour(hour_start) AS clock, avg(mean_load - trend) AS effect FROM trended GROUP BY ALL),
pattern AS (
    SELECT meter_id, clock, if(count(effect) OVER meter = 24, effect - avg(effect) OVER meter, NULL) AS seasonal
    FROM effects
    WINDOW meter AS (PARTITION BY meter_id)
)
SELECT trended.*, seasonal, mean_load - trend - seasonal AS remainder
FROM trended JOIN pattern ON trended.meter_id = pattern.meter_id AND hour(hour_start) = clock
"""

FORECAST_AUTOREGRESSION = f"""
WITH {valid_days_cte(28)},
pairs AS (
    SELECT store_id, item_id, last_day, n, t, volume::DOUBLE AS y,
        lag(volume::DOUBLE) OVER (PARTITION BY store_id, item_id ORDER BY t) AS x
    FROM days
    QUALIFY x IS NOT NULL
),
fits AS (
    SELECT store_id, item_id, if(min(x) = max(x), 0, regr_slope(y, x)) AS phi, avg(y) - phi * avg(x) AS intercept
    FROM pairs
    GROUP BY store_id, item_id
),
ahead AS (
    SELECT store_id, item_id, last_day, intercept, phi, arg_max(y, t) AS last_y,
        sum((y - intercept - phi * x) ^ 2) / (n - 3) AS v, unnest(range(1, 15)) AS k
    FROM pairs JOIN fits USING (store_id, item_id)
    GROUP BY store_id, item_id, last_day, n, intercept, phi
),
paths AS (
    SELECT *, intercept * list_sum([phi ^ j FOR j IN range(k)]) + phi ^ k * last_y AS forecast,
        1.959964 * sqrt(v * list_sum([phi ^ (2 * j) FOR j IN range(k)])) AS width
    FROM ahead
)
SELECT store_id, item_id, last_day + k::INT AS obs_day, intercept, phi,
    forecast - width AS forecast_lower, forecast, forecast + width AS forecast_upper
FROM paths
"""

FORECAST_NPTS_SEASONAL = f"""
WITH {valid_days_cte(28)},
shares AS (
    SELECT store_id, item_id, last_day, (t + 6 * n) % 7 AS ahead, volume::DOUBLE AS y, exp(t / (n + 14)) AS weight,
        sum(weight) OVER (PARTITION BY store_id, item_id, t % 7 ORDER BY volume)
            / sum(weight) OVER (PARTITION BY store_id, item_id, t % 7) AS share
    FROM days
)
SELECT store_id, item_id, last_day + ahead::INT + unnest([1, 8]) AS obs_day,
    min(y) FILTER (share >= 0.025) AS forecast_lower, min(y) FILTER (share >= 0.5) AS forecast,
    min(y) FILTER (share >= 0.975) AS forecast_upper, sum(y * weight) / sum(weight) AS forecast_mean
FROM shares
GROUP BY store_id, item_id, last_day, ahead
"""
