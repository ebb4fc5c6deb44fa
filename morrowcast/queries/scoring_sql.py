"""DuckDB reference SQL for the queries in ``scoring``."""

from morrowcast.queries.datasets_sql import TARGET_VALUES, valid_days_cte

_SCORED = f"""{valid_days_cte()}, {TARGET_VALUES},
changes AS (
    SELECT store_id, item_id, target_column AS target_name, obs_day AS forecast_day, y,
        abs(y - lag(y, 7) OVER (PARTITION BY store_id, item_id, target_column ORDER BY t)) AS weekly_change
    FROM targets
),
actuals AS (
    SELECT *, avg(weekly_change) OVER (
        PARTITION BY store_id, item_id, target_name ORDER BY forecast_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS change_before
    FROM changes
),
scored AS (
    SELECT store_id, item_id, target_name, model, y, list_sort(samples) AS draws, list_avg(samples) AS g,
        draws[51] AS f,
        first_value(change_before) OVER (PARTITION BY store_id, item_id, target_name, model ORDER BY forecast_day) AS s
    FROM model_samples JOIN actuals USING (store_id, item_id, target_name, forecast_day)
    WHERE len(samples) = 100 AND len([v FOR v IN samples IF isfinite(v)]) = 100
),
deciles AS (
    SELECT store_id, item_id, target_name, model, y, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS decile,
        unnest(list_select(draws, [11, 21, 31, 41, 51, 60, 70, 80, 90])) AS q
    FROM scored
)"""

SAMPLE_POINT_METRICS = f"""
WITH {_SCORED}
SELECT store_id, item_id, target_name, model, count(*) AS day_count, s AS seasonal_error,
    avg((y - g) ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(y - f)) / nullif(s, 0) AS mase,
    avg(abs(y - f) / nullif(abs(y), 0)) AS mape, avg(2 * abs(y - f) / nullif(abs(y) + abs(f), 0)) AS smape,
    sum(abs(y - f)) / nullif(sum(abs(y)), 0) AS nd
FROM scored
GROUP BY store_id, item_id, target_name, model, s
"""

SAMPLE_INTERVAL_SCORE = f"""
WITH {_SCORED}
SELECT store_id, item_id, target_name, model, count(*) AS day_count, avg(draws[98] - draws[3]) AS mean_width,
    avg((y BETWEEN draws[3] AND draws[98])::INT) AS coverage,
    (mean_width + 40 * avg(greatest(draws[3] - y, y - draws[98], 0))) / nullif(s, 0) AS msis
FROM scored
GROUP BY store_id, item_id, target_name, model, s
"""

SAMPLE_QUANTILE_LOSS = f"""
WITH {_SCORED},
losses AS (
    SELECT store_id::TEXT AS store, item_id::TEXT AS item, target_name AS target, model, count(*) // 9 AS point_count,
        sum(if(y > q, 2 * decile / 10 * (y - q), 2 * (1 - decile / 10) * (q - y))) / nullif(sum(abs(y)), 0) AS loss
    FROM deciles
    GROUP BY GROUPING SETS ((store_id, item_id, target_name, model), (model))
)
SELECT coalesce(store, '__aggregated__') AS store_id, coalesce(item, '__aggregated__') AS item_id,
    coalesce(target, '__aggregated__') AS target_name, model, point_count, loss AS mean_wquantileloss
FROM losses
"""

SAMPLE_CALIBRATION = f"""
WITH {_SCORED}
SELECT model, target_name, decile, count(*) AS point_count,
    avg((y < q)::INT) AS share_below, avg((y <= q)::INT) AS share_at_or_below
FROM deciles
GROUP BY ALL
"""

SAMPLE_QUANTILE_COLUMNS = """
WITH cleaned AS (
    SELECT *, list_sort([v FOR v IN samples IF isfinite(v)]) AS draws
    FROM model_samples
    WHERE target_name IN ('volume', 'revenue')
),
bounds AS (
    SELECT *, [draws[1 + round_even((len(draws) - 1) * fortieths / 40, 0)::INT] FOR fortieths IN [1, 20, 39]] AS q
    FROM cleaned
)
SELECT forecast_day, store_id, item_id, model,
    max(q[1]) FILTER (target_name = 'volume') AS forecast_lower_volume,
    max(q[2]) FILTER (target_name = 'volume') AS forecast_volume,
    max(q[3]) FILTER (target_name = 'volume') AS forecast_upper_volume,
    max(q[1]) FILTER (target_name = 'revenue') AS forecast_lower_revenue,
    max(q[2]) FILTER (target_name = 'revenue') AS forecast_revenue,
    max(q[3]) FILTER (target_name = 'revenue') AS forecast_upper_revenue
FROM bounds
GROUP BY ALL
"""

SNAP_QUANTILE_LEVELS = """
WITH offered AS (
    SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS place FROM model_quantiles
),
chosen AS (
    SELECT store_id, item_id, target_name, model, forecast_day,
        first(point ORDER BY round(abs(point.prob - 0.025), 9), place) AS low,
        first(point ORDER BY round(abs(point.prob - 0.5), 9), place) AS middle,
        first(point ORDER BY round(abs(point.prob - 0.975), 9), place) AS high
    FROM offered
    WHERE point.prob BETWEEN 0 AND 1 AND isfinite(point.estimate)
    GROUP BY ALL
)
SELECT * EXCLUDE (low, middle, high), low.prob AS lower_prob, middle.prob AS median_prob, high.prob AS upper_prob,
    low.estimate AS forecast_lower, middle.estimate AS forecast, high.estimate AS forecast_upper,
    round_even(100 * (high.prob - low.prob), 0)::INT AS confidence_interval,
    abs(low.prob + high.prob - 1) <= 1e-9 AS is_centred
FROM chosen
"""
