"""DuckDB SQL equivalents of the queries in ``training``."""

from morrowcast.queries.datasets_sql import (
    POINT_METRICS,
    baseline_backtest,
    valid_days_cte,
)

_BY_MARKET = "market, store_id, item_id"
_METRICS = (
    "mse, mase, mape, smape, 40 * mase AS msis, rmse, nd, nd AS mean_wquantileloss"
)
_SCORES = f"""
scores AS (
    SELECT target_column, store_id::TEXT AS store_id, item_id::TEXT AS item_id, model, cut, {POINT_METRICS},
        sum(abs(y - f)) AS missed, sum(abs(y)) AS observed
    FROM pairs
    GROUP BY ALL
),
overall AS (
    SELECT '__aggregated__' AS target_column, '__aggregated__' AS store_id, '__aggregated__' AS item_id, model, cut,
        avg(mse) AS mse, avg(mase) AS mase, avg(mape) AS mape, avg(smape) AS smape, sqrt(avg(mse)) AS rmse,
        sum(missed) / nullif(sum(observed), 0) AS nd
    FROM scores
    GROUP BY model, cut
),
all_scores AS (SELECT * FROM scores UNION ALL BY NAME SELECT * FROM overall)"""

TRAIN_EVALUATE_BASELINES = f"""
WITH {valid_days_cte(42)}, {baseline_backtest()}, {_SCORES}
SELECT target_column, store_id, item_id, model, {_METRICS} FROM all_scores
"""

TRAIN_EVALUATE_CROSS_VALIDATION = f"""
WITH {valid_days_cte(56)}, {baseline_backtest("[28, 21, 14]")}, {_SCORES},
averaged AS (
    SELECT target_column, store_id, item_id, model,
        avg(mse) AS mse, avg(mase) AS mase, avg(mape) AS mape, avg(smape) AS smape, avg(rmse) AS rmse, avg(nd) AS nd
    FROM all_scores
    GROUP BY ALL
)
SELECT target_column, store_id, item_id, model, '__aggregated__' AS rolling_windows_index, {_METRICS} FROM averaged
UNION ALL
SELECT target_column, store_id, item_id, model, ((28 - cut) // 7)::TEXT, {_METRICS} FROM scores
"""

TRAIN_EVALUATE_FORECAST_TABLE = f"""
WITH {valid_days_cte(56)}, {baseline_backtest("[28, 21, 14]")},
wide AS (
    SELECT store_id, item_id, obs_day, (28 - cut) // 7 AS rolling_windows_index,
        max(f) FILTER (model = 'TrivialIdentity' AND target_column = 'volume') AS trivial_identity_volume,
        max(f) FILTER (model = 'TrivialIdentity' AND target_column = 'revenue') AS trivial_identity_revenue,
        max(f) FILTER (model = 'SeasonalNaive' AND target_column = 'volume') AS seasonal_naive_volume,
        max(f) FILTER (model = 'SeasonalNaive' AND target_column = 'revenue') AS seasonal_naive_revenue
    FROM pairs
    GROUP BY ALL
)
SELECT obs_day, store_id, item_id, market, volume, revenue, price, is_promo, is_holiday,
    trivial_identity_volume, trivial_identity_revenue, seasonal_naive_volume, seasonal_naive_revenue,
    if(rolling_windows_index IS NULL, 'train', 'evaluation') AS row_origin, rolling_windows_index
FROM days LEFT JOIN wide USING (store_id, item_id, obs_day)
"""

TRAIN_EVALUATE_PARTITIONED = f"""
WITH {valid_days_cte(42, keys=_BY_MARKET)}, {baseline_backtest(keys=_BY_MARKET)}
SELECT market, model, count(DISTINCT (store_id, item_id)) AS series_count, avg((y - f) ^ 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(y - f) / nullif(s, 0)) AS mase, sum(abs(y - f)) / nullif(sum(abs(y)), 0) AS nd
FROM pairs
GROUP BY market, model
"""

TRAIN_EVALUATE_SINGLE_SERIES = f"""
WITH totals AS (
    SELECT date_trunc('minute', read_at) AS clock, sum(load_kw) AS y
    FROM (SELECT DISTINCT reading_id, read_at, load_kw FROM meter_readings)
    WHERE read_at IS NOT NULL AND isfinite(load_kw)
    GROUP BY ALL
),
grid AS (
    SELECT unnest(generate_series(greatest(min(clock), max(clock) - INTERVAL 9999 MINUTE), max(clock),
        INTERVAL 1 MINUTE))
        AS clock
    FROM totals
),
minutes AS (
    SELECT coalesce(y, 0) AS y, count(*) OVER () - 90 AS train_length,
        row_number() OVER (ORDER BY clock) - 1 - train_length AS ahead
    FROM grid LEFT JOIN totals USING (clock)
),
lagged AS (
    SELECT *, lag(y, 90) OVER in_time AS horizon_before, lag(y, 60) OVER in_time AS season_before,
        lag(y, 120) OVER in_time AS two_seasons_before
    FROM minutes
    WINDOW in_time AS (ORDER BY ahead)
),
pairs AS (
    SELECT train_length, y, (SELECT avg(abs(y - season_before)) FROM lagged WHERE ahead < 0) AS s,
        unnest(['TrivialIdentity', 'SeasonalNaive']) AS model,
        unnest([horizon_before, if(ahead < 60, season_before, two_seasons_before)]) AS f
    FROM lagged
    WHERE ahead >= 0 AND train_length >= 180
)
SELECT 'load_kw' AS target_column, model, train_length, {POINT_METRICS} FROM pairs GROUP BY model, train_length
"""

TRAIN_RESUME_AFTER_STOP = f"""
WITH {valid_days_cte(42)}, {baseline_backtest()}
SELECT store_id, item_id, target_column, model, avg((y - f) ^ 2) AS mse, sum(abs(y - f)) / nullif(sum(abs(y)), 0) AS nd
FROM pairs
GROUP BY ALL
"""

MODEL_PARAMS_REPORT = f"""
WITH {valid_days_cte(42, keys=_BY_MARKET)},
sizes AS (
    SELECT market, 2 * count(*) AS timeseries_number, round_even(avg(n - 14), 0)::BIGINT AS timeseries_average_length,
        (2 * sum(ceil((n - 14) / 14)))::BIGINT AS window_count,
        greatest(ceil(window_count / 32), 50)::BIGINT AS num_batches_per_epoch
    FROM days_sound
    GROUP BY market
)
SELECT *, printf(
    '{{"model_name":"FeedForward","frequency":"D","prediction_length":14,"use_external_features":false,'
    || '"timeseries_number":%d,"timeseries_average_length":%d,"epoch":10,"batch_size":32,"num_batches_per_epoch":%d}}',
    timeseries_number, timeseries_average_length, num_batches_per_epoch
) AS model_params
FROM sizes
"""

TRAIN_EVALUATE_LONG_SERIES = """
WITH numbered AS (
    SELECT meter_id, load_kw AS y, row_number() OVER in_order - 1 AS t, lag(load_kw, 24) OVER in_order AS earlier,
        count(*) OVER (PARTITION BY meter_id) AS n
    FROM (SELECT DISTINCT reading_id, meter_id, read_at, load_kw FROM meter_readings)
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND isfinite(load_kw)
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY read_at, reading_id)
),
windowed AS (
    SELECT *, avg(y) FILTER (t < train_length) OVER (PARTITION BY meter_id, w, t % 24) AS usual
    FROM (SELECT *, n - 24 + 6 * w AS train_length FROM (SELECT *, unnest([0, 1, 2]) AS w FROM numbered WHERE n >= 72))
),
trained AS (
    SELECT meter_id, w, avg(abs(y - earlier)) AS s,
        list_reduce(list([y - usual, 0, 0] ORDER BY t), lambda own, x: [
            own[1] + own[2] + 0.2 * (x[1] - own[1] - own[2]),
            own[2] + 0.2 * 0.05 * (x[1] - own[1] - own[2]),
            own[3] + (x[1] - own[1] - own[2]) ^ 2
        ]) AS smoothed
    FROM windowed
    WHERE t < train_length
    GROUP BY meter_id, w
),
pairs AS (
    SELECT meter_id, w, train_length, s, y, unnest(['SeasonalNaive', 'SeasonalSmoothing']) AS model,
        unnest([earlier, smoothed[1] + (t - train_length + 1) * smoothed[2] + usual]) AS f,
        unnest([NULL, smoothed]) AS own
    FROM windowed JOIN trained USING (meter_id, w)
    WHERE t - train_length BETWEEN 0 AND 11
)
SELECT meter_id, model, w AS rolling_windows_index, train_length, sqrt(avg((y - f) ^ 2)) AS rmse,
    avg(abs(y - f)) / nullif(s, 0) AS mase, own[1] AS final_level, own[2] AS final_slope, own[3] AS sse
FROM pairs
GROUP BY meter_id, model, w, train_length, s, own
"""
