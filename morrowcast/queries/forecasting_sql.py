"""DuckDB reference SQL for the queries in ``forecasting``."""

from morrowcast.queries.datasets_sql import (
    CURRENT_RECORDS,
    baseline_backtest,
    baseline_future,
    valid_days_cte,
)

_BY_MARKET = "market, store_id, item_id"
_BEST_MODEL_EXPR = """if(
    avg(abs(y - f) / nullif(s, 0)) FILTER (model = 'TrivialIdentity')
        < avg(abs(y - f) / nullif(s, 0)) FILTER (model = 'SeasonalNaive'),
    'TrivialIdentity', 'SeasonalNaive'
)"""
_FORECAST_ROWS = """
SELECT obs_day, store_id, item_id, NULL::INT AS volume, NULL::DOUBLE AS revenue,
    future.volume AS forecast_lower_volume, future.volume AS forecast_volume, future.volume AS forecast_upper_volume,
    future.revenue AS forecast_lower_revenue, future.revenue AS forecast_revenue,
    future.revenue AS forecast_upper_revenue, model, 'forecast' AS row_origin
FROM future"""
_HISTORY_ROWS = "SELECT obs_day, store_id, item_id, volume, revenue, 'history' AS row_origin FROM days"

PREDICT_BEST_MODEL = f"""
WITH {valid_days_cte(42)}, {baseline_backtest()}, {baseline_future()}
{_FORECAST_ROWS} WHERE model = (SELECT {_BEST_MODEL_EXPR} FROM pairs)
UNION ALL BY NAME
{_HISTORY_ROWS}
"""

PREDICT_ALL_MODELS = f"""
WITH {valid_days_cte(42)}, {baseline_future()}
{_FORECAST_ROWS}
UNION ALL BY NAME
{_HISTORY_ROWS} WHERE t >= n - 28
"""

PREDICT_CHOSEN_SESSION = f"""
WITH {valid_days_cte(42)}, {baseline_future()}
SELECT obs_day, store_id, item_id,
    volume AS forecast_lower_volume, volume AS forecast_volume, volume AS forecast_upper_volume, model
FROM future
WHERE model = 'SeasonalNaive' AND ahead < 10
"""

PREDICT_NEW_HISTORY = f"""
WITH {valid_days_cte(42)}, {valid_days_cte(28, source="fresh_demand", name="fresh")}, {baseline_future(source="fresh")}
SELECT obs_day, store_id, item_id, volume AS forecast_volume, revenue AS forecast_revenue, model
FROM future SEMI JOIN days_sound USING (store_id, item_id)
WHERE model = 'SeasonalNaive'
"""

PREDICT_PARTITIONED = f"""
WITH {valid_days_cte(42, keys=_BY_MARKET)}, {baseline_backtest(keys=_BY_MARKET)}, {baseline_future(_BY_MARKET)},
winners AS (SELECT market, {_BEST_MODEL_EXPR} AS winner FROM pairs GROUP BY market)
SELECT market, obs_day, store_id, item_id, volume AS forecast_volume, revenue AS forecast_revenue, model
FROM future JOIN winners USING (market)
WHERE model = winner
"""

RERUN_ONE_PARTITION = f"""
WITH {valid_days_cte(42, keys=_BY_MARKET)}, {baseline_future(_BY_MARKET)}
SELECT market, obs_day, store_id, item_id, if(model = 'SeasonalNaive', volume, volumes[ahead + 5]) AS forecast_volume,
    model
FROM future
WHERE if(market = (SELECT min(market) FROM ends), model = 'TrivialIdentity' AND ahead < 10, model = 'SeasonalNaive')
"""

PREDICT_FROM_BUCKETS = f"""
WITH {valid_days_cte(42)},
smoothed AS (
    SELECT store_id, item_id, last_day, list(usual ORDER BY t)[-7:] AS pattern,
        list_reduce(list([volume - usual, 0] ORDER BY t), lambda own, x: [
            own[1] + own[2] + 0.1 * (x[1] - own[1] - own[2]), own[2] + 0.1 * 0.01 * (x[1] - own[1] - own[2])
        ]) AS final
    FROM (SELECT *, avg(volume) OVER (PARTITION BY store_id, item_id, t % 7) AS usual FROM days)
    GROUP BY store_id, item_id, last_day
)
SELECT last_day + ahead::INT + 1 AS obs_day, store_id, item_id,
    final[1] + (ahead + 1) * final[2] + pattern[1 + ahead % 7] AS forecast_volume
FROM (SELECT *, unnest(range(14)) AS ahead FROM smoothed)
"""

RETRAIN_DRIFTED_STORES = f"""
WITH {valid_days_cte(42)}, {CURRENT_RECORDS},
appended AS (
    SELECT store_id, item_id, obs_day, volume, revenue, n
    FROM current_records JOIN days_sound USING (store_id, item_id)
    WHERE obs_day > last_day AND volume IS NOT NULL AND isfinite(revenue)
    QUALIFY obs_day - last_day = row_number() OVER (PARTITION BY store_id, item_id ORDER BY obs_day)
),
extended AS (
    SELECT store_id, item_id, n, max(obs_day) AS last_day,
        list(volume::DOUBLE ORDER BY obs_day) AS volumes, list(revenue ORDER BY obs_day) AS revenues
    FROM (SELECT store_id, item_id, obs_day, volume, revenue, n FROM days UNION ALL FROM appended)
    GROUP BY store_id, item_id, n
),
tests AS (
    SELECT store_id, y, unnest(['first', 'live', 'second']) AS test, unnest([n - 14, n, len(y) - 14]) AS known
    FROM (SELECT store_id, n, unnest([volumes, revenues]) AS y FROM extended)
),
errors AS (
    SELECT store_id, test,
        nullif(list_avg(list_transform(range(8, known + 1), lambda t: abs(y[t] - y[t - 7]))), 0) AS s,
        list_avg(list_transform(range(14), lambda k: abs(y[known + k + 1] - y[known + k - 13]))) AS by_identity,
        list_avg(list_transform(range(14), lambda k: abs(y[known + k + 1] - y[known + k % 7 - 6]))) AS by_season
    FROM tests
    WHERE known + 14 <= len(y)
),
scores AS (
    SELECT store_id, test, avg(by_identity / s) AS identity_mase, avg(by_season / s) AS season_mase,
        coalesce(identity_mase < season_mase - 1e-9, false) AS identity_wins
    FROM errors
    GROUP BY store_id, test
),
stores AS (
    SELECT a.store_id, if(a.identity_wins, live.identity_mase, live.season_mase) AS live_mase,
        coalesce(live_mase > least(a.identity_mase, a.season_mase) + 1e-9, false) AS drifted,
        if(drifted, b.identity_wins, a.identity_wins) AS repeats_horizon
    FROM scores AS a
        JOIN scores AS b ON a.store_id = b.store_id AND a.test = 'first' AND b.test = 'second'
        LEFT JOIN scores AS live ON a.store_id = live.store_id AND live.test = 'live'
)
SELECT store_id, item_id, last_day + ahead::INT + 1 AS obs_day, live_mase, if(drifted, 2, 1) AS run_number,
    if(repeats_horizon, 'TrivialIdentity', 'SeasonalNaive') AS model,
    volumes[if(repeats_horizon, ahead - 14, ahead % 7 - 7)] AS forecast_volume,
    revenues[if(repeats_horizon, ahead - 14, ahead % 7 - 7)] AS forecast_revenue
FROM (SELECT *, unnest(range(14)) AS ahead FROM extended) JOIN stores USING (store_id)
"""
