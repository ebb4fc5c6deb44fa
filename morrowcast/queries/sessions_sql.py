"""DuckDB reference SQL for the queries in ``sessions``."""

from morrowcast.queries.datasets_sql import KNOWN_LABELS

_FILES = r"""
files AS (
    SELECT *, nullif(regexp_extract(file_path, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z[^/]*)/', 1), '')
        AS training_session
    FROM model_files
),
roots AS (SELECT partition_root, max(training_session) AS latest_session FROM files GROUP BY ALL)"""

_MANIFESTS = f"""{_FILES},
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM files
    WHERE file_path LIKE '%/manifest.json'
),
manifests AS (
    SELECT partition_root, training_session, file_path, doc IS NOT NULL AS readable,
        doc ->> 'time_column_name' AS time_column_name,
        doc ->> 'frequency' AS frequency,
        (doc -> 'target_columns_names')::TEXT[] AS target_columns_names,
        (doc -> 'timeseries_identifiers_names')::TEXT[] AS timeseries_identifiers_names,
        (doc -> 'external_features_columns_names')::TEXT[] AS external_features_columns_names,
        (doc ->> 'max_timeseries_length')::BIGINT AS max_timeseries_length,
        (doc ->> 'prediction_length')::BIGINT AS prediction_length,
        if(readable, coalesce(json_array_length(doc, 'timeseries_identifiers_values'), 0), NULL)::BIGINT
            AS identifier_count
    FROM documents
)"""

_BEST_MODELS = f"""
candidates AS (
    SELECT *
    FROM session_metrics
    QUALIFY target_column = '__aggregated__'
        OR NOT bool_or(target_column = '__aggregated__') OVER (PARTITION BY partition_root, training_session)
),
contests AS (
    SELECT partition_root, training_session, metric, count(*) > count(DISTINCT model) AS repeats,
        first(model ORDER BY score, model) FILTER (NOT isnan(score)) AS leader,
        min(score) FILTER (NOT isnan(score)) AS lowest
    FROM (
        SELECT *, unnest(['mse', 'mase', 'mape', 'smape', 'msis', 'rmse', 'nd', 'mean_wquantileloss']) AS metric,
            unnest([mse, mase, mape, smape, msis, rmse, nd, mean_wquantileloss]) AS score
        FROM candidates
    )
    GROUP BY partition_root, training_session, metric
),
winners AS (
    SELECT partition_root, training_session, metric, CASE
            WHEN repeats THEN 'duplicate_model'
            WHEN leader IS NULL THEN 'no_score'
            WHEN leader NOT IN {KNOWN_LABELS} THEN 'unknown_model'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', leader, NULL) AS best_model, if(status = 'ok', lowest, NULL) AS best_value
    FROM contests
)"""

_REQUESTS = """
asked AS (
    SELECT predict_requests.*, partition_root, selection_mode IS NOT DISTINCT FROM 'manual' AS is_manual,
        if(is_manual AND session_name IS DISTINCT FROM 'latest_session', session_name, latest_session) AS wanted_session
    FROM predict_requests LEFT JOIN roots ON partition_root = if(len(read_partitions) = 1, read_partitions[1], NULL)
)"""

LATEST_SESSION = f"""
WITH {_FILES}
SELECT partition_root, count(DISTINCT training_session) AS session_count, latest_session,
    count(*) FILTER (file_path IN (
        latest_session || '/metrics.csv', latest_session || '/train_dataset.pk.gz', latest_session || '/manifest.json'
    )) = 3 AS is_complete
FROM files JOIN roots USING (partition_root)
GROUP BY partition_root, latest_session
"""

LIST_TRAINED_MODELS = f"""
WITH {_FILES},
ranked AS (
    SELECT *, split_part(file_path, '/', 2) AS model,
        dense_rank() OVER (PARTITION BY partition_root ORDER BY training_session DESC) AS session_rank
    FROM files
    WHERE training_session IS NOT NULL
)
SELECT partition_root, training_session, model, session_rank, size_bytes, EXISTS (
        SELECT 1
        FROM model_files AS other
        WHERE other.partition_root = ranked.partition_root
            AND other.file_path = ranked.training_session || '/' || ranked.model || '/params.json'
    ) AS has_params
FROM ranked
WHERE file_path = training_session || '/' || model || '/model.pk.gz' AND model IN {KNOWN_LABELS}
"""

READ_SESSION_MANIFESTS = f"""
WITH {_MANIFESTS}
SELECT * EXCLUDE (file_path) FROM manifests WHERE file_path = training_session || '/manifest.json'
"""

MANIFEST_SCHEMA_CHECK = f"""
WITH {_MANIFESTS},
roles AS (
    SELECT partition_root, training_session, unnest(['time', 'target', 'identifier', 'feature']) AS column_role,
        unnest([[time_column_name], target_columns_names, timeseries_identifiers_names,
            external_features_columns_names])
            AS column_names
    FROM manifests
    WHERE file_path = training_session || '/manifest.json'
),
named AS (SELECT DISTINCT * EXCLUDE (column_names), unnest(column_names) AS column_name FROM roles)
SELECT named.*, CASE
        WHEN column_type IS NULL THEN 'missing'
        WHEN column_role <> 'time' AND regexp_matches(column_type, 'INT$|INTEGER|DOUBLE|FLOAT|DECIMAL') THEN 'ok'
        WHEN column_role IN ('time', 'identifier') AND column_type = 'VARCHAR' THEN 'ok'
        WHEN column_role = 'time' AND regexp_matches(column_type, 'TIMESTAMP|DATE') THEN 'ok'
        ELSE 'wrong_type'
    END AS verdict
FROM named LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE fresh_demand)) USING (column_name)
WHERE column_name IS NOT NULL
"""

BEST_MODEL_PER_METRIC = f"WITH {_BEST_MODELS} SELECT * FROM winners"

METRICS_DISPLAY = """
WITH grouped AS (
    SELECT * EXCLUDE (model_params), coalesce(rolling_windows_index, '__aggregated__') AS window_label,
        nullif(target_column, '__aggregated__') AS own_target,
        if(window_label = '__aggregated__', if(own_target IS NULL, 1, 2), if(own_target IS NULL, NULL, 3))
            AS display_group
    FROM session_metrics
),
kinds AS (
    SELECT partition_root, training_session, max(own_target) AS only_target,
        min(display_group) = 1 AND count(DISTINCT own_target) = 1 AND count(item_label) = 0 AS is_single,
        bool_or(window_label NOT IN ('__aggregated__', '0')) AS has_windows
    FROM grouped
    GROUP BY partition_root, training_session
)
SELECT grouped.* EXCLUDE (window_label, own_target) REPLACE (
    if(is_single, only_target, target_column) AS target_column,
        if(has_windows, window_label, NULL) AS rolling_windows_index
)
FROM grouped JOIN kinds USING (partition_root, training_session)
WHERE display_group = 1 OR NOT is_single AND (display_group = 2 OR display_group = 3 AND has_windows)
"""

_STRING_COLUMNS = (
    "partition_root",
    "training_session",
    "target_column",
    "item_label",
    "model",
    "rolling_windows_index",
)
_NUMERIC_COLUMNS = (
    "mse",
    "mase",
    "mape",
    "smape",
    "msis",
    "rmse",
    "nd",
    "mean_wquantileloss",
    "run_time",
)

METRICS_CSV_ROUNDTRIP = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)},
    {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_COLUMNS)},
    nullif(model_params, '') AS model_params
FROM session_metrics
"""

RESOLVE_PREDICT_REQUESTS = f"""
WITH {_FILES}, {_BEST_MODELS}, {_REQUESTS},
sessions AS (SELECT DISTINCT partition_root, training_session AS wanted_session, true AS has_session FROM files),
labelled AS (
    SELECT asked.*, has_session, if(is_manual, model_label, best_model) AS wanted_model
    FROM asked
    LEFT JOIN sessions USING (partition_root, wanted_session)
    LEFT JOIN winners ON winners.partition_root = asked.partition_root
        AND winners.training_session = asked.wanted_session
        AND metric = coalesce(performance_metric, 'mase')
),
stored_models AS (
    SELECT partition_root, training_session, training_session AS wanted_session, split_part(file_path, '/', 2) AS model,
        unnest([nullif(model, 'all_models'), if(model IN {KNOWN_LABELS}, 'all_models', NULL)]) AS wanted_model
    FROM files
    WHERE file_path = training_session || '/' || split_part(file_path, '/', 2) || '/model.pk.gz'
)
SELECT request_id, CASE
        WHEN len(read_partitions) IS DISTINCT FROM 1 THEN 'bad_partition'
        WHEN has_session IS NULL THEN 'no_session'
        WHEN NOT is_manual AND labelled.wanted_model IS NULL THEN 'no_best_model'
        WHEN model IS NULL THEN 'no_model'
        ELSE 'ok'
    END AS status, training_session, model
FROM labelled LEFT JOIN stored_models USING (partition_root, wanted_session, wanted_model)
"""

CHECK_PREDICT_REQUESTS = f"""
WITH {_MANIFESTS}, {_REQUESTS}
SELECT request_id, CASE
        WHEN readable IS NOT TRUE THEN 'no_manifest'
        WHEN coalesce(confidence_interval, 95) NOT BETWEEN 1 AND 99 THEN 'bad_interval'
        WHEN horizon <> -1 AND NOT coalesce(horizon BETWEEN 1 AND prediction_length, false) THEN 'bad_horizon'
        WHEN coalesce(len(external_features_columns_names), 0) = 0
            THEN if(future_columns IS NULL, 'ok', 'features_unused')
        WHEN future_columns IS NULL THEN 'features_required'
        WHEN list_has_all(
            future_columns, list_concat(external_features_columns_names, [time_column_name],
                timeseries_identifiers_names)
        ) THEN 'ok'
        ELSE 'columns_missing'
    END AS status,
    if(status IN ('ok', 'features_unused'), if(horizon > 0, horizon, prediction_length), NULL)::INT AS effective_horizon
FROM asked
LEFT JOIN manifests ON manifests.partition_root = asked.partition_root
    AND file_path = wanted_session || '/manifest.json'
"""
