"""Select stored models by their metrics and prepare those metrics for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions.sql import (
    first_matching_label,
    is_in,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.metrics import AGGREGATED, METRICS
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.windows import WINDOW_COLUMN

# Sentinel values that a forecast run can use in place of a session name or model label.
LATEST_SESSION = "latest_session"
ALL_MODELS = "all_models"
DEFAULT_METRIC = "mase"

_ALL = literal(AGGREGATED)
IS_OVERALL = f"target_column = {_ALL}"


def best_models(
    metrics: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    metric_names: Sequence[str] = METRICS,
) -> DataFrame:
    """Select the model with the lowest value per session (identified by ``keys``) and ``metric`` in ``metric_names``.

    Only the overall rows are compared, or all rows if a session has none. Null and NaN are never selected,
    and ties are broken by ascending label. ``status`` is ``duplicate_model``, ``no_score``, ``unknown_model``
    (not in ``labels``) or ``ok``. ``best_model`` and ``best_value`` are null unless the status is ``ok``.
    """

    def build_best_model_expr(metric: str) -> str:
        best_model = f"min(struct(_tier, {metric} IS NULL AS unscored, {metric} AS value, model))"
        return struct_of({"metric": literal(metric), "winner": best_model})

    keys = quote_all(keys)
    min_exprs = {metric: f"min(nanvl({metric}, NULL))" for metric in metric_names}
    by_model = summarise(
        metrics,
        [*keys, f"NOT {IS_OVERALL} AS _tier", "model"],
        _rows="count(*)",
        **min_exprs,
    )
    sessions = summarise(
        by_model,
        keys,
        _repeats="min(struct(_tier, -_rows AS most)).most < -1",
        _contests=f"array({', '.join(map(build_best_model_expr, metric_names))})",
    )
    checks = {
        "duplicate_model": "_repeats",
        "no_score": "winner.unscored",
        "unknown_model": f"NOT {is_in('winner.model', labels)}",
    }
    labelled = derive(
        sessions.selectExpr(*keys, "_repeats", "inline(_contests)"),
        status=first_matching_label(checks, "ok"),
    )
    return labelled.selectExpr(
        *keys,
        "metric",
        "status",
        "if(status = 'ok', winner.model, NULL) AS best_model",
        "if(status = 'ok', winner.value, NULL) AS best_value",
    )


def filter_display_rows(
    metrics: DataFrame, only_target: str, has_windows: str
) -> DataFrame:
    """Drop redundant metric rows and add a ``display_group`` column.

    Group 1 is the overall rows, 2 is each series' mean across windows, and 3 is the individual windows.

    Args:
        only_target: An expression for the target name if the session has a single series, otherwise
            null. When set, the overall rows take that name and the other rows are dropped as redundant.
        has_windows: An expression that is true under cross-validation. When false, group 3 is
            dropped because it duplicates group 2, and the window index is null.
    """
    all_windows = f"coalesce({WINDOW_COLUMN}, {_ALL}) = {_ALL}"
    group = f"CASE WHEN {all_windows} THEN if({IS_OVERALL}, 1, 2) WHEN NOT {IS_OVERALL} THEN 3 END"
    max_group = f"CASE WHEN {only_target} IS NOT NULL THEN 1 WHEN {has_windows} THEN 3 ELSE 2 END"
    return derive(
        derive(metrics, display_group=group).filter(f"display_group <= {max_group}"),
        target_column=f"coalesce({only_target}, target_column)",
        **{
            WINDOW_COLUMN: f"if({has_windows}, coalesce({WINDOW_COLUMN}, {_ALL}), NULL)"
        },
    )


def display_sessions(
    metrics: DataFrame, keys: Sequence[str], identifiers: Sequence[str]
) -> DataFrame:
    """Apply ``filter_display_rows`` to multiple sessions, inferring its arguments from each session's rows."""
    target = f"nullif(target_column, {_ALL})"
    no_ids = " AND ".join(f"count({quote(name)}) = 0" for name in identifiers) or "true"
    has_overall = (
        f"bool_or({IS_OVERALL} AND coalesce({WINDOW_COLUMN}, {_ALL}) = {_ALL})"
    )
    session_metadata = summarise(
        metrics,
        quote_all(keys),
        _only_target=f"if({has_overall} AND {no_ids} AND min({target}) = max({target}), min({target}), NULL)",
        _has_windows=f"count_if({WINDOW_COLUMN} NOT IN ({_ALL}, '0')) > 0",
    )
    joined = lookup_join(metrics, session_metadata, keys, salt_by=metrics.columns)
    return filter_display_rows(joined, "_only_target", "_has_windows").drop(
        "_only_target", "_has_windows"
    )
