"""Validate queued forecast requests against a model folder's file listing before running them.

A request has ``request_id``, ``read_partitions``, ``selection_mode``, ``performance_metric``,
``session_name``, ``model_label``, ``horizon``, ``confidence_interval`` and ``future_columns``.
Many requests share a model selection, so each distinct selection is resolved once and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions.sql import first_matching_label, literal, struct_of
from morrowcast.operators.catalog import (
    SESSION_KEY,
    SessionLayout,
    parse_manifests,
    with_sessions,
)
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.selection import (
    ALL_MODELS,
    DEFAULT_METRIC,
    LATEST_SESSION,
    best_models,
)
from morrowcast.operators.skew import lookup_join
from morrowcast.sources.sessions import MANIFEST

_IS_MANUAL = "selection_mode <=> 'manual'"
_HAS_ONE_PARTITION = "size(read_partitions) <=> 1"
_LATEST = literal(LATEST_SESSION)
_REQUESTED_SESSION = {
    "partition_root": f"if({_HAS_ONE_PARTITION}, get(read_partitions, 0), NULL)",
    "session_name": f"if({_IS_MANUAL}, session_name, {_LATEST})",
}


def _latest_session_aliases(listing: DataFrame) -> DataFrame:
    """Return each partition's latest ``training_session``, with the ``LATEST_SESSION`` alias as ``session_name``."""
    files = with_sessions(listing).filter("training_session IS NOT NULL")
    return summarise(
        files,
        ["partition_root"],
        training_session="max(training_session)",
        session_name=_LATEST,
    )


def resolve_requests(
    requests: DataFrame,
    listing: DataFrame,
    metrics: DataFrame,
    layout: SessionLayout,
    labels: Sequence[str],
) -> DataFrame:
    """Resolve each request to a ``training_session``, returning one row per ``model`` it would load.

    An unresolvable request yields one row whose ``status`` is ``bad_partition``,
    ``no_session``, ``no_best_model`` or ``no_model``.
    """
    selection_fields = _REQUESTED_SESSION | {
        "metric": f"if({_IS_MANUAL}, NULL, coalesce(performance_metric, {literal(DEFAULT_METRIC)}))",
        "label": f"if({_IS_MANUAL}, model_label, NULL)",
    }
    keyed_requests = requests.selectExpr(
        "request_id",
        f"{_HAS_ONE_PARTITION} AS has_partition",
        f"{struct_of(selection_fields)} AS wish",
    )

    session_names = (
        with_sessions(listing)
        .selectExpr(*SESSION_KEY, "training_session AS session_name")
        .distinct()
    )
    selections = keyed_requests.select("wish").distinct().select("wish", "wish.*")
    selections = selections.join(
        session_names.unionByName(_latest_session_aliases(listing)),
        list(_REQUESTED_SESSION),
    )
    selections = selections.join(
        best_models(metrics, SESSION_KEY, labels), [*SESSION_KEY, "metric"], "left"
    )

    requested_models = f"if(label = {literal(ALL_MODELS)}, {literal(list(labels))}, array(coalesce(label, best_model)))"
    model_paths = derive(
        selections.selectExpr("*", f"explode({requested_models}) AS model"),
        file_path=f"concat(training_session, '/', model, {literal('/' + layout.model)})",
    )
    model_files = listing.filter(f"endswith(file_path, {literal(layout.model)})")
    stored_models = model_files.selectExpr(
        "partition_root", "file_path", "true AS is_stored"
    )
    resolved = summarise(
        model_paths.join(stored_models, ["partition_root", "file_path"], "left"),
        [
            "wish",
            "training_session",
            "metric IS NOT NULL AND best_model IS NULL AS lacks_best",
        ],
        models="collect_set(if(is_stored, model, NULL))",
    )

    checks = {
        "bad_partition": "NOT has_partition",
        "no_session": "training_session IS NULL",
        "no_best_model": "lacks_best",
        "no_model": "size(models) = 0",
    }
    with_status = derive(
        lookup_join(keyed_requests, resolved, ["wish"], salt_by=["request_id"]),
        status=first_matching_label(checks, "ok"),
    )
    session_expr = "if(status = 'ok', training_session, NULL) AS training_session"
    return with_status.selectExpr(
        "request_id", "status", session_expr, "explode_outer(models) AS model"
    )


def _requirements_by_session_name(listing: DataFrame) -> DataFrame:
    """Return each readable manifest's request requirements, with one row per session name or alias."""
    suffix = f"/{MANIFEST}"
    files = listing.filter(f"endswith(file_path, {literal(suffix)})").selectExpr(
        "partition_root",
        f"left(file_path, length(file_path) - {len(suffix)}) AS training_session",
        "body",
    )
    features = "external_features_columns_names"
    identifiers = "coalesce(timeseries_identifiers_names, array())"
    column_names = (
        f"array_compact(concat({features}, array(time_column_name), {identifiers}))"
    )
    required_columns = f"if(size({features}) > 0, {column_names}, NULL)"
    manifests = parse_manifests(files).filter("readable")
    requirements = manifests.selectExpr(
        *SESSION_KEY, "prediction_length", f"{required_columns} AS needed_columns"
    )
    session_names = f"explode(array_compact(array(nullif(training_session, {_LATEST}), session_name)))"
    return derive(
        requirements.join(_latest_session_aliases(listing), SESSION_KEY, "left"),
        session_name=session_names,
    )


def check_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Validate requests against their session manifests, returning ``status`` and, if valid, ``effective_horizon``.

    ``features_unused`` is only a warning: the request supplies future features that the session does not use.
    """
    keyed_requests = derive(requests, **_REQUESTED_SESSION)
    joined = lookup_join(
        keyed_requests,
        _requirements_by_session_name(listing),
        list(_REQUESTED_SESSION),
        salt_by=["request_id"],
    )
    checks = {
        "no_manifest": "training_session IS NULL",
        "bad_interval": "confidence_interval NOT BETWEEN 1 AND 99",
        "bad_horizon": "horizon <> -1 AND (horizon BETWEEN 1 AND prediction_length) IS NOT TRUE",
        "features_required": "needed_columns IS NOT NULL AND future_columns IS NULL",
        "columns_missing": "size(array_except(needed_columns, future_columns)) > 0",
        "features_unused": "needed_columns IS NULL AND future_columns IS NOT NULL",
    }
    horizon = "coalesce(nullif(horizon, -1), try_cast(prediction_length AS int))"
    return derive(joined, status=first_matching_label(checks, "ok")).selectExpr(
        "request_id",
        "status",
        f"if(status IN ('ok', 'features_unused'), {horizon}, NULL) AS effective_horizon",
    )
