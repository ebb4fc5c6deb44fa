"""The retraining job: score stored sessions on new periods and retrain the partitions that have drifted."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError
from morrowcast.functions.sql import (
    all_finite,
    all_not_null,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.blocks import own_points
from morrowcast.operators.frames import (
    derive,
    derive_once,
    stack,
    summarise,
    column_type,
    with_comments,
)
from morrowcast.operators.metrics import SCORED_LEVELS, pool_scores, score_forecasts
from morrowcast.operators.selection import DEFAULT_METRIC
from morrowcast.operators.series import series_records, unpack_series
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.validation import check_schema, require_columns, time_expr
from morrowcast.plans.forecasting import best_per_partition, records_by_winner
from morrowcast.plans.session import Session, open_sessions
from morrowcast.plans.training import train_evaluate
from morrowcast.settings import ForecastSettings
from morrowcast.sources.tables import materialise

_log = logging.getLogger(__name__)


class RetrainingResult(NamedTuple):
    """The output of a retraining job.

    ``drift`` has one row per partition with accepted series: the partition columns, the evaluated
    ``training_session``, its best ``model``, that model's ``backtest_score`` and ``live_score``, and ``is_drifted``.
    ``history`` has all trained series with the new periods appended, ready for forecasting.
    ``sessions`` lists the newly trained sessions.
    """

    drift: DataFrame
    history: DataFrame
    sessions: list[Session]


def retrain_drifted(
    feed: DataFrame,
    model_folder: str,
    version_column: str,
    metric: str = DEFAULT_METRIC,
    tolerance: float = 1e-9,
) -> RetrainingResult:
    """Append a feed to the history of each partition's latest session, and retrain where the best model has degraded.

    The feed is deduplicated by series and period, keeping the row with the highest ``version_column``. Each
    series is extended up to the first missing or incomplete period; stored periods are never updated. A
    partition's live score is computed from the series with at least a full horizon of new periods. If it exceeds
    the backtest score by more than ``tolerance``, the partition is retrained in a new session with the same
    settings. Existing sessions are not modified.
    """
    ForecastSettings(metric=metric)
    if not tolerance >= 0:
        raise SettingsError(f"'tolerance' must not be negative, but is {tolerance!r}.")
    drift_reports = []
    histories = []
    new_sessions = []
    for session in open_sessions(feed.sparkSession, model_folder):
        spec = session.settings.spec
        # Materialise to files to get a size estimate, which is later used to repartition the extended history.
        new_points = materialise(
            _get_contiguous_new_points(session, feed, version_column), "arrived"
        )
        drift = materialise(
            _detect_drift(session, new_points, metric, tolerance), "drift"
        )
        segments = stack([own_points(session.packed().stretches), new_points])
        drift_reports.append(drift.drop("run"))
        histories.append(unpack_series(segments, spec))

        drifted_count = drift.filter("is_drifted").count()
        _log.info(
            "Session %s: %d partitions have drifted.", session.name, drifted_count
        )
        if drifted_count:
            with_drift_flag = lookup_join(
                derive(segments, run=spec.run_key()),
                drift.select("run", "is_drifted"),
                ["run"],
                ["series"],
            )
            history = with_comments(
                unpack_series(with_drift_flag.filter("is_drifted"), spec),
                session.input_comments,
            )
            new_sessions.append(
                train_evaluate(history, session.settings, model_folder).session
            )
    return RetrainingResult(stack(drift_reports), stack(histories), new_sessions)


def _get_contiguous_new_points(
    session: Session, feed: DataFrame, version_column: str
) -> DataFrame:
    """Return, per trained ``series``, the feed's ``points`` that follow its last stored point without a gap."""
    spec = session.settings.spec
    stored_history = session.history()
    check_schema(feed.schema, spec.but(passthrough=()), "feed")
    require_columns(feed.schema, [version_column], "feed")
    position = spec.frequency.position(spec.frequency.align(time_expr(feed, spec)))
    step = spec.frequency.step
    source_exprs = {
        name: quote(name) if name in feed.columns else "NULL" for name in spec.values
    }
    cast_exprs = {
        name: f"cast({expr} AS {column_type(stored_history, name)})"
        for name, expr in source_exprs.items()
    }
    point_expr = f"if({all_finite(spec.measures)}, {struct_of({'_position': position, **cast_exprs})}, NULL)"
    is_valid = f"{all_not_null(spec.keys)} AND NOT {spec.frequency.is_off_grid(spec.frequency.align(time_expr(feed, spec)))}"
    deduplicated = summarise(
        feed.filter(is_valid),
        [*quote_all(spec.keys), f"{position} AS _position"],
        _point=f"max_by({point_expr}, {quote(version_column)})",
    )
    complete_points = deduplicated.filter("_point._position IS NOT NULL").selectExpr(
        f"{spec.series_key} AS series", "_point"
    )
    sorted_points_expr = "array_sort(collect_list(_point), (a, b) -> int(sign(a._position - b._position)))"
    last_positions = session.series().selectExpr(
        "series", f"{spec.frequency.position('last_time')} AS last"
    )
    new_points = derive_once(
        summarise(complete_points, ["series"], points=sorted_points_expr).join(
            last_positions, "series"
        ),
        points="filter(points, p -> p._position > last)",
    )
    contiguous_expr = (
        f"filter(points, (p, place) -> p._position = last + (place + 1) * {step})"
    )
    return (
        derive_once(new_points, points=contiguous_expr)
        .filter("size(points) > 0")
        .select("series", "points")
    )


def _detect_drift(
    session: Session, new_points: DataFrame, metric: str, tolerance: float
) -> DataFrame:
    """Flag drift by scoring each partition's best model on the first horizon of new points, as in a backtest."""
    settings = session.settings
    packed = session.packed()
    spec = settings.spec
    best_models = best_per_partition(session, metric)
    holdout = new_points.filter(f"size(points) >= {settings.horizon}")
    holdout = holdout.selectExpr(
        "series", f"slice(points, 1, {settings.horizon}) AS future_points"
    )
    when_clauses = (
        f"WHEN {literal(name)} THEN cast(future_points.{quote(name)} AS array<double>)"
        for name in spec.targets
    )
    records = series_records(
        packed.series.join(holdout, "series"), spec, "future_points"
    )
    records = packed.with_scales(
        derive(records, held_out=f"CASE target_name {' '.join(when_clauses)} END"), [0]
    )

    scores = []
    for model, model_records in records_by_winner(
        session, records.drop("future_points"), best_models
    ):
        test_records, task = model.own_view(model_records, settings.task)
        scores.append(
            score_forecasts(
                model.forecast(
                    test_records, session.fitted(model.label), task, SCORED_LEVELS
                )
            )
        )
    live_scores = pool_scores(stack(scores), ["run"]).selectExpr(
        "run", f"{metric} AS live_score"
    )
    return (
        session.folders.with_names(best_models, "run")
        .join(live_scores, "run", "left")
        .selectExpr(
            "run",
            *(f"partition.{quote(name)}" for name in spec.partitions),
            *("training_session", "model", "backtest_score", "live_score"),
            f"coalesce(live_score > backtest_score + {literal(float(tolerance))}, false) AS is_drifted",
        )
    )
