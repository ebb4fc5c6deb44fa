"""Report tables for a training session: metrics, and backtest forecasts alongside the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from morrowcast.functions.sql import aliased, literal, quote, quote_all, struct_of
from morrowcast.models import Model
from morrowcast.operators.blocks import own_points
from morrowcast.operators.frames import (
    derive,
    derive_once,
    stack,
    summarise,
    with_comments,
)
from morrowcast.operators.metrics import (
    AGGREGATED,
    METRIC_DESCRIPTIONS,
    METRICS,
    pool_scores,
    series_labels,
)
from morrowcast.operators.selection import filter_display_rows
from morrowcast.operators.series import point_columns, unpack_in_order
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.windows import WINDOW_COLUMN
from morrowcast.plans.session import Session
from morrowcast.settings import TrainingSettings
from morrowcast.sources.tables import materialise

COLUMN_DESCRIPTIONS = {
    "target_column": f"The forecast column, or {AGGREGATED} for all series together",
    "model": "The label of the model",
    "point_count": "How many forecasts were scored",
    **METRIC_DESCRIPTIONS,
    "run_time": "Seconds spent on fitting and backtesting the model",
    "model_params": "The model's settings and the size of its training data, as JSON",
    "lower_prob": "The quantile level of the lower bounds",
    "upper_prob": "The quantile level of the upper bounds",
    "confidence_interval": "The width of the interval really given, in percent",
    "is_centred": "Whether that interval leaves as much out above as below",
    "row_origin": "Whether the row was learned from or forecast",
    WINDOW_COLUMN: "The cross-validation window, counted from the oldest",
    "training_session": "The UTC time at which the training session started",
}


def training_size_aggregates(horizon: int) -> dict[str, str]:
    """Return aggregate expressions over the records' training ``length``; ``window_count`` measures it in horizons."""
    return {
        "record_count": "count(*)",
        "total_length": "sum(length)",
        "window_count": f"sum(ceil(length / {horizon}))",
    }


def model_description(model: Model, settings: TrainingSettings) -> dict[str, str]:
    """Return SQL expressions for a model's training data and duration, based on ``training_size_aggregates``."""
    return {
        "model_name": literal(model.label),
        "frequency": literal(settings.spec.frequency.code),
        "prediction_length": literal(settings.horizon),
        "use_external_features": literal(
            model.uses_features and bool(settings.spec.features)
        ),
        "timeseries_number": "record_count",
        "timeseries_average_length": "bigint(rint(total_length / record_count))",
        **model.effort("window_count"),
    }


def _options_struct(options: dict) -> str:
    def to_field_expr(value: object) -> str:
        return _options_struct(value) if isinstance(value, dict) else literal(value)

    fields = {
        name: to_field_expr(value)
        for name, value in options.items()
        if value is not None
    }
    return struct_of(fields) if fields else "struct()"


def model_params(model: Model, settings: TrainingSettings) -> str:
    """Return a SQL expression that serializes the ``model_description`` and the model's options to JSON."""
    fields = model_description(model, settings)
    if model.uses_season:
        fields["season_length"] = literal(settings.season_length)
    return f"to_json({struct_of(fields | {'model_parameters': _options_struct(model.options)})})"


def model_lookup_expr(exprs_by_label: dict[str, str]) -> str:
    """Return a CASE expression that maps the label in the ``model`` column to its value."""
    return f"CASE model {' '.join(f'WHEN {literal(label)} THEN {expr}' for label, expr in exprs_by_label.items())} END"


def _aggregate_over_windows(
    scores: DataFrame, keys: Sequence[str], /, **others: str
) -> DataFrame:
    mean_exprs = {name: f"avg({name})" for name in METRICS}
    return summarise(
        scores, keys, point_count="sum(point_count)", **mean_exprs, **others
    )


def session_metrics(session: Session) -> DataFrame:
    """Compute each model's metrics overall, per series (averaged over windows), and per series and window.

    The overall row is the mean of the per-window overall metrics. Only overall rows have a ``run_time``.
    """
    settings = session.settings
    spec = settings.spec
    windows = settings.rolling_windows
    size_aggs = training_size_aggregates(settings.horizon)
    partition_aliases = {
        name: f"_partition{index}" for index, name in enumerate(spec.partitions)
    }
    run_keys = [*partition_aliases.values(), "model"]
    scores = derive(
        session.backtests(),
        **{alias: f"series.{quote(name)}" for name, alias in partition_aliases.items()},
    )
    overall = pool_scores(scores, [*run_keys, "cut"], **size_aggs)
    per_series = [scores]
    if windows.count > 1:
        overall = _aggregate_over_windows(
            overall, run_keys, **{name: f"min({name})" for name in size_aggs}
        )
        series_means = _aggregate_over_windows(
            scores, [*run_keys, "series", "target_name"]
        )
        per_series = [
            series_means,
            derive(scores, _window=f"string({windows.index_of('cut')})"),
        ]
    overall = derive(
        overall,
        _window=literal(AGGREGATED),
        run_time=model_lookup_expr(
            {
                label: literal(session.params(label)["run_time"])
                for label in settings.labels
            }
        ),
        model_params=model_lookup_expr(
            {model.label: model_params(model, settings) for model in settings.models}
        ),
    )
    overall = materialise(overall, "overall-metrics")
    # With a single model the label is a literal, and constant folding would otherwise remove the join key.
    series_metrics = derive_once(stack(per_series), model="model")
    with_params = lookup_join(
        series_metrics,
        overall.select(*run_keys, "model_params"),
        run_keys,
        salt_by=["series"],
    )
    columns = {
        **partition_aliases,
        **series_labels("target_column", spec.identifiers),
        **{
            name: name
            for name in ("model", "point_count", *METRICS, "run_time", "model_params")
        },
        WINDOW_COLUMN: f"coalesce(_window, {literal(AGGREGATED)})",
        "training_session": literal(session.name),
    }
    return stack([overall, with_params]).selectExpr(*aliased(columns))


def metrics_table(session: Session) -> DataFrame:
    """Return a finished session's metrics in display order: overall rows, per-series means, then per-window rows."""
    spec = session.settings.spec
    has_multiple_windows = session.settings.windows > 1
    single_target = (
        spec.targets[0] if len(spec.targets) == 1 and not spec.identifiers else None
    )
    display_df = filter_display_rows(
        session.metrics(),
        f"string({literal(single_target)})",
        literal(has_multiple_windows),
    )
    sort_keys = [
        *spec.partitions,
        "display_group",
        "target_column",
        *spec.identifiers,
        "model",
        WINDOW_COLUMN,
    ]
    sorted_df = display_df.orderBy(*quote_all(sort_keys)).drop("display_group")
    return with_comments(
        sorted_df if has_multiple_windows else sorted_df.drop(WINDOW_COLUMN),
        COLUMN_DESCRIPTIONS,
    )


def _outside_windows_condition(cuts: Sequence[int], horizon: int) -> str:
    in_test_window = f"exists({literal(list(cuts))}, own -> {{age}} <= own AND {{age}} > own - {horizon})"
    return f"{{age}} > {max(cuts)} OR NOT {in_test_window}"


def evaluation_table(session: Session) -> DataFrame:
    """Return the history with each model's median backtest forecast for every held-out value.

    A period appears once per window that forecasts it, with ``row_origin`` set to ``evaluation``. All other
    periods appear once, as ``train``. Rows are sorted by series, window and descending period.
    """
    settings = session.settings
    spec = settings.spec
    windows = settings.rolling_windows
    forecast_columns = {
        f"{model.column_prefix}_{target}": (model.label, target)
        for model in settings.models
        for target in spec.targets
    }
    median_exprs = [
        f"first(median) FILTER (WHERE model = {literal(label)} AND target_name = {literal(target)})"
        for label, target in forecast_columns.values()
    ]
    forecasts = summarise(
        session.backtests(),
        ["series", "cut"],
        medians=f"array({', '.join(median_exprs)})",
    )
    series = session.series().select("series", "points")
    test_points = series.join(forecasts, "series").selectExpr(
        "series",
        f"slice(points, size(points) - cut + 1, {settings.horizon}) AS points",
        "medians",
        f"{windows.index_of('cut')} AS {WINDOW_COLUMN}",
    )
    train_points = own_points(
        session.packed().stretches,
        _outside_windows_condition(windows.cuts, settings.horizon),
    )
    extra_columns = {
        **{
            name: f"medians[{index}][point_index]"
            for index, name in enumerate(forecast_columns)
        },
        "row_origin": "if(medians IS NULL, 'train', 'evaluation')",
        WINDOW_COLUMN: WINDOW_COLUMN,
        "training_session": "training_session",
    }
    columns = [*point_columns(spec, spec.values), *aliased(extra_columns)]
    sort_keys = [*spec.identifiers, WINDOW_COLUMN]
    with_session_names = session.folders.with_names(
        stack([test_points, train_points]), spec.run_key()
    )
    unpacked_df = unpack_in_order(
        with_session_names, spec, columns, sort_keys, newest_first=True
    )
    comments = {
        name: f"Median forecast of {target} by {label}"
        for name, (label, target) in forecast_columns.items()
    }
    evaluation_df = with_comments(
        unpacked_df, COLUMN_DESCRIPTIONS | comments | session.input_comments
    )
    return evaluation_df if windows.count > 1 else evaluation_df.drop(WINDOW_COLUMN)
