"""Queries for each training job mode. Each one persists a training session and returns a stored report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from morrowcast.errors import EmptyInputError
from morrowcast.functions.quantiles import BOUND_NAMES, interval_levels
from morrowcast.functions.sql import aliased, literal, struct_of
from morrowcast.models import (
    BASELINES,
    MODELS,
    FeedForward,
    Model,
    SeasonalNaive,
    SeasonalSmoothing,
)
from morrowcast.operators import catalog
from morrowcast.operators.frames import derive, stack, summarise, where_equal
from morrowcast.operators.metrics import METRICS
from morrowcast.operators.resample import fill_with_zeros, resample
from morrowcast.operators.selection import IS_OVERALL
from morrowcast.operators.series import RECORD_KEY, unpack_series
from morrowcast.operators.validation import TOO_SHORT_FOR_MODEL
from morrowcast.operators.windows import WINDOW_COLUMN
from morrowcast.plans.backtest import backtest_points
from morrowcast.plans.reports import (
    model_description,
    model_params,
    training_size_aggregates,
)
from morrowcast.plans.session import Session
from morrowcast.plans.training import TrainingJob, TrainingResult, train_evaluate
from morrowcast.queries.datasets import (
    DEMAND,
    DEMAND_BY_MARKET,
    DEMAND_WITH_FEATURES,
    FEATURES,
    HORIZON,
    IDS,
    OBS_DAY,
    READINGS,
    READINGS_PER_BLOCK,
    READINGS_PER_SEASON,
    SPLIT,
    WEEK,
    demand_series,
    numbered_readings,
    table,
    valid_readings,
)
from morrowcast.queries.holdout import BOUNDS
from morrowcast.runtime import checkpoint, run_concurrently, work_folder
from morrowcast.settings import ModelChoice, TrainingSettings
from morrowcast.sources.listing import list_model_folder
from morrowcast.sources.sessions import new_session_name
from morrowcast.spec import SeriesSpec

_SERIES_AND_MODEL = ("target_column", *IDS, "model")
_POINT_METRICS = ("mse", "mase", "mape", "smape", "rmse", "nd")
# Model options in raw string form, as they would come from a form or config file.
_CUSTOM_MODELS = {
    "AutoARIMA": {"max_D": "3", "seasonal_test_args": "{'max_lag': 2}"},
    "SeasonalTrend": {"model": "ARIMA", "model_kwargs": {"order": "(2, 1, 1)"}},
}
_TUNED_NETWORKS = {
    "DeepAR": {"epochs": "10", "dropout_rate": "0.3", "cell_type": "gru"},
    "Transformer": {"epochs": "10", "model_dim": "16"},
    "MQ-CNN": {"epochs": "10", "quantiles": "[0.025, 0.5, 0.975]"},
    "TrivialIdentity": {"num_samples": "100"},
}
_LONG_GROWTH_REPORT_SCHEMA = (
    "meter_id bigint, train_length bigint, alpha double, beta double, damping double, final_level double, "
    "growth_rate double, rmse double, mase double, msis double, reason string"
)
_LONG_ARIMA_REPORT_SCHEMA = (
    "meter_id bigint, model string, train_length bigint, arima_orders array<int>, sse double, criterion double, "
    "converged boolean, rmse double, mase double, msis double"
)
_LONG_STATISTICAL_REPORT_SCHEMA = "meter_id bigint, model string, train_length bigint, rmse double, mase double, msis double"
_CUSTOM_REPORT_SCHEMA = (
    "account string, frequency string, model string, truncated_count bigint, accepted boolean, "
    "arima_orders array<int>, forecasts array<double>, mase double, model_params string"
)
_LONG_SERIES_REPORT_SCHEMA = (
    "meter_id bigint, model string, rolling_windows_index int, train_length bigint, rmse double, mase double, "
    "final_level double, final_slope double, sse double"
)


def _train(
    history_df: DataFrame, settings: TrainingSettings, *reports: str
) -> TrainingResult:
    """Run the training job in a new directory and write the given reports: ``metrics``, ``evaluation`` or both.

    There are only a few markets, so each one gets its own partition directories.
    """
    output_dir = work_folder(history_df.sparkSession, "training")
    report_paths = {f"{report}_path": f"{output_dir}/{report}" for report in reports}
    input_df = (
        history_df
        if "evaluation" in reports
        else history_df.select(*settings.spec.columns)
    )
    return train_evaluate(
        input_df, settings, f"{output_dir}/models", **report_paths, layout="folders"
    )


def _compare_models(
    spark: SparkSession, sf_dir: str, settings: TrainingSettings
) -> DataFrame:
    result = _train(
        table(spark, sf_dir, "store_demand"), settings, "metrics", "evaluation"
    )
    return result.metrics.select(*_SERIES_AND_MODEL, "point_count", *METRICS)


def _model_param_expr(field: str) -> str:
    return f"bigint(get_json_object(model_params, '$.{field}'))"


def train_evaluate_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both baselines on the last 14 days of each series and return per-series and overall metrics."""
    result = _train(
        table(spark, sf_dir, "store_demand"),
        TrainingSettings(DEMAND, HORIZON, BASELINES),
        "metrics",
    )
    return result.metrics.select(*_SERIES_AND_MODEL, *METRICS)


def train_evaluate_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both baselines on three overlapping windows and return per-window, per-series and overall metrics."""
    settings = TrainingSettings(DEMAND, HORIZON, BASELINES, windows=3, window_spacing=7)
    result = _train(table(spark, sf_dir, "store_demand"), settings, "metrics")
    return result.metrics.select(*_SERIES_AND_MODEL, WINDOW_COLUMN, *METRICS)


def train_evaluate_forecast_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history with each baseline's cross-validation forecasts alongside the actual values."""
    settings = TrainingSettings(DEMAND, HORIZON, BASELINES, windows=3)
    evaluation_df = _train(
        table(spark, sf_dir, "store_demand"), settings, "evaluation"
    ).evaluation
    forecast_cols = [
        f"{model.column_prefix}_{target}"
        for model in BASELINES
        for target in DEMAND.targets
    ]
    return evaluation_df.selectExpr(
        "obs_time AS obs_day",
        *IDS,
        "market",
        *DEMAND.targets,
        *FEATURES,
        *forecast_cols,
        "row_origin",
        WINDOW_COLUMN,
    )


def train_evaluate_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train one session per market and return the overall metrics for each."""
    settings = TrainingSettings(DEMAND_BY_MARKET, HORIZON, BASELINES)
    overall_df = _train(
        table(spark, sf_dir, "store_demand"), settings, "metrics"
    ).metrics.filter(IS_OVERALL)
    series_count_expr = f"{_model_param_expr('timeseries_number')} DIV {len(DEMAND.targets)} AS series_count"
    return overall_df.selectExpr(
        "market", "model", series_count_expr, "mse", "rmse", "mase", "nd"
    )


def train_evaluate_single_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both baselines on the total per-minute load of all meters, truncated to the last 10,000 minutes."""
    spec = SeriesSpec("read_at", "min", targets="load_kw", max_length=10_000)
    totals_df = resample(
        valid_readings(spark, sf_dir, spec), spec, {"load_kw": "sum(load_kw)"}
    )
    history_df = unpack_series(fill_with_zeros(totals_df, spec), spec)
    try:
        metrics_df = _train(
            history_df,
            TrainingSettings(spec, 90, BASELINES, season_length=60),
            "metrics",
        ).metrics
    except EmptyInputError:
        metric_ddl = ", ".join(f"{name} double" for name in _POINT_METRICS)
        metrics_df = spark.createDataFrame(
            [], f"target_column string, model string, model_params string, {metric_ddl}"
        )
    train_length_expr = (
        f"{_model_param_expr('timeseries_average_length')} AS train_length"
    )
    return metrics_df.selectExpr(
        "target_column", "model", train_length_expr, *_POINT_METRICS
    )


def _train_on_readings(
    spark: SparkSession, sf_dir: str, models: ModelChoice, windows: int
) -> Session:
    settings = TrainingSettings(
        READINGS,
        12,
        models,
        READINGS_PER_SEASON,
        windows,
        block_length=READINGS_PER_BLOCK,
    )
    return _train(numbered_readings(spark, sf_dir), settings).session


def train_evaluate_long_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate a baseline and a smoothing model on each meter's full history, processed in blocks.

    Each reading counts as one time step, regardless of elapsed time. Smoothing rows include the final model state.
    """
    smoothing = SeasonalSmoothing(0.2, 0.05)
    try:
        session = _train_on_readings(
            spark, sf_dir, [SeasonalNaive(), smoothing], windows=3
        )
    except EmptyInputError:
        return spark.createDataFrame([], _LONG_SERIES_REPORT_SCHEMA)
    settings = session.settings
    spec = session.settings.spec
    states_df = derive(
        session.fitted(smoothing.label, cut=None), model=literal(smoothing.label)
    )
    return (
        session.backtests()
        .join(states_df, [*RECORD_KEY, "model"], "left")
        .selectExpr(
            *spec.key_columns,
            "model",
            f"{settings.rolling_windows.index_of('cut')} AS {WINDOW_COLUMN}",
            "length AS train_length",
            *("rmse", "mase", "final_level", "final_slope", "sse"),
        )
    )


def train_evaluate_long_statistical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest SeasonalTrend and NPTS on each meter's last 12 readings, with 95% prediction intervals.

    Uses each meter's full history, processed in blocks.
    """
    try:
        session = _train_on_readings(
            spark, sf_dir, ["SeasonalTrend", "NPTS"], windows=1
        )
    except EmptyInputError:
        return spark.createDataFrame([], _LONG_STATISTICAL_REPORT_SCHEMA)
    return session.backtests().selectExpr(
        "series.meter_id", "model", "length AS train_length", "rmse", "mase", "msis"
    )


def train_evaluate_long_arima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest ARIMA, with and without STL decomposition, on each meter's last 12 readings.

    The order search runs over the full history in blocks. Each row has the selected orders, fit statistics and metrics.
    """
    models = {"AutoARIMA": {"seasonal": False}, "SeasonalTrend": {"model": "ARIMA"}}
    try:
        session = _train_on_readings(spark, sf_dir, models, windows=1)
    except EmptyInputError:
        return spark.createDataFrame([], _LONG_ARIMA_REPORT_SCHEMA)
    fitted_df = stack(
        derive(session.fitted(label, cut=None), model=literal(label))
        for label in models
    )
    return (
        session.backtests()
        .join(fitted_df, [*RECORD_KEY, "model"])
        .selectExpr(
            *("series.meter_id", "model", "length AS train_length"),
            *("arima_orders", "sse", "criterion", "converged", "rmse", "mase", "msis"),
        )
    )


def train_evaluate_long_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest robust STL with a damped multiplicative trend on the last 12 readings of each meter's full history.

    Robust STL keeps outliers from distorting the seasonal component. Rejected meters, such as those whose
    seasonally adjusted load is not strictly positive, only have a ``reason``.
    """
    options = {"robust": True, "model_kwargs": {"trend": "mul", "damped_trend": True}}
    try:
        session = _train_on_readings(
            spark, sf_dir, {"SeasonalTrend": options}, windows=1
        )
    except EmptyInputError:
        return spark.createDataFrame([], _LONG_GROWTH_REPORT_SCHEMA)
    scored_df = (
        session.backtests()
        .join(session.fitted("SeasonalTrend", cut=None), RECORD_KEY)
        .selectExpr(
            *(
                "series.meter_id",
                "length AS train_length",
                "alpha",
                "beta",
                "damping",
                "final_level",
            ),
            *("final_slope - 1 AS growth_rate", "rmse", "mase", "msis"),
        )
    )
    return stack([scored_df, session.rejected().select("meter_id", "reason")])


def train_evaluate_quick(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the default models: the baselines and a feed-forward network trained across all series."""
    return _compare_models(spark, sf_dir, TrainingSettings(DEMAND, HORIZON))


def train_evaluate_high_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the default models plus two networks that use price, promotion and holiday features."""
    return _compare_models(
        spark,
        sf_dir,
        TrainingSettings(DEMAND_WITH_FEATURES, HORIZON, "high_performance"),
    )


def train_evaluate_statistical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the three statistical models that are fitted per series and target, each with its own options."""
    models = {
        "AutoARIMA": {"seasonal": True},
        "SeasonalTrend": {"model": "ETSModel"},
        "NPTS": {"use_seasonal_model": True},
    }
    return _compare_models(spark, sf_dir, TrainingSettings(DEMAND, HORIZON, models))


def _account_backtest_results(session: Session, model: Model) -> DataFrame:
    """Return a model's backtest for each valid account, with null results for accounts too short for its season."""
    backtest_df = where_equal(session.backtests(), {"model": model.label})
    sizes_df = summarise(
        backtest_df, [], **training_size_aggregates(session.settings.horizon)
    )
    arima_orders_df = session.fitted(model.label, cut=session.settings.horizon).select(
        "series", "arima_orders"
    )
    accounts_df = session.all_series().filter(
        f"reason IS NULL OR reason = {literal(TOO_SHORT_FOR_MODEL)}"
    )
    results_df = accounts_df.join(
        backtest_df.join(arima_orders_df, "series"), "series", "left"
    ).selectExpr(
        "series.account AS account",
        f"{literal(session.settings.spec.frequency.code)} AS frequency",
        f"{literal(model.label)} AS model",
        "truncated_count",
        "reason IS NULL AS accepted",
        "arima_orders",
        "median AS forecasts",
        "mase",
    )
    return results_df.withColumn(
        "model_params",
        sizes_df.selectExpr(model_params(model, session.settings)).scalar(),
    )


def train_evaluate_customized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate two customised models on monthly and quarterly accounts, returning acceptance status and results."""

    def evaluate_frequency(frequency: str) -> DataFrame:
        settings = TrainingSettings(
            SeriesSpec("reported_at", frequency, "amount", "account"), 4, _CUSTOM_MODELS
        )
        reports_df = where_equal(
            table(spark, sf_dir, "period_reports"), {"frequency": frequency}
        )
        try:
            session = _train(reports_df, settings, "metrics", "evaluation").session
        except EmptyInputError:
            return spark.createDataFrame([], _CUSTOM_REPORT_SCHEMA)
        return stack(
            _account_backtest_results(session, model) for model in settings.models
        )

    return stack(
        run_concurrently(
            spark, [partial(evaluate_frequency, "M"), partial(evaluate_frequency, "3M")]
        )
    )


def train_evaluate_tuned_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each holdout value with its 95% prediction interval for three networks and a baseline with custom options.

    The market is passed through in a ``labels`` map column that the settings do not reference, then read back from
    the evaluation table.
    """
    spec = DEMAND_WITH_FEATURES
    history_df = table(spark, sf_dir, "store_demand").selectExpr(
        *spec.columns, "map('market', market) AS labels"
    )
    settings = TrainingSettings(spec, HORIZON, _TUNED_NETWORKS)
    result = _train(history_df, settings, "metrics", "evaluation")

    def get_prediction_intervals(label: str) -> DataFrame:
        points_df = backtest_points(
            result.session.backtest_forecasts(label, interval_levels()), settings.task
        )
        return points_df.selectExpr(
            *spec.key_columns,
            "target_name",
            f"{literal(label)} AS model",
            OBS_DAY,
            "actual",
            *BOUNDS,
        )

    holdout_df = result.evaluation.filter("row_origin = 'evaluation'")
    markets_df = holdout_df.selectExpr(*IDS, "obs_time AS obs_day", "labels.market")
    forecasts_df = stack(map(get_prediction_intervals, settings.labels))
    return forecasts_df.join(markets_df, [*IDS, "obs_day"]).select(
        *IDS, "target_name", "model", "obs_day", "market", "actual", *BOUND_NAMES
    )


def train_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a training session after its first model, resume it in a second job and return its metrics."""
    history_df = table(spark, sf_dir, "store_demand").select(*DEMAND.columns)
    settings = TrainingSettings(DEMAND, HORIZON, BASELINES)
    model_dir = work_folder(spark, "models")
    interrupted_job = TrainingJob(history_df, settings, model_dir)
    incomplete_session = interrupted_job.prepare()
    interrupted_job.train(incomplete_session, settings.models[0])

    session = train_evaluate(
        history_df, settings, model_dir, session_name=incomplete_session.name
    ).session
    id_exprs = aliased({name: f"try_cast({name} AS bigint)" for name in IDS})
    return (
        session.metrics()
        .filter(f"NOT {IS_OVERALL}")
        .selectExpr(*id_exprs, "target_column", "model", "mse", "nd")
    )


def stored_session_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the trained models of completed sessions, using only the stored files.

    Creates two completed sessions and one incomplete session per market first. ``session_rank`` ranks a market's
    sessions from newest to oldest, including incomplete ones.
    """
    model_dir = work_folder(spark, "models")
    history_df = table(spark, sf_dir, "store_demand").select(*DEMAND_BY_MARKET.columns)
    two_week_settings, week_settings = (
        TrainingSettings(DEMAND_BY_MARKET, horizon, BASELINES)
        for horizon in (HORIZON, WEEK)
    )
    runs = [
        partial(
            train_evaluate,
            history_df,
            settings,
            model_dir,
            session_name=new_session_name(),
            layout="folders",
        )
        for settings in (two_week_settings, week_settings)
    ]
    run_concurrently(
        spark,
        [
            *runs,
            TrainingJob(
                history_df, week_settings, model_dir, layout="folders"
            ).train_all,
        ],
    )
    listing_df = checkpoint(list_model_folder(spark, model_dir))
    models_df = catalog.trained_models(
        listing_df, catalog.SessionLayout(), tuple(MODELS)
    )
    return models_df.join(
        catalog.session_manifests(listing_df), catalog.SESSION_KEY
    ).select(
        "partition_root",
        "session_rank",
        "model",
        "frequency",
        "prediction_length",
        "target_columns_names",
    )


def model_params_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training size and JSON model parameters of a 10-epoch feed-forward network for each market."""
    model = FeedForward(epochs=10, batch_size=32)
    fields = model_description(
        model, TrainingSettings(DEMAND_BY_MARKET, HORIZON, [model])
    )
    lengths_df = demand_series(
        spark, sf_dir, SPLIT.min_length, DEMAND_BY_MARKET
    ).selectExpr(
        "series.market AS market",
        f"explode(array_repeat(period_count - {HORIZON}, {len(DEMAND.targets)})) AS length",
    )
    params_df = derive(
        summarise(lengths_df, ["market"], **training_size_aggregates(HORIZON)), **fields
    )
    return params_df.selectExpr(
        "market",
        "timeseries_number",
        "timeseries_average_length",
        "window_count",
        "num_batches_per_epoch",
        f"to_json({struct_of(fields)}) AS model_params",
    )
