import json
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from morrowcast import (
    DataError,
    ModelError,
    SelectionError,
    SeriesSpec,
    SettingsError,
    TrainingSettings,
    open_sessions,
    train_evaluate,
)
from morrowcast.models import BASELINES, SeasonalNaive
from morrowcast.operators.frames import column_comments, derive, with_comments
from morrowcast.operators.metrics import AGGREGATED, METRICS
from morrowcast.plans.training import TrainingJob
from tests.builders import SALES, SALES_SCHEMA, day_at, day, make_df, make_sales_df
from tests.compare import read_rows_in_file_order

SHOPS = {
    "a": [1, 2, 3, 4, 5, 6, 7, 8],
    "": [1, 9, 1, 9, 2, 8, 1, 9],
    "broken": [1, None, 3],
    "short": [1, 2],
}
SETTINGS = TrainingSettings(
    SALES, horizon=2, models=BASELINES, season_length=2, windows=3, window_spacing=1
)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("run")
    history_df = with_comments(make_sales_df(spark, SHOPS), {"sold": "Units sold"})
    paths = {"metrics_path": f"{root}/metrics", "evaluation_path": f"{root}/evaluation"}
    return train_evaluate(history_df, SETTINGS, f"{root}/models", **paths), root


def test_metrics_table_lists_overall_rows_then_series_means_then_windows(run):
    result, root = run
    rows = read_rows_in_file_order(root / "metrics")
    levels = [(row["shop"] == AGGREGATED, row["rolling_windows_index"]) for row in rows]
    assert (
        levels
        == [(True, AGGREGATED)] * 2
        + [(False, AGGREGATED)] * 4
        + [(False, window) for window in "012"] * 4
    )
    assert {row["training_session"] for row in rows} == {result.session.name}
    assert set(column_comments(result.metrics)) == set(result.metrics.columns) - {
        "shop"
    }

    mean_mape, *window_mapes = (
        row["mape"]
        for row in rows
        if (row["shop"], row["model"]) == ("a", "TrivialIdentity")
    )
    assert window_mapes == pytest.approx(
        [np.mean([2 / y, 2 / (y + 1)]) for y in (5, 6, 7)]
    )
    assert mean_mape == pytest.approx(np.mean(window_mapes))
    assert rows[0]["run_time"] > 0
    assert {
        json.loads(row["model_params"])["model_name"] == row["model"] for row in rows
    } == {True}
    assert json.loads(rows[0]["model_params"]) == {
        "model_name": "SeasonalNaive",
        "frequency": "D",
        "prediction_length": 2,
        "use_external_features": False,
        "timeseries_number": 2,
        "timeseries_average_length": 4,
        "season_length": 2,
        "model_parameters": {},
    }


def test_evaluation_table_repeats_days_for_overlapping_windows(run):
    result, root = run
    rows = [
        row
        for row in read_rows_in_file_order(root / "evaluation")
        if row["shop"] == "a"
    ]
    actual = list(
        map(
            itemgetter(
                "rolling_windows_index", "sold", "trivial_identity_sold", "row_origin"
            ),
            rows,
        )
    )
    expected_evaluation = [
        (window, sold, sold - 2, "evaluation")
        for window in range(3)
        for sold in (6 + window, 5 + window)
    ]
    assert actual == expected_evaluation + [
        (None, sold, None, "train") for sold in (4, 3, 2, 1)
    ]
    assert rows[0]["day"] == day(5)
    comments = column_comments(result.evaluation)
    assert comments["sold"] == "Units sold"
    assert comments["seasonal_naive_sold"] == "Median forecast of sold by SeasonalNaive"


def test_session_folder_is_complete_and_restores_settings(spark, run):
    result, root = run
    (session_folder,) = (root / "models").iterdir()
    assert session_folder.name == result.session.name.replace(":", "-")
    entries = {
        "manifest.json",
        "settings.json",
        "metrics.csv",
        "train_dataset",
        "rejected_series",
        *SETTINGS.labels,
    }
    assert {path.name for path in session_folder.glob("[!.]*")} == entries

    (session,) = open_sessions(spark, f"{root}/models")
    assert session.settings == SETTINGS
    assert session.metrics().exceptAll(result.metrics).isEmpty()
    reasons = {row.shop: row.reason for row in result.rejected.collect()}
    assert reasons == {"broken": "missing_value", "short": "too_short"}


def test_single_series_metrics_are_keyed_by_target_without_window_column(spark, folder):
    settings = TrainingSettings(
        SeriesSpec("day", "D", "sold", max_length=6), 2, ["TrivialIdentity"]
    )
    metrics_df = train_evaluate(
        make_sales_df(spark, {"a": [50, 60, 1, 2, 3, 4, 5, 6]}), settings, folder
    ).metrics
    assert [(row.target_column, row.mse, row.mase) for row in metrics_df.collect()] == [
        ("sold", 4, 2)
    ]
    assert "rolling_windows_index" not in metrics_df.columns


def test_evaluation_table_preserves_passthrough_columns(spark, folder):
    history_df = derive(
        make_sales_df(spark, {"a": SHOPS["a"]}),
        note="if(sold > 2, array(string(sold)), NULL)",
    )
    evaluation_df = train_evaluate(
        history_df, TrainingSettings(SALES, 2, ["TrivialIdentity"]), folder
    ).evaluation
    assert (
        sorted(evaluation_df.select("sold", "note").collect())
        == history_df.select("sold", "note").collect()
    )


@pytest.mark.parametrize(
    "spec",
    [SALES, SALES.but(identifiers=(), max_length=8)],
    ids=["ordinary", "crowded"],
)
def test_evaluation_table_preserves_map_and_variant_columns(
    spark, folder, spec, monkeypatch
):
    monkeypatch.setattr("morrowcast.plans.packing.CROWDED_ROWS", 0)
    extra_columns = {
        "tags": "if(sold > 2, map('sold', sold), NULL)",
        "extra": "array(struct(parse_json(string(sold)) AS v))",
    }
    history_df = derive(
        make_sales_df(spark, {"a": SHOPS["a"]}), **extra_columns
    ).orderBy("sold", ascending=False)
    evaluation_df = train_evaluate(
        history_df, TrainingSettings(spec, 2, ["TrivialIdentity"]), folder
    ).evaluation
    select_exprs = ["sold", "tags", "to_json(extra)"]
    assert (
        evaluation_df.orderBy("day", ascending=False)
        .selectExpr(*select_exprs)
        .collect()
        == history_df.selectExpr(*select_exprs).collect()
    )
    assert evaluation_df.filter("trivial_identity_sold = sold - 2").count() == 2


@pytest.mark.parametrize("label", ["AutoARIMA", "SeasonalTrend"])
def test_series_too_short_for_season_is_rejected_or_raises_in_strict_mode(
    spark, folder, label
):
    history_df = make_sales_df(
        spark, {"young": np.arange(22 + 3) % 12, "old": np.arange(24 + 3) % 12}
    )
    session = TrainingJob(
        history_df, TrainingSettings(SALES, 3, [label], season_length=12), folder
    ).prepare()
    assert [(row.shop, row.reason) for row in session.rejected().collect()] == [
        ("young", "too_short_for_model")
    ]
    with pytest.raises(DataError, match="1 series cannot carry"):
        train_evaluate(
            history_df,
            TrainingSettings(SALES, 3, [label], season_length=12, strict=True),
            folder,
        )


def test_multiplicative_trend_rejects_non_positive_series(spark, folder):
    history_df = make_sales_df(
        spark, {"up": np.arange(1, 21) + 9, "down": 18 - np.arange(20)}
    )
    settings = TrainingSettings(
        SALES, 3, {"SeasonalTrend": {"model_kwargs": {"trend": "mul"}}}
    )
    session = TrainingJob(history_df, settings, folder).prepare()
    assert [(row.shop, row.reason) for row in session.rejected().collect()] == [
        ("down", "not_positive")
    ]


def test_failed_session_is_not_selected_and_resumes_without_recomputation(
    spark, run, folder, monkeypatch
):
    history_df = make_sales_df(spark, SHOPS)
    original_forecast = SeasonalNaive.forecast

    def failing_forecast(*args):
        return derive(original_forecast(*args), length="int(raise_error('lost'))")

    job = TrainingJob(history_df, SETTINGS, folder)
    with monkeypatch.context() as patch, pytest.raises(
        ModelError, match=job.folders.name
    ):
        patch.setattr(SeasonalNaive, "forecast", failing_forecast)
        job.train_all()
    with pytest.raises(SelectionError, match="no finished"):
        open_sessions(spark, folder)

    mtimes_after_failure = get_file_mtimes(folder)
    assert any(
        path.match("TrivialIdentity/params.json") for path in mtimes_after_failure
    )
    resumed = train_evaluate(
        history_df, SETTINGS, folder, session_name=job.folders.name
    )
    mtimes_after_resume = get_file_mtimes(folder)
    assert mtimes_after_failure.items() < mtimes_after_resume.items()
    select_exprs = [
        "shop",
        "model",
        "rolling_windows_index",
        *(f"round({metric}, 9)" for metric in METRICS),
    ]
    assert sorted(resumed.metrics.selectExpr(*select_exprs).collect()) == sorted(
        run[0].metrics.selectExpr(*select_exprs).collect()
    )

    train_evaluate(history_df, SETTINGS, folder, session_name=job.folders.name)
    assert get_file_mtimes(folder) == mtimes_after_resume
    with pytest.raises(SettingsError, match="other values of"):
        train_evaluate(
            history_df,
            TrainingSettings(SALES, 1, BASELINES),
            folder,
            session_name=job.folders.name,
        )


def test_invalid_history_raises_data_error(spark, folder):
    with pytest.raises(DataError, match="no rows"):
        train_evaluate(make_sales_df(spark, {}), SETTINGS, folder)
    with pytest.raises(
        DataError, match="1 series have missing.*1 series are too short"
    ):
        train_evaluate(
            make_sales_df(spark, SHOPS),
            TrainingSettings(SALES, 2, BASELINES, strict=True),
            folder,
        )
    mondays_df = make_df(
        spark, SALES_SCHEMA, [("a", day_at(7 * week), 1) for week in range(9)]
    )
    with pytest.raises(DataError, match="No date ends a week ending on Tuesday"):
        train_evaluate(
            mondays_df,
            TrainingSettings(SALES.but(frequency="W-TUE"), 2, BASELINES),
            folder,
        )
    partitioned_settings = TrainingSettings(
        SALES.but(identifiers=(), partitions="shop"), 2, BASELINES
    )
    with pytest.raises(DataError, match="single partition"):
        train_evaluate(
            make_sales_df(spark, SHOPS),
            partitioned_settings,
            folder,
            single_partition=True,
        )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"horizon": 0}, "horizon"),
        ({"windows": 0}, "windows"),
        ({"models": []}, "at least one model"),
        ({"models": "fastest"}, "must be one of"),
        ({"models": ["SeasonalTrend"], "season_length": 1}, "at least 2"),
        ({"spec": SALES.but(targets=())}, "target"),
        ({"spec": SALES.but(identifiers="model")}, "Rename"),
        ({"spec": SALES.but(max_length=5)}, "max_length"),
    ],
)
def test_invalid_settings_raise_settings_error(change, message):
    with pytest.raises(SettingsError, match=message):
        TrainingSettings(**{"spec": SALES, "horizon": 2} | change)


def test_presets_select_models_and_frequency_sets_season_length():
    default_settings = TrainingSettings(SALES.but(frequency="6H"), 2)
    assert (default_settings.labels, default_settings.season_length) == (
        ["TrivialIdentity", "SeasonalNaive", "FeedForward"],
        4,
    )
    high_performance_settings = TrainingSettings(SALES, 2, "high_performance")
    assert high_performance_settings.labels == [
        *default_settings.labels,
        "DeepAR",
        "Transformer",
    ]
    assert all(
        model.epochs > default_settings.models[-1].epochs
        for model in high_performance_settings.models[2:]
    )
