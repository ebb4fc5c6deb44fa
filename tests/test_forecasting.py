import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from morrowcast import (
    TrainingSettings,
    train_evaluate,
)
from morrowcast.__main__ import main
from morrowcast.models import BASELINES
from morrowcast.operators import catalog
from tests.builders import SALES, day_at, day, make_sales_df
from tests.compare import read_rows_in_file_order

NO_HISTORY = {"include_history": False}
BY_TWOS = [1, 9, 1, 9, 1, 9, 1, 9]
BY_THREES = [1, 5, 9, 2, 5, 9, 1, 5]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train two sessions (season length 3, then 1) and return the model folder and the first session's name."""
    folder = str(tmp_path_factory.mktemp("models"))
    history_df = make_sales_df(spark, {"b": BY_THREES, "a": BY_THREES})
    first_run = train_evaluate(
        history_df, TrainingSettings(SALES, 2, BASELINES, season_length=3), folder
    )
    train_evaluate(
        history_df,
        TrainingSettings(SALES, 2, ["SeasonalNaive"], season_length=1),
        folder,
    )
    return folder, first_run.session.name


def collect_median_forecasts(result) -> list[tuple]:
    return sorted(
        (row.shop, row.day, row.model, row.forecast_sold)
        for row in result.forecasts.collect()
    )


def test_cli_trains_and_predicts(spark, tmp_path, capsys):
    def run_job(job: str, **config) -> int:
        Path(tmp_path, "job.json").write_text(
            json.dumps({"model_folder": f"{tmp_path}/models", **config})
        )
        return main([job, f"{tmp_path}/job.json"])

    Path(tmp_path, "sales.csv").write_text(
        "day,sold\n2021-01-01,1\n2021-01-02,2\n2021-01-03,3\n"
    )
    train_config = {
        "history": {"path": f"{tmp_path}/sales.csv", "file_format": "csv"},
        "spec": {"time_column": "day", "frequency": "D", "targets": ["sold"]},
    }
    assert run_job("train", **train_config, settings={"horizont": 1}) == 2
    assert "job file does not fit" in capsys.readouterr().err
    assert (
        run_job(
            "train",
            **train_config,
            settings={"horizon": 1, "models": ["TrivialIdentity"]},
        )
        == 0
    )
    assert (
        run_job("predict", forecasts_path=f"{tmp_path}/out", settings=NO_HISTORY) == 0
    )
    (row,) = read_rows_in_file_order(tmp_path / "out")
    assert (row["day"], row["forecast_sold"]) == (date(2021, 1, 4), 3)
