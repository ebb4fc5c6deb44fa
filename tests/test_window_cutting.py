from datetime import date, timedelta

import numpy as np

from morrowcast.functions.calendar import Frequency
from morrowcast.functions.time_features import TimeFeatures
from morrowcast.models import DeepAR, Task, sharding
from morrowcast.operators.windows import evenly_spaced_windows, latest_window
from tests.builders import make_model_inputs

DAILY = Frequency("D")


def test_window_features_calendar_codes_and_lags_align_with_periods(spark):
    values = list(range(100, 130))
    prices = [position / 2 for position in range(35)]
    lags = (1, 3, 5, 12, 50)
    df = make_model_inputs(spark, {"a": values}, {"a": [prices]})
    time_features = TimeFeatures(DAILY, ("weekday", "day"), lags)
    windows = evenly_spaced_windows(df, 8, 5, "6", 1, 2, time_features, 1).collect()
    windows += latest_window(df, 8, 5, 1, time_features, 1).collect()
    assert [window.next_position for window in windows] == [2, 6, 11, 15, 20, 25, 30]
    for window in windows:
        origin = window.next_position
        positions = range(max(origin - 8, 0), origin + 5)
        days = [date(1970, 1, 1) + timedelta(position) for position in positions]
        assert (
            window.context_values + window.target_values
            == values[positions.start : positions.stop]
        )
        assert window.feature_values == [prices[positions.start : positions.stop]]
        assert window.calendar_codes == [
            [day.weekday() for day in days],
            [day.day - 1 for day in days],
        ]
        for lag, actual in zip(lags, window.lag_values, strict=True):
            observed_lags = (
                [values[i] for i in range(position - lag, -1, -lag) if i < origin]
                for position in positions
            )
            np.testing.assert_array_equal(
                actual,
                [observed[0] if observed else np.nan for observed in observed_lags],
            )


def test_training_windows_are_not_sliced_within_a_lambda(spark, capsys):
    model = DeepAR()
    df = make_model_inputs(spark, {"a": range(30)}, {"a": [[1.0] * 30]})
    shape = model.learner(Task(5, season=7, feature_count=1, frequency=DAILY)).shape
    sharding.training_windows(df, shape, model.schedule).explain()
    slice_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "slice(" in node
    ]
    assert slice_nodes and not any("lambdafunction" in node for node in slice_nodes)
