import math
import threading

import numpy as np
import pyarrow as pa
import pytest
from pyspark import StorageLevel

from morrowcast import Frequency, SettingsError
from morrowcast.functions.quantiles import interval_levels
from morrowcast.functions.time_features import TimeFeatures
from morrowcast.kernels import distributions
from morrowcast.kernels.batches import Batch, WindowShape, read_windows
from morrowcast.kernels.learner import TrainingSchedule
from morrowcast.models import (
    MQCNN,
    BoostedTrees,
    DeepAR,
    FeedForward,
    Task,
    Transformer,
    trees,
)
from morrowcast.operators.frames import derive
from morrowcast.operators.residuals import residual_quantiles
from morrowcast.operators.windows import evenly_spaced_windows
from morrowcast.sources.tables import write_table
from tests.builders import (
    NAN,
    collect_by_shop,
    make_df,
    make_model_inputs,
    make_weekly_series,
)

LEVELS = interval_levels()


def windows(rng, shape: WindowShape, context_lengths: list[int]) -> pa.Table:
    def sample_counts(*size: int) -> list:
        return rng.poisson(6, size).astype(float).tolist()

    features = [
        sample_counts(shape.feature_count, length + shape.horizon)
        for length in context_lengths
    ]
    return pa.table(
        {
            "context_values": [sample_counts(length) for length in context_lengths],
            "target_values": sample_counts(len(context_lengths), shape.horizon),
            "feature_values": pa.array(features, pa.list_(pa.list_(pa.float64()))),
            "scale": [6.0] * len(context_lengths),
            "next_position": context_lengths,
            "seed": range(len(context_lengths)),
        }
    )


@pytest.mark.parametrize(
    "model",
    [
        FeedForward(num_hidden_dimensions=(5, 4), distr_output="gaussian"),
        *(
            DeepAR(num_layers=2, num_cells=3, cell_type=cell_type, dropout_rate=0.3)
            for cell_type in ("gru", "lstm")
        ),
        DeepAR(num_layers=2, num_cells=3),
        Transformer(model_dim=4, distr_output="negative_binomial"),
        MQCNN(channels=3),
    ],
    ids=lambda model: model.label,
)
def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(14)
    learner = model.learner(Task(3, season=3, feature_count=2))
    batch = read_windows(
        windows(rng, learner.shape, [12, 12, 5, 7]), learner.shape, np.float64
    )
    network = learner.network()
    distribution = learner.distribution()
    weights = rng.normal(0, 0.2, len(network.starting_weights(0)))
    gradient = network.use(weights)

    def compute_loss() -> tuple:
        network.noise = np.random.default_rng(0)
        return distribution.loss(network.forward(batch), batch.anchor, batch)

    network.backward(compute_loss()[1] / batch.future.size)
    for i in range(0, len(weights), 3):
        weights[i] += 1e-6
        loss_plus = compute_loss()[0]
        weights[i] -= 2e-6
        assert gradient[i] == pytest.approx(
            (loss_plus - compute_loss()[0]) / 2e-6, abs=1e-5
        )
        weights[i] += 1e-6


def test_short_context_is_padded_with_seasonal_values():
    shape = WindowShape(context=9, horizon=2, season=3, step=1, feature_count=0)
    table = windows(np.random.default_rng(15), shape, [4])
    batch, (a, b, c, d) = (
        read_windows(table, shape, np.float64),
        table["context_values"][0].as_py(),
    )
    assert (batch.centre + batch.spread * batch.past)[0] == pytest.approx(
        [b, c, a, b, c, a, b, c, d]
    )


def test_distributions_match_reference_values():
    assert distributions.StudentT.standard_quantiles(
        [0.025, 0.5, 0.9]
    ) == pytest.approx([-2.7764, 0, 1.5332], abs=1e-4)
    ones = np.ones((1, 1))
    batch = Batch(
        past=ones, future=7 * ones, known=ones, centre=3.99 * ones, spread=ones
    )
    loss, _ = distributions.NegativeBinomial().loss(
        np.zeros((1, 1, 2)), 0 * ones, batch
    )
    assert math.exp(-loss) == pytest.approx(
        math.comb(16, 7) * (10 / 14) ** 10 * (4 / 14) ** 7, rel=1e-4
    )


@pytest.fixture(scope="module")
def promoted(spark):
    """Return model inputs with weekly seasonality and a 60% promotion uplift, and actuals including the holdout week."""
    rng = np.random.default_rng(16)
    promos = {str(shop): (rng.random(77) < 0.25).astype(float) for shop in range(60)}
    values = {
        shop: make_weekly_series(rng, 77, noise=0.05) * (1 + 0.6 * promo)
        for shop, promo in promos.items()
    }
    values |= {"0": np.zeros(77), "1": np.full(77, 1e9)}
    features = {shop: [promo.tolist()] for shop, promo in promos.items()}
    return (
        make_model_inputs(
            spark, {shop: series[:70] for shop, series in values.items()}, features
        ),
        values,
    )


@pytest.mark.parametrize(
    "model",
    [DeepAR(epochs=2), Transformer(epochs=2), MQCNN(epochs=2)],
    ids=lambda m: m.label,
)
def test_networks_with_features_halve_seasonal_naive_error(promoted, model):
    (input_df, values), task = promoted, Task(7, season=7, feature_count=1)
    fitted_df = model.fit(input_df, task)
    forecasts = collect_by_shop(model.forecast(input_df, fitted_df, task, LEVELS))
    first_epoch, last_epoch = fitted_df.first().epochs
    assert last_epoch.loss < first_epoch.loss
    assert all((np.diff(row.quantiles) >= 0).all() for row in forecasts.values())
    assert forecasts.pop("0").mean == pytest.approx([0] * 7, abs=0.01)
    assert forecasts.pop("1").mean == pytest.approx([1e9] * 7, rel=0.01)
    abs_error = sum(
        np.abs(values[shop][70:] - np.array(row.quantiles)[:, 1]).sum()
        for shop, row in forecasts.items()
    )
    assert (
        abs_error
        < sum(
            np.abs(values[shop][70:] - values[shop][63:70]).sum() for shop in forecasts
        )
        / 2
    )


@pytest.mark.parametrize(("shops", "epochs"), [(20, 4), (400, 2)])
def test_each_epoch_trains_on_all_windows_regardless_of_dataset_size(
    spark, shops, epochs
):
    rng = np.random.default_rng(17)
    lengths = [28 + shop for shop in range(shops)]
    input_df = make_model_inputs(
        spark, {str(length): make_weekly_series(rng, length) for length in lengths}
    )
    fit = FeedForward(epochs=epochs).fit(input_df, Task(14, season=7)).first()
    assert [epoch.window_count for epoch in fit.epochs] == [
        sum(math.ceil(n / 14) for n in lengths)
    ] * epochs


def test_training_window_targets_cover_all_periods_after_first_horizon(spark):
    input_df = make_model_inputs(
        spark, {str(length): range(length) for length in range(28, 120)}
    )
    window_rows = evenly_spaced_windows(
        input_df, 28, 14, "ceil(size(target_values) / 14)", 1, lead=14
    ).collect()
    targets = {
        (int(window.series.shop), value)
        for window in window_rows
        for value in window.target_values
    }
    assert targets == {
        (length, value) for length in range(28, 120) for value in range(14, length)
    }


@pytest.mark.parametrize("count", [40, 3000])
def test_steps_per_epoch_match_reported_batch_count(spark, monkeypatch, count):
    model, steps = FeedForward(), []
    learner = model.learner(Task(2))
    schedule = TrainingSchedule(
        *(getattr(model, name) for name in TrainingSchedule._fields)
    )
    monkeypatch.setattr(
        learner.architecture, "backward", lambda _, gradients: steps.append(gradients)
    )
    learner.descend(
        windows(np.random.default_rng(0), learner.shape, [4] * count),
        np.zeros(9999),
        schedule,
        0,
        0,
        1,
    )
    assert (
        len(steps)
        == spark.sql(
            f"SELECT {model.effort(str(count))['num_batches_per_epoch']}"
        ).first()[0]
    )


def test_network_weights_are_independent_of_partitioning_and_other_runs(spark):
    rng = np.random.default_rng(17)
    input_df = make_model_inputs(
        spark, {str(shop): make_weekly_series(rng, 150) for shop in range(60)}
    )
    other_run_df = derive(
        make_model_inputs(spark, {"other": make_weekly_series(rng, 40)}),
        run="'elsewhere'",
    )
    model = FeedForward(epochs=2)
    task = Task(1, season=7)
    isolated_fit = model.fit(input_df.coalesce(1), task).first()
    combined_fit = (
        model.fit(other_run_df.union(input_df).repartition(5), task)
        .filter("run = ''")
        .first()
    )
    assert isolated_fit.shards == 3
    assert combined_fit.weights == isolated_fit.weights


def test_identical_contexts_give_identical_forecasts_regardless_of_other_series(spark):
    rng = np.random.default_rng(20)
    model = FeedForward(epochs=1, context_length=14)
    task = Task(14, season=7)
    context = make_weekly_series(rng, 14)
    input_df = make_model_inputs(
        spark,
        {
            str(shop): [*make_weekly_series(rng, 20 + shop), *context]
            for shop in range(5)
        },
    )
    fitted_df = model.fit(input_df, task)
    forecasts = [
        row
        for df in (input_df, input_df.limit(1))
        for row in model.forecast(df, fitted_df, task, LEVELS).collect()
    ]
    assert all(
        np.allclose(row.quantiles, forecasts[0].quantiles, rtol=1e-12)
        for row in forecasts
    )


@pytest.mark.parametrize("output", ["student_t", "gaussian"])
def test_rnn_uses_full_context_and_stays_finite_with_extreme_targets(output):
    model = DeepAR(context_length=60, distr_output=output)
    rng = np.random.default_rng(21)
    learner = model.learner(Task(3))
    schedule = TrainingSchedule(
        *(getattr(model, name) for name in TrainingSchedule._fields)
    )
    base_table = windows(rng, learner.shape, [60])
    spike_row = base_table.to_pylist()[0] | {
        "context_values": [0.0] * 60,
        "target_values": [1e30] * 3,
    }
    table = pa.Table.from_pylist(
        [spike_row, *base_table.to_pylist()], base_table.schema
    )
    network = learner.network()
    batch = read_windows(table, learner.shape, np.float32)
    weights, loss = learner.descend(
        table, network.starting_weights(0), schedule, 0, 0, 1
    )
    network.use(weights)
    network.forward(batch)
    assert (
        np.isfinite([*weights, loss]).all()
        and batch.standardise(batch.future).max() > 1e30
    )
    assert len(network.cells[0].states) == 60 + 3


def test_sampled_noise_is_uncorrelated_across_series():
    ones = np.ones((2, 1))
    batch = Batch(
        past=ones, future=ones, known=np.zeros((2, 2, 1)), centre=ones, spread=ones
    )
    first, second = distributions.StudentT().sampler(batch, np.array([1, 2]))(
        np.zeros((2, 100, 2)), 0
    )
    assert (
        sorted(first) == sorted(second) and abs(np.corrcoef(first, second)[0, 1]) < 0.3
    )


def test_fixed_quantile_model_returns_nearest_available_levels():
    assert MQCNN().offered_levels(LEVELS) == (0.1, 0.5, 0.9)
    assert MQCNN().offered_levels(interval_levels(50)) == (0.2, 0.5, 0.7)
    assert MQCNN(quantiles=[0.5, 0.8, 0.2]).offered_levels(LEVELS) == (0.2, 0.5, 0.8)
    assert MQCNN(quantiles=[0.975, 0.025, 0.5]).offered_levels(LEVELS) == LEVELS


def test_residual_quantiles_match_empirical_quantiles_at_each_step(spark):
    residuals = np.random.default_rng(33).standard_t(2, (2, 1_001)) * [[1], [50]]
    rows = [
        ("a", step, value)
        for step, step_residuals in enumerate(residuals)
        for value in [*step_residuals, NAN, None]
    ]
    residuals_df = make_df(
        spark, "run string, ahead int, residual double", rows
    ).repartition(5)
    (actual,) = residual_quantiles(
        residuals_df, ["run"], "array(0.025D, 0.5D, 0.975D)"
    ).collect()
    for step_residuals, quantiles in zip(
        residuals, actual.residual_quantiles, strict=True
    ):
        expected = dict(
            zip(LEVELS, np.quantile(step_residuals, LEVELS, method="inverted_cdf"))
        )
        assert quantiles == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_custom_quantile_levels_are_calibrated_and_median_is_unchanged(promoted):
    (input_df, values), task = promoted, Task(7, season=7, feature_count=1)
    model = MQCNN(epochs=2, quantiles=(0.025, 0.25, 0.5, 0.975))
    default_model = MQCNN(epochs=2)
    fitted_df = model.fit(input_df, task)
    forecasts, deciles = (
        collect_by_shop(m.forecast(input_df, fitted_df, task, LEVELS))
        for m in (model, default_model)
    )
    for shop in forecasts:
        assert np.array(forecasts[shop].quantiles)[:, 1] == pytest.approx(
            np.array(deciles[shop].quantiles)[:, 1]
        )
    pairs = [
        (actual, quantiles)
        for shop, row in forecasts.items()
        for actual, quantiles in zip(values[shop][70:], row.quantile_map)
    ]
    assert np.mean(
        [quantiles[0.025] <= actual <= quantiles[0.975] for actual, quantiles in pairs]
    ) == pytest.approx(0.95, abs=0.04)
    assert np.mean(
        [actual <= quantiles[0.25] for actual, quantiles in pairs]
    ) == pytest.approx(0.25, abs=0.08)


@pytest.mark.parametrize(
    ("code", "fields", "lags"),
    [
        ("30min", ("minute", "hour", "weekday"), (2, 48, 336)),
        ("H", ("hour", "weekday"), (24, 168)),
        ("7H", ("hour", "weekday"), (24,)),
        ("3M", ("month",), (4, 8)),
        ("step", (), ()),
    ],
)
def test_frequency_determines_calendar_fields_and_lags(code, fields, lags):
    time_features = DeepAR().inputs(Task(2, frequency=Frequency.parse(code)))
    assert (time_features.fields, time_features.lags) == (fields, lags)


def test_windows_include_calendar_and_lag_features_without_leakage(spark):
    # The series starts on the first day of 1970, a Thursday.
    time_features = TimeFeatures(Frequency("D"), ("weekday", "day"), (2, 5))
    window = evenly_spaced_windows(
        make_model_inputs(spark, {"a": range(9)}), 2, 3, "2", 1, 2, time_features
    ).collect()[-1]
    assert (window.context_values, window.target_values) == ([4, 5], [6, 7, 8])
    assert window.calendar_codes == [[0, 1, 2, 3, 4], [4, 5, 6, 7, 8]]
    assert np.array(window.lag_values) == pytest.approx(
        np.array([[2, 3, 4, 5, 4], [NAN, 0, 1, 2, 3]]), nan_ok=True
    )
    with pytest.raises(SettingsError, match="needs a frequency with a calendar"):
        DeepAR(time_features=["hour"]).inputs(Task(2, frequency=Frequency("step")))


@pytest.mark.parametrize(
    ("options", "share"),
    [
        ({"lags_seq": ()}, 0.5),
        ({"time_features": ()}, 0.5),
        ({"time_features": (), "lags_seq": ()}, 1),
    ],
)
def test_weekly_effect_in_hourly_series_is_learned_from_calendar_or_lag_features(
    spark, options, share
):
    # Every series ends on a Saturday, and its values are halved on Sundays.
    rng = np.random.default_rng(34)
    hours = np.arange(24 * 59)
    baseline = 10 + 3 * np.sin(hours * np.pi / 12)
    signal = baseline * np.where(hours // 24 % 7 == 3, 0.5, 1)
    input_df = make_model_inputs(
        spark,
        {
            str(shop): (signal * rng.normal(1, 0.05, len(hours)))[shop:]
            for shop in range(24)
        },
    )
    model = DeepAR(epochs=2, context_length=24, windows_per_horizon=3, **options)
    task = Task(24, 24, 1, 0, Frequency("H"))
    sunday_mean = np.mean(
        [
            row.mean
            for row in model.forecast(
                input_df, model.fit(input_df, task), task, LEVELS
            ).collect()
        ]
    )
    assert sunday_mean / 10 == pytest.approx(share, abs=0.15)


def test_boosted_trees_beat_seasonal_naive_and_give_same_forecasts_after_reload(
    spark, promoted, folder
):
    (input_df, values), task = promoted, Task(
        7, season=7, feature_count=1, frequency=Frequency("D")
    )
    model = BoostedTrees(num_trees=3, max_depth=4)
    fitted_df = model.fit(input_df, task)
    forecasts, reloaded_forecasts = (
        collect_by_shop(model.forecast(input_df, model_df, task, LEVELS))
        for model_df in (fitted_df, write_table(fitted_df, f"{folder}/m"))
    )
    assert forecasts == reloaded_forecasts and all(
        (np.diff(row.quantiles) >= 0).all() for row in forecasts.values()
    )
    assert forecasts.pop("1").mean == pytest.approx([1e9] * 7, rel=0.05)
    abs_error = sum(
        np.abs(values[shop][70:] - np.array(row.quantiles)[:, 1]).sum()
        for shop, row in forecasts.items()
    )
    assert (
        abs_error
        < sum(
            np.abs(values[shop][70:] - values[shop][63:70]).sum() for shop in forecasts
        )
        / 2
    )
    assert model.forecast(
        input_df.limit(0), model.fit(input_df.limit(0), task), task, LEVELS
    ).isEmpty()
    with pytest.raises(SettingsError, match="over 32 fits"):
        model.fit(derive(input_df, run="series.shop"), task)


def test_boosted_trees_fit_large_training_sets_sequentially_with_disk_only_caching(
    spark, monkeypatch
):
    cache_calls, original_cached = [], trees.cached

    def spy_cached(examples_df, *storage_level):
        cache_calls.append((threading.current_thread(), *storage_level))
        return original_cached(examples_df, *storage_level)

    monkeypatch.setattr(trees, "cached", spy_cached)
    monkeypatch.setattr(
        trees, "_LARGE_PART", 70 // spark.sparkContext.defaultParallelism
    )
    input_df = make_model_inputs(
        spark, {shop: make_weekly_series(np.random.default_rng(0), 70) for shop in "ab"}
    )
    fitted_df = BoostedTrees(num_trees=1, max_depth=1).fit(
        derive(input_df, run="series.shop"), Task(7, season=7)
    )
    assert sorted(row.run for row in fitted_df.collect()) == ["a", "b"]
    assert cache_calls == [(threading.current_thread(), StorageLevel.DISK_ONLY)] * 2
