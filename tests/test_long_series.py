"""Blockwise results must match whole-series results, regardless of how many tasks a series spans."""

from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from morrowcast import SeriesSpec, SettingsError, TrainingSettings, train_evaluate
from morrowcast.kernels.smoothing import block_transfers
from morrowcast.models import (
    NPTS,
    SeasonalNaive,
    SeasonalSmoothing,
    SeasonalTrend,
    Task,
)
from morrowcast.operators.blocks import (
    BlockedHistory,
    BlockSpec,
    block_records,
    own_points,
    seasonal_errors,
    trim_halos,
)
from morrowcast.operators.frames import derive
from morrowcast.operators.metrics import seasonal_error
from morrowcast.operators.scan import fold_transfers
from morrowcast.operators.series import (
    RECORD_KEY,
    accepted,
    hold_out,
    pack_series,
    series_records,
    unpack_series,
)
from morrowcast.operators.skew import number_rows
from morrowcast.operators.windows import evenly_spaced_windows
from morrowcast.plans.packing import PackedHistory, pack_history
from morrowcast.runtime import checkpoint, run_concurrently
from tests.builders import (
    NAN,
    SALES,
    SALES_SCHEMA,
    day_at,
    collect_by_shop,
    make_df,
    make_model_inputs,
    make_sales_df,
    make_sales_rows,
    make_weekly_series,
)
from tests.compare import assert_same_rows, collect_rows
from tests.plain import min_grid_search_error, reference_smoothing


@pytest.mark.parametrize(
    "spec", [SALES, SALES.but(max_length=23)], ids=["whole", "capped"]
)
def test_blockwise_validation_and_points_match_whole_series(spark, spec):
    # Cover a gap or duplicate at every block offset, an entirely missing block, and a series before 1970.
    rows = [
        (f"gap{missing}", day_at(t), 1)
        for missing in range(5, 16)
        for t in range(30)
        if t != missing
    ]
    rows += [
        (f"twice{duplicate}", day_at(t), 1)
        for duplicate in range(5, 16)
        for t in [*range(30), duplicate + 0.5]
    ]
    rows += [("hole", day_at(t), 1) for t in [*range(10), *range(40, 50)]] + [
        ("old", day_at(t - 18_650), t) for t in range(45)
    ]
    rows += make_sales_rows(
        {f"sound{length}": range(length) for length in range(1, 45)}
        | {"nan": [*range(30), NAN]}
    )
    history_df = make_df(
        spark, SALES_SCHEMA, [*rows, ("sound44", None, 1), (None, day_at(0), 1)]
    )
    whole_df = checkpoint(pack_series(history_df, spec, 3))
    blocked_history = BlockedHistory(history_df, spec, BlockSpec(10, 7))
    series_df = checkpoint(blocked_history.series(3))
    expected = {
        shop: (*row[:-1], row.points and row.points[-7:])
        for shop, row in collect_by_shop(whole_df).items()
    }
    assert collect_by_shop(series_df) == expected
    blocks_df = checkpoint(blocked_history.blocks(series_df))
    assert_same_rows(
        *(
            collect_rows(unpack_series(df, spec))
            for df in (own_points(blocks_df), accepted(whole_df))
        )
    )

    block_records_df = block_records(blocks_df, spec, [0, 2])
    whole_records_df = hold_out(series_records(accepted(whole_df), spec), [0, 2], 2, 1)
    errors_df = whole_records_df.selectExpr(
        "series",
        "target_name",
        "cut",
        "size(target_values)",
        seasonal_error("target_values", 7),
    )
    assert_same_rows(
        collect_rows(seasonal_errors(block_records_df, 7)), collect_rows(errors_df)
    )
    window_dfs = [
        evenly_spaced_windows(df, 5, 2, "3 * ceil(series_length / 2)", 1, lead=2).drop(
            "held_out"
        )
        for df in (
            block_records_df.filter("series_length > 3"),
            whole_records_df.filter("size(target_values) > 3"),
        )
    ]
    assert_same_rows(*map(collect_rows, window_dfs))


@pytest.mark.parametrize("periods_per_fold", [1, 700])
def test_fold_transfers_matches_serial_recursion(spark, periods_per_fold):
    rng = np.random.default_rng(30)
    values = 1e9 + rng.normal(size=5_000).cumsum()
    starts = [0, 1, 2, *sorted(rng.choice(range(3, 5_000), 60, replace=False))]
    rows = [
        (int(start), block.tolist())
        for start, block in zip(starts, np.split(values, starts[1:]))
    ]
    blocks_df = make_df(spark, "start long, own array<double>", rows).repartition(7)
    blocks_df = derive(
        blocks_df,
        pairs="array(array(0.2D, 0.05D), array(0D, 0D), array(1D, 1D), array(0.01D, 0.9D))",
    )
    transfers_df = blocks_df.withColumn(
        "transfers", block_transfers()("own", "pairs")
    ).selectExpr("start", "inline(transfers)")
    states = fold_transfers(transfers_df, ["alpha", "beta"], periods_per_fold).collect()
    assert len(states) == 4
    for alpha, beta, level, slope, sse in states:
        expected = reference_smoothing(values - 1e9, values[0] - 1e9, alpha, beta)
        assert (level - 1e9, slope, sse) == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_smoothing_selects_best_grid_parameters_and_extrapolates_seasonality(spark):
    values = make_weekly_series(np.random.default_rng(31), 90) + np.arange(90)
    input_df = make_model_inputs(spark, {"a": values, "flat": [3] * 14})
    task = Task(9, season=7)
    fitted_df = checkpoint(SeasonalSmoothing().fit(input_df, task))
    fit = collect_by_shop(fitted_df)["a"]
    forecasts = collect_by_shop(
        SeasonalSmoothing().forecast(input_df, fitted_df, task, (0.1, 0.5, 0.9))
    )
    seasonal = np.resize([values[phase::7].mean() for phase in range(7)], 99)
    assert fit.sse == pytest.approx(
        min_grid_search_error(values - seasonal[:90], values[0] - seasonal[0])
    )
    assert forecasts["a"].mean == pytest.approx(
        fit.final_level + fit.final_slope * np.arange(1, 10) + seasonal[90:]
    )
    assert forecasts["flat"].quantiles == [[3] * 3] * 9


@pytest.mark.parametrize(
    "model",
    [
        SeasonalTrend(seasonal=5, seasonal_deg=1),
        SeasonalTrend(seasonal=3, model_kwargs={"damped_trend": True}),
        NPTS(exp_kernel_weights=20),
        NPTS(use_seasonal_model=False, kernel_type="uniform"),
    ],
    ids=["trend", "damped", "recent", "uniform"],
)
def test_blockwise_statistical_forecasts_match_whole_series(spark, model):
    session = spark.newSession()
    rng = np.random.default_rng(33)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    shops = {
        str(size): (
            make_weekly_series(rng, size) + rng.normal(size=size).cumsum()
        ).round(1)
        for size in (40, 2_500)
    }
    settings = TrainingSettings(SALES, 9, [model])
    levels = (0.025, 0.5, 0.9)

    def compute_forecasts(block_length: int | None) -> list:
        def build_packed_history(history_df) -> PackedHistory:
            series_df, get_blocks = pack_history(
                history_df, replace(settings, block_length=block_length), [9], 1
            )
            blocks_df = get_blocks(series_df := checkpoint(accepted(series_df)))
            return PackedHistory(
                settings, series_df, blocks_df and checkpoint(blocks_df)
            )

        old_history = build_packed_history(
            make_sales_df(
                session, {shop: values[5:-12] for shop, values in shops.items()}
            )
        )
        new_history = build_packed_history(make_sales_df(session, shops))
        assert old_history.stretches.count() > (5 if block_length else 1)
        fitted_df = model.fit(old_history.training_records([9]), settings.task)
        fitted_df = fitted_df and checkpoint(fitted_df)
        runs = (old_history, fitted_df), (
            new_history,
            model.follow(new_history.training_records([9]), fitted_df, settings.task),
        )
        forecasts = [
            collect_by_shop(
                model.forecast(
                    history.tested_records([9]), model_df, settings.task, levels
                )
            )
            for history, model_df in runs
        ]
        return [
            np.column_stack([rows[shop].mean, rows[shop].quantiles])
            for rows in forecasts
            for shop in shops
        ]

    whole, blockwise = run_concurrently(
        session, [partial(compute_forecasts, None), partial(compute_forecasts, 300)]
    )
    assert np.array(blockwise) == pytest.approx(np.array(whole), rel=1e-9)


@pytest.mark.parametrize("first_size", [1, 5, 6, 7, 11, 12, 13, 20])
def test_trim_halos_keeps_each_value_exactly_once(spark, first_size):
    starts = [0, *range(first_size, 70, 20), 70]
    rows = [
        (max(start - 12, 0), min(start, 12), list(range(max(start - 12, 0), end)))
        for start, end in pairwise(starts)
    ]
    blocks_df = make_df(
        spark, "first_index long, overlap int, target_values array<int>", rows
    )
    trimmed_df = trim_halos(
        derive(blocks_df, series_length="70", **dict.fromkeys(RECORD_KEY, "0")), 6
    )
    block_values = sorted(row.target_values for row in trimmed_df.collect())
    assert sum(block_values, []) == list(range(70)) and len(block_values[0]) >= 6


def test_ten_million_point_series_is_split_into_blocks_automatically(spark, folder):
    size = 10_000_000
    spec = SeriesSpec("t", "step", "y")
    history_df = spark.range(0, size, 1, 16).selectExpr(
        "id AS t", "double(id % 24 * 10 + id * id % 1009) AS y"
    )
    session = train_evaluate(
        history_df,
        TrainingSettings(spec, 12, [SeasonalSmoothing(0.2, 0.05)], 24),
        folder,
    ).session
    block_stats = (
        session.packed().blocks.selectExpr("max(size(points))", "count(*)").first()
    )
    assert block_stats[0] < 10_000 and block_stats[1] > 1_000

    t = np.arange(size)
    values = (t % 24 * 10 + t * t % 1009).astype(float)
    train_values = values[:-12]
    seasonal = np.resize([values[phase:-12:24].mean() for phase in range(24)], size)
    adjusted = (train_values - seasonal[:-12]).tolist()
    level, slope, sse = reference_smoothing(adjusted, adjusted[0], 0.2, 0.05)
    fit = session.fitted("SeasonalSmoothing", cut=12).first()
    scores = session.backtests().first()
    assert (fit.final_level, fit.final_slope, fit.sse) == pytest.approx(
        (level, slope, sse), rel=1e-9
    )
    errors = np.abs(values[-12:] - level - slope * np.arange(1, 13) - seasonal[-12:])
    assert (scores.length, scores.mase) == pytest.approx(
        (
            size - 12,
            errors.mean() / np.abs(train_values[24:] - train_values[:-24]).mean(),
        )
    )


def test_number_rows_matches_row_number_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, nullif(id % 4, 0), 9) AS key", "hash(id) % 50 AS time", "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(df, ["key"], ["time", "id"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_df = derive(
        df, number="row_number() OVER (PARTITION BY key ORDER BY time, id) - 1"
    )
    assert_same_rows(collect_rows(numbered_df), collect_rows(expected_df))


def test_block_length_is_rejected_for_models_requiring_whole_series():
    class WholeHistory(NPTS):
        def reach(self, task: Task) -> None:
            return None

    with pytest.raises(SettingsError, match="NPTS.*cannot work in blocks"):
        TrainingSettings(SALES, 2, [SeasonalNaive(), WholeHistory()], block_length=100)
