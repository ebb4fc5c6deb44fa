import numpy as np
import pytest

from morrowcast.models import Task, arima
from tests.builders import collect_by_shop, make_model_inputs, make_weekly_series


def test_later_search_steps_use_fewer_partitions_and_select_the_same_models(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    partition_counts = []
    original_checkpoint = arima.checkpoint
    inputs_df = make_model_inputs(
        spark, {f"shop {i}": make_weekly_series(rng, 60) for i in range(6)}
    )
    model = arima.AutoARIMA(seasonal=False, d=0, max_p=2, max_q=1)

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(arima, "checkpoint", checkpoint_spy)
    coalesced = collect_by_shop(model.fit(inputs_df, Task(7)))
    assert partition_counts[0] > 1 and set(partition_counts[1:]) == {1}

    monkeypatch.setattr(arima, "_in_fewer_tasks", lambda df, work: df)
    uncoalesced = collect_by_shop(model.fit(inputs_df, Task(7)))
    assert len(uncoalesced) == len(coalesced) == 6
    for shop, expected in uncoalesced.items():
        assert (coalesced[shop].arima_orders, coalesced[shop].models_tried) == (
            expected.arima_orders,
            expected.models_tried,
        )
        assert coalesced[shop].sse == pytest.approx(expected.sse, rel=1e-9)


@pytest.mark.parametrize(
    ("work", "expected"), [(10**9, 40), (20_000_000, 10), (1_000_000, 2), (1, 1)]
)
def test_partition_count_scales_with_remaining_work(spark, work, expected):
    assert (
        arima._in_fewer_tasks(
            spark.range(40, numPartitions=40), work
        ).rdd.getNumPartitions()
        == expected
    )
