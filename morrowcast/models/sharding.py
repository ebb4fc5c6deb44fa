"""Data-parallel training and inference for neural networks.

Spark splits the series into windows and hashes them into shards of bounded size, so a long series or
a large partition only adds more shards. In each epoch every shard runs gradient descent from the
same weights, and Spark averages the results (Zinkevich et al., 2010). The weights are a DataFrame
with one row per partition and backtest window, checkpointed after each epoch.

A record's windows depend only on its length and cover all its periods. They are generated and
shuffled once, and every epoch trains on all of them. Windows duplicate each value many times, so
they are shuffled and cached as compressed payloads, which are sorted by shard once for all epochs.

Shards and seeds depend only on the data, and weights are averaged as integers, so the result
is independent of row order and cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowcast.functions.sql import literal
from morrowcast.kernels.batches import WindowShape
from morrowcast.kernels.learner import Learner, TrainingSchedule
from morrowcast.kernels.parcels import PAYLOAD_COLUMNS, deserialise_payloads, wrap
from morrowcast.kernels.ragged import nested_lists
from morrowcast.models.base import POOL_KEY, passthrough_columns
from morrowcast.operators.blocks import OWN_START, as_blocks
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.skew import lookup_join
from morrowcast.operators.windows import evenly_spaced_windows, latest_window
from morrowcast.runtime import cached, checkpoint, task_count
from morrowcast.sources.tables import materialise

_PLAN_COLUMNS = [*POOL_KEY, "windows", "shards"]
_WINDOW_COLUMNS = [
    "seed",
    "scale",
    "next_position",
    "context_values",
    "target_values",
    "feature_values",
]
_TIME_COLUMNS = ["calendar_codes", "lag_values"]

# Windows per shard: use small shards until there is enough parallelism, then grow them up to the large size.
_SMALL_SHARD = 3_200
_LARGE_SHARD = 50_000
_ENOUGH_SHARDS = 16
# Approximate limit on values per shard, so wider windows mean fewer windows per shard.
_SHARD_VALUES = 10_000_000
_WEIGHT_UNIT = 2.0**-24

# Maps a shard's windows and its network's weights to output arrays, each with one entry per window.
Compute = Callable[[pa.Table, np.ndarray], Sequence[np.ndarray]]


def _window_count(shape: WindowShape, schedule: TrainingSchedule) -> str:
    return f"{schedule.windows_per_horizon} * ceil(series_length / {shape.horizon})"


def training_windows(
    records: DataFrame, shape: WindowShape, schedule: TrainingSchedule
) -> DataFrame:
    count_expr = _window_count(shape, schedule)
    inputs = (shape.time_features, shape.feature_count)
    return evenly_spaced_windows(
        records,
        shape.context,
        shape.horizon,
        count_expr,
        shape.step,
        shape.min_context,
        *inputs,
    )


def train(
    records: DataFrame, learner: Learner, schedule: TrainingSchedule
) -> DataFrame:
    """Train one network per partition and cut.

    Each returned row has ``weights`` and an ``epochs`` array with the ``loss`` and ``window_count`` of each epoch.
    """
    shape = learner.shape
    plan = materialise(
        _training_plan(records, shape, _window_count(shape, schedule)), "training-plan"
    )
    windows = training_windows(
        lookup_join(records, plan, POOL_KEY, salt_by=["series", "next_position"]),
        shape,
        schedule,
    )
    networks = derive(
        plan,
        epochs="cast(array() AS array<struct<loss: double, window_count: bigint>>)",
    )
    windows = _with_shards(windows, carried=[])
    payloads = windows.mapInArrow(
        partial(wrap, key="shard_name"), f"shard_name string, {PAYLOAD_COLUMNS}"
    )
    schema = to_arrow_schema(windows.drop("shard_name").schema)
    with cached(
        _by_shard(payloads, task_count(records)).sortWithinPartitions("shard_name")
    ) as shards:
        # Materialise the cache so that the planner knows its partitioning and does not shuffle it again.
        shards.count()
        for epoch in range(schedule.epochs):
            networks = checkpoint(
                _average_weights(
                    _train_shards(shards, schema, networks, learner, schedule, epoch)
                )
            )
    return networks


def apply(
    records: DataFrame,
    networks: DataFrame,
    shape: WindowShape,
    compute_fn: Compute,
    columns: str,
) -> DataFrame:
    """Add array ``columns`` by applying ``compute_fn`` to each record's latest window and network weights."""
    windows = latest_window(
        records,
        shape.context,
        shape.horizon,
        shape.step,
        shape.time_features,
        shape.feature_count,
    )
    return apply_to_windows(
        windows, networks, compute_fn, passthrough_columns(records), columns
    )


def apply_to_windows(
    windows: DataFrame,
    networks: DataFrame,
    compute_fn: Compute,
    carried: Sequence[str],
    columns: str,
) -> DataFrame:
    """Return the ``carried`` and computed columns for each window. There must be no more windows than in training."""
    result_schema = StructType.fromDDL(columns)
    networks = networks.select(*POOL_KEY, "shards", "weights")
    result_names = result_schema.names
    joined = lookup_join(
        windows, networks.drop("weights"), POOL_KEY, salt_by=["series", "next_position"]
    )
    shards = _by_shard(_with_shards(joined, carried), task_count(windows))

    def apply_to_shard(shard_windows: pa.Table, network: pa.Table) -> pa.Table:
        results = map(nested_lists, compute_fn(shard_windows, _get_weights(network)))
        return _append_columns(
            shard_windows.select(carried), dict(zip(result_names, results))
        )

    return _map_shards(
        shards,
        networks,
        apply_to_shard,
        StructType([*(shards.schema[name] for name in carried), *result_schema]),
    )


def _training_plan(records: DataFrame, shape: WindowShape, count: str) -> DataFrame:
    """Compute the number of ``windows`` and ``shards`` for each network, given ``count`` windows per record."""
    max_shard_size = min(
        _LARGE_SHARD,
        math.ceil(
            _SHARD_VALUES / (shape.context + shape.horizon) / (1 + shape.feature_count)
        ),
    )
    shard_count = f"greatest(ceil(windows / {max_shard_size}), least(ceil(windows / {_SMALL_SHARD}), {_ENOUGH_SHARDS}))"
    first_blocks = as_blocks(records).where(f"{OWN_START} = 0")
    return derive(
        summarise(first_blocks, POOL_KEY, windows=f"sum({count})"),
        shards=f"int({shard_count})",
    )


def _with_shard_name(rows: DataFrame, number: str) -> DataFrame:
    # Use a single key column: a constant column in a composite key would hide the partitioning from the planner.
    return derive(
        rows, shard_name=f"concat_ws('/', run, string(cut), string({number}))"
    )


def _with_shards(windows: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Assign a ``seed`` and a shard to each window."""
    seeded = derive(windows, seed="xxhash64(series, target_name, next_position)")
    input_columns = [
        name for name in (*_WINDOW_COLUMNS, *_TIME_COLUMNS) if name in seeded.columns
    ]
    columns = dict.fromkeys([*carried, "shard_name", *input_columns])
    return _with_shard_name(seeded, "pmod(seed, shards)").select(*columns)


def _by_shard(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition by shard. Extra partitions make it less likely that two shards hash to the same one."""
    return rows.repartition(3 * num_tasks, "shard_name")


def _map_shards(
    shards: DataFrame, networks: DataFrame, shard_fn: Callable, schema: StructType
) -> DataFrame:
    """Cogroup each shard's windows with a copy of its network's row, and apply ``shard_fn``."""

    def apply_if_nonempty(windows, network):
        return (
            shard_fn(windows, network)
            if len(windows) and len(network)
            else pa.table({})
        )

    replicas = _with_shard_name(
        networks.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard"), "shard"
    )
    return (
        shards.groupBy("shard_name")
        .cogroup(replicas.groupBy("shard_name"))
        .applyInArrow(apply_if_nonempty, schema)
    )


def _train_shards(
    shards: DataFrame,
    schema: pa.Schema,
    networks: DataFrame,
    learner: Learner,
    schedule: TrainingSchedule,
    epoch: int,
) -> DataFrame:
    """Train for one epoch and return one row per shard, with its updated weights as fixed-point ``units``.

    ``schema`` describes the windows serialised in the shards' payloads.
    """
    network_columns = [*_PLAN_COLUMNS, "epochs"]

    def train_shard(payloads: pa.Table, network: pa.Table) -> pa.Table:
        windows = deserialise_payloads(payloads, schema)
        initial_weights = (
            _get_weights(network)
            if epoch
            else learner.network().starting_weights(schedule.seed)
        )
        shard = network["shard"][0].as_py()
        window_fraction = len(windows) / network["windows"][0].as_py()
        weights, loss = learner.descend(
            windows, initial_weights, schedule, epoch, shard, window_fraction
        )
        quantised_weights = nested_lists(
            np.rint(weights / _WEIGHT_UNIT).astype(np.int64)[None]
        )
        results = {
            "units": quantised_weights,
            "loss": pa.array([loss]),
            "window_count": pa.array([len(windows)]),
        }
        return _append_columns(network.select(network_columns), results)

    result_schema = StructType.fromDDL(
        "units array<bigint>, loss double, window_count bigint"
    )
    return _map_shards(
        shards,
        networks,
        train_shard,
        StructType(
            [*(networks.schema[name] for name in network_columns), *result_schema]
        ),
    )


def _average_weights(shard_results: DataFrame) -> DataFrame:
    """Average shard weights into one row per network. Each weight is summed separately, so no task sees all shards."""
    mean_weights = summarise(
        shard_results.selectExpr("*", "posexplode(units) AS (place, unit)"),
        [*_PLAN_COLUMNS, "epochs", "place"],
        weight=f"sum(unit) / count(*) * {literal(_WEIGHT_UNIT)}",
        epoch="struct(sum(loss * window_count) / sum(window_count) AS loss, sum(window_count) AS window_count)",
    )
    return summarise(
        mean_weights,
        _PLAN_COLUMNS,
        weights="sort_array(collect_list(struct(place, weight))).weight",
        epochs="array_append(any_value(epochs), max(epoch))",
    )


def _get_weights(network: pa.Table) -> np.ndarray:
    return network["weights"][0].values.to_numpy()


def _append_columns(table: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    for name, column in columns.items():
        table = table.append_column(name, column)
    return table
