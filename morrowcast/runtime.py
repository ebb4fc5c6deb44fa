"""Spark runtime helpers for shared storage, reliable checkpoints, caching, repartitioning and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from morrowcast.errors import SettingsError

Result = TypeVar("Result")

_BYTES_PER_EXPENSIVE_TASK = 4 << 20
# Rows take roughly 100x more space in a task's hash tables and sort buffers than in Parquet.
_BYTES_PER_BOUNDED_TASK = 1 << 20
_BYTES_PER_SORTING_TASK = 2 << 20
_MAX_TASKS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is not set, fall back to a temporary directory, but only in local mode, which runs on a single machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="morrowcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/morrowcast/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across jobs and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    A row may contain thousands of periods, and a worker holds several copies of its batch off-heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(conf_key, "8m")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes. It tends to overestimate when statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks for compute-intensive work on ``rows``.

    Uses at least one task per core and scales with data size, up to ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    tasks_by_size = min(
        estimated_bytes(rows) // _BYTES_PER_EXPENSIVE_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` into a fixed number of partitions.

    Adaptive query execution (AQE) coalesces partitions by size, so it would otherwise run a few megabytes of
    expensive model fits on a single core.
    """
    return rows.repartition(task_count(rows), *keys)


def _estimate_source_bytes(rows: DataFrame) -> int | None:
    """Return the smaller of the total source size and the plan's size estimate, or None if unknown (e.g. for RDDs)."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    size = sum(int(str(source.stats().sizeInBytes())) for source in sources)
    if size >= rows.sparkSession._jconf.defaultSizeInBytes() or any(
        source.nodeName() == "LogicalRDD" for source in sources
    ):
        return None
    return min(size, estimated_bytes(rows))


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows``, scaling the partition count with input size to keep the partition size constant.

    Falls back to ``spark.sql.shuffle.partitions`` if the size is unknown.
    """
    spark = rows.sparkSession
    size = _estimate_source_bytes(rows)
    if size is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        num_partitions = min(size // _BYTES_PER_BOUNDED_TASK, _MAX_TASKS)
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, num_partitions), *keys
    )


def repartition_for_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a large DataFrame into partitions small enough to sort in memory.

    AQE sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``, so it only
    determines the partition count when the input is small or its size is unknown.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        (_estimate_source_bytes(rows) or 0) / (num_cores * _BYTES_PER_SORTING_TASK)
    )
    return (
        rows.repartition(min(num_waves * num_cores, _MAX_TASKS), *keys)
        if num_waves > 1
        else rows.repartition(*keys)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
