"""The session storage interface and the directory-per-partition layout.

::

    <model folder>/[<column>=<value>/...]<UTC start time>/
        train_dataset/         accepted series, which also record the trained identifiers
        rejected_series/       rejected series and their rejection reasons
        train_blocks/          all data points, if the series are stored in blocks
        settings.json          written after the history has been read
        <label>/model/         fitted parameters, if the model has any
        <label>/backtest/      scores and median forecasts for the held-out periods
        <label>/params.json    written when the model is complete
        metrics.csv/
        manifest.json          written last to commit the session

A single Spark job writes a table for all partitions. Each partition's output is then published by a
rename, so session entries are always complete, and they are never overwritten. Listings, renames and
document I/O run concurrently across partitions, but all on the driver. This scales to a few hundred
partitions; for more, see ``session_index``.
"""

from __future__ import annotations

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.errors import SettingsError
from morrowcast.functions.sql import literal
from morrowcast.operators.frames import derive
from morrowcast.sources.files import FileSystem, escape_glob, for_each_path
from morrowcast.sources.tables import read_files, write_files

# A session name is its UTC start time, such as 2025-01-31T08:30:00.000000Z.
SESSION_NAME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z"
# Directory names use hyphens instead of colons, which Hadoop paths do not allow.
_SESSION_FOLDER = re.compile(SESSION_NAME.replace(":", "-"))

SETTINGS = "settings.json"
MANIFEST = "manifest.json"
METRICS = "metrics.csv"
TRAINING_SERIES = "train_dataset"
REJECTED_SERIES = "rejected_series"
TRAINING_BLOCKS = "train_blocks"
MODEL = "model"
BACKTEST = "backtest"
PARAMS = "params.json"

# Partition by copies of the partition columns so the data files retain the exact values.
_PARTITION_COPY_PREFIX = "_in_"
TABLE_NUMBER = "_table"


def new_session_name() -> str:
    """Return the current UTC time as a session name, waiting for a clock tick so the next name sorts later."""
    start_time = datetime.now(UTC)
    while datetime.now(UTC) == start_time:
        time.sleep(0.001)
    return start_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _session_name(dir_name: str) -> str:
    date_part, _, time_part = dir_name.partition("T")
    return f"{date_part}T{time_part.replace('-', ':')}"


def _entry_path(model_folder: str, partition: str, session: str, entry: str) -> str:
    return f"{model_folder}{partition}/{session.replace(':', '-')}/{entry}"


def _walk_partitions(fs: FileSystem, root: str) -> dict[str, list[str]]:
    """List ``root`` and its partition directories breadth-first, returning the listings keyed by relative path."""
    listings, current_level = {}, [""]
    while current_level:
        listings |= for_each_path(
            lambda relative_path: fs.names(root + relative_path), current_level
        )
        entries = (
            (parent, name) for parent in current_level for name in listings[parent]
        )
        current_level = [
            f"{parent}/{name}"
            for parent, name in entries
            if "=" in name and not name.startswith(f"{TABLE_NUMBER}=")
        ]
    return listings


def find_sessions(spark: SparkSession, model_folder: str) -> dict[str, list[str]]:
    """Map each partition path that has sessions to their names, latest first, including uncommitted sessions."""
    sessions = {
        partition: [
            _session_name(name)
            for name in reversed(names)
            if _SESSION_FOLDER.fullmatch(name)
        ]
        for partition, names in _walk_partitions(
            FileSystem(spark, model_folder), model_folder
        ).items()
    }
    return {partition: names for partition, names in sessions.items() if names}


def has_session_folders(spark: SparkSession, model_folder: str) -> bool:
    names = FileSystem(spark, model_folder).names(model_folder)
    return any("=" in name or _SESSION_FOLDER.fullmatch(name) for name in names)


def finished_sessions(
    spark: SparkSession, model_folder: str, name: str | None
) -> dict[str, list[str]]:
    """Group partitions by their latest committed session. If ``name`` is given, consider only that session."""
    fs = FileSystem(spark, model_folder)
    sessions_by_partition = find_sessions(spark, model_folder)

    def find_latest_committed(partition: str) -> str | None:
        candidates = (
            session
            for session in sessions_by_partition[partition]
            if name in (session, None)
        )
        return next(
            (
                session
                for session in candidates
                if fs.exists(_entry_path(model_folder, partition, session, MANIFEST))
            ),
            None,
        )

    partitions_by_session: dict[str, list[str]] = {}
    for partition, latest_session in for_each_path(
        find_latest_committed, list(sessions_by_partition)
    ).items():
        if latest_session is not None:
            partitions_by_session.setdefault(latest_session, []).append(partition)
    return partitions_by_session


class SessionStore(ABC):
    """Write-once storage for a session's tables and JSON documents, keyed by *entry* name."""

    def __init__(self, spark: SparkSession, model_folder: str, name: str) -> None:
        if not re.fullmatch(SESSION_NAME, name):
            raise SettingsError(
                f"A session is named like 2025-01-31T08:30:00.000000Z, not {name!r}."
            )
        self.spark = spark
        self.model_folder = model_folder
        self.name = name
        self.files = FileSystem(spark, model_folder)

    @abstractmethod
    def has(self, entry: str) -> bool:
        """Return whether the entry has been fully written."""

    @abstractmethod
    def write_document(self, entry: str, document: dict) -> None:
        """Write a JSON document unless a previous attempt of this session already wrote it."""

    @abstractmethod
    def read_document(self, entry: str) -> dict:
        """Read a JSON document. Documents are identical across partitions."""

    @abstractmethod
    def write_tables(
        self,
        rows: DataFrame,
        entries: Sequence[str],
        partition_by: Mapping[str, str],
        table_index_expr: str = "0",
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> bool:
        """Write each row to the table ``entries[table_index_expr]`` and return whether there were any rows.

        ``partition_by`` maps partition columns to SQL expressions, and ``buckets`` is the bucket count for
        the ``series`` column. Entries written by a previous attempt of this session are left unchanged.
        """

    @abstractmethod
    def read_table(
        self,
        entry: str,
        schema: StructType,
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> DataFrame:
        """Read a stored table across all partitions."""

    @abstractmethod
    def commit(self, manifest: dict, runs_df: DataFrame) -> None:
        """Make the session available for forecasting in the partitions listed in the ``run`` column."""

    def with_names(self, rows: DataFrame, run_key_expr: str) -> DataFrame:
        """Add the ``training_session`` for each row's partition, as identified by ``run_key_expr``."""
        return derive(rows, training_session=literal(self.name))


class SessionFolders(SessionStore):
    """Storage for a single session, with one directory under each partition path in ``partitions``."""

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        name: str,
        partitions: Sequence[str] | None = None,
    ):
        super().__init__(spark, model_folder, name)
        if partitions is None:
            partitions = [
                path
                for path, names in find_sessions(spark, model_folder).items()
                if name in names
            ]
        self.partitions = list(partitions)

    def path(self, partition: str, entry: str) -> str:
        return _entry_path(self.model_folder, partition, self.name, entry)

    def _lacking(self, entry: str, partitions: Sequence[str]) -> list[str]:
        has_entry = for_each_path(
            lambda partition: self.files.exists(self.path(partition, entry)), partitions
        )
        return [partition for partition, exists in has_entry.items() if not exists]

    def _create(self, entry: str, create_fn: Callable[[str, str], None]) -> None:
        """Call ``create_fn(partition, entry_path)`` for each partition that is missing the entry."""
        for_each_path(
            lambda partition: create_fn(partition, self.path(partition, entry)),
            self._lacking(entry, self.partitions),
        )

    def has(self, entry: str) -> bool:
        """Return whether every partition has the entry, short-circuiting if the first one is missing it."""
        first = self.partitions[:1]
        remaining = self.partitions[1:]
        return (
            bool(first)
            and not self._lacking(entry, first)
            and not self._lacking(entry, remaining)
        )

    def write_document(self, entry: str, document: dict) -> None:
        self._create(entry, lambda _, path: self.files.write_json(path, document))

    def read_document(self, entry: str) -> dict:
        return self.files.read_json(self.path(self.partitions[0], entry))

    def write_tables(
        self,
        rows: DataFrame,
        entries: Sequence[str],
        partition_by: Mapping[str, str],
        table_index_expr: str = "0",
        file_format: str = "parquet",
        buckets: None = None,
    ) -> bool:
        """Write the tables, adding any new partitions to the session. Partitions without rows get empty tables."""
        partition_exprs = {
            f"{_PARTITION_COPY_PREFIX}{name}": expr
            for name, expr in partition_by.items()
        } | {TABLE_NUMBER: table_index_expr}
        with self.files.staging_folder(self.model_folder) as staging_dir:
            write_files(
                derive(rows, **partition_exprs),
                f"{staging_dir}/rows",
                file_format,
                list(partition_exprs),
            )
            staged_paths = self._staged_parts(f"{staging_dir}/rows")
            # Create all directories first so a restart can discover every partition that is missing a table.
            new_partitions = sorted(
                {partition for partition, _ in staged_paths}.difference(self.partitions)
            )
            for_each_path(
                self.files.make_folder,
                [self.path(partition, "") for partition in new_partitions],
            )
            self.partitions += new_partitions

            def publish_table(table_index: int, partition: str, path: str) -> None:
                if (partition, table_index) in staged_paths:
                    self.files.publish(staged_paths[partition, table_index], path)
                else:
                    self.files.make_folder(path)

            for table_index, entry in enumerate(entries):
                self._create(entry, partial(publish_table, table_index))
        return bool(staged_paths)

    def commit(self, manifest: dict, runs_df: DataFrame) -> None:
        self.write_document(MANIFEST, manifest)

    def _staged_parts(self, root: str) -> dict[tuple[str, int], str]:
        """Map each (partition path, table index) pair to the staged directory that Spark wrote for it."""
        return {
            (
                path.replace(f"/{_PARTITION_COPY_PREFIX}", "/"),
                int(name.partition("=")[2]),
            ): f"{root}{path}/{name}"
            for path, names in _walk_partitions(self.files, root).items()
            for name in names
            if name.startswith(f"{TABLE_NUMBER}=")
        }

    def read_table(
        self,
        entry: str,
        schema: StructType,
        file_format: str = "parquet",
        buckets: None = None,
    ) -> DataFrame:
        paths = [
            escape_glob(self.path(partition, entry)) for partition in self.partitions
        ]
        return read_files(self.spark, paths, schema, file_format)
