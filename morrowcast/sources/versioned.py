"""A versioned Parquet table that supports atomic merges without a table format installed on the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.errors import StorageError
from morrowcast.operators.frames import derive
from morrowcast.runtime import cached
from morrowcast.sources.files import FileSystem, escape_glob
from morrowcast.sources.tables import read_files, rebalance_for_write, write_files

_SEGMENT_COLUMN = "_segment"


class VersionLog:
    """A log of numbered manifests, each listing the data directories in one version of a table."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._table_path = table_path
        self._files = FileSystem(spark, table_path)

    def _path(self, version: int) -> str:
        return f"{self._table_path}/versions/{version:012}.json"

    def has(self, version: int) -> bool:
        return self._files.exists(self._path(version))

    def latest(self) -> int:
        names = [
            name
            for name in self._files.names(f"{self._table_path}/versions")
            if name.endswith(".json")
        ]
        if not names:
            raise StorageError(f"There is no table at '{self._table_path}'.")
        return int(names[-1].removesuffix(".json"))

    def read(self, version: int | None = None) -> dict:
        return self._files.read_json(
            self._path(self.latest() if version is None else version)
        )

    def add(self, version: int, manifest: dict) -> None:
        """Publish a version atomically. Its directories are invisible to readers until then."""
        self._files.write_json(self._path(version), manifest)


class VersionedTable:
    """A table stored as Parquet directories, with a manifest listing the directories in each version.

    The table is partitioned into segments by an integer expression, such as the month of a row's date.
    A merge writes new directories for the affected segments and then the manifest, so an interrupted
    merge leaves the table unchanged. Earlier versions remain readable; nothing is deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, segment_by: Callable[[DataFrame], str]
    ) -> None:
        """``segment_by`` builds the segment expression based on a DataFrame's column types."""
        self.spark, self.path = spark, path
        self._segment_by = segment_by
        self._versions = VersionLog(spark, path)

    def _segment(self, df: DataFrame) -> str:
        return f"coalesce(string(bigint({self._segment_by(df)})), 'none')"

    def _rows(self, manifest: dict, segment_dirs: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob(f"{self.path}/{segment_dir}") for segment_dir in segment_dirs
        ]
        return read_files(self.spark, paths, StructType.fromJson(manifest["schema"]))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        manifest = self._versions.read(version)
        return self._rows(manifest, manifest["segments"].values())

    def changes(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) rows of the segments modified by a version."""
        manifest = self._versions.read(version)
        return self._rows(manifest, manifest["replaced"]), self._rows(
            manifest, manifest["written"]
        )

    def create(self, df: DataFrame) -> None:
        """Write a large initial load as version 0, without a shuffle."""
        self._commit(0, df, kept={}, replaced=[], compact=False)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the segments affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``."""
        base_version = self._versions.latest()
        manifest = self._versions.read(base_version)
        with cached(changes_df):
            affected = {
                row[0]
                for row in changes_df.selectExpr(self._segment(changes_df))
                .distinct()
                .collect()
            }
            unchanged = {
                segment: path
                for segment, path in manifest["segments"].items()
                if segment not in affected
            }
            replaced = [
                path
                for segment, path in manifest["segments"].items()
                if segment in affected
            ]
            self._commit(
                base_version + 1,
                merge_fn(self._rows(manifest, replaced), changes_df),
                unchanged,
                replaced,
            )

    def _commit(
        self,
        version: int,
        df: DataFrame,
        kept: dict,
        replaced: list,
        compact: bool = True,
    ) -> None:
        data_dir = f"data/{version}-{uuid.uuid4().hex}"
        segmented_df = derive(df, **{_SEGMENT_COLUMN: self._segment(df)})
        if compact:
            segmented_df = rebalance_for_write(segmented_df, [_SEGMENT_COLUMN])
        write_files(
            segmented_df, f"{self.path}/{data_dir}", partition_by=[_SEGMENT_COLUMN]
        )
        names = FileSystem(self.spark, self.path).names(f"{self.path}/{data_dir}")
        written = {
            name.partition("=")[2]: f"{data_dir}/{name}"
            for name in names
            if name.startswith(_SEGMENT_COLUMN)
        }
        manifest = {
            "schema": df.schema.jsonValue(),
            "segments": kept | written,
            "written": list(written.values()),
            "replaced": replaced,
        }
        self._versions.add(version, manifest)
