"""The indexed model directory layout, which scales to any number of partitions.

::

    <model folder>/
        sessions/<UTC start time>/
            tables/<attempt>/      table data for all partitions, with the partition key as a column
            markers/<entry>.json   completion marker pointing to the successful write attempt
            settings.json, <label>/params.json
        index/<attempt>/           one row per partition of each session
        commits/<UTC start time>.json   the manifest, written last to commit the session

Executors read and write all table data. The driver handles only a few small JSON documents per table,
regardless of the partition count, and data files are never renamed. Attempts without a marker are never read.

Each partition's latest session is selected by aggregating the index. Sessions with identical settings
are then read together in a single scan and joined to that selection.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.functions.sql import literal, struct_of
from morrowcast.operators.frames import derive, summarise
from morrowcast.operators.skew import lookup_join
from morrowcast.sources.buckets import read_buckets, write_buckets
from morrowcast.sources.files import FileSystem, escape_glob
from morrowcast.sources.sessions import MANIFEST, TABLE_NUMBER, SessionStore
from morrowcast.sources.tables import materialise, read_files, write_files

_SESSIONS = "sessions"
_INDEX = "index"
_COMMITS = "commits"
# Every stored row includes its partition key (in ``SeriesSpec.run_key`` format) and its session name.
_SESSION_KEY_SCHEMA = StructType().add("_run", "string").add("_session", "string")


def is_indexed(spark: SparkSession, model_folder: str) -> bool:
    return FileSystem(spark, model_folder).exists(f"{model_folder}/{_SESSIONS}")


def _read_committed_manifests(spark: SparkSession, model_folder: str) -> DataFrame:
    """Read the ``manifest`` of each committed ``training_session``."""
    commits_dir = f"{model_folder}/{_COMMITS}"
    paths = (
        [escape_glob(commits_dir)]
        if FileSystem(spark, commits_dir).exists(commits_dir)
        else []
    )
    manifests_df = read_files(spark, paths, "value string", "text", wholetext=True)
    return manifests_df.selectExpr(
        "get_json_object(value, '$.session') AS training_session", "value AS manifest"
    )


def session_index(spark: SparkSession, model_folder: str) -> DataFrame:
    """Return one row per committed ``training_session`` and partition, with the JSON partition key in ``run``."""
    # List commits before the index so that every listed commit is guaranteed to have its index entries.
    committed_df = _read_committed_manifests(spark, model_folder).selectExpr(
        "training_session", "true AS is_finished"
    )
    index_dir = f"{model_folder}/{_INDEX}"
    paths = (
        [escape_glob(index_dir)]
        if FileSystem(spark, index_dir).exists(index_dir)
        else []
    )
    index_df = read_files(
        spark, paths, "run string, training_session string", recursiveFileLookup=True
    )
    return (
        lookup_join(index_df, committed_df, ["training_session"], ["run"])
        .filter("is_finished")
        .drop("is_finished")
        .distinct()
    )


def open_indexed(
    spark: SparkSession, model_folder: str, name: str | None
) -> list[tuple[SessionStore, dict]]:
    """Open the named session, or each partition's latest session if ``name`` is None.

    Return one (store, manifest) pair per group of sessions with identical settings. Only the
    manifests of the selected sessions are collected to the driver.
    """
    index_df = session_index(spark, model_folder).filter(
        "true" if name is None else f"training_session = {literal(name)}"
    )
    latest_df = materialise(
        summarise(index_df, ["run AS _run"], _chosen="max(training_session)"),
        "chosen-sessions",
    )
    names_df = latest_df.selectExpr("_chosen AS training_session").distinct()
    by_settings: dict[str, list[dict]] = {}
    for _, manifest_json in sorted(
        _read_committed_manifests(spark, model_folder)
        .join(names_df, "training_session")
        .collect()
    ):
        manifest = json.loads(manifest_json)
        by_settings.setdefault(
            json.dumps(manifest | {"session": None, "tables": None}), []
        ).append(manifest)
    groups = sorted(
        by_settings.values(), key=lambda manifests: manifests[-1]["session"]
    )
    # If only one session is selected, it applies to all of its partitions, so no filtering is needed.
    selection_df = None if sum(map(len, groups)) == 1 else latest_df
    return [
        (SelectedSessions(spark, model_folder, manifests, selection_df), manifests[-1])
        for manifests in groups
    ]


class IndexedSession(SessionStore):
    """Storage for a single session in the indexed layout."""

    def _path(self, entry: str) -> str:
        dir_name = self.name.replace(":", "-")
        relative_path = (
            f"{_COMMITS}/{dir_name}.json"
            if entry == MANIFEST
            else f"{_SESSIONS}/{dir_name}/{entry}"
        )
        return f"{self.model_folder}/{relative_path}"

    def _marker(self, entry: str) -> str:
        return (
            entry
            if entry.endswith(".json")
            else f"markers/{entry.replace('/', '.')}.json"
        )

    def has(self, entry: str) -> bool:
        return self.files.exists(self._path(self._marker(entry)))

    def write_document(self, entry: str, document: dict) -> None:
        if not self.has(entry):
            self.files.write_json(self._path(self._marker(entry)), document)

    def read_document(self, entry: str) -> dict:
        return self.files.read_json(self._path(self._marker(entry)))

    def write_tables(
        self,
        rows: DataFrame,
        entries: Sequence[str],
        partition_by: Mapping[str, str],
        table_index_expr: str = "0",
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> bool:
        attempt_dir = self._path(f"tables/{uuid.uuid4().hex}")
        run_key_expr = f"to_json({struct_of(partition_by)})" if partition_by else "''"
        keyed_df = derive(
            rows,
            _run=run_key_expr,
            _session=literal(self.name),
            **{TABLE_NUMBER: table_index_expr},
        )
        if buckets:
            write_buckets(keyed_df, attempt_dir, "series", buckets, [TABLE_NUMBER])
        else:
            write_files(keyed_df, attempt_dir, file_format, [TABLE_NUMBER])
        table_paths = [
            f"{attempt_dir}/{TABLE_NUMBER}={table_index}"
            for table_index in range(len(entries))
        ]
        has_rows = any(map(self.files.exists, table_paths))
        # A session with no rows at all has nothing to resume, so no markers are written for it.
        if has_rows or self.files.exists(self._path("markers")):
            for entry, path in zip(entries, table_paths):
                self.files.make_folder(path)
                self.write_document(
                    entry,
                    {
                        "entry": entry,
                        "path": path.removeprefix(f"{self.model_folder}/"),
                    },
                )
        return has_rows

    def commit(self, manifest: dict, runs_df: DataFrame) -> None:
        index_df = derive(runs_df.distinct(), training_session=literal(self.name))
        write_files(index_df, f"{self.model_folder}/{_INDEX}/{uuid.uuid4().hex}")
        marker_names = [
            name
            for name in self.files.names(self._path("markers"))
            if name.endswith(".json")
        ]
        markers = (self.read_document(f"markers/{name}") for name in marker_names)
        table_paths = {marker["entry"]: marker["path"] for marker in markers}
        self.write_document(
            MANIFEST, manifest | {"session": self.name, "tables": table_paths}
        )

    def read_table(
        self,
        entry: str,
        schema: StructType,
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> DataFrame:
        return self._scan(
            [self.read_document(entry)["path"]], schema, file_format, buckets
        )

    def _scan(
        self,
        table_paths: Sequence[str],
        schema: StructType,
        file_format: str,
        buckets: int | None,
    ) -> DataFrame:
        if buckets:
            return read_buckets(
                self.spark, self.model_folder, table_paths, schema, "series", buckets
            )
        return read_files(
            self.spark,
            [escape_glob(f"{self.model_folder}/{path}") for path in table_paths],
            schema,
            file_format,
        )


class SelectedSessions(IndexedSession):
    """A combined view of committed sessions with identical settings.

    ``selection_df`` maps each partition to its session. The view uses the latest session's name and documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_folder: str,
        manifests: Sequence[dict],
        selection_df: DataFrame | None,
    ):
        super().__init__(spark, model_folder, manifests[-1]["session"])
        self._manifests = manifests
        self._choice = selection_df

    def read_table(
        self,
        entry: str,
        schema: StructType,
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> DataFrame:
        table_paths = [manifest["tables"][entry] for manifest in self._manifests]
        if self._choice is None:
            return self._scan(table_paths, schema, file_format, buckets)
        df = self._scan(
            table_paths,
            StructType([*schema, *_SESSION_KEY_SCHEMA]),
            file_format,
            buckets,
        )
        joined_df = lookup_join(
            df, self._choice, ["_run"], salt_by=_series_key_columns(schema)
        )
        return joined_df.filter("_session = _chosen").drop(
            *_SESSION_KEY_SCHEMA.names, "_chosen"
        )

    def with_names(self, rows: DataFrame, run_key_expr: str) -> DataFrame:
        if len(self._manifests) == 1:
            return super().with_names(rows, run_key_expr)
        joined_df = lookup_join(
            derive(rows, _run=run_key_expr),
            self._choice,
            ["_run"],
            salt_by=_series_key_columns(rows.schema),
        )
        return joined_df.drop("_run").withColumnRenamed("_chosen", "training_session")


def _series_key_columns(schema: StructType) -> list[str]:
    """Return the columns that identify a series within a partition: ``series``, or a report's string columns."""
    return (
        ["series"]
        if "series" in schema.names
        else [field.name for field in schema if field.dataType.typeName() == "string"]
    )
