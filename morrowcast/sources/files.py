"""Helpers for directories and small JSON files, built on the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

from morrowcast.errors import StorageError

Result = TypeVar("Result")

_MAX_CONCURRENT_CALLS = 32


def for_each_path(
    func: Callable[[str], Result], paths: Sequence[str]
) -> dict[str, Result]:
    """Apply ``func`` to each path and return the results by path. Calls are I/O-bound, so they run concurrently."""
    if len(paths) < 2:
        return {path: func(path) for path in paths}
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return dict(zip(paths, pool.map(func, paths)))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so a catalog resolves it to the same location."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def require(self, pattern: str) -> None:
        if not self._files.globStatus(self._path(pattern)):
            raise StorageError(
                f"There is nothing at '{pattern}'. Check the path, or run the job that writes it."
            )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def publish(self, source: str, target: str) -> None:
        """Move a completed file or directory to its final path with a single rename. Never overwrites the target."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path(source), target_path
        ):
            raise StorageError(
                f"Cannot create '{target}'. Another run may be writing to the same place."
            )

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory and delete it recursively on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        if not self.exists(path):
            raise StorageError(f"There is no file at '{path}'.")
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, document: object) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_path, json.dumps(document, indent=1).encode())
        self.publish(temp_path, path)

    def read_json(self, path: str) -> dict:
        return json.loads(self.read_bytes(path))


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``StorageError`` if any output path already exists, so a job fails before computing its results."""
    for path in filter(None, paths):
        if FileSystem(spark, path).exists(path):
            raise StorageError(
                f"'{path}' already exists, and results never replace anything. Choose a new path."
            )
