"""A keyed Parquet table to which each micro-batch appends only the keys that it changes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.errors import SettingsError
from morrowcast.functions.sql import partition_by, quote_all, sum_of
from morrowcast.operators.frames import derive, stack
from morrowcast.runtime import cached, estimated_bytes
from morrowcast.sources.files import escape_glob
from morrowcast.sources.tables import read_files, rebalance_for_write, write_files
from morrowcast.sources.versioned import VersionLog

Step = Callable[[DataFrame], DataFrame]

COMPACTION_FAN_IN = 8
_METADATA_COLUMNS = ("_place", "_version", "_exists")
# Number of low bits of the ``place`` expression used to bucket rows on write.
_BUCKET_BITS = 10
# Lookups skip data at page granularity, so pages are kept small: about 4 KB across all columns.
_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}
_PAGE_BYTES = 4096
# A batch with more than _MOST_PLACES distinct positions falls back to a full table scan.
_PLACES_PER_SCAN, _MOST_PLACES = 256, 8192


class _Part(NamedTuple):
    """A folder of change records and the number of ``batches`` that it covers."""

    folder: str
    batches: int


class ChangeLog:
    """A versioned, keyed table. Each version replaces all rows for its keys, and reads return the latest per key.

    Whenever eight parts cover the same number of batches, they are compacted into one. This keeps the part count
    low, and a row is rewritten only once each time the number of batches grows eightfold. Parts are sorted by a
    position derived from ``place``, an integer expression of the keys such as a day or a hash. A lookup reads only
    the pages that can contain its positions, so its cost scales with the batch rather than the table. Writes are
    idempotent per version, so a batch can safely be replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], place: str
    ) -> None:
        self.spark = spark
        self.path = path
        self._versions = VersionLog(spark, path)
        self._keys = ["_place", *keys]
        place = f"bigint({place})"
        self._place = f"shiftleft({place}, {64 - _BUCKET_BITS}) | shiftrightunsigned({place}, {_BUCKET_BITS})"

    def read(self) -> DataFrame:
        """Return the rows as of the latest version."""
        manifest = self._versions.read()
        return self._visible(
            self._latest(self._entries(manifest, manifest["parts"]), manifest["parts"])
        )

    def look_up(self, lookup_df: DataFrame, version: int) -> DataFrame:
        """Return the rows for the keys in ``lookup_df`` as of ``version``."""
        manifest = self._versions.read(version)
        keys = self._keys_of(lookup_df)
        if manifest.get("place") != self._place:
            raise SettingsError(
                f"The rows in '{self.path}' were placed by another rule. Start the job in a new folder."
            )
        positions = sorted(
            row[0] for row in keys.select("_place").distinct().take(_MOST_PLACES + 1)
        )
        candidates_df = _prefilter_by_positions(
            self._entries(manifest, manifest["parts"]), positions
        )
        matched_df = candidates_df.join(keys, self._keys, "left_semi").selectExpr(
            *quote_all(candidates_df.columns)
        )
        return self._visible(self._latest(matched_df, manifest["parts"]))

    def written(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        manifest = self._versions.read(version)
        return self._visible(self._entries(manifest, [_Part(manifest["written"], 1)]))

    def replaced(self, version: int) -> DataFrame:
        """Return the previous rows of the keys for which ``version`` wrote rows."""
        written_df = self.written(version)
        return self.look_up(written_df, version - 1) if version else written_df.limit(0)

    def add(self, df: DataFrame, version: int) -> None:
        """Insert rows. All of their keys must be new."""
        if not self._versions.has(version):
            self._append(derive(df, _exists="true"), version)

    def merge(self, df: DataFrame, version: int, reduce: Step) -> None:
        """Upsert ``df`` by applying ``reduce`` to the union of its rows and the stored rows with the same keys."""
        if self._versions.has(version):
            return
        if not version:
            self._append(derive(reduce(df), _exists="true"), version)
            return
        with cached(df):
            self._append(
                derive(
                    reduce(stack([self.look_up(df, version - 1), df])), _exists="true"
                ),
                version,
            )

    def refresh(self, source_df: DataFrame, version: int, compute: Step) -> None:
        """Overwrite the keys in ``source_df`` with ``compute(source_df)``, deleting keys that have no result rows."""
        if not self._versions.has(version):
            computed_df = derive(compute(source_df), _exists="true", _place=self._place)
            changes_df = self._keys_of(source_df).join(computed_df, self._keys, "left")
            self._append(
                changes_df.selectExpr(*quote_all(computed_df.columns)), version
            )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return (
            derive(df, _place=self._place).selectExpr(*quote_all(self._keys)).distinct()
        )

    def _entries(self, manifest: dict, parts: Sequence[_Part]) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{folder}") for folder, _ in parts]
        return read_files(self.spark, paths, StructType.fromJson(manifest["schema"]))

    def _latest(self, entries_df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if len(parts) == 1:
            return entries_df
        version_rank = (
            f"rank() OVER ({partition_by(self._keys)} ORDER BY _version DESC)"
        )
        return (
            derive(entries_df, _recency=version_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    @staticmethod
    def _visible(entries_df: DataFrame) -> DataFrame:
        return entries_df.filter("_exists").drop(*_METADATA_COLUMNS)

    def _write(self, entries_df: DataFrame, num_batches: int) -> _Part:
        part = _Part(f"parts/{uuid.uuid4().hex}", num_batches)
        bucketed_df = rebalance_for_write(
            derive(entries_df, _shelf=f"shiftright(_place, {64 - _BUCKET_BITS})"),
            ["_shelf"],
        )
        write_files(
            bucketed_df.drop("_shelf").sortWithinPartitions("_place"),
            f"{self.path}/{part.folder}",
            **_PAGE_OPTIONS,
        )
        return part

    def _append(self, df: DataFrame, version: int) -> None:
        entries_df = derive(df, _place=self._place, _version=f"{version}L")
        previous_parts = self._versions.read(version - 1)["parts"] if version else []
        parts = [*map(_Part._make, previous_parts), self._write(entries_df, 1)]
        manifest = {
            "schema": entries_df.schema.jsonValue(),
            "written": parts[-1].folder,
            "place": self._place,
        }
        while (
            len(parts) >= COMPACTION_FAN_IN
            and parts[-COMPACTION_FAN_IN].batches == parts[-1].batches
        ):
            parts, parts_to_compact = (
                parts[:-COMPACTION_FAN_IN],
                parts[-COMPACTION_FAN_IN:],
            )
            compacted_df = self._latest(
                self._entries(manifest, parts_to_compact), parts_to_compact
            )
            parts.append(
                self._write(
                    compacted_df, sum(part.batches for part in parts_to_compact)
                )
            )
        self._versions.add(version, manifest | {"parts": parts})


def _prefilter_by_positions(
    entries_df: DataFrame, positions: Sequence[int]
) -> DataFrame:
    """Return a superset of the entries at ``positions``.

    Uses equality predicates because Parquet skips pages for those, but not for a long IN list.
    """
    if len(positions) > max(
        min(_MOST_PLACES, estimated_bytes(entries_df) // _PAGE_BYTES), _PLACES_PER_SCAN
    ):
        return entries_df
    predicates = [
        sum_of([f"_place = {pos}L" for pos in chunk], "OR")
        for chunk in batched(positions, _PLACES_PER_SCAN)
    ]
    return stack(map(entries_df.where, predicates or ["false"]))
