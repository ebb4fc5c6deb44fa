"""DataFrame access to stored training sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.errors import SelectionError, SettingsError, require_choice
from morrowcast.functions.sql import literal
from morrowcast.models import Model
from morrowcast.operators.blocks import own_points
from morrowcast.operators.frames import derive, stack
from morrowcast.operators.selection import LATEST_SESSION
from morrowcast.operators.series import rejections, unpack_series
from morrowcast.plans.packing import PackedHistory
from morrowcast.settings import TrainingSettings
from morrowcast.sources import sessions
from morrowcast.sources.session_index import IndexedSession, is_indexed, open_indexed
from morrowcast.sources.sessions import (
    SessionFolders,
    SessionStore,
    finished_sessions,
    has_session_folders,
)
from morrowcast.sources.tables import restore_empty_strings

LAYOUTS = {"folders": SessionFolders, "indexed": IndexedSession}


class Session:
    """Reader for a training job's stored output. Every table is lazily evaluated and covers all partitions."""

    def __init__(self, folders: SessionStore, document: dict) -> None:
        self.folders, self.name = folders, folders.name
        self.settings = TrainingSettings.from_document(document)
        self.input_comments: dict[str, str] = document["column_comments"]
        self._document = document

    def _table(
        self, entry: str, schema_json: dict, file_format: str = "parquet"
    ) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        return self.folders.read_table(
            entry, schema, file_format, get_bucket_count(self.settings, entry, schema)
        )

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The columns to partition result tables by on write. Empty unless the session uses the ``folders`` layout."""
        return (
            self.settings.spec.partitions
            if isinstance(self.folders, SessionFolders)
            else ()
        )

    def series(self) -> DataFrame:
        """Return the series table that the models were trained on."""
        return self._table(sessions.TRAINING_SERIES, self._document["series_schema"])

    def packed(self) -> PackedHistory:
        """Return the training series along with their blocks, if any were stored."""
        block_schema = self._document.get("block_schema")
        return PackedHistory(
            self.settings,
            self.series(),
            block_schema and self._table(sessions.TRAINING_BLOCKS, block_schema),
        )

    def history(self) -> DataFrame:
        """Return the training series unpacked to one row per series and period."""
        return unpack_series(own_points(self.packed().stretches), self.settings.spec)

    def _rejected_series(self) -> DataFrame:
        return self._table(sessions.REJECTED_SERIES, self._document["series_schema"])

    def all_series(self) -> DataFrame:
        """Return the series table for the full history, including rejected series."""
        return stack([self.series(), self._rejected_series()])

    def rejected(self) -> DataFrame:
        """Return the series excluded from training, each with its rejection reason."""
        return rejections(self._rejected_series(), self.settings.spec)

    def model(self, label: str) -> Model:
        if label not in self.settings.labels:
            raise SelectionError(
                f"Session {self.name} has no model '{label}'; it has {self.settings.labels}."
            )
        return self.settings.models[self.settings.labels.index(label)]

    def params(self, label: str) -> dict:
        return self.folders.read_document(f"{label}/{sessions.PARAMS}")

    def fitted(self, label: str, cut: int | None = 0) -> DataFrame | None:
        """Return a model's fitted parameters, if any, for a backtest ``cut`` (0: full history, None: all cuts)."""
        schema = self.params(label)["model_schema"]
        cut_filter = "true" if cut is None else f"cut = {cut}"
        return (
            None
            if schema is None
            else self._table(f"{label}/{sessions.MODEL}", schema).filter(cut_filter)
        )

    def backtest_forecasts(self, label: str, levels: Sequence[float]) -> DataFrame:
        """Forecast the ``held_out`` periods with a stored model at the given quantile levels, without refitting."""
        model = self.model(label)
        cuts = self.settings.rolling_windows.cuts
        test_records, task = model.own_view(
            self.packed().tested_records(cuts), self.settings.task
        )
        fitted = self.fitted(label, cut=None)
        return model.forecast(
            test_records,
            None if fitted is None else fitted.filter("cut > 0"),
            task,
            levels,
        )

    def backtests(self) -> DataFrame:
        """Return all models' scores and ``median`` forecasts per record and cut, labelled by a ``model`` column."""

        def read_backtest(label: str) -> DataFrame:
            backtest_df = self._table(
                f"{label}/{sessions.BACKTEST}", self.params(label)["backtest_schema"]
            )
            return derive(backtest_df, model=literal(label))

        return stack(map(read_backtest, self.settings.labels))

    def metrics(self) -> DataFrame:
        """Return all stored metric rows, unordered."""
        metrics_df = self._table(
            sessions.METRICS, self._document["metrics_schema"], "csv"
        )
        return restore_empty_strings(metrics_df, self.settings.spec.keys)


def get_bucket_count(
    settings: TrainingSettings, entry: str, schema: StructType
) -> int | None:
    """Return a table's bucket count, or None if it is not bucketed.

    Only tables with a few rows per series are bucketed, so that a series' blocks are not colocated.
    """
    is_series_level = "series" in schema.names and entry not in (
        sessions.TRAINING_BLOCKS,
        sessions.METRICS,
    )
    return settings.buckets if is_series_level else None


def create_session_store(
    spark: SparkSession,
    model_folder: str,
    name: str,
    settings: TrainingSettings,
    layout: str | None,
) -> SessionStore:
    """Create a session store, preserving the model folder's existing layout.

    A new model folder defaults to ``indexed`` if there are partitions or buckets.
    """
    require_choice("layout", layout, (None, *LAYOUTS))
    existing_layout = (
        "indexed"
        if is_indexed(spark, model_folder)
        else has_session_folders(spark, model_folder) and "folders"
    )
    layout = (
        layout
        or existing_layout
        or ("indexed" if settings.spec.partitions or settings.buckets else "folders")
    )
    if existing_layout and existing_layout != layout:
        raise SettingsError(
            f"'{model_folder}' has the layout '{existing_layout}'. Use another folder for '{layout}'."
        )
    if settings.buckets and layout != "indexed":
        raise SettingsError(
            "Only a model folder with the layout 'indexed' can have 'buckets'."
        )
    return LAYOUTS[layout](spark, model_folder, name)


def open_sessions(
    spark: SparkSession, model_folder: str, name: str = LATEST_SESSION
) -> list[Session]:
    """Open the finished session with the given name, or the latest finished session of each partition.

    Partitions that were last trained together share a ``Session``, and therefore one query plan. In the
    indexed layout, they only need to have been trained with the same settings.
    """
    name_filter = None if name == LATEST_SESSION else name
    if is_indexed(spark, model_folder):
        matches = open_indexed(spark, model_folder, name_filter)
    else:
        partitions_by_name = sorted(
            finished_sessions(spark, model_folder, name_filter).items()
        )
        stores = (
            SessionFolders(spark, model_folder, *item) for item in partitions_by_name
        )
        matches = [
            (folders, folders.read_document(sessions.MANIFEST)) for folders in stores
        ]
    if not matches:
        name_clause = "" if name_filter is None else f" named {name}"
        raise SelectionError(
            f"There is no finished training session{name_clause} in '{model_folder}'."
        )
    return [Session(*session_args) for session_args in matches]
