"""The training job: validate, backtest, refit and store."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from morrowcast.errors import EmptyInputError, ModelError, SettingsError
from morrowcast.functions.sql import literal, quote
from morrowcast.models import Model
from morrowcast.models.base import RECORD_KEY
from morrowcast.operators.frames import column_comments
from morrowcast.operators.metrics import (
    MEDIANS,
    METRICS,
    SCORE_SUMS,
    SCORED_LEVELS,
    score_forecasts,
)
from morrowcast.operators.validation import (
    check_schema,
    check_single_partition,
    raise_if_rejected,
)
from morrowcast.plans.packing import PackedHistory, pack_history
from morrowcast.plans.preparation import log_changes, preparation_changes
from morrowcast.plans.reports import evaluation_table, metrics_table, session_metrics
from morrowcast.plans.session import Session, get_bucket_count, create_session_store
from morrowcast.runtime import run_concurrently, limit_arrow_batch_size
from morrowcast.settings import TrainingSettings
from morrowcast.sources import sessions
from morrowcast.sources.files import require_paths_absent
from morrowcast.sources.sessions import new_session_name
from morrowcast.sources.tables import write_table
from morrowcast.spec import SeriesSpec

_log = logging.getLogger(__name__)

_BACKTEST_COLUMNS = (
    *RECORD_KEY,
    "length",
    f"{MEDIANS} AS median",
    *METRICS,
    *SCORE_SUMS,
)


def _resolve_spec(history: DataFrame, spec: SeriesSpec) -> SeriesSpec:
    """Return the spec with its targets in table column order and all unassigned columns added as passthrough."""
    unassigned_columns = [name for name in history.columns if name not in spec.columns]
    targets = [name for name in history.columns if name in spec.targets]
    return spec.but(
        targets=targets, passthrough=(*spec.passthrough, *unassigned_columns)
    )


def _serialize_schema(df: DataFrame) -> dict:
    """Serialize a schema as nullable, as it is on read, so sessions with the same input types store the same schema."""
    return df.schema.toNullable().jsonValue()


class TrainingJob:
    """Runs the stages of one training session.

    Each stage writes its output and skips any that already exists, so an interrupted job can be
    resumed by starting another with the same ``session_name``.
    """

    def __init__(
        self,
        history: DataFrame,
        settings: TrainingSettings,
        model_folder: str,
        session_name: str | None = None,
        layout: str | None = None,
    ) -> None:
        check_schema(history.schema, settings.spec)
        self.history = history
        self.settings = replace(settings, spec=_resolve_spec(history, settings.spec))
        self.folders = create_session_store(
            history.sparkSession,
            model_folder,
            session_name or new_session_name(),
            settings,
            layout,
        )

    def _partition_values(self, holder: str) -> dict[str, str]:
        """Map each partition column to a field of the ``holder`` struct, or a top-level column if it is empty."""
        return {
            name: f"{holder}.{quote(name)}" if holder else quote(name)
            for name in self.settings.spec.partitions
        }

    def _store(
        self,
        df: DataFrame,
        entry: str,
        holder: str = "series",
        file_format: str = "parquet",
    ) -> None:
        if not self.folders.has(entry):
            options = {
                "file_format": file_format,
                "buckets": get_bucket_count(self.settings, entry, df.schema),
            }
            self.folders.write_tables(
                df, [entry], self._partition_values(holder), **options
            )

    def _fit(self, model: Model, packed: PackedHistory) -> DataFrame | None:
        """Fit a model on every window and the full history in one query plan, and return the stored parameters."""
        cuts = [*self.settings.rolling_windows.cuts, 0]
        entry = f"{model.label}/{sessions.MODEL}"
        fitted = model.fit(
            *model.own_view(packed.training_records(cuts), self.settings.task)
        )
        if fitted is None:
            return None
        # Neural networks are not fitted per series, so their partition values are only in the ``run`` JSON string.
        partition_schema = StructType(
            [self.history.schema[name] for name in self.settings.spec.partitions]
        )
        struct_expr = (
            "series"
            if "series" in fitted.columns
            else f"from_json(run, {literal(partition_schema.json())})"
        )
        self._store(fitted, entry, struct_expr)
        return self.folders.read_table(
            entry,
            fitted.schema,
            buckets=get_bucket_count(self.settings, entry, fitted.schema),
        )

    def _backtest(
        self, model: Model, packed: PackedHistory, fitted: DataFrame | None
    ) -> DataFrame:
        test_records, task = model.own_view(
            packed.tested_records(self.settings.rolling_windows.cuts),
            self.settings.task,
        )
        scores = score_forecasts(
            model.forecast(test_records, fitted, task, SCORED_LEVELS)
        ).selectExpr(*_BACKTEST_COLUMNS)
        self._store(scores, f"{model.label}/{sessions.BACKTEST}")
        return scores

    def _store_history(self) -> dict:
        """Write the accepted and rejected series, and return the metadata needed to read them back."""
        windows = self.settings.rolling_windows
        folders = self.folders
        series, build_blocks = pack_history(
            self.history, self.settings, [*windows.cuts, 0], windows.min_length
        )
        entries = [sessions.TRAINING_SERIES, sessions.REJECTED_SERIES]
        partitions = self._partition_values("series")
        if not folders.write_tables(
            series,
            entries,
            partitions,
            "int(reason IS NOT NULL)",
            buckets=self.settings.buckets,
        ):
            raise EmptyInputError("The history table has no rows.")
        metadata = {
            "series_schema": _serialize_schema(series),
            "column_comments": column_comments(self.history),
        }
        if (blocks := build_blocks(series)) is not None:
            self._store(blocks, sessions.TRAINING_BLOCKS)
            metadata["block_schema"] = _serialize_schema(blocks)
        return metadata

    def prepare(self) -> Session:
        """Read the history once and split it into accepted and rejected series."""
        settings, folders = self.settings, self.folders
        requested = settings.to_document()
        if not folders.has(sessions.SETTINGS):
            folders.write_document(sessions.SETTINGS, requested | self._store_history())

        stored = folders.read_document(sessions.SETTINGS)
        if changed := [
            name for name in requested if requested[name] != stored.get(name)
        ]:
            raise SettingsError(
                f"Session {folders.name} was started with other values of {changed}. Start a new one."
            )
        session = Session(folders, stored)
        if settings.strict:
            raise_if_rejected(session.rejected())
        return session

    def train(self, session: Session, model: Model) -> None:
        """Fit and backtest one model, then mark it as complete."""
        label = model.label
        start_time = time.perf_counter()
        if self.folders.has(f"{label}/{sessions.PARAMS}"):
            return
        packed = session.packed()
        try:
            fitted = self._fit(model, packed)
            backtest = self._backtest(model, packed, fitted)
        except (PySparkException, Py4JJavaError) as error:
            raise ModelError(
                f"{label} failed. Resume with the session name {session.name}."
            ) from error
        params = {
            "options": model.options,
            "run_time": time.perf_counter() - start_time,
            "model_schema": None if fitted is None else fitted.schema.jsonValue(),
            "backtest_schema": backtest.schema.jsonValue(),
        }
        self.folders.write_document(f"{label}/{sessions.PARAMS}", params)
        _log.info(
            "Session %s: trained %s in %.1f s", session.name, label, params["run_time"]
        )

    def finish(self, session: Session) -> Session:
        """Write the metrics, then commit the manifest, which makes the session available for forecasting."""
        folders = self.folders
        if not folders.has(sessions.MANIFEST):
            metrics = session_metrics(session)
            self._store(metrics, sessions.METRICS, holder="", file_format="csv")
            manifest = folders.read_document(sessions.SETTINGS) | {
                "metrics_schema": _serialize_schema(metrics)
            }
            folders.commit(
                manifest,
                session.all_series().selectExpr(
                    f"{self.settings.spec.run_key()} AS run"
                ),
            )
        return Session(folders, folders.read_document(sessions.MANIFEST))

    def train_all(self) -> Session:
        """Run every stage except ``finish``. The models' Spark jobs run concurrently."""
        spark = self.history.sparkSession
        with limit_arrow_batch_size(spark):
            session = self.prepare()
            train_jobs = [
                partial(self.train, session, model) for model in self.settings.models
            ]
            run_concurrently(
                spark,
                [
                    *train_jobs,
                    partial(log_changes, session.all_series(), self.settings.spec),
                ],
            )
        return session


@dataclass(frozen=True)
class TrainingResult:
    """A finished session and its reports. Reports that were not written are computed on demand."""

    session: Session
    written_metrics: DataFrame | None = None
    written_evaluation: DataFrame | None = None

    @property
    def metrics(self) -> DataFrame:
        return (
            metrics_table(self.session)
            if self.written_metrics is None
            else self.written_metrics
        )

    @property
    def evaluation(self) -> DataFrame:
        return (
            evaluation_table(self.session)
            if self.written_evaluation is None
            else self.written_evaluation
        )

    @property
    def rejected(self) -> DataFrame:
        return self.session.rejected()

    @property
    def changes(self) -> DataFrame:
        return preparation_changes(
            self.session.all_series(), self.session.settings.spec
        )


def train_evaluate(
    history: DataFrame,
    settings: TrainingSettings,
    model_folder: str,
    *,
    metrics_path: str | None = None,
    evaluation_path: str | None = None,
    session_name: str | None = None,
    single_partition: bool = False,
    layout: str | None = None,
) -> TrainingResult:
    """Backtest the configured models, refit them on the full history, and store the session.

    If the spec has partition columns, each partition gets its own models, overall metrics and
    session, all computed by the same Spark jobs. The evaluation table includes every history column;
    to exclude extra columns, select only the spec's columns first.

    Args:
        model_folder: Root directory for sessions. Existing sessions are never modified.
        metrics_path, evaluation_path: Output paths for the two reports. They must not already exist.
        session_name: Name of an interrupted session to resume. By default, a new session is started.
        single_partition: Raise an error if the history contains more than one partition.
        layout: Storage layout for a new model folder. ``indexed``, the default with partitions, stores all
            partitions in shared tables and scales to any number of partitions. ``folders`` gives each partition
            its own session directories, and its own directory in every result table.
    """
    partitions = settings.spec.partitions
    require_paths_absent(history.sparkSession, metrics_path, evaluation_path)
    if single_partition and partitions:
        check_single_partition(history, partitions)
    job = TrainingJob(history, settings, model_folder, session_name, layout)
    session = job.train_all()
    write_report = partial(write_table, partition_by=session.folder_columns)

    def finish_session() -> tuple[Session, DataFrame | None]:
        finished_session = job.finish(session)
        return finished_session, metrics_path and write_report(
            metrics_table(finished_session), metrics_path
        )

    def write_evaluation() -> DataFrame | None:
        return evaluation_path and write_report(
            evaluation_table(session), evaluation_path
        )

    (finished_session, metrics), evaluation = run_concurrently(
        history.sparkSession, [finish_session, write_evaluation]
    )
    return TrainingResult(finished_session, metrics, evaluation)
