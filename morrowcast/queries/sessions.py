"""Queries over archived training sessions: catalog listings, model selection and request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.operators import catalog
from morrowcast.operators.catalog import SESSION_KEY
from morrowcast.operators.requests import check_requests, resolve_requests
from morrowcast.operators.selection import best_models, display_sessions
from morrowcast.queries.datasets import ARCHIVE_LAYOUT, table
from morrowcast.runtime import work_folder
from morrowcast.sources.tables import write_table

# Model labels supported by the training runs that produced the archive.
_LABELS = (
    "TrivialIdentity",
    "SeasonalNaive",
    "AutoARIMA",
    "SeasonalTrend",
    "NPTS",
    "FeedForward",
    "DeepAR",
    "Transformer",
    "MQ-CNN",
)


def latest_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each partition's latest session and whether it is complete."""
    return catalog.latest_sessions(table(spark, sf_dir, "model_files"), ARCHIVE_LAYOUT)


def list_trained_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the available sessions and models in each partition, ranking the latest session first."""
    return catalog.trained_models(
        table(spark, sf_dir, "model_files"), ARCHIVE_LAYOUT, _LABELS
    )


def read_session_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each session's data preparation settings, flagging corrupt manifests without failing."""
    return catalog.session_manifests(table(spark, sf_dir, "model_files"))


def manifest_schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that ``fresh_demand`` has the columns each session requires, with compatible types."""
    return catalog.check_schema(
        read_session_manifests(spark, sf_dir),
        table(spark, sf_dir, "fresh_demand").schema,
    )


def best_model_per_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's best model for each of the eight metrics, or the reason none was selected."""
    return best_models(table(spark, sf_dir, "session_metrics"), SESSION_KEY, _LABELS)


def metrics_display(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's metrics with redundant rows removed."""
    return display_sessions(
        table(spark, sf_dir, "session_metrics").drop("model_params"),
        SESSION_KEY,
        ["item_label"],
    )


def metrics_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all stored metrics as gzip-compressed CSV and read them back."""
    metrics = table(spark, sf_dir, "session_metrics")
    return write_table(
        metrics, work_folder(spark, "metrics-export"), "csv", compression="gzip"
    )


def resolve_predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each queued forecast request to a session and models, or report the failure reason."""
    tables = (
        table(spark, sf_dir, name)
        for name in ("predict_requests", "model_files", "session_metrics")
    )
    return resolve_requests(*tables, ARCHIVE_LAYOUT, _LABELS)


def check_predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each queued request's interval, horizon and future features against its session."""
    return check_requests(
        table(spark, sf_dir, "predict_requests"), table(spark, sf_dir, "model_files")
    )
