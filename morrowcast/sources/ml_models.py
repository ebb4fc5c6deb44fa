"""Serialize Spark ML models to table values so sessions can store them like any other parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from morrowcast.errors import StorageError
from morrowcast.runtime import work_folder
from morrowcast.sources.files import FileSystem

Loaded = TypeVar("Loaded", bound=MLReadable)


def serialize_model(spark: SparkSession, model: MLWritable) -> dict[str, bytes]:
    """Save a Spark ML model and return the contents of its JSON and Parquet files, keyed by relative path."""
    model_dir = work_folder(spark, "ml-model")
    fs = FileSystem(spark, model_dir)
    model.write().save(model_dir)
    paths = (
        f"{subdir}/{name}"
        for subdir in fs.names(model_dir)
        for name in fs.names(f"{model_dir}/{subdir}")
    )
    return {
        path: fs.read_bytes(f"{model_dir}/{path}") for path in paths if "/part-" in path
    }


def deserialize_model(
    spark: SparkSession, model_class: type[Loaded], model_files: Mapping[str, bytes]
) -> Loaded:
    """Write the output of ``serialize_model`` to the shared work directory and load it with Spark ML."""
    model_dir = work_folder(spark, "ml-model")
    fs = FileSystem(spark, model_dir)
    for path, content in model_files.items():
        if ".." in path.split("/"):
            raise StorageError(
                f"A stored model names the file '{path}', which lies outside its folder."
            )
        fs.write_bytes(f"{model_dir}/{path}", content)
    return model_class.load(model_dir)
