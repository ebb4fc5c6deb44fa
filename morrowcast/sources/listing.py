"""List the contents of a model directory as a DataFrame for the reports in ``operators.catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.sql import literal
from morrowcast.operators.frames import derive, stack, summarise
from morrowcast.sources.files import FileSystem
from morrowcast.sources.sessions import SESSION_NAME

# _PATH captures the partition path, the session date, the session time and the entry within the session directory.
_DATE, _CLOCK = SESSION_NAME.replace(":", "-").split("T")
_PATH = literal(f"((?:/[^/=]+=[^/]*)*)/({_DATE})T({_CLOCK})/(.+?)(?:/part-[^/]+)?$")


def list_model_folder(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return one row per JSON document and per table in each session. Only the JSON files are opened.

    ``partition_root`` is a path such as ``market=north``, or an empty string for unpartitioned sessions.
    """
    FileSystem(spark, model_dir).require(model_dir)

    def read_files(pattern: str) -> DataFrame:
        return spark.read.load(
            model_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )

    files_df = stack([read_files("part-*").drop("content"), read_files("*.json")])
    decoded_df = derive(files_df, path="url_decode(replace(path, '+', '%2B'))")
    root_expr, date_expr, time_expr, entry_expr = (
        f"regexp_extract(path, {_PATH}, {group})" for group in range(1, 5)
    )
    return summarise(
        decoded_df.filter(f"path RLIKE {_PATH}"),
        [
            f"substring({root_expr}, 2) AS partition_root",
            f"concat({date_expr}, 'T', replace({time_expr}, '-', ':'), '/', {entry_expr}) AS file_path",
        ],
        size_bytes="sum(length)",
        modified_at="max(modificationTime)",
        body="max(string(content))",
    )
