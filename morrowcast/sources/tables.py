"""Read and write input and output tables as Parquet, ORC, JSON or CSV files, or as catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from morrowcast.errors import SettingsError, require_choice
from morrowcast.functions.sql import literal, quote, quote_all
from morrowcast.operators.frames import derive, where_equal
from morrowcast.operators.validation import is_floating_point, require_columns
from morrowcast.runtime import work_folder
from morrowcast.sources.files import FileSystem

FORMATS = ("parquet", "orc", "json", "csv")

# These options let any string round-trip through CSV: quotes are doubled as in RFC 4180,
# backslashes are literal, quoted fields may contain line breaks, and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_MICROSECOND_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read files written by this library. The explicit schema avoids a schema inference job."""
    if not paths:
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    options |= _CSV_OPTIONS if file_format == "csv" else {}
    return spark.read.load(list(paths), file_format, schema, **options)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write rows to a new directory. In CSV, null, NaN and empty strings are all written as empty fields."""
    require_choice("format", file_format, FORMATS)
    if file_format in ("csv", "json"):
        options = _MICROSECOND_TIMES | options
    if file_format == "csv":
        options = _CSV_OPTIONS | options
        float_columns = [name for name in rows.columns if is_floating_point(rows, name)]
        rows = derive(
            rows,
            **{
                name: f"if(isnan({quote(name)}), NULL, {quote(name)})"
                for name in float_columns
            },
        )
    rows.write.save(
        path, file_format, "errorifexists", list(partition_by) or None, **options
    )


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read a file, a directory or, if the format is ``table``, a catalog table.

    CSV files must have a header and may be compressed. Pass ``schema`` to avoid a schema inference scan.
    """
    require_choice("format", file_format, (*FORMATS, "table"))
    if file_format == "table":
        return spark.table(path)
    FileSystem(spark, path).require(path)
    if file_format == "csv":
        options = {
            "header": True,
            "escape": '"',
            "inferSchema": schema is None,
        } | options
    return spark.read.load(path, file_format, schema, **options)


def read_written_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table written by ``write_table``, restoring the original column order."""
    FileSystem(spark, path).require(path)
    stored_df = read_files(spark, [path], schema, file_format)
    return restore_empty_strings(stored_df, partition_by).selectExpr(
        *quote_all(schema.names)
    )


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Write a table to a path that must not exist yet, and return a DataFrame that reads it back."""
    require_columns(rows.schema, partition_by, "partitioned")
    write_files(rows, path, file_format, partition_by, **options)
    return read_written_table(
        rows.sparkSession, path, rows.schema, file_format, partition_by
    )


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise rows in the shared work directory. Unlike a checkpoint, the result has size statistics."""
    return write_table(rows, work_folder(rows.sparkSession, purpose))


def restore_empty_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore empty strings in non-nullable columns. Partition directories and CSV fields read them back as null."""
    string_columns = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.fillna("", quote_all(string_columns)) if string_columns else rows


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write, so small partitions produce few files and large ones are split."""
    return rows.hint("rebalance", *quote_all(partition_by))


def create_catalog_table(
    rows: DataFrame, table_name: str, path: str, partition_by: Sequence[str]
) -> None:
    """Create an external, partitioned Parquet table stored at ``path``."""
    require_columns(rows.schema, partition_by, "partitioned")
    rebalance_for_write(rows, partition_by).write.saveAsTable(
        table_name, "parquet", partitionBy=list(partition_by), path=path
    )


def replace_partition(
    rows: DataFrame, table_name: str, partition_spec: Mapping[str, object]
) -> None:
    """Overwrite one partition of a catalog table with the rows that match ``partition_spec``.

    The partition spec is static, so other partitions are unaffected in any partition overwrite mode.
    """
    if not partition_spec:
        raise SettingsError("Name the partition to replace.")
    spark = rows.sparkSession
    view_name = f"replacement_{uuid.uuid4().hex}"
    columns = ", ".join(
        quote(column)
        for column in spark.table(table_name).columns
        if column not in partition_spec
    )
    spec_sql = ", ".join(
        f"{quote(key)} = {literal(None if value == '' else value)}"
        for key, value in partition_spec.items()
    )
    where_equal(rows, partition_spec).createTempView(view_name)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table_name} PARTITION ({spec_sql}) SELECT {columns} FROM {view_name}"
        )
    finally:
        spark.catalog.dropTempView(view_name)
