"""Read and write bucketed Parquet tables. Tables with the same bucket key and count join without a shuffle.

Spark only tracks bucketing metadata in the catalog. The catalog table is only needed until the query plan is
built, and it is external, so dropping it does not delete the data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowcast.functions.sql import literal, quote
from morrowcast.sources.files import FileSystem, escape_glob


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"morrowcast_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write bucketed Parquet to a new directory, with one file per bucket (per partition, if partitioned)."""
    spark = df.sparkSession
    writer = df.repartition(num_buckets, quote(key)).write.bucketBy(num_buckets, key)
    location = FileSystem(spark, path).qualified(path)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by) or None, path=location
        )


def read_buckets(
    spark: SparkSession,
    root: str,
    subdirs: Sequence[str],
    schema: StructType,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read the bucketed ``subdirs`` under ``root`` as a single table, with one task per bucket."""
    pattern = f"{escape_glob(FileSystem(spark, root).qualified(root))}/{{{','.join(subdirs)}}}"
    with _temp_table_name(spark) as table_name:
        storage_clauses = f"CLUSTERED BY ({quote(key)}) INTO {num_buckets} BUCKETS LOCATION {literal(pattern)}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {storage_clauses}"
        )
        return spark.table(table_name)
