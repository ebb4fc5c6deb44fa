"""Start streaming queries and merge their micro-batches into stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from morrowcast.functions.sql import all_not_null, quote
from morrowcast.operators.frames import derive
from morrowcast.operators.validation import check_schema, time_expr
from morrowcast.sources.files import FileSystem, escape_glob
from morrowcast.spec import SeriesSpec
from morrowcast.streaming.change_log import ChangeLog


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    fs = FileSystem(spark, path)
    fs.require(path)
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    if fs.is_file(path):
        # The file source accepts only a folder or a glob, so build a glob that matches just this file.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return spark.readStream.load(path, "parquet", schema, **options)


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under ``folder``. ``output`` is the result table."""

    output: ChangeLog

    def __init__(self, spark: SparkSession, spec: SeriesSpec, folder: str) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.is_placed = all_not_null([*spec.keys, spec.time_column])

    def table(self, name: str, keys: Sequence[str], position_expr: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", keys, position_expr)

    def series_table(self, name: str) -> ChangeLog:
        """Return a table keyed by series, in which a batch replaces all rows of the series that it contains."""
        return self.table(name, self.spec.keys, f"xxhash64({self.spec.series_key})")

    def period_table(self, name: str) -> ChangeLog:
        """Return a table with one row per series and ``period``. A batch reads only the days that it has rows for."""
        return self.table(name, [*self.spec.keys, "period"], "unix_date(date(period))")

    def first_arrivals(
        self, batch_df: DataFrame, batch_id: int, id_column: str
    ) -> DataFrame:
        """Deduplicate a batch and drop the rows whose ids were seen in earlier batches.

        Ids never expire, so streaming state would grow without bound. They are stored in a table clustered
        by event date instead, and a batch reads only the days that it has rows for.
        """
        seen_table = self.table("seen", [id_column], "unix_date(_day)")
        ids_df = batch_df.selectExpr(
            quote(id_column), f"date({quote(self.spec.time_column)}) AS _day"
        )
        seen_table.merge(ids_df, batch_id, lambda df: df.distinct())
        return batch_df.distinct().join(
            seen_table.replaced(batch_id), id_column, "anti"
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs. Filters and projections here are pushed down to the scan."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Without a trigger, it stops after processing all available data."""
        check_schema(stream_df.schema, self.spec, "streamed")
        normalised_df = derive(
            stream_df, **{self.spec.time_column: time_expr(stream_df, self.spec)}
        )
        writer = self.transform(normalised_df).writeStream.foreachBatch(self.process)
        triggered_writer = writer.trigger(**(trigger or {"availableNow": True}))
        return triggered_writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result table."""
        self.start(stream_df).awaitTermination()
        return self.output.read()
