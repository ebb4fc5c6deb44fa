"""Streaming jobs for measurements that may be duplicated or arrive late, but are never corrected.

Measurements are deduplicated by id. Each batch is then reduced to a partial aggregate that can be
merged with the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.errors import require_integer
from morrowcast.functions.calendar import Frequency
from morrowcast.functions.sql import all_finite, partition_by, quote, quote_all
from morrowcast.operators.frames import derive, summarise
from morrowcast.spec import SeriesSpec
from morrowcast.streaming.runner import StreamJob


class PeriodSummaries(StreamJob):
    """Maintains ``reading_count`` and each target's ``total_``, ``mean_`` and ``peak_`` per series and period."""

    def __init__(
        self, spark: SparkSession, spec: SeriesSpec, folder: str, id_column: str
    ) -> None:
        super().__init__(spark, spec, folder)
        self.id_column = id_column
        self.output = self.period_table("summaries")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            f"{self.is_placed} AND {all_finite(self.spec.targets)}"
        )
        return valid_df.selectExpr(*quote_all([self.id_column, *self.spec.columns]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self.spec
        merge_exprs = {"reading_count": "sum(reading_count)"}
        init_exprs = {"reading_count": "1L"}
        for target in spec.targets:
            for name, agg_func in (
                (f"total_{target}", "sum"),
                (f"peak_{target}", "max"),
            ):
                init_exprs[name], merge_exprs[name] = (
                    f"double({quote(target)})",
                    f"{agg_func}({quote(name)})",
                )
            merge_exprs[f"mean_{target}"] = (
                f"{merge_exprs[f'total_{target}']} / sum(reading_count)"
            )

        def aggregate_by_period(df: DataFrame) -> DataFrame:
            return summarise(df, [*quote_all(spec.keys), "period"], **merge_exprs)

        new_df = self.first_arrivals(batch_df, batch_id, self.id_column)
        readings_df = derive(
            new_df, period=spec.frequency.align(quote(spec.time_column)), **init_exprs
        )
        self.output.merge(
            aggregate_by_period(readings_df), batch_id, aggregate_by_period
        )


class ReadingRuns(StreamJob):
    """Sessionises each series' readings into runs with ``run_start``, ``run_end`` and ``reading_count``.

    A gap of ``gap_minutes`` or more starts a new run. Readings within one tumbling window of that length
    always share a run, so they are pre-aggregated to one interval per window. However often a series
    reports, only those intervals and its stored runs are sorted, and a late reading can still merge two runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: SeriesSpec,
        folder: str,
        id_column: str,
        gap_minutes: int,
    ) -> None:
        super().__init__(spark, spec, folder)
        require_integer("gap_minutes", gap_minutes, 1)
        self.id_column = id_column
        self.gap_minutes = gap_minutes
        self.output = self.series_table("runs")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = quote_all([self.id_column, *self.spec.keys, self.spec.time_column])
        return stream_df.filter(self.is_placed).selectExpr(*columns)

    def _join_stretches(self, df: DataFrame) -> DataFrame:
        keys = quote_all(self.spec.keys)
        window = f"{partition_by(self.spec.keys)} ORDER BY run_start, run_end"
        previous_max_end = f"max(run_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        new_run_start = f"if(run_start < {previous_max_end} + INTERVAL {self.gap_minutes} MINUTE, NULL, run_start)"
        runs_df = derive(
            derive(df, _opens=new_run_start),
            _run=f"max(_opens) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        )
        return summarise(
            runs_df,
            [*keys, "_run AS run_start"],
            run_end="max(run_end)",
            reading_count="sum(reading_count)",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.first_arrivals(batch_df, batch_id, self.id_column)
        time = quote(self.spec.time_column)
        group_keys = [
            *quote_all(self.spec.keys),
            f"{Frequency('min', self.gap_minutes).align(time)} AS _slot",
        ]
        intervals_df = summarise(
            new_df,
            group_keys,
            run_start=f"min({time})",
            run_end=f"max({time})",
            reading_count="count(*)",
        )
        self.output.merge(intervals_df.drop("_slot"), batch_id, self._join_stretches)
