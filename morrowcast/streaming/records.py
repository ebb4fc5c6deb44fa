"""Streaming jobs for history records that later versions may correct.

For each series and period, the record with the highest ``version_column`` is the current one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from morrowcast.functions.calendar import shift
from morrowcast.functions.sql import all_finite, partition_by, quote, quote_all
from morrowcast.operators.frames import derive, stack, summarise, column_type
from morrowcast.spec import SeriesSpec
from morrowcast.streaming.runner import StreamJob


class RecordJob(StreamJob):
    """Base class for jobs whose batches contain the keys, ``period``, the version and the spec's value columns."""

    def __init__(
        self, spark: SparkSession, spec: SeriesSpec, folder: str, version_column: str
    ) -> None:
        super().__init__(spark, spec, folder)
        self.version_column = version_column
        self.keys = quote_all(spec.keys)

    def _in_periods(self, df: DataFrame) -> DataFrame:
        period_expr = (
            f"{self.spec.frequency.align(quote(self.spec.time_column))} AS period"
        )
        value_columns = quote_all([self.version_column, *self.spec.values])
        return df.filter(self.is_placed).selectExpr(
            *self.keys, period_expr, *value_columns
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._in_periods(stream_df)

    def current(self, df: DataFrame, /, **extra_aggs: str) -> DataFrame:
        """Return the latest record per series and period. On a union of stored and new rows, this merges them."""
        value_columns = [
            name
            for name in df.columns
            if name not in (*self.spec.keys, "period", *extra_aggs)
        ]
        latest_aggs = {
            name: f"max_by({quote(name)}, {quote(self.version_column)})"
            for name in value_columns
        }
        return summarise(df, [*self.keys, "period"], **latest_aggs, **extra_aggs)


class CurrentHistory(RecordJob):
    """Maintains the current record per series and period, with the number of versions seen in ``version_count``.

    Records with a null series key or time go to ``rejected``, keyed by ``batch_id`` and a generated ``row_id``.
    """

    def __init__(
        self, spark: SparkSession, spec: SeriesSpec, folder: str, version_column: str
    ) -> None:
        super().__init__(spark, spec, folder, version_column)
        self.output = self.period_table("history")
        self.rejected = self.table("rejected", ["batch_id", "row_id"], "batch_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_versions(df: DataFrame) -> DataFrame:
            return self.current(df, version_count="sum(version_count)")

        rejected_df = derive(
            batch_df.filter(f"NOT {self.is_placed}"), batch_id=f"{batch_id}L"
        )
        self.rejected.add(
            derive(rejected_df, row_id="monotonically_increasing_id()"), batch_id
        )
        valid_df = batch_df.filter(self.is_placed).selectExpr(
            *quote_all([self.version_column, *self.spec.columns])
        )
        new_df = self._in_periods(
            self.first_arrivals(valid_df, batch_id, self.version_column)
        )
        self.output.merge(
            merge_versions(derive(new_df, version_count="1L")), batch_id, merge_versions
        )


class SeriesHealth(RecordJob):
    """Tracks each series' first and last period, its counts of present, missing and bad periods, and ``is_ready``.

    The counts are updated incrementally from the deltas of the periods in each batch, so older
    history is never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: SeriesSpec,
        folder: str,
        version_column: str,
        min_length: int,
    ):
        super().__init__(spark, spec, folder, version_column)
        self.min_length = min_length
        self.periods = self.period_table("periods")
        self.output = self.series_table("status")

    def _total(self, counts_df: DataFrame) -> DataFrame:
        frequency = self.spec.frequency
        totals_df = summarise(
            counts_df,
            self.keys,
            first_period="min(first_period)",
            last_period="max(last_period)",
            period_count="sum(period_count)",
            bad_periods="sum(bad_periods)",
        )
        span = f"({frequency.position('last_period')} - {frequency.position('first_period')}) DIV {frequency.step} + 1"
        is_ready = f"period_count >= {self.min_length} AND period_count = {span} AND bad_periods = 0"
        return derive(
            totals_df, gap_periods=f"{span} - period_count", is_ready=is_ready
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_bad = f"NOT {all_finite(self.spec.measures)} AS is_bad"
        flagged_df = batch_df.selectExpr(
            *self.keys, "period", quote(self.version_column), is_bad
        )
        self.periods.merge(self.current(flagged_df), batch_id, self.current)
        deltas_df = stack(
            df.selectExpr(
                *self.keys,
                "period AS first_period",
                "period AS last_period",
                f"{sign}L AS period_count",
                f"if(is_bad, {sign}L, 0L) AS bad_periods",
            )
            for sign, df in (
                (-1, self.periods.replaced(batch_id)),
                (1, self.periods.written(batch_id)),
            )
        )
        self.output.merge(self._total(deltas_df), batch_id, self._total)


class RollingForecast(RecordJob):
    """Maintains a seasonal naive forecast for every series whose latest season is complete.

    A series' latest period never decreases, so only its latest season needs to be retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: SeriesSpec,
        folder: str,
        version_column: str,
        horizon: int,
        season: int,
    ) -> None:
        super().__init__(spark, spec, folder, version_column)
        self.horizon, self.season = horizon, season
        self.recent = self.series_table("recent")
        self.output = self.series_table("forecasts")
        self._of_series = f"OVER ({partition_by(spec.keys)})"

    def _latest_season(self, df: DataFrame) -> DataFrame:
        frequency = self.spec.frequency
        position = frequency.position("period")
        age = f"int((max({position}) {self._of_series} - {position}) DIV {frequency.step})"
        return derive(self.current(df.drop("_age")), _age=age).filter(
            f"_age < {self.season}"
        )

    def _forecasts(self, recent_df: DataFrame) -> DataFrame:
        counted_df = derive(
            recent_df,
            _usable=f"count_if({all_finite(self.spec.targets)}) {self._of_series}",
        )
        steps_ahead = f"filter(sequence(1, {self.horizon}), ahead -> (ahead + _age) % {self.season} = 0)"
        future_df = counted_df.filter(f"_usable = {self.season}").selectExpr(
            "*", f"explode({steps_ahead}) AS _ahead"
        )
        return future_df.selectExpr(
            *self.keys,
            f"{shift(self.spec.frequency, 'period', '_age + _ahead')} AS period",
            "period AS source_period",
            *(
                f"double({quote(target)}) AS {quote(f'forecast_{target}')}"
                for target in self.spec.targets
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.recent.merge(self.current(batch_df), batch_id, self._latest_season)
        self.output.refresh(self.recent.written(batch_id), batch_id, self._forecasts)


class AccuracyMonitor(RecordJob):
    """Tracks the per-series error of issued forecasts against the current actuals of a single target.

    ``issued`` has the keys, ``period`` and ``forecast``. It is copied once per job start, so that a batch can
    look up just its own series. Only records for forecast periods are kept, and a correction replaces its
    period's error.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: SeriesSpec,
        folder: str,
        version_column: str,
        issued: DataFrame,
    ):
        super().__init__(spark, spec, folder, version_column)
        (self.actual,) = quote_all(spec.targets)
        self.issued, self._issued_by_series = issued, self.series_table(
            f"issued/{uuid.uuid4().hex}"
        )
        self.pairs = self.series_table("pairs")
        self.output = self.series_table("accuracy")

    def _scores(self, pairs_df: DataFrame) -> DataFrame:
        abs_error = f"sum(abs({self.actual} - forecast))"
        return summarise(
            pairs_df.filter(all_finite(self.spec.targets)),
            self.keys,
            scored_periods="count(*)",
            abs_error=abs_error,
            bias=f"sum(forecast - {self.actual})",
            nd=f"try_divide({abs_error}, sum(abs(double({self.actual}))))",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Series are looked up by a hash of their keys, so the key types must match those of the stream.
        key_casts = {
            name: f"cast({quote(name)} AS {column_type(batch_df, name)})"
            for name in self.spec.keys
        }
        self._issued_by_series.merge(derive(self.issued, **key_casts), 0, lambda df: df)
        pairs_df = self.current(batch_df).join(
            self._issued_by_series.look_up(batch_df, 0), [*self.spec.keys, "period"]
        )
        self.pairs.merge(pairs_df, batch_id, self.current)
        self.output.refresh(self.pairs.written(batch_id), batch_id, self._scores)
