"""Pack a history table into model input: whole series, or blocks if some series are very long."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from morrowcast.operators.blocks import BlockedHistory, block_records, seasonal_errors
from morrowcast.operators.frames import derive, stack, summarise
from morrowcast.operators.series import (
    RECORD_KEY,
    accepted,
    hold_out,
    pack_series,
    reject,
    series_records,
)
from morrowcast.operators.skew import CROWDED_ROWS, estimate_max_group_size
from morrowcast.operators.validation import (
    TOO_SHORT_FOR_MODEL,
    check_schema,
    check_week_end,
)
from morrowcast.plans.backtest import with_seasonal_error
from morrowcast.runtime import checkpoint
from morrowcast.settings import TrainingSettings

_log = logging.getLogger(__name__)

# Series above roughly this row count are split into blocks, unless max_length caps them or a model needs them whole.
LONG_SERIES_ROWS = 200_000


class PackedHistory(NamedTuple):
    """The accepted ``series`` of a history. If ``blocks`` is set, ``series`` holds only the latest points."""

    settings: TrainingSettings
    series: DataFrame
    blocks: DataFrame | None = None

    @property
    def stretches(self) -> DataFrame:
        """The table that contains all points: ``blocks`` if set, otherwise ``series``."""
        return self.series if self.blocks is None else self.blocks

    def training_records(self, cuts: Sequence[int]) -> DataFrame:
        """Return the training records for each cut, which exclude the last ``cut`` periods of every series."""
        if self.blocks is None:
            return self._held_out(cuts).drop("held_out")
        return block_records(self.blocks, self.settings.spec, cuts)

    def tested_records(self, cuts: Sequence[int]) -> DataFrame:
        """Return the backtest input records, with their ``held_out`` values and error scales."""
        return self.with_scales(self._held_out(cuts), cuts)

    def with_scales(self, records: DataFrame, cuts: Sequence[int]) -> DataFrame:
        """Add ``length`` and ``seasonal_error``, computed over each record's full training history for these cuts."""
        season = self.settings.error_season
        if self.blocks is None:
            return derive(
                with_seasonal_error(records, season),
                length="bigint(size(target_values))",
            )
        return records.join(
            seasonal_errors(self.training_records(cuts), season), RECORD_KEY
        )

    def _held_out(self, cuts: Sequence[int]) -> DataFrame:
        task = self.settings.task
        return hold_out(
            series_records(self.series, self.settings.spec),
            cuts,
            task.horizon,
            task.step,
        )


def pack_history(
    history: DataFrame, settings: TrainingSettings, cuts: Sequence[int], min_length: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame | None]]:
    """Validate and pack a history, rejecting series that fail a model's requirements for any of the ``cuts``.

    Returns the series table and a function that takes the final accepted series and returns their blocks,
    or ``None`` if the series table already contains all points.
    """
    spec, blocking = settings.spec, settings.blocking
    check_schema(history.schema, spec)
    check_week_end(history, spec)
    use_blocks = settings.block_length is not None
    if not use_blocks and spec.may_be_crowded:
        max_series_rows = estimate_max_group_size(history, spec.keys)
        spec = spec.but(may_be_crowded=max_series_rows >= CROWDED_ROWS)
        use_blocks = (
            min(max_series_rows, spec.max_length or max_series_rows) > LONG_SERIES_ROWS
        )
        if use_blocks and blocking is None:
            _log.warning(
                "%s read a series of %d rows in one task. Set 'max_length'.",
                settings.whole_series_labels,
                max_series_rows,
            )
    if use_blocks and blocking is not None:
        blocked_history = BlockedHistory(history, spec, blocking)
        series = blocked_history.series(min_length)
        get_blocks = blocked_history.blocks
    else:
        series = pack_series(history, spec, min_length)
        get_blocks = lambda _: None
    series = reject(
        series,
        f"{spec.kept_periods} < {max(cuts) + settings.model_length}",
        TOO_SHORT_FOR_MODEL,
    )
    return _with_rejection_reasons(series, get_blocks, settings, cuts), get_blocks


def _with_rejection_reasons(
    series: DataFrame,
    get_blocks: Callable,
    settings: TrainingSettings,
    cuts: Sequence[int],
) -> DataFrame:
    """Flag series that any model rejects for any cut, so that all models are compared on the same series."""
    models = [model for model in settings.models if model.may_refuse]
    if not models:
        return series
    series = checkpoint(series)
    records = PackedHistory(
        settings, accepted(series), get_blocks(series)
    ).training_records(cuts)
    rejections = stack(model.refusals(records, settings.task) for model in models)
    joined = series.join(
        summarise(rejections, ["series"], _refusal="min(reason)"), "series", "left"
    )
    return derive(
        joined, reason="nvl(reason, _refusal)", points="nvl2(_refusal, NULL, points)"
    ).drop("_refusal")
