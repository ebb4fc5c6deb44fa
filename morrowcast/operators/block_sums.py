"""Regressions, unit-root tests, medians and lagged products for series that span many tasks.

Each block computes partial sums over its periods, excluding the overlap, and a Spark aggregate merges them. The
results match those that ``operators.stationarity`` computes on the whole series. The blocks are records (see
``operators.blocks``) with an additional ``period_count`` column holding the undifferenced series length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from morrowcast.functions import arrays
from morrowcast.functions.sql import literal, struct_of
from morrowcast.kernels.lagged import block_products
from morrowcast.kernels.regression import (
    canova_hansen_from_sums,
    canova_hansen_sums,
    feature_effects_from_sums,
    ocsb_fits_from_sums,
    ocsb_sums,
)
from morrowcast.operators.blocks import OWN_START, join_in_parts
from morrowcast.operators.frames import derive, derive_once, summarise
from morrowcast.operators.series import RECORD_KEY
from morrowcast.operators.stationarity import (
    KPSS_REJECTS,
    CanovaHansen,
    LagSelection,
    kpss_lags,
    with_ocsb_results,
)
from morrowcast.sources.tables import materialise

SUM_KEY = [*RECORD_KEY, "period_count"]
# The quantile sketch's relative rank error is at most 1 / accuracy, so these two quantiles bracket the median.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BRACKET = (0.4995, 0.5005)

# Takes blocks and the series key columns, and returns one row per series with a ``has_root`` flag.
UnitRootTest = Callable[[DataFrame, Sequence[str]], DataFrame]


def _with_facts(
    blocks: DataFrame, series_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_in_parts(blocks, materialise(series_stats, "block-sums"), keys)


def sum_arrays(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum equal-length arrays element-wise per group, without collecting a group's arrays in one task."""
    elements = df.selectExpr(*keys, f"posexplode({column}) AS (place, element)")
    totals = summarise(elements, [*keys, "place"], total="sum(element)")
    return summarise(
        totals, keys, **{column: "sort_array(collect_list(struct(place, total))).total"}
    )


def block_medians(blocks: DataFrame, column: str) -> DataFrame:
    """Compute the exact ``median`` of the elements of the array ``column`` for each series.

    A mergeable quantile sketch first brackets the median. Clipping values to those bounds preserves the median
    and leaves about a thousandth as many distinct values for the exact aggregate to count.
    """
    values = arrays.drop_first(column, "overlap")
    sketch = (
        f"percentile_approx(v, {literal(list(_MEDIAN_BRACKET))}, {_SKETCH_ACCURACY})"
    )
    bounds = summarise(
        blocks.selectExpr(*SUM_KEY, f"explode({values}) AS v"), SUM_KEY, bounds=sketch
    )
    clipped = f"explode(transform({values}, v -> least(greatest(v, bounds[0]), bounds[1]))) AS v"
    return summarise(
        _with_facts(blocks, bounds, SUM_KEY).selectExpr(*SUM_KEY, clipped),
        SUM_KEY,
        median="median(v)",
    )


def with_feature_effects(
    blocks: DataFrame, season: int, feature_count: int
) -> DataFrame:
    """Add each series' regression coefficients (``feature_effects``) and feature ranges (``spans``).

    The regression covers the whole series and controls for seasonality and a linear trend.
    """
    if not feature_count:
        return derive(
            blocks,
            **dict.fromkeys(
                ("feature_effects", "spans"), "cast(array() AS array<double>)"
            ),
        )
    feature_exprs = [f"feature_values[{i}][place]" for i in range(feature_count)]
    variable_exprs = [
        *feature_exprs,
        "double(first_index + place)",
        "target_values[place]",
    ]
    variables = {f"x{i}": expr for i, expr in enumerate(variable_exprs)}
    observation = struct_of({"phase": f"(first_index + place) % {season}", **variables})
    indices = arrays.places("target_values", "overlap")
    observations = blocks.selectExpr(
        *SUM_KEY, f"inline(transform({indices}, place -> {observation}))"
    )

    regressors = list(variables)[:-1]
    pairs = combinations_with_replacement(sorted(variables), 2)
    phase_stats = summarise(
        observations,
        [*SUM_KEY, "phase"],
        **{a + b: f"covar_pop({a}, {b}) * count(*)" for a, b in pairs},
        **{
            f"{agg}_{name}": f"{agg}({name})"
            for name in regressors
            for agg in ("min", "max")
        },
    )
    products = (f"sum({min(pair)}{max(pair)})" for pair in product(variables, repeat=2))
    ranges = (f"max(max_{name}) - min(min_{name})" for name in regressors)
    sums = summarise(
        phase_stats,
        SUM_KEY,
        products=f"array({', '.join(products)})",
        spans=f"array({', '.join(ranges)})",
    )
    effects = sums.withColumn(
        "feature_effects",
        feature_effects_from_sums()("products", "spans", "period_count"),
    )
    return _with_facts(blocks, effects.drop("products"), SUM_KEY)


def ocsb_in_blocks(
    blocks: DataFrame, keys: Sequence[str], season: int, lags: LagSelection
) -> DataFrame:
    """Compute the ``ocsb_test`` columns for each series' ``noise`` from the Gram matrix of the test's variables."""
    keys = [*keys, "series_length"]
    partial_sums = blocks.withColumn(
        "gram", ocsb_sums(season, lags.max_lag)("noise", "overlap")
    )
    fits = ocsb_fits_from_sums(season, lags.orders)("gram", "series_length")
    test_results = with_ocsb_results(
        sum_arrays(partial_sums, keys, "gram"), fits, "series_length", season, lags
    )
    return derive(test_results.drop("gram"), has_root="has_seasonal_root")


def _with_phase_sums(blocks: DataFrame, keys: Sequence[str], season: int) -> DataFrame:
    """Add ``phases``: each phase's mean ``noise`` over the series, and its centred sum over all preceding blocks."""
    blocks = derive(blocks, start=OWN_START)
    offset = f"overlap + int(pmod(phase - start, {season}))"
    indices = f"if({offset} < size(noise), sequence({offset}, size(noise) - 1, {season}), array())"
    partial_struct = struct_of(
        {
            "phase": "phase",
            "owned": f"size({indices})",
            "total": arrays.total(indices, "noise[v]"),
        }
    )
    partial_sums = blocks.selectExpr(
        *keys,
        "start",
        f"inline(transform(sequence(0, {season - 1}), phase -> {partial_struct}))",
    )
    phase_window = f"PARTITION BY {', '.join(keys)}, phase"
    preceding_window = f"{phase_window} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partial_sums = derive(
        partial_sums,
        centre=f"sum(total) OVER ({phase_window}) / greatest(sum(owned) OVER ({phase_window}), 1)",
    )
    partial_sums = derive(
        partial_sums,
        before=f"coalesce(sum(total - owned * centre) OVER ({preceding_window}), 0D)",
    )
    phase_stats = summarise(
        partial_sums,
        [*keys, "start"],
        phases="sort_array(collect_list(struct(phase, centre, before)))",
    )
    return blocks.join(phase_stats, [*keys, "start"])


def canova_hansen_in_blocks(
    blocks: DataFrame, keys: Sequence[str], season: int
) -> DataFrame:
    """Compute the Canova-Hansen ``ch_lags`` and ``ch_statistic`` for each series' ``noise``.

    One total per block and phase provides the starting offsets for each block's cumulative sums. Each block then
    contributes partial sums to two matrices, whose size depends only on the season. The query fails if the block
    overlap is shorter than the test's number of lags.
    """
    keys = [*keys, "series_length"]
    test = CanovaHansen()
    lags = test.lags("series_length", season)
    overlap_check = f"assert_true(first_index = 0 OR overlap >= {lags}, 'The blocks must overlap by the lags of the test.')"
    centred = derive_once(
        _with_phase_sums(blocks.filter(f"{overlap_check} IS NULL"), keys, season),
        residuals=f"transform(noise, (v, place) -> v - phases[int((first_index + place) % {season})].centre)",
        place=f"struct(first_index, overlap, {lags} AS lags, first_index + size(noise) = series_length AS is_last)",
    )
    partial_sums = centred.withColumn(
        "grams", canova_hansen_sums(season)("residuals", "phases.before", "place")
    )
    sums = derive(sum_arrays(partial_sums, keys, "grams"), ch_lags=lags)
    statistics = sums.withColumn(
        "ch_statistic",
        canova_hansen_from_sums(season)("grams", "series_length", "ch_lags"),
    )
    statistics = derive(
        statistics,
        ch_statistic=f"if(series_length >= {test.min_length(season)}, ch_statistic, NULL)",
    )
    return derive(statistics.drop("grams"), has_root=test.rejects(season))


def kpss_in_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``kpss_statistic`` for each series' ``noise``. The blocks must overlap by the test's lags.

    A block's cumulative sums differ from the series' by a constant offset, the total ``before`` it. Their sum of
    squares can therefore be derived from three numbers per block, and only those summaries need sorting.
    """
    values = arrays.drop_first("noise", "overlap")
    series_stats = summarise(
        derive_once(blocks, own=values),
        keys,
        centre=f"sum({arrays.total('own')}) / max(series_length)",
        varies="min(array_min(own)) < max(array_max(own))",
    )
    centred = derive_once(
        _with_facts(blocks, series_stats, keys),
        noise="transform(noise, v -> if(varies, v - centre, 0D))",
        lags=f"{kpss_lags('series_length')} + 1",
    )
    merge_expr = "array(s[0] + v, s[1] + (s[0] + v), s[2] + (s[0] + v) * (s[0] + v))"
    partial_sums = derive_once(
        centred.withColumn(
            "products", block_products()(array("noise"), "overlap", "lags")
        ),
        running=f"aggregate({values}, array(0D, 0D, 0D), (s, v) -> {merge_expr})",
        long_run=arrays.total(
            arrays.places("products"), "if(v = 0, 1D, 2 * (1 - v / lags)) * products[v]"
        ),
        owned="size(noise) - overlap",
    )
    preceding_window = f"PARTITION BY {', '.join(keys)} ORDER BY {OWN_START} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_offsets = derive(
        partial_sums, before=f"coalesce(sum(running[0]) OVER ({preceding_window}), 0D)"
    )
    sum_squares = "sum(owned * before * before + 2 * before * running[1] + running[2])"
    statistics = summarise(
        with_offsets,
        keys,
        kpss_statistic=f"try_divide({sum_squares}, max(series_length) * sum(long_run))",
    )
    return derive(statistics, has_root=KPSS_REJECTS)


def difference_blocks(
    blocks: DataFrame,
    count: str,
    lag: int,
    unit_root_test: UnitRootTest,
    at_most: int,
    at_least: int = 0,
) -> DataFrame:
    """Difference the blocks' ``noise`` while the series has a unit root, up to ``at_most`` times.

    The differencing order is stored in the column named by ``count``. All candidate orders are tested in one pass.
    """

    def apply_differencing(df: DataFrame) -> DataFrame:
        return derive_once(
            df,
            noise=arrays.repeated_differences("noise", f"array_repeat({lag}, {count})"),
            overlap=f"greatest(overlap - {lag} * {count}, 0)",
            series_length=f"series_length - {lag} * {count}",
        ).filter("size(noise) > 0")

    if at_least == at_most:
        return apply_differencing(derive(blocks, **{count: str(at_most)}))
    candidates = blocks.selectExpr(
        "*", f"explode(sequence({at_least}, {at_most - 1})) AS {count}"
    )
    test_results = unit_root_test(apply_differencing(candidates), [*SUM_KEY, count])
    selected_orders = summarise(
        test_results, SUM_KEY, **{count: f"min(if(has_root, {at_most}, {count}))"}
    )
    return apply_differencing(_with_facts(blocks, selected_orders, SUM_KEY))


def lagged_sums(blocks: DataFrame, lags: int, *passthrough_columns: str) -> DataFrame:
    """Aggregate lagged cross-products into one row of bounded size per series.

    Each block's ``variables`` must have equal length, and the blocks must overlap by ``lags``. The variables are
    centred on their means, returned as ``centres``, and an intercept variable of ones is prepended. ``products``
    holds the cross-products of every pair at every lag below ``lags``, and ``ends`` holds each variable's last
    ``lags`` values. The ``passthrough_columns``, which must be constant within a series, are preserved.
    """
    partial_mean = (
        f"{arrays.total(arrays.drop_first('own', 'overlap'))} / series_length"
    )
    means = sum_arrays(
        derive_once(blocks, centres=f"transform(variables, own -> {partial_mean})"),
        SUM_KEY,
        "centres",
    )
    centred_expr = (
        "zip_with(variables, centres, (own, centre) -> transform(own, v -> v - centre))"
    )
    centred = derive_once(
        _with_facts(blocks, means, SUM_KEY),
        variables=f"concat(array(array_repeat(1D, size(variables[0]))), {centred_expr})",
    )
    partial_sums = centred.withColumn(
        "products", block_products()("variables", "overlap", lit(lags))
    )
    last_blocks = centred.filter(
        "first_index + size(variables[0]) = series_length"
    ).selectExpr(
        *SUM_KEY,
        *passthrough_columns,
        "centres",
        f"transform(variables, own -> {arrays.take_last('own', lags)}) AS ends",
    )
    return sum_arrays(partial_sums, SUM_KEY, "products").join(last_blocks, SUM_KEY)
