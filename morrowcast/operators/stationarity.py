"""Unit-root tests that determine the order of differencing before an ARMA model is fitted."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from morrowcast.errors import require_choice, require_integer
from morrowcast.functions import arrays
from morrowcast.functions.sql import literal
from morrowcast.kernels.regression import canova_hansen_statistics, ocsb_fits
from morrowcast.operators.decomposition import subtract_phase_means
from morrowcast.operators.frames import derive, derive_once

# The 5% critical value of the level-stationarity test (Kwiatkowski, Phillips, Schmidt and Shin, 1992).
KPSS_CRITICAL_VALUE = 0.463
KPSS_REJECTS = f"coalesce(kpss_statistic > {KPSS_CRITICAL_VALUE}D, false)"
# Each information criterion's penalty for k parameters and n observations.
PENALTIES = {
    "aic": "2 * {k}",
    "aicc": "2 * {k} * {n} / greatest({n} - {k} - 1, 1)",
    "bic": "{k} * ln({n})",
}
# The 5% critical values of the seasonal stability test (Canova and Hansen, 1995), by season length.
_CH_CRITICAL_VALUES = {
    2: 0.4617146,
    3: 0.7479655,
    4: 1.0007818,
    5: 1.2375350,
    6: 1.4625240,
    7: 1.6920200,
    8: 1.9043096,
    9: 2.1169602,
    10: 2.3268562,
    11: 2.5406922,
    12: 2.7391007,
    24: 5.098624,
    52: 10.341416,
    365: 65.44445,
}


@dataclass(frozen=True)
class LagSelection:
    """Lag order for the OCSB test: ``max_lag`` if ``fixed``, otherwise selected by an information criterion."""

    max_lag: int = 3
    lag_method: str = "aic"

    def __post_init__(self) -> None:
        require_integer("max_lag", self.max_lag, 0)
        require_choice("lag_method", self.lag_method, ("fixed", *PENALTIES))

    @property
    def orders(self) -> list[int]:
        return (
            [self.max_lag]
            if self.lag_method == "fixed"
            else list(range(self.max_lag + 1))
        )

    def min_length(self, season: int) -> int:
        """Return the minimum length: two seasons, and more observations than coefficients in the largest regression."""
        return max(2 * season, season + 2 * self.max_lag + 4)

    def reach(self, season: int) -> int:
        """Return the required block overlap, which is the largest lag used by the regressions."""
        return season + self.max_lag + 1

    def apply(self, records: DataFrame, values: str, season: int) -> DataFrame:
        return ocsb_test(records, values, season, self)


@dataclass(frozen=True)
class CanovaHansen:
    """Canova-Hansen seasonal stability test. Unlike OCSB, it calls for differencing only on evidence of instability."""

    def min_length(self, season: int) -> int:
        return 2 * season + 5

    @staticmethod
    def critical_value(season: int) -> float:
        """Return the tabulated critical value, falling back to Hyndman and Khandakar's approximation."""
        return _CH_CRITICAL_VALUES.get(season, 0.269 * season**0.928)

    @staticmethod
    def lags(length: str, season: int) -> str:
        """Return a SQL expression for the number of long-run covariance lags, given the series length."""
        return f"int(rint({season} * pow({length} / 100, 0.25)))"

    def reach(self, season: int) -> int:
        """Return the required block overlap, which is the lag count for a series of one billion periods."""
        return math.ceil(season * (1e9 / 100) ** 0.25)

    def rejects(self, season: int) -> str:
        return f"coalesce(ch_statistic > {literal(self.critical_value(season))}, false)"

    def apply(self, records: DataFrame, values: str, season: int) -> DataFrame:
        """Test the array expression ``values``, and add ``ch_lags``, ``ch_statistic`` and ``has_seasonal_root``.

        The residuals after subtracting the seasonal means are multiplied by the sine and cosine of every seasonal
        frequency. The statistic is the magnitude of those products' cumulative sums, normalised by their long-run
        covariance over ``ch_lags`` Bartlett-weighted lags. It is null, and no unit root is reported, if the series
        is too short or its covariance is singular, as for an exactly periodic series.
        """
        eligible_values = (
            f"if(size({values}) >= {self.min_length(season)}, {values}, array())"
        )
        df = derive_once(
            records,
            _tested=eligible_values,
            ch_lags=self.lags(f"size({values})", season),
        )
        df = derive(
            subtract_phase_means(df, "_tested", season, "_tested"),
            _tested="coalesce(_tested, array())",
        )
        return df.withColumn(
            "ch_statistic", canova_hansen_statistics(season)("_tested", "ch_lags")
        ).selectExpr(
            *records.columns,
            "ch_lags",
            "ch_statistic",
            f"{self.rejects(season)} AS has_seasonal_root",
        )


SeasonalTest = LagSelection | CanovaHansen
SEASONAL_TESTS = {"ocsb": LagSelection, "ch": CanovaHansen}


def ocsb_critical_value(season: int) -> float:
    """Return the 5% critical value of the OCSB statistic, using Hyndman's curve fitted to simulated values."""
    shifted_log_season = math.log(season) - 0.7656451
    return (
        -0.2937411
        * math.exp(-0.2850853 * shifted_log_season - 0.05983644 * shifted_log_season**2)
        - 1.652202
    )


def ocsb_test(
    records: DataFrame, values: str, season: int, lags: LagSelection = LagSelection()
) -> DataFrame:
    """Test the array expression ``values`` for a seasonal unit root (Osborn, Chui, Smith and Birchenhall, 1988).

    The doubly differenced series is regressed on ``ocsb_lags`` of its own lags, on its seasonal difference
    lagged by one step, and on its first difference lagged by one season. Adds ``season_ok``, whether the
    series is long enough for the regression; ``ocsb_statistic``, the t-value of the last coefficient; and
    ``has_seasonal_root``, true unless the unit root is rejected. An exactly periodic series has a null
    statistic but a unit root; a constant, linear or short series has neither a statistic nor a unit root.
    """
    fits = ocsb_fits(season, lags.orders, lags.min_length(season))(expr(values))
    return with_ocsb_results(records, fits, f"size({values})", season, lags)


def with_ocsb_results(
    records: DataFrame, fits: Column, length: str, season: int, lags: LagSelection
) -> DataFrame:
    """Select the best of ``fits`` for a series of the given ``length``, and add the ``ocsb_test`` result columns."""
    is_fixed = lags.lag_method == "fixed"
    min_length = lags.min_length(season)
    df = records.withColumn("_fits", fits)
    n_obs = f"({length} - {season + 1 + lags.max_lag})"
    penalty = (
        "0"
        if is_fixed
        else PENALTIES[lags.lag_method].format(k="(fit.lags + 2)", n=n_obs)
    )
    criterion = f"{n_obs} * ln(greatest(fit.variance, 1e-300)) + {penalty}"
    best_fits = derive_once(
        df,
        _fit=f"array_min(transform(_fits, fit -> struct({criterion} AS criterion, fit))).fit",
    )
    return best_fits.selectExpr(
        *records.columns,
        f"{length} >= {min_length} AS season_ok",
        "if(_fit.statistic IS NULL, NULL, int(_fit.lags)) AS ocsb_lags",
        "_fit.statistic AS ocsb_statistic",
        f"_fit.varies AND coalesce(_fit.statistic > {literal(ocsb_critical_value(season))}, true) AS has_seasonal_root",
    )


def difference_seasons(
    records: DataFrame,
    column: str,
    season: int,
    test: SeasonalTest,
    at_most: int,
    at_least: int = 0,
) -> DataFrame:
    """Seasonally difference the array ``column`` while it has a unit root; ``seasonal_differences`` holds the order."""
    df = derive(records, seasonal_differences="0")
    for order in range(at_most):
        if order < at_least:
            tested = derive(df, has_seasonal_root="true")
        else:
            tested = test.apply(
                df, f"if(seasonal_differences = {order}, {column}, array())", season
            )
        updates = {
            column: f"if(has_seasonal_root, {arrays.differences(column, season)}, {column})"
        }
        differenced = derive_once(
            tested,
            **updates,
            seasonal_differences="seasonal_differences + int(has_seasonal_root)",
        )
        df = differenced.select(*df.columns)
    return df


def kpss_lags(length: str) -> str:
    """Return a SQL expression for the number of KPSS long-run variance lags, given the series length."""
    return f"greatest(int(4 * pow(greatest({length}, 0) / 100, 0.25)), 1)"


def _squared_running_sums(values: str) -> str:
    merge_expr = "array(s[0] + v, s[1] + (s[0] + v) * (s[0] + v))"
    return f"aggregate({values}, array(0D, 0D), (s, v) -> {merge_expr}, s -> s[1])"


def kpss_test(records: DataFrame, values: str) -> DataFrame:
    """Add ``kpss_statistic`` for the array expression ``values``; it is null if the array is null or constant.

    Large values are evidence against level stationarity. The long-run variance uses Bartlett weights, so it
    reduces to a sum of squared moving sums and takes one pass over the series, regardless of the lag count.
    """
    df = derive_once(records, _values=values)
    df = derive_once(
        df, _centre=arrays.mean("_values"), _lags=kpss_lags("size(_values)")
    )
    is_non_constant = "array_min(_values) < array_max(_values)"
    df = derive_once(
        df, _e=f"if({is_non_constant}, transform(_values, v -> v - _centre), NULL)"
    )
    # The cumulative sums of these deltas are the moving sums, including the partial windows at both ends.
    deltas = "zip_with(_e, concat(array_repeat(0D, _lags + 1), _e), (new, old) -> coalesce(new, 0D) - old)"
    long_run_sum = f"{_squared_running_sums(deltas)} / (_lags + 1)"
    statistic = f"if(_e IS NULL, NULL, try_divide({_squared_running_sums('_e')}, size(_e) * {long_run_sum}))"
    return derive_once(df, kpss_statistic=statistic).select(
        *records.columns, "kpss_statistic"
    )


def difference_until_stationary(
    records: DataFrame, column: str, at_most: int, at_least: int = 0
) -> DataFrame:
    """Difference the array ``column`` while the KPSS test rejects stationarity; ``differences`` holds the order."""
    df = derive(records, differences="0")
    for order in range(at_most):
        needs_diff = f"size({column}) > 1"
        if order >= at_least:
            df = kpss_test(df, f"if(differences = {order}, {column}, NULL)")
            needs_diff = KPSS_REJECTS
        updates = {column: f"if({needs_diff}, {arrays.differences(column)}, {column})"}
        df = derive_once(
            df, **updates, differences=f"differences + int({needs_diff})"
        ).drop("kpss_statistic")
    return df
