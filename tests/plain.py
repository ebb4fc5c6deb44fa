"""Unoptimised reference implementations used to verify the library's numerical methods."""

from functools import partial

import numpy as np

from morrowcast.kernels.loess import LoessSettings


def _loess_at(
    values: np.ndarray,
    position: int,
    window: int,
    degree: int,
    robust_weights: np.ndarray,
) -> float:
    distances = np.abs(np.arange(len(values)) - position)
    bandwidth = (
        np.sort(distances)[min(window, len(values)) - 1]
        + max(window - len(values), 0) // 2
    )
    tricube_weights = np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3
    weights = (
        tricube_weights * robust_weights
        if tricube_weights @ robust_weights > 0
        else tricube_weights
    )
    return np.polyval(
        np.polyfit(np.arange(len(values)), values, degree, w=np.sqrt(weights)), position
    )


def reference_stl(
    values: np.ndarray, settings: LoessSettings
) -> tuple[np.ndarray, np.ndarray]:
    size, season = len(values), settings.season
    trend, robust_weights = np.zeros(size), np.ones(size)
    for _ in range(settings.robust_passes + 1):
        for _ in range(settings.inner_passes):
            cycle = np.zeros(size + 2 * season)
            for phase in range(season):
                subseries, loess_args = (values - trend)[phase::season], (
                    settings.seasonal_window,
                    settings.seasonal_degree,
                )
                cycle[phase::season] = [
                    _loess_at(subseries, t, *loess_args, robust_weights[phase::season])
                    for t in range(-1, len(subseries) + 1)
                ]
            averaged = cycle
            for width in (season, season, 3):
                averaged = np.convolve(averaged, np.ones(width) / width, "valid")
            low_pass = [
                _loess_at(averaged, t, settings.low_pass_window, 1, np.ones(size))
                for t in range(size)
            ]
            seasonal = cycle[season:-season] - low_pass
            trend = np.array(
                [
                    _loess_at(
                        values - seasonal, t, settings.trend_window, 1, robust_weights
                    )
                    for t in range(size)
                ]
            )
        remainder = np.abs(values - trend - seasonal)
        if settings.robust_passes:
            robust_weights = (
                np.clip(1 - (remainder / (6 * np.median(remainder))) ** 2, 0, None) ** 2
            )
    return trend, seasonal


def reference_smoothing(
    values, level: float, alpha: float, beta: float, damping: float = 1.0
) -> tuple[float, ...]:
    """Run additive-trend exponential smoothing and return the final level, slope and sum of squared errors."""
    slope = sse = 0.0
    for value in values:
        error = value - level - damping * slope
        level = level + damping * slope + alpha * error
        slope = damping * slope + alpha * beta * error
        sse += error**2
    return level, slope, sse


def reference_multiplicative_smoothing(
    values, alpha, beta, damping: float = 1.0
) -> tuple:
    """Run multiplicative-trend smoothing, initialised at the first value, and return the final level, growth and SSE."""
    level, growth, sse = values[0], 1.0, 0.0
    for value in values[1:]:
        error = value - level * growth**damping
        level, growth = (
            level * growth**damping + alpha * error,
            growth**damping + alpha * beta * error / level,
        )
        sse = sse + error**2
    return level, growth, sse


def min_grid_search_error(values, level: float) -> float:
    grid = np.linspace(0, 1, 11)
    return reference_smoothing(values, level, *np.meshgrid(grid, grid))[2].min()


def reference_arima_error(
    changes, regressors, orders, season: int, parameters: np.ndarray
) -> np.ndarray:
    """Return the conditional sum of squares per row of ``parameters`` (AR, MA, SAR, SMA, regression coefficients)."""
    ar, ma, seasonal_ar, seasonal_ma, regression_coefs = np.split(
        np.atleast_2d(parameters).T, np.cumsum(orders)
    )
    residuals = changes[:, None] - regressors @ regression_coefs
    for coefficients, lag in ((ar, 1), (seasonal_ar, season)):
        unfiltered = residuals.copy()
        for power, coefficient in enumerate(coefficients, 1):
            residuals[power * lag :] -= coefficient * unfiltered[: -power * lag]
    for coefficients, lag in ((ma, 1), (seasonal_ma, season)):
        for t in range(len(residuals) if len(coefficients) else 0):
            for power, coefficient in enumerate(coefficients[: t // lag], 1):
                residuals[t] -= coefficient * residuals[t - power * lag]
    return (residuals**2).sum(axis=0)


def min_root_modulus(fit, season: int) -> float:
    """Return the minimum root modulus across the fitted model's four lag polynomials."""
    polynomials = (
        (fit.ar, -1, 1),
        (fit.ma, 1, 1),
        (fit.seasonal_ar, -1, season),
        (fit.seasonal_ma, 1, season),
    )
    root_moduli = (
        abs(np.roots([*sign * np.array(coefficients)[::-1], 1])) ** (1 / lag)
        for coefficients, sign, lag in polynomials
    )
    return min(moduli.min(initial=np.inf) for moduli in root_moduli)


def direct_search_minimum(
    objective, initial_params: np.ndarray, step_scales: np.ndarray
) -> float:
    """Return the minimum found by a direct search near ``initial_params`` along coordinate and random directions."""
    rng = np.random.default_rng(0)
    best_params = initial_params
    min_error = objective(initial_params)[0]
    for _ in range(30):
        directions = (
            np.vstack(
                [
                    np.eye(len(initial_params)),
                    rng.normal(size=(12, len(initial_params)))
                    / len(initial_params) ** 0.5,
                ]
            )
            * step_scales
        )
        candidates = best_params + np.vstack(
            [step * directions for step in (-3e-3, -3e-4, -1e-5, 1e-5, 3e-4, 3e-3)]
        )
        errors = objective(candidates)
        if errors.min() >= min_error * (1 - 1e-7):
            break
        best_params = candidates[errors.argmin()]
        min_error = errors.min()
    return min_error


def check_fit_and_get_aicc_gap(
    fit, values: np.ndarray, features=(), feature_coefs=(), season: int = 7
) -> float:
    """Verify a fit's SSE, AICc and roots, and return the AICc improvement found by a direct search."""
    p, d, q, seasonal_p, seasonal_d, seasonal_q = fit.arima_orders
    columns = np.diff(np.column_stack([values, *features]), d, axis=0)
    for _ in range(seasonal_d):
        columns = columns[season:] - columns[:-season]
    differenced, num_obs = columns[:, 0], len(columns)
    weights = np.array([fit.constant or np.nan, *feature_coefs], float)
    regressors = np.column_stack([np.ones(num_obs), columns[:, 1:]])[
        :, ~np.isnan(weights)
    ]
    fitted_params = np.concatenate(
        [fit.ar, fit.ma, fit.seasonal_ar, fit.seasonal_ma, weights[~np.isnan(weights)]]
    )
    objective = partial(
        reference_arima_error,
        differenced,
        regressors,
        [p, q, seasonal_p, seasonal_q],
        season,
    )
    assert min_root_modulus(fit, season) >= 1.001
    assert np.isclose(objective(fitted_params)[0], fit.sse, rtol=1e-6, atol=1e-9)
    if fit.sse < 1e-9 or not len(fitted_params):
        return 0
    num_params = len(fitted_params) + 1
    assert np.isclose(
        num_obs
        * (
            np.log(2 * np.pi * fit.sse / num_obs)
            + 1
            + 2 * num_params / (num_obs - num_params - 1)
        ),
        fit.aicc,
    )
    step_scales = np.append(
        np.ones(p + q + seasonal_p + seasonal_q),
        np.sqrt(fit.sse / (regressors**2).sum(axis=0)),
    )
    return num_obs * np.log(
        fit.sse / direct_search_minimum(objective, fitted_params, step_scales)
    )


def reference_canova_hansen(values: np.ndarray, season: int) -> float | None:
    """Compute the Canova-Hansen statistic directly from its definition."""
    size = len(values)
    lags = round(season * (len(values) / 100) ** 0.25)
    if size < 2 * season + 5:
        return None
    residuals = values - np.resize(
        [values[phase::season].mean() for phase in range(season)], size
    )
    angles = [
        2 * np.pi * j * np.arange(1, size + 1) / season
        for j in range(1, season // 2 + 1)
    ]
    u = (
        np.column_stack(
            [trig_fn(angle) for angle in angles for trig_fn in (np.cos, np.sin)][
                : season - 1
            ]
        )
        * residuals[:, None]
    )
    covariance = u.T @ u / size
    for lag in range(1, lags + 1):
        covariance += (
            (1 - lag / (lags + 1))
            * (u[lag:].T @ u[:-lag] + u[:-lag].T @ u[lag:])
            / size
        )
    eigenvalues = np.linalg.eigvalsh(covariance)
    if eigenvalues[0] < 1e-9 * max(eigenvalues[-1], 1):
        return None
    return (
        sum(
            partial_sum @ np.linalg.solve(covariance, partial_sum)
            for partial_sum in u.cumsum(axis=0)
        )
        / size**2
    )
