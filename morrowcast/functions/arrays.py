"""Arithmetic on ``array<double>`` values.

Arguments may be repeated or inlined in a lambda, so pass columns rather than expensive expressions.
"""

from __future__ import annotations


def total(values: str, term: str = "v") -> str:
    """Sum ``term`` over the array, with each element bound to ``v``."""
    return f"aggregate({values}, 0D, (so_far, v) -> so_far + {term})"


def mean(values: str, term: str = "v") -> str:
    """Average ``term`` over the array, with each element bound to ``v``. An empty array yields null."""
    return f"try_divide({total(values, term)}, size({values}))"


def places(values: str, start: int | str = 0) -> str:
    """Return the zero-based indexes from ``start`` onwards, or an empty array if ``start`` is past the end."""
    return (
        f"if(size({values}) > {start}, sequence({start}, size({values}) - 1), array())"
    )


def dot(left: str, right: str) -> str:
    return total(places(left), f"{left}[v] * {right}[v]")


def drop_first(values: str, count: int | str) -> str:
    return f"slice({values}, {count} + 1, greatest(size({values}) - ({count}), 0))"


def drop_last(values: str, count: int | str) -> str:
    return f"slice({values}, 1, greatest(size({values}) - ({count}), 0))"


def take_last(values: str, count: int | str) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(size({values}) - ({count}), 0) + 1, {count})"


def differences(values: str, lag: int | str = 1) -> str:
    """Difference the array at ``lag``. The result is ``lag`` elements shorter than the input."""
    return f"zip_with({drop_first(values, lag)}, {drop_last(values, lag)}, (a, b) -> a - b)"


def repeated_differences(values: str, lags: str) -> str:
    """Apply differencing successively for each lag in the ``lags`` array."""
    return (
        f"aggregate({lags}, {values}, (so_far, lag) -> {differences('so_far', 'lag')})"
    )


def mean_absolute_difference(values: str, lag: int | str) -> str:
    """Return the mean absolute difference at ``lag``, or null if the array is too short."""
    abs_diff = f"abs({values}[v] - {values}[v - {lag}])"
    return f"try_divide({total(places(values, lag), abs_diff)}, greatest(size({values}) - {lag}, 0))"


def seasonal_means(values: str, season: int) -> str:
    """Return the mean of every ``season``-th element for each seasonal phase present in the array."""
    phase_indexes = f"sequence(phase, size({values}) - 1, {season})"
    phases = f"sequence(0, least({season}, size({values})) - 1)"
    return f"transform({phases}, phase -> {mean(phase_indexes, f'{values}[v]')})"
