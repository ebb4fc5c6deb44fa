"""Exceptions raised by the library. Each message explains how to fix the problem."""


class MorrowcastError(ValueError):
    """Base class for all morrowcast errors."""


class SettingsError(MorrowcastError):
    """A setting is missing, is out of range or conflicts with another."""


class DataError(MorrowcastError):
    """An input table is invalid."""


class EmptyInputError(DataError):
    """An input table has no rows."""


class SelectionError(MorrowcastError):
    """The requested session or model was not found in the model folder."""


class StorageError(MorrowcastError):
    """A required path is missing, or an output path already exists."""


class ModelError(MorrowcastError):
    """A model failed during fitting or evaluation."""


def require_integer(
    name: str, value: object, minimum: int, maximum: int | None = None
) -> None:
    """Raise ``SettingsError`` unless ``value`` is an integer within the inclusive bounds."""
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    if not is_integer or value < minimum or (maximum is not None and value > maximum):
        bounds = (
            f"of at least {minimum}"
            if maximum is None
            else f"from {minimum} to {maximum}"
        )
        raise SettingsError(f"'{name}' must be a whole number {bounds}, not {value!r}.")


def require_choice(name: str, value: object, choices) -> None:
    """Raise ``SettingsError`` unless ``value`` is one of ``choices``."""
    if value not in list(choices):
        raise SettingsError(f"'{name}' must be one of {list(choices)}, not {value!r}.")
