"""Fail-fast input validation with actionable error messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from morrowcast.errors import DataError
from morrowcast.functions.calendar import to_timestamp_ntz
from morrowcast.functions.sql import quote, quote_all
from morrowcast.operators.frames import summarise
from morrowcast.spec import SeriesSpec

# The allowed data types for each column role, and their description in error messages.
ROLE_TYPES = {
    "time": (
        (TimestampNTZType, TimestampType, DateType, StringType),
        "a timestamp, a date or text",
    ),
    "step": ((IntegralType,), "a whole number"),
    "target": ((NumericType,), "numeric"),
    "identifier": ((NumericType, StringType, BooleanType), "numeric, text or boolean"),
    "feature": ((NumericType,), "numeric"),
    "partition": (
        (NumericType, StringType, BooleanType, DateType),
        "numeric, text, boolean or a date",
    ),
}

TOO_SHORT_FOR_MODEL = "too_short_for_model"
NOT_POSITIVE = "not_positive"
_REJECTION_MESSAGES = {
    "missing_value": "have missing, infinite or unreadable values; fill or resample them",
    "duplicate_time": "have the same time twice; check that the identifiers name every series",
    "duplicate_period": "have two rows in one period; check the frequency and the identifiers",
    "weekend": "have weekend dates under a business-day frequency",
    "gap": "lack periods between their first and last; resample them",
    "too_short": "are too short; shorten the horizon or use fewer windows",
    TOO_SHORT_FOR_MODEL: "cannot carry a chosen model's season or order; shorten the season or drop the model",
    NOT_POSITIVE: "are not positive once their season is taken out; use an additive trend",
    "unknown_series": "were not part of the training history",
}


def is_valid_role_type(data_type: DataType, role: str) -> bool:
    return isinstance(data_type, ROLE_TYPES[role][0])


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can order this type, i.e. it contains no map or variant at any nesting level."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def require_columns(
    schema: StructType, names: Sequence[str], table_name: str = "history"
) -> None:
    missing = [name for name in names if name not in schema.names]
    if missing:
        raise DataError(
            f"The {table_name} table lacks the columns {missing}; it has {schema.names}."
        )


def check_schema(
    schema: StructType, spec: SeriesSpec, table_name: str = "history"
) -> None:
    """Raise ``DataError`` if a column required by the spec is missing or has the wrong type."""
    require_columns(schema, spec.columns, table_name)
    columns_by_role = {
        "step" if spec.frequency.is_numbered else "time": [spec.time_column],
        "target": spec.targets,
        "identifier": spec.identifiers,
        "feature": (*spec.features, *spec.checked),
        "partition": spec.partitions,
    }
    errors = [
        f"{role} column '{name}' must be {ROLE_TYPES[role][1]}, not {schema[name].dataType.simpleString()}"
        for role, names in columns_by_role.items()
        for name in names
        if not is_valid_role_type(schema[name].dataType, role)
    ]
    if errors:
        raise DataError(f"In the {table_name} table, {'; '.join(errors)}.")


def time_expr(history: DataFrame, spec: SeriesSpec) -> str:
    """Return a SQL expression for the spec's time column as a timezone-naive timestamp or a step number."""
    if spec.frequency.is_numbered:
        return f"bigint({quote(spec.time_column)})"
    return to_timestamp_ntz(
        quote(spec.time_column), history.schema[spec.time_column].dataType
    )


def is_floating_point(df: DataFrame, name: str) -> bool:
    """Return whether a column is float or double, and can therefore hold NaN and infinity."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def is_missing(df: DataFrame, name: str) -> str:
    """Return a SQL predicate that is true where a column is null or NaN."""
    column = quote(name)
    return (
        f"({column} IS NULL OR isnan({column}))"
        if is_floating_point(df, name)
        else f"({column} IS NULL)"
    )


def check_week_end(history: DataFrame, spec: SeriesSpec) -> None:
    """Raise ``DataError`` if a non-empty weekly history has no date on the configured week-ending day."""
    frequency = spec.frequency
    if frequency.unit != "W":
        return
    week_ending_rows = history.filter(
        f"weekday(date({time_expr(history, spec)})) = {frequency.weekday}"
    )
    if week_ending_rows.isEmpty() and not history.isEmpty():
        raise DataError(
            f"No date ends a {frequency.label}. Check the day in the frequency {frequency.code}."
        )


def check_single_partition(
    history: DataFrame, partition_columns: Sequence[str]
) -> None:
    """Raise ``DataError`` if the table contains rows from more than one partition."""
    require_columns(history.schema, partition_columns)
    examples = history.selectExpr(*quote_all(partition_columns)).distinct().take(2)
    if len(examples) > 1:
        raise DataError(
            "This run takes a single partition, but the input holds several, such as "
            f"{[row.asDict() for row in examples]}. Filter the input to one."
        )


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise ``DataError`` if any series was rejected, reporting the count for each reason."""
    counts = summarise(rejected, ["reason"], series_count="count(*)").collect()
    if counts:
        errors = [
            f"{count} series {_REJECTION_MESSAGES.get(reason, 'cannot be used')} ({reason})"
            for reason, count in sorted(counts)
        ]
        raise DataError(f"Strict mode refuses this input: {'. '.join(errors)}.")
