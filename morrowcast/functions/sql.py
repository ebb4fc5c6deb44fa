"""Identifier quoting, literals and expression helpers shared by all operators."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, and lists become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    # Escape "${...}" because Spark applies variable substitution even inside string literals.
    return "'" + escaped.replace("${", "$\\{") + "'"


def is_in(value: str, choices: Iterable[object]) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"({value} IS NOT NULL AND abs(double({value})) < double('inf'))"


def all_not_null(names: Iterable[str]) -> str:
    """Check that all the named columns are non-null."""
    return (
        "("
        + (" AND ".join(f"{quote(name)} IS NOT NULL" for name in names) or "true")
        + ")"
    )


def all_finite(names: Iterable[str]) -> str:
    return (
        "(" + (" AND ".join(is_finite(quote(name)) for name in names) or "true") + ")"
    )


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def partition_by(names: Iterable[str]) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no columns."""
    column_list = ", ".join(quote_all(names))
    return f"PARTITION BY {column_list}" if column_list else ""


def sum_of(terms: Sequence[str], operator: str = "+") -> str:
    """Build a sum as a balanced expression tree, since Spark's overhead grows steeply with expression depth."""
    middle = len(terms) // 2
    if middle == 0:
        return terms[0]
    return f"({sum_of(terms[:middle], operator)} {operator} {sum_of(terms[middle:], operator)})"


def struct_of(fields: Mapping[str, str]) -> str:
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry."""
    return [f"{value} AS {quote(name)}" for name, value in columns.items()]
