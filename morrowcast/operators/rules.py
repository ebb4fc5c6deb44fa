"""Declarative data quality rules for table columns, evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
)

from morrowcast.errors import DataError, require_choice
from morrowcast.functions.sql import (
    all_not_null,
    is_finite,
    is_in,
    literal,
    quote,
    quote_all,
    struct_of,
)
from morrowcast.operators.frames import summarise
from morrowcast.operators.validation import is_floating_point, require_columns

# Maps each rule type name to its Spark type class and SQL cast target.
_TYPES = {
    "int": (IntegralType, "bigint"),
    "float": (FractionalType, "double"),
    "str": (StringType, "string"),
    "bool": (BooleanType, "boolean"),
    "list": (ArrayType, None),
    "dict": (MapType, None),
}


def _exists(value: str, data_type: DataType, _: Any) -> str:
    if isinstance(data_type, (ArrayType, MapType)):
        return f"size({value}) > 0"
    return (
        f"{value} <> ''"
        if isinstance(data_type, StringType)
        else f"{value} IS NOT NULL"
    )


def _is_one_of(value: str, data_type: DataType, choices: Sequence) -> str:
    if isinstance(data_type, ArrayType):
        return f"forall({value}, member -> {is_in('member', choices)})"
    return is_in(value, choices)


def _is_none_of(value: str, data_type: DataType, choices: Sequence) -> str:
    if isinstance(data_type, ArrayType):
        return f"NOT exists({value}, member -> {is_in('member', choices)})"
    return f"NOT {is_in(value, choices)}"


def _has_type(_: str, data_type: DataType, type_name: str) -> str:
    return literal(isinstance(data_type, _TYPES[type_name][0]))


def _is_castable(value: str, data_type: DataType, type_name: str) -> str:
    cast_type = _TYPES[type_name][1]
    if type_name == "int" and isinstance(data_type, FractionalType):
        return is_finite(value)
    if cast_type is None:
        return _has_type(value, data_type, type_name)
    return f"try_cast({value} AS {cast_type}) IS NOT NULL"


def _matches(value: str, _: DataType, pattern: str) -> str:
    return f"{value} RLIKE {literal(f'^(?:{pattern})')}"


def _comparison_check(operator: str) -> Callable[[str, DataType, Any], str]:
    return lambda value, _, operand: f"{value} {operator} {literal(operand)}"


def _range_check(operator: str) -> Callable[[str, DataType, Any], str]:
    return (
        lambda value, _, bounds: f"{literal(bounds[0])} {operator} {value} AND {value} {operator} {literal(bounds[1])}"
    )


class _RuleKind(NamedTuple):
    test: Callable[[str, DataType, Any], str]
    demand: str


_KINDS = {
    "exists": _RuleKind(_exists, "be filled"),
    "in": _RuleKind(_is_one_of, "be one of {}"),
    "not_in": _RuleKind(_is_none_of, "be none of {}"),
    "eq": _RuleKind(_comparison_check("="), "equal {}"),
    "sup": _RuleKind(_comparison_check(">"), "be above {}"),
    "inf": _RuleKind(_comparison_check("<"), "be below {}"),
    "sup_eq": _RuleKind(_comparison_check(">="), "be at least {}"),
    "inf_eq": _RuleKind(_comparison_check("<="), "be at most {}"),
    "between": _RuleKind(_range_check("<="), "lie in {}, ends included"),
    "between_strict": _RuleKind(_range_check("<"), "lie in {}, ends excluded"),
    "is_type": _RuleKind(_has_type, "have the type {}"),
    "is_castable": _RuleKind(_is_castable, "convert to {}"),
    "match": _RuleKind(_matches, "begin with the pattern {}"),
    "is_subset": _RuleKind(_is_one_of, "all lie in {}"),
    "custom": _RuleKind(lambda _value, _type, condition: condition, "satisfy {}"),
}
RULE_KINDS = tuple(_KINDS)


@dataclass(frozen=True)
class Rule:
    """A constraint that every row must satisfy in each of ``columns``.

    ``operand`` depends on ``kind``: a value, a list, a pair of bounds, a type name, a regular
    expression or, for ``custom``, a SQL condition. All kinds except ``exists`` skip rows where any
    of the columns is null. NaN fails every comparison.
    """

    name: str
    kind: str
    columns: Sequence[str] | str
    operand: Any = None
    message: str | None = None

    def __post_init__(self) -> None:
        require_choice("kind", self.kind, RULE_KINDS)
        if self.kind in ("is_type", "is_castable"):
            require_choice("operand", self.operand, _TYPES)
        if isinstance(self.columns, str):
            object.__setattr__(self, "columns", (self.columns,))

    @property
    def explanation(self) -> str:
        return (
            self.message
            or f"{', '.join(self.columns)} must {_KINDS[self.kind].demand.format(self.operand)}"
        )

    @property
    def applies(self) -> str:
        return "true" if self.kind == "exists" else all_not_null(self.columns)

    def is_broken(self, df: DataFrame) -> str:
        require_columns(df.schema, self.columns, "checked")
        build_check = _KINDS[self.kind].test
        conditions = [
            f"({build_check(quote(name), df.schema[name].dataType, self.operand)})"
            for name in self.columns
        ]
        if self.kind not in ("exists", "is_type", "is_castable"):
            float_cols = quote_all(
                name for name in self.columns if is_floating_point(df, name)
            )
            conditions += [f"NOT isnan({column})" for column in float_cols]
        return f"({self.applies} AND NOT coalesce({' AND '.join(dict.fromkeys(conditions))}, false))"


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``checked_count`` and ``violation_count``."""
    results = [
        struct_of(
            {
                "rule_name": literal(rule.name),
                "checked_count": f"count_if({rule.applies})",
                "violation_count": f"count_if({rule.is_broken(df)})",
            }
        )
        for rule in rules
    ]
    return summarise(df, [], results=f"array({', '.join(results)})").selectExpr(
        "inline(results)"
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``DataError`` if any row fails validation, listing every violated rule."""
    results = count_violations(df, rules).collect()
    violations = [
        f"{rule.explanation} ({result.violation_count} of {result.checked_count} rows fail)"
        for rule, result in zip(rules, results)
        if result.violation_count
    ]
    if violations:
        raise DataError(f"The table breaks its rules: {'; '.join(violations)}.")
