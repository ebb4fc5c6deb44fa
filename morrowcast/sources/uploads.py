"""Ingest uploaded history files of unquoted, comma-separated lines that may be malformed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from morrowcast.errors import require_choice
from morrowcast.functions.sql import (
    first_matching_label,
    is_finite,
    literal,
    quote,
    quote_all,
)
from morrowcast.operators.frames import derive, derive_once
from morrowcast.runtime import run_concurrently
from morrowcast.sources.files import FileSystem
from morrowcast.sources.tables import write_table

# The required format for each field type. Spark's casts alone would also accept whitespace, exponents
# and partial dates.
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMEZONE_PATTERN = f"(Z|[+-]{_TIME_PATTERN})"
_TYPE_PATTERNS = {
    "timestamp_ntz": rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?{_TIMEZONE_PATTERN}?)?",
    "date": _DATE_PATTERN,
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "string": ".+",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, with ``file_name`` and ``line_text`` columns."""
    FileSystem(spark, path).require(path)
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS line_text"
    )


def stage_raw_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Compact the raw lines of many uploads into a few large CSV files and read them back."""
    return write_table(lines_df, path, "csv").fillna("")


def _parse_field_sql(field_expr: str, type_name: str) -> str:
    """Return SQL that parses a field, yielding null if invalid. Timestamps keep their local time and drop the zone."""
    require_choice("field type", type_name, _TYPE_PATTERNS)
    value_expr = (
        f"regexp_replace({field_expr}, {literal(_TIMEZONE_PATTERN + '$')}, '')"
        if type_name == "timestamp_ntz"
        else field_expr
    )
    anchored_pattern = literal(rf"\A(?:{_TYPE_PATTERNS[type_name]})\z")
    return f"if({field_expr} RLIKE {anchored_pattern}, try_cast({value_expr} AS {type_name}), NULL)"


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a rejection ``reason`` for invalid lines.

    ``schema`` maps field names to types, in the order the fields appear in each line.
    """
    split_df = derive_once(
        lines_df, _fields=f"split(line_text, ',', {len(schema) + 1})"
    )
    field_exprs = {
        name: _parse_field_sql(f"get(_fields, {index})", schema[name])
        for index, name in enumerate(schema)
    }
    rejection_rules = {
        "blank_line": "line_text = ''",
        "wrong_field_count": f"size(_fields) <> {len(schema)}",
    }
    for name, type_name in schema.items():
        rejection_rules[f"bad_{name}"] = (
            f"NOT {is_finite(quote(name))}"
            if type_name == "double"
            else f"{quote(name)} IS NULL"
        )
    return derive(
        derive_once(split_df, **field_exprs),
        reason=first_matching_label(rejection_rules),
    ).drop("_fields")


def ingest_lines(
    lines_df: DataFrame,
    schema: Mapping[str, str],
    history_path: str,
    rejected_path: str,
) -> DataFrame:
    """Write and return a typed table of valid lines. Invalid lines go to ``rejected_path`` with their reason."""
    parsed_df = parse_lines(lines_df, schema)
    valid_df = parsed_df.filter("reason IS NULL").selectExpr(
        "file_name", *quote_all(schema)
    )
    rejected_df = parsed_df.filter("reason IS NOT NULL").selectExpr(
        *quote_all(lines_df.columns), "reason"
    )
    writes = [
        lambda: write_table(valid_df, history_path),
        lambda: write_table(rejected_df, rejected_path),
    ]
    return run_concurrently(lines_df.sparkSession, writes)[0]
