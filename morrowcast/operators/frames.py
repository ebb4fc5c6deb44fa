"""DataFrame helpers that define columns with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from morrowcast.functions.sql import aliased, literal, quote, quote_all, struct_of


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def derive_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    Catalyst inlines a column into the filters and array lambdas that use it, which would repeat a scan
    of the series for every element. It never inlines the output of a generator.
    """
    passthrough_columns = quote_all(
        name for name in rows.columns if name not in columns
    )
    return rows.selectExpr(*passthrough_columns, f"inline(array({struct_of(columns)}))")


def summarise(rows: DataFrame, keys: Iterable[str], /, **columns: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute the named aggregates."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aliased(columns)))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def where_equal(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Filter to rows matching all the given column values. Return all rows if ``values`` is empty."""
    predicates = [f"{quote(name)} = {literal(value)}" for name, value in values.items()]
    return rows.filter(" AND ".join(predicates)) if predicates else rows


def column_type(rows: DataFrame, name: str) -> str:
    """Return a column's data type as a SQL type string."""
    return rows.schema[name].dataType.simpleString()


def column_comments(rows: DataFrame) -> dict[str, str]:
    return {
        field.name: field.metadata["comment"]
        for field in rows.schema
        if "comment" in field.metadata
    }


def with_comments(rows: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Add comments to column metadata. Parquet files and catalog tables preserve them."""

    def apply_comment(field: StructField) -> Column | str:
        if field.name not in comments:
            return quote(field.name)
        return F.expr(quote(field.name)).alias(
            field.name, metadata=field.metadata | {"comment": comments[field.name]}
        )

    return rows.select(*map(apply_comment, rows.schema))
