"""Compare Spark and DuckDB query results, ignoring row order but counting duplicates."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SMALL, MEDIUM = "sf0.001", "sf0.01"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _coarse_sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{round(value, 7) + 0.0:.5e}"
    return (
        str([_coarse_sort_key(item) for item in value])
        if isinstance(value, list)
        else str(value)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance.

    Rows are sorted by their exact-valued columns first, so rounding cannot change the pairing.
    """

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value)
            for value in row
            if value is not None and not isinstance(value, (float, list))
        ]
        return exact_values, [_coarse_sort_key(value) for value in row]

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [pair for pair in pairs if not all(map(_is_close, *pair))]
    assert (len(actual), mismatches[:3]) == (len(expected), []), (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_rows_in_file_order(table_path: Path) -> list[dict]:
    return [
        row
        for part in sorted(table_path.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
