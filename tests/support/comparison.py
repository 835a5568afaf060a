"""Helpers for comparing Spark results with DuckDB or pure Python reference results."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, also converting struct values to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            tuple(cell.values()) if isinstance(cell, dict) else cell
            for cell in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def diff_against_sql(actual: pa.Table, sql: str, folder: str) -> str:
    """Describe schema or row differences from the SQL result, or return "" if they match."""
    with connect(folder) as connection:
        expected = pa.table(connection.sql(sql))
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns are {schemas[0]}, expected {schemas[1]}"
    return diff_rows(collect_rows(actual), collect_rows(expected))


def diff_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> str:
    """Describe differences between two multisets of rows, tolerating floating-point error."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        sorted(rows.elements(), key=_non_float_key)
        for rows in (actual - expected, expected - actual)
    )
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return ""
    return f"{len(extra)} extra rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    diff = diff_rows(collect_rows(df), expected)
    assert not diff, diff


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
