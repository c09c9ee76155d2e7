"""Helpers for comparing job output with DuckDB queries over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Monetary totals vary slightly with summation order and floating-point precision.
TOLERANCE = 1e-6


def run_sql(query: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(query).to_arrow_table()


def sql_rows(query: str, folder: str | Path) -> list[tuple]:
    return sorted_rows(run_sql(query, folder))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual = sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert list(map(len, actual)) == list(
        map(len, expected)
    ), f"{len(actual)} != {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, folder: str | Path) -> None:
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(actual, sorted_rows(expected))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=TOLERANCE, abs_tol=1e-9)
    return mine == theirs
