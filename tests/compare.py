"""Compare results as unordered multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from millwright.queries.sql import with_shared_ctes


def run_duckdb(sql: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Run `sql` over the Parquet files in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            source = f"{file}/*.parquet" if file.is_dir() else file
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def select(folder: str | Path, cte_names: str, sql: str) -> list[tuple]:
    """Return the rows of `sql`, which may reference the shared CTEs listed in `cte_names`."""
    return run_duckdb(with_shared_ctes(f"-- uses: {cte_names}\n{sql}"), folder)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple[str, ...]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        *non_floats,
        *(f"{value + 0.0:.7g}" for value in row if isinstance(value, float)),
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(_normalize_value, expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    columns, rows = run_duckdb(sql, folder)
    assert actual.columns == columns, f"found {actual.columns}, wanted {columns}"
    assert_rows(actual, rows)
