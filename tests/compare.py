"""Assertions that compare results ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(actual: DataFrame, database, sql: str) -> None:
    """Assert that ``actual`` has the same columns and rows as DuckDB's result for ``sql``."""
    cursor = database.execute(sql)
    assert actual.columns == [column[0] for column in cursor.description]
    assert_same_rows(actual, cursor.fetchall())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | int | list)
        ]
        rounded_values = [
            round(float(value), 6) for value in row if isinstance(value, float | int)
        ]
        return exact_values, rounded_values

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
