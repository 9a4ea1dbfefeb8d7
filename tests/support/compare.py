"""Helpers for order-independent comparison of result rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=tolerance)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-8
):
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if len(row) != len(expected_row)
        or not all(_values_equal(a, b, tolerance) for a, b in zip(row, expected_row))
    ]
    summary = f"{len(actual)} rows for {len(expected)}; {len(mismatches)} differ, such as {mismatches[:3]}"
    assert len(actual) == len(expected) and not mismatches, summary


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
