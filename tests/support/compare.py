"""Helpers for comparing DataFrames with expected rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    """Group rows by one column's value, or by a tuple of values for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row["value"]
        for row in collect_rows(df.select(column_fn(df.text).alias("value")))
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert that the rows match exactly, ignoring row order and floating-point rounding error."""
    columns = df.columns
    is_double = [dtype == "double" for _, dtype in df.dtypes]

    def sort_rows(rows: Iterable[dict | tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> list:
            cells = sorted(zip(is_double, row), key=lambda cell: cell[0])
            return [(value is None, value) for _, value in cells]

        tuples = (
            tuple(row[name] for name in columns) if isinstance(row, dict) else row
            for row in rows
        )
        return sorted(tuples, key=sort_key)

    actual = sort_rows(collect_rows(df))
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
