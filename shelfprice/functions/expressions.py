"""Helpers for composing column expressions."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A column referenced inside an array lambda is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def shipped(helper: Callable) -> Callable:
    """Register the helper's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    return helper


def apply_arrow_udf(
    helper: Callable[[Any], Any], return_type: DataType, values: Column
) -> Column:
    """Apply a Python function to each value, exchanging Arrow batches with the JVM."""
    helper, arrow_type = shipped(helper), to_arrow_type(return_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([helper(value) for value in batch.to_pylist()], arrow_type)

    return F.arrow_udf(apply, return_type)(values)
