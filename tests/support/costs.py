"""Helpers for measuring job cost from a local Spark session's cumulative executor metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_executor_counter(spark: SparkSession, counter_name: str) -> int:
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    return registry.getCounters()[counter_name].getCount()


@contextmanager
def shuffling_at_most(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    initial_bytes = get_executor_counter(spark, "shuffleBytesWritten")
    yield
    shuffle_bytes = get_executor_counter(spark, "shuffleBytesWritten") - initial_bytes
    assert (
        0 < shuffle_bytes <= most_bytes
    ), f"{shuffle_bytes} bytes were shuffled, {most_bytes} allowed"
