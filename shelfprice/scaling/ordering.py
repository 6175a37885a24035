"""Running totals, maxima and row numbers over groups of any size.

A window function sorts each group in a single task. This module uses a parallel prefix scan: it
range-partitions the rows, scans each partition and combines the scans with one carry value each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.sources.storage import materialize


def _with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Aggregate preceding rows per key: ``_near`` in this partition, ``_far`` in earlier ones."""
    # Range boundaries are sampled, so materialize to keep partition assignments stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(*frame)
    )
    # Only a partition's first key can continue from an earlier one, so each has at most one carry.
    carries = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func(value).alias("_whole"))
        .select(
            *keys, "_slice", agg_func("_whole").over(preceding_partitions).alias("_far")
        )
        .filter(F.col("_far").isNotNull())
    )
    # The window's hash partitioning would spread so few partition IDs unevenly across tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = partitioned.repartitionById(num_partitions, "_slice")
    scanned = repartitioned.withColumn("_near", agg_func(value).over(preceding_rows))
    return scanned.join(F.broadcast(carries), [*keys, "_slice"], "left")


def with_preceding_total(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per non-null key, or 0 for the first row."""
    total = F.coalesce("_near", F.lit(0)) + F.coalesce("_far", F.lit(0))
    scanned = _with_prefix_aggregates(df, keys, order, value, F.sum)
    return scanned.select(*df.columns, total.alias(name))


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of ``value`` over preceding rows per non-null key.

    If ``value`` is a struct starting with the order columns, this acts like ``lag``.
    """
    scanned = _with_prefix_aggregates(df, keys, order, value, F.max)
    return scanned.select(*df.columns, F.greatest("_near", "_far").alias(name))


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive global row number starting at 1."""
    return with_preceding_total(df, name, F.lit(1), order).withColumn(
        name, F.col(name) + 1
    )
