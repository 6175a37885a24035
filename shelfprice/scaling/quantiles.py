"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's distinct values in a single task's memory. This module
first counts values in narrow buckets, then sorts only the buckets that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor of e. A price bucket is 0.4% wide and holds a bounded number of cent values.
PRICE_BUCKET_RESOLUTION = 256
# Ratios are continuous and cluster near 1, so they need much narrower buckets.
RATIO_BUCKET_RESOLUTION = 262_144


def _value_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``."""
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
    # A non-nullable join key needs no null filter, so both branches reuse the same shuffle.
    return F.coalesce(bucket, F.lit(0))


def _neighbour_ranks(probability: float) -> tuple[Column, Column, Column]:
    """Return a quantile's zero-based lower and upper ranks and the weight of the upper one."""
    position = (F.col("observations") - 1) * float(probability)
    return F.floor(position), F.ceil(position), position - F.floor(position)


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))


def _interpolate_quantile(probability: float) -> Column:
    lower_rank, upper_rank, weight = _neighbour_ranks(probability)
    lower = F.max(F.when(_contains_rank(lower_rank), F.col("_value")))
    upper = F.max(F.when(_contains_rank(upper_rank), F.col("_value")))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    resolution: int = PRICE_BUCKET_RESOLUTION,
) -> DataFrame:
    """Compute linearly interpolated quantiles and a non-null ``observations`` count per group.

    ``probabilities`` maps output column names to quantile probabilities. Keys must not be null.
    Groups with no non-null values are omitted.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", _value_bucket(F.col("_value"), resolution))
    )

    group_window = Window.partitionBy(*keys)
    target_ranks = [
        rank for q in probabilities.values() for rank in _neighbour_ranks(q)[:2]
    ]
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        )
        .withColumn("observations", F.sum("_rows").over(group_window))
        .filter(F.array_contains(F.array(*map(_contains_rank, target_ranks)), True))
        .drop("_rows")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .groupBy(*keys, "observations")
        .agg(
            *(_interpolate_quantile(q).alias(name) for name, q in probabilities.items())
        )
    )


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    resolution: int = PRICE_BUCKET_RESOLUTION,
) -> DataFrame:
    """Compute the median and ``observations`` count per group. See ``compute_exact_quantiles``."""
    return compute_exact_quantiles(df, keys, value_col, {name: 0.5}, resolution)
