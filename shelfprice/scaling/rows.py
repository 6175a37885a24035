"""Row-level DataFrame utilities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_costly_columns(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from re-evaluating them.

    Catalyst inlines a column's expression into every predicate that references it. Generators act
    as an optimization barrier, so the values are passed through a single-row ``inline``.
    """
    computed = table.withColumns(dict(columns))
    other_cols = [name for name in computed.columns if name not in columns]
    return computed.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        computed.columns
    )


def get_top_n_per_key(
    table: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked in ``place``. Null keys are treated as equal.

    Spark applies the limit in each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return table.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    table: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order``, whereas ``dropDuplicates`` picks arbitrarily."""
    return get_top_n_per_key(table, keys, order, 1).drop("place")
