"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
The usual lookup side, an aggregate on the join key, does not, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.shelfprice.hotKeyRows"
DEFAULT_ROWS_PER_TASK = 100_000
# Caps the broadcast list of hot keys. Any key beyond this limit has under 0.01% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000
# Caps the key hashes broadcast by ``apply_bloom_filter``, regardless of key cardinality.
BLOOM_FILTER_SLOTS = 1 << 22


class HotKeys:
    """Keys with too many rows for a single task, detected once and reused across joins.

    ``work`` is an aggregate expression for the load per key. It defaults to the row count.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], work: Column | None = None):
        spark = df.sparkSession
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        load = F.count("*") if work is None else work
        hot_keys = (
            df.groupBy(F.xxhash64(*keys).alias("_key"))
            .agg(
                F.least(F.ceil(load / rows_per_task), F.lit(max_salts)).alias("_salts")
            )
            .filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        self._keys = list(keys)
        self._salts = spark.createDataFrame(hot_keys) if hot_keys.num_rows else None

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner or left join, replicating a hot key's lookup rows for each salt.

        ``also`` lists additional equi-join columns.
        """
        join_keys = [*self._keys, *also]
        if self._salts is None:
            return df.join(lookup, join_keys, how)
        # Derive the salt from the row's content so task retries send it to the same partition.
        row_salt = F.pmod(F.hash(*df.columns), F.col("_salts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        salted = self._with_salt(df, row_salt)
        replicated = self._with_salt(lookup, all_salts)
        return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-hot and hot-key rows. The latter is None if no key is hot."""
        if self._salts is None:
            return df, None
        hot_keys = F.broadcast(self._salts)
        is_hot = F.xxhash64(*self._keys) == F.col("_key")
        return df.join(hot_keys, is_hot, "left_anti"), df.join(
            hot_keys, is_hot, "left_semi"
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key", F.xxhash64(*self._keys))
            .join(F.broadcast(self._salts), "_key", "left")
            .fillna(1, "_salts")
            .select(*df.columns, salt.alias("_salt"))
        )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup``, salting hot keys. ``df`` is read twice, so materialize it first."""
    return HotKeys(df, keys).join(df, lookup, how)


def bloom_filter_slot(key: Column | str) -> Column:
    """Hash a key to its Bloom filter slot. One row per slot is small enough to broadcast."""
    return F.pmod(F.hash(key), F.lit(BLOOM_FILTER_SLOTS))


def _join_bloom_slots(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    slot = bloom_filter_slot(key)
    occupied_slots = lookup.select(slot.alias("_slot")).distinct()
    return df.join(F.broadcast(occupied_slots), slot == F.col("_slot"), how)


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus some false positives, without shuffling ``df``.

    Uses a single-hash Bloom filter to reduce expensive work before an exact join.
    """
    return _join_bloom_slots(df, lookup, key, "left_semi")


def with_bloom_match_flag(
    df: DataFrame, output_col: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Add a boolean column indicating whether ``apply_bloom_filter`` would keep each row."""
    joined = _join_bloom_slots(df, lookup, key, "left")
    return joined.withColumn(output_col, F.col("_slot").isNotNull()).drop("_slot")
