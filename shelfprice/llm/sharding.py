"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table.
Going from n to n + 1 shards moves one row in n + 1, and only into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.llm.batches import row_hash

# The multiplier and output range of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_RANGE = 2.0**31


def jump_hash(keys: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Return the zero-based bucket of each uint64 key. Keys and bucket counts are broadcast."""
    bucket = np.zeros(np.broadcast_shapes(keys.shape, np.shape(buckets)), np.int32)
    next_bucket = np.zeros(keys.shape)
    while (in_range := next_bucket < buckets).any():
        np.copyto(bucket, next_bucket, casting="unsafe", where=in_range)
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        random_value = (keys >> np.uint64(33)) + np.uint64(1)
        next_bucket = np.minimum(
            np.floor((next_bucket + 1) * (_RANGE / random_value)), _RANGE - 1
        )
    return bucket


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard of a key.

    Keys are hashed as strings, so widening their type does not change their shard. All null keys
    share one shard.
    """
    if not 0 < num_shards < _RANGE:
        raise ValueError(
            f"The number of shards must be positive and below 2**31, not {num_shards}"
        )

    def assign(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    key = F.col(key) if isinstance(key, str) else key
    return F.arrow_udf(assign, "int")(F.xxhash64(key.cast("string")))


def get_reassigned_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_of(key, num_shards),
        "new_shard": shard_of(key, new_num_shards),
    }
    return docs.withColumns(shard_columns).filter("shard != new_shard")


def _with_unique_column_names(df: DataFrame) -> DataFrame:
    """Append underscores until column names are case-insensitively unique, as Parquet requires."""
    original_names = {name.lower() for name in df.columns}
    unique_names: dict[str, str] = {}
    for name in df.columns:
        if name.lower() in unique_names:
            while name.lower() in original_names | unique_names.keys():
                name += "_"
        unique_names[name.lower()] = name
    return df.toDF(*unique_names.values())


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write all rows to a new directory, as Parquet under ``rows/shard=N``, with a file manifest.

    Rows within a shard are sorted by key hash, which interleaves the sources and is independent of
    the input partitioning. A shard spans as many files as its size requires, written by multiple
    tasks, and even rows with the same key may be split across files.

    Rows are written unchanged, regardless of their text. Rows with equal or null keys share a shard
    and are all kept. Input columns named ``shard`` or ``slot`` are replaced, and duplicate column
    names are suffixed with underscores. The input may be empty.
    """
    sharded = (
        _with_unique_column_names(docs)
        .withColumn("shard", shard_of(key, num_shards))
        .drop("slot")
    )
    keyed = sharded.select(
        F.struct("*").alias("row"),
        "shard",
        F.xxhash64(key).alias("key"),
        row_hash().alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sort_columns = keyed.columns[1:]
    ordered = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    unpacked = ordered.select(F.col("row").dropFields("shard").alias("row"), "shard")
    unpacked.select("row.*", "shard").write.partitionBy("shard").parquet(f"{path}/rows")
    sharded.limit(0).write.parquet(f"{path}/schema")

    stored, metadata = _read_rows_with_metadata(docs.sparkSession, path)
    manifest = stored.groupBy("shard", metadata.file_name.alias("file")).count()
    # Sort by length first, because a longer file name has a higher task number.
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(F.length("file"), "file")
    )
    manifest.withColumn("first_slot", running_count - F.col("count")).write.parquet(
        f"{path}/files"
    )


def _read_rows_with_metadata(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Column]:
    schema = spark.read.parquet(f"{path}/schema").schema
    df = spark.read.schema(schema).parquet(f"{path}/rows")
    return df, df.metadataColumn("_metadata")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``, with each row's ``shard`` and zero-based ``slot``."""
    df, metadata = _read_rows_with_metadata(spark, path)
    manifest = spark.read.parquet(f"{path}/files")
    joined = df.join(
        manifest,
        (df["shard"] == manifest.shard) & (metadata.file_name == manifest.file),
    )
    return joined.select(
        df["*"], (manifest.first_slot + metadata.row_index).alias("slot")
    )
