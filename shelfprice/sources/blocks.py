"""Block-level file scans. A block is a file split: the byte range that one task reads."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.expressions import shipped
from shelfprice.session import default_settings
from shelfprice.sources.storage import store

BLOCK_KEY = ["file_id", "block"]
RECORD_BYTES_SETTING = "spark.shelfprice.recordBytes"
DEFAULT_RECORD_BYTES = 128 << 20
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
SMALL_OPEN_COST = "128k"


def get_max_record_bytes(spark: SparkSession) -> int:
    """Return the maximum record size in bytes. A record is one value, so it must fit in memory."""
    return int(spark.conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES)))


def scan_blocks(
    spark: SparkSession, path: str, pattern: str, separator: str
) -> DataFrame:
    """Read a file, or a folder's files matching ``pattern``, as ``text`` split on ``separator``.

    ``file_id`` is the file path and ``block`` is the split's start offset. Block boundaries depend
    on the current cluster size, so everything derived from them must come from a single scan.
    """
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.text(path, lineSep=separator).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("block_size"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("text"),
    )


def materialize_scan(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = store
) -> DataFrame:
    """Materialize a file scan with ``materialize_fn``, packing many small files into each task.

    With Spark's default file open cost of 4 MB, each task would get only a few pages and startup
    overhead would dominate. The cost is lowered for this scan unless the session already sets it.
    """
    with default_settings(df.sparkSession, {OPEN_COST_SETTING: SMALL_OPEN_COST}):
        return materialize_fn(df)


@shipped
def block_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Split record batches at block boundaries, yielding ``(is_block_start, slice)`` tuples."""
    previous_key = None
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in BLOCK_KEY)
        )
        boundaries = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            block_key = [batch[name][start].as_py() for name in BLOCK_KEY]
            yield block_key != previous_key, batch[start:stop]
            previous_key = block_key
