"""Apply NumPy and Arrow functions to a text column in size-limited batches."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 << 20


class WorkerSingleton:
    """An object built lazily, once per Python worker, from a broadcast model or vocabulary."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, cached for as long as the worker keeps the broadcast."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_hash() -> Column:
    """Hash all columns of a row, regardless of schema, for use as a deterministic tie-breaker."""
    return F.xxhash64(F.struct("*").cast("string"))


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as one contiguous byte array, along with their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_ragged_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def batch_by_size(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices for batches of at most ``max_bytes``. An oversized text gets its own batch."""
    _, offsets = flat(texts)
    start = 0
    while start < len(texts):
        limit_index = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(limit_index, start + 1)
        yield slice(start, stop)
        # Otherwise Arrow's pool retains the batch's freed memory in every worker on the executor.
        pa.default_memory_pool().release_unused()
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType,
    text: Column | str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of UTF-8 encoded texts, treating null as empty."""
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[batch]).cast(arrow_type)
            for batch in batch_by_size(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, return_type)(encode_utf8(text))
