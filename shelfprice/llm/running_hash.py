"""Incremental SHA-256 over groups of rows that are too large to concatenate into one value.

The hash cannot be parallelised, so each group is processed by a single task. Its rows are streamed
from Spark's sort, which spills to disk, so only one batch is in memory at a time.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def running_sha256(
    df: DataFrame, key: str, order_by: str, columns: Sequence[Column]
) -> DataFrame:
    """Return ``digests`` per ``key``: one hash for each of ``columns``, in ``order_by`` order.

    Null texts are treated as empty, and null keys form one group. Empty input returns an empty
    DataFrame.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, order_by)
    texts = ordered.select(key, F.array(*columns).alias("texts"))
    schema = to_arrow_schema(texts.schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for key_value, group in groupby(rows, itemgetter(key)):
            hashers = []
            for row in group:
                hashers = hashers or [hashlib.sha256() for _ in row["texts"]]
                for hasher, text in zip(hashers, row["texts"]):
                    hasher.update((text or "").encode())
            digests = [hasher.hexdigest() for hasher in hashers]
            yield pa.RecordBatch.from_pylist(
                [{key: key_value, "texts": digests}], schema
            )

    return texts.mapInArrow(hash_groups, texts.schema).withColumnRenamed(
        "texts", "digests"
    )
