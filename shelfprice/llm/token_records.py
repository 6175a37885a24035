"""Read and write token ids as length-delimited binary records with a separate offset index.

Record layout (all numbers are little-endian)::

    uint64   length of the payload
    uint32   masked CRC-32 of those eight bytes
    payload  uint8 has_id flag, int64 doc_id, uint8 bytes per token (2 or 4), then the token ids
    uint32   masked CRC-32 of the payload

A folder contains ``records/part-N.rec`` and two Parquet tables: ``index``, with the location of
every record, and ``parts``, with the number of tokens before each file. ``parts`` is written last.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfprice.llm.batches import BATCH_BYTES, batch_by_size, encode_utf8
from shelfprice.llm.token_ids import ID_TYPE, DocumentEncoder
from shelfprice.scaling.ordering import with_preceding_total
from shelfprice.sources.storage import create_folder, get_qualified_uri

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<?qB"
_LENGTH_SIZE, _CHECKSUM_SIZE, _HEADER_SIZE = map(
    struct.calcsize, (_LENGTH, _CHECKSUM, _HEADER)
)
_PAYLOAD_START = _LENGTH_SIZE + _CHECKSUM_SIZE
# The checksum masking constant used by LevelDB and TFRecord.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("doc_id", "part", "offset", "size", "n_tokens", "tokens_before")
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_bytes": pa.binary()}
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, since a plain CRC is weak on data that contains CRCs."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise one document as a length-delimited record."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = struct.pack(_HEADER, doc_id is not None, doc_id or 0, width)
    payload += ids.astype(f"<u{width}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _read_verified_bytes(data: memoryview, start: int, size: int) -> memoryview:
    end = start + size
    if data[end : end + _CHECKSUM_SIZE] != _masked_checksum(data[start:end]):
        raise CorruptRecordError("A token record is cut short or fails its checksum")
    return data[start:end]


def parse_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each ``doc_id`` and its token ids from a buffer of complete records, such as a file."""
    remaining = memoryview(data)
    while remaining:
        (length,) = struct.unpack(
            _LENGTH, _read_verified_bytes(remaining, 0, _LENGTH_SIZE)
        )
        payload = _read_verified_bytes(remaining, _PAYLOAD_START, length)
        has_id, doc_id, width = struct.unpack_from(_HEADER, payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload[_HEADER_SIZE:], f"<u{width}"
        )
        remaining = remaining[_PAYLOAD_START + length + _CHECKSUM_SIZE :]


def _part_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:07d}.rec"


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield their index rows.

    Output goes to a temporary file that is renamed once complete. Retries are idempotent because
    every task attempt writes the same bytes.
    """
    if (first_batch := next(batches, None)) is None:
        return
    file_system, folder = FileSystem.from_uri(uri)
    task = TaskContext.get()
    part = task.partitionId()
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    offset = tokens_before = 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for batch in chain([first_batch], batches):
            index_rows = []
            for span in batch_by_size(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][span])
                doc_ids = batch["doc_id"][span].to_pylist()
                for doc_id, doc_tokens in zip(doc_ids, np.split(ids, bounds[1:-1])):
                    size = file.write(frame_record(doc_id, doc_tokens))
                    index_rows.append(
                        (doc_id, part, offset, size, len(doc_tokens), tokens_before)
                    )
                    offset, tokens_before = offset + size, tokens_before + len(
                        doc_tokens
                    )
            yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)
    file_system.move(temp_path, _part_path(folder, part))


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each full text, append ``end_id`` and write one record per row to a new folder.

    Records are sorted by ascending integer ``doc_id`` within and across files, with nulls last and
    ties broken by a hash of the text. Duplicate rows are all written. Null and empty texts encode
    to ``end_id`` only. Other columns are ignored, and empty input produces an empty index. The
    folder must be accessible to executors through PyArrow.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    create_folder(spark, f"{folder}/records")
    uri = get_qualified_uri(spark, f"{folder}/records")

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("text")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    # Using the input partition id as the last key spreads even duplicate rows across tasks.
    ordered = texts.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    index = ordered.mapInArrow(
        lambda batches: _write_part(iter(batches), uri, encoder),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{folder}/index")

    parts = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    parts = with_preceding_total(parts, "first_token", F.col("n"), ["part"])
    parts.select("part", "first_token").hint("rebalance").write.parquet(
        f"{folder}/parts"
    )


def _read_batch(locations: pa.RecordBatch, uri: str) -> Iterator[pa.RecordBatch]:
    """Read the records at ``locations`` in order, coalescing adjacent records into one read."""
    file_system, folder = FileSystem.from_uri(uri)
    part, offset, size = (
        locations[name].to_numpy() for name in ("part", "offset", "size")
    )
    batch_ids = np.cumsum(size) // BATCH_BYTES
    is_boundary = (
        (np.diff(part) != 0)
        | (np.diff(offset) != size[:-1])
        | (np.diff(batch_ids) != 0)
    )
    runs = np.split(np.arange(len(locations)), np.flatnonzero(is_boundary) + 1)
    n_read = 0
    for _, batch_runs in groupby(runs, key=lambda run: batch_ids[run[0]]):
        records = []
        for run in batch_runs:
            with file_system.open_input_file(_part_path(folder, part[run[0]])) as file:
                data = file.read_at(size[run].sum(), offset[run[0]])
            if len(data) < size[run].sum():
                raise CorruptRecordError(
                    "A file of token records is shorter than its index says"
                )
            records += parse_records(data)
        doc_ids = [doc_id for doc_id, _ in records]
        token_bytes = [ids.astype(ID_TYPE).tobytes() for _, ids in records]
        starts = locations["start"].slice(n_read, len(records))
        yield pa.record_batch([doc_ids, starts, token_bytes], schema=_DOCUMENTS_SCHEMA)
        n_read += len(records)


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``token_bytes`` and global token offset ``start``.

    Records are returned in file order, or in random order if ``shuffle_seed`` is set. Only the
    index is shuffled. A checksum mismatch fails the job.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    index = spark.read.parquet(f"{folder}/index").join(parts, "part")
    start = (F.col("first_token") + F.col("tokens_before")).alias("start")
    locations = index.select("part", "offset", "size", start)
    sort_keys = ["start"]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), "start"))
    ordered = locations.repartitionByRange(
        max(parts.count(), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    uri = get_qualified_uri(spark, f"{folder}/records")
    return ordered.mapInArrow(
        lambda batches: chain.from_iterable(
            _read_batch(batch, uri) for batch in batches
        ),
        from_arrow_schema(_DOCUMENTS_SCHEMA),
    )
