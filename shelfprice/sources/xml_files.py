"""Splittable reader for UTF-8 XML files of any size and layout.

A row is any child of the root element. Spark's XML source needs the row tag in advance and cannot
check that a file is well-formed, so this module splits large files itself:

1. The scan groups the text into *chunks*. For each lexer state a chunk may start in (text, comment,
   CDATA section or processing instruction), it records the end state and change in nesting depth.
2. Replaying these transitions in file order finds the first row boundary in each chunk.
3. Each *split* between two such boundaries (numbered by the ``stretch`` column) is wrapped in the
   file's root element and parsed independently. A file is well-formed if all its splits are.

A single-chunk file is parsed as one split and is not shuffled.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfprice.functions.expressions import shipped
from shelfprice.functions.xml_text import rows_of_document
from shelfprice.sources.blocks import (
    block_runs,
    get_max_record_bytes,
    scan_blocks,
    materialize_scan,
)
from shelfprice.sources.storage import store

CHUNK_BYTES = 1 << 20

# Opening (after the "<") and closing delimiters, indexed by lexer state. State 0 is ordinary text.
_OPENERS = (None, b"!--", b"![CDATA[", b"?")
_CLOSERS = (b"", b"-->", b"]]>", b"?>")
_MARKUP = re.compile(
    rb"""<(?:(?P<opener>!--|!\[CDATA\[|\?)|(?P<kind>[!/]?)(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>)"""
)
_LAST_TAG_NAME = re.compile(rb"<([^\s/<>]*+)[^<]*+\Z")
_BYTE_ORDER_MARK_BYTES = 3

_CHUNK_KEYS = ["file_id", "block", "chunk"]
_CHUNK_KEY_SCHEMA = "file_id string, block long, chunk long"
_CHUNKS_SCHEMA = f"""
    {_CHUNK_KEY_SCHEMA}, file_size long, size long, content binary,
    moves array<struct<state: int, deeper: int, cuts: map<int, int>>>"""
_SPLIT_POINTS_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, cut int, stretch long, stretches long, problem string"
)
_PARSED_SCHEMA = """
    file_id string, stretch long, file_size long, size long, problem string, count int,
    rows array<map<string, string>>"""


def _compute_transition(content: bytes, state: int) -> dict:
    """Return a chunk's end state, net depth change and first offset at each relative depth."""
    offset, depth, offsets_by_depth = 0, 0, {}
    while (closer_offset := content.find(_CLOSERS[state], offset)) >= 0:
        offset = closer_offset + len(_CLOSERS[state])
        state = 0
        offsets_by_depth.setdefault(depth, offset)
        for markup in _MARKUP.finditer(content, offset):
            if markup["opener"]:
                offset = markup.end()
                state = _OPENERS.index(markup["opener"])
                break
            if markup["kind"] != b"!" and not markup[0].endswith(b"/>"):
                depth += -1 if markup["kind"] else 1
                if depth <= 1:
                    offsets_by_depth.setdefault(depth, markup.end())
        else:
            break
    return {"state": state, "deeper": depth, "cuts": offsets_by_depth}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def finalize_chunk(chunk: dict, ends_block: bool) -> dict:
        is_whole_file = (
            ends_block
            and not chunk["chunk"]
            and chunk["block_size"] >= chunk["file_size"]
        )
        content = chunk["content"]
        transitions = (
            None
            if is_whole_file
            else [_compute_transition(content, state) for state in range(len(_CLOSERS))]
        )
        return chunk | {"size": len(content), "moves": transitions}

    chunk = None
    for starts_block, fragments in block_runs(batches):
        if chunk and (starts_block or len(chunk["content"]) >= CHUNK_BYTES):
            yield finalize_chunk(chunk, starts_block)
            chunk = chunk | {"chunk": chunk["chunk"] + 1, "content": b""}
        if starts_block:
            chunk = fragments[:1].drop_columns("text").to_pylist()[0] | {
                "chunk": 0,
                "content": b"",
            }
        prefix = b"" if starts_block and not chunk["block"] else b"<"
        chunk["content"] += prefix + b"<".join(fragments["text"].to_pylist())
    if chunk:
        yield finalize_chunk(chunk, True)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _find_split_points(chunks: Iterable[dict], max_record_bytes: int) -> list[dict]:
    """Return the starting split (``stretch``) and split point (``cut``) of each chunk in a file.

    The first split point directly follows the root's start tag, so split 0 is the file's prologue.
    """
    state = depth = split_index = unsplit_bytes = max_unsplit_bytes = 0
    split_points = []
    for chunk in chunks:
        transition = chunk.pop("moves")[state]
        split_point = dict(transition["cuts"]).get(1 - depth)
        split_points.append(chunk | {"cut": split_point, "stretch": split_index})
        max_unsplit_bytes = max(max_unsplit_bytes, unsplit_bytes)
        unsplit_bytes = unsplit_bytes + chunk["size"] if split_point is None else 0
        state, depth, split_index = (
            transition["state"],
            depth + transition["deeper"],
            split_index + (split_point is not None),
        )
    problem = (
        "malformed_xml"
        if state or depth
        else "oversized" if max_unsplit_bytes > max_record_bytes else None
    )
    return [
        split_point | {"stretches": split_index + 1, "problem": problem}
        for split_point in split_points
    ]


def _parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for split in _iter_rows(batches):
        prologue = split["prologue"] or b""
        root_match = _LAST_TAG_NAME.search(prologue)
        closing_tag = (
            b"</%s>" % root_match[1] if root_match and not split["is_last"] else b""
        )
        try:
            rows = rows_of_document(
                (prologue + split.pop("content") + closing_tag).decode()
            )
        except UnicodeDecodeError:
            rows = None
        problem = split["problem"] or ("malformed_xml" if rows is None else None)
        yield split | {"problem": problem, "count": len(rows or ()), "rows": rows}


def _map_rows(
    df: DataFrame, generate_rows: Callable, schema: str, batch_size: int
) -> DataFrame:
    """Map each partition's Arrow batches to rows of ``schema``, emitted ``batch_size`` at a time."""
    arrow_schema, generate_rows = to_arrow_schema(StructType.fromDDL(schema)), shipped(
        generate_rows
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while batch_rows := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _assemble_splits(chunks_df: DataFrame) -> DataFrame:
    """Divide the chunks of large files at row boundaries and concatenate the parts of each split."""
    max_record_bytes = get_max_record_bytes(chunks_df.sparkSession)

    def iter_split_points(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, file_chunks in groupby(_iter_rows(batches), itemgetter("file_id")):
            yield from _find_split_points(file_chunks, max_record_bytes)

    transitions_df = chunks_df.select(*_CHUNK_KEYS, "size", "moves").repartition(
        "file_id"
    )
    split_points_df = store(
        _map_rows(
            transitions_df.sortWithinPartitions(_CHUNK_KEYS),
            iter_split_points,
            _SPLIT_POINTS_SCHEMA,
            4096,
        )
    )

    # Drop the content of files known to be invalid: it is not needed and may have no split points.
    content = F.when(F.col("problem").isNull(), F.col("content")).otherwise(F.lit(b""))
    halves = F.array(
        F.substring(content, 1, F.col("cut")), F.substr(content, F.col("cut") + 1)
    )
    parts = F.when(F.col("cut").isNull(), F.array(content)).otherwise(halves)
    parts_df = chunks_df.join(split_points_df, _CHUNK_KEYS).select(
        "*", F.posexplode(parts).alias("half", "part")
    )
    parts_df = parts_df.withColumn("stretch", F.col("stretch") + F.col("half"))
    sorted_parts = F.sort_array(F.collect_list(F.struct("block", "chunk", "part"))).part
    concatenated = F.array_join(sorted_parts.cast("array<string>"), "").cast("binary")

    is_last = (F.col("stretch") + 1 == F.col("stretches")).alias("is_last")
    is_prologue = (F.col("stretch") == 0) & (F.col("stretches") > 1)
    prologues_df = (
        parts_df.where(is_prologue)
        .groupBy("file_id")
        .agg(concatenated.alias("prologue"))
    )
    body_groups = parts_df.where(~is_prologue).groupBy(
        "file_id", "stretch", "file_size", "problem", is_last
    )
    # Replicate the prologue per split, so that a huge file is not a hot key in the content join.
    split_keys_df = split_points_df.where(F.col("cut").isNotNull()).select(
        "file_id", F.col("stretch") + 1
    )
    prologues_df = split_keys_df.toDF("file_id", "stretch").join(
        prologues_df, "file_id"
    )
    return body_groups.agg(concatenated.alias("content")).join(
        prologues_df, ["file_id", "stretch"], "left"
    )


class XmlFiles:
    """Reader for an XML file or a folder of ``*.xml`` files, each parsed once.

    ``files`` has each non-empty file's path as ``file_id`` and its ``problem``, if any:
    ``malformed_xml``, or ``oversized`` if a single row exceeds ``spark.shelfprice.recordBytes``.
    """

    def __init__(self, spark: SparkSession, path: str):
        fragments_df = scan_blocks(spark, path, "*.xml", "<")
        fragments_df = fragments_df.withColumn("text", F.col("text").cast("binary"))
        chunks_df = materialize_scan(
            _map_rows(fragments_df, _chunks, _CHUNKS_SCHEMA, 16)
        )
        is_whole_file = F.col("moves").isNull()
        whole_files_df = chunks_df.where(is_whole_file).select(
            "file_id", "file_size", "content"
        )
        splits_df = _assemble_splits(chunks_df.where(~is_whole_file)).unionByName(
            whole_files_df, allowMissingColumns=True
        )
        prologue_bytes = F.when(F.col("stretch") == 1, F.length("prologue")).otherwise(
            0
        )
        sized_df = splits_df.fillna(0, "stretch").withColumn(
            "size", prologue_bytes + F.length("content")
        )
        self._parsed = store(_map_rows(sized_df, _parse_splits, _PARSED_SCHEMA, 8))

        # The scan drops a byte order mark, and also a trailing "<", which only this check detects.
        unread_bytes = F.max("file_size") - F.sum("size")
        truncation_problem = F.when(
            ~unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES), "malformed_xml"
        )
        problem = F.coalesce(F.max("problem"), truncation_problem).alias("problem")
        self.files = self._parsed.groupBy("file_id").agg(problem)

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the rows of the given valid files: file columns, 1-based ``row_pos`` and ``fields``.

        The fields are the same as those returned by ``parse_xml_rows``.
        """
        running_count = F.sum("count").over(
            Window.partitionBy("file_id").orderBy("stretch")
        )
        row_offset = (running_count - F.col("count")).alias("before")
        offsets_df = self._parsed.select("file_id", "stretch", row_offset)
        splits_df = self._parsed.select("file_id", "stretch", "rows").join(
            store(offsets_df.join(files, "file_id")), ["file_id", "stretch"]
        )
        rows_df = splits_df.select(
            *files.columns, "before", F.posexplode("rows").alias("at", "fields")
        )
        row_pos = (F.col("before") + F.col("at") + 1).alias("row_pos")
        return rows_df.select(*files.columns, row_pos, "fields")
