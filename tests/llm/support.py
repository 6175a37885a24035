"""Small document tables for the tests. All texts are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfprice.llm.chunks import resolve_tokenizer_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key rank content origin place root fingerprint component_id shard slot file count kept"
    " n_words trials ids decoded n_tokens score label tags vector start length piece offset id size"
    " step state refused _metadata _slice _salt a.b"
).split()
# Text fragments on which tokenizers tend to disagree.
_EDGE_CASE_FRAGMENTS = (
    "a",
    "b",
    "A",
    "the",
    "ing",
    "aaaa",
    "1",
    "23",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    ".",
    ",",
    "!",
    "'",
    "'s",
    "<",
    "----",
    "é",
    "é",
    "İ",
    "Σ",
    "ß",
    "東",
    "😀",
    "▁",
    " ",
    " ",
    "　",
    "\x85",
    "\x00",
    "\x1c",
    "﻿",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "。",
    "，",
    "一",
    "龥",
    "䷀",
    "²",
    ":",
)


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate random words, split into sentences and lines to resemble clean text."""
    rng = random.Random(seed)
    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words - 1
    ) + ["."]
    return "".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) + separator
        for separator in separators
    )


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    mixed = [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]
    letters = "".join(rng.choices("ethanoris", k=5000))
    long_texts = ["a" * 3001, " " * 777 + "x", "ab" * 900, letters]
    symbol_runs = "".join(rng.choice("-=*") * rng.randint(1, 300) for _ in range(30))
    return [*mixed, *long_texts, symbol_runs]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicates, and different texts for one id."""
    return [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (2, generate_prose(3)),
        (3, generate_prose(1)),
        (4, None),
        (5, ""),
        (6, " \n\t"),
        (-7, generate_prose(4, 30_000)),
        (2**63 - 1, "Ünï 東京 😀"),
        (None, generate_prose(5)),
        (None, None),
    ]


def _table(rows: Iterable[tuple[int | None, str | None]]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts, with null metadata and ``CONFLICTING_COLUMNS`` added."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(_table(rows)).repartition(2).select("*", *extra_columns)
    )


def write_documents(folder: Path, rows: Iterable[tuple[int | None, str | None]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows), folder / "documents.parquet")
    return str(folder)


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
