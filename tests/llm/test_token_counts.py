"""Tests comparing token counts with SentencePiece and a naive BPE implementation."""

import random
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelfprice.llm import jobs
from shelfprice.llm.chunks import resolve_tokenizer_path
from shelfprice.llm.token_counts import MergeTable, with_token_counts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_edge_case_texts,
    write_documents,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_table_rows


def reference_token_count(word: str, scores: dict[str, float]) -> int:
    pieces = list(word)
    while True:
        pairs = [pieces[i] + pieces[i + 1] for i in range(len(pieces) - 1)]
        candidates = [
            (-scores[pair], i) for i, pair in enumerate(pairs) if pair in scores
        ]
        if not candidates:
            return len(pieces)
        i = min(candidates)[1]
        pieces[i : i + 2] = [pairs[i]]


@pytest.mark.parametrize("seed", range(4))
def test_full_and_windowed_merges_prefer_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    scores = {
        piece: -rng.randint(1, 4) for piece in ["a", "b", *rng.sample(ngrams, 16)]
    }
    merge_table = MergeTable(scores)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(500)]
    words += [
        "b" * prefix_length + unit * 40
        for prefix_length in range(4)
        for unit in ("a", "ab", "aab")
    ]
    symbols = [
        merge_table.symbol_of[list(word.encode())].astype(np.int64) for word in words
    ]
    expected = [reference_token_count(word, scores) for word in words]
    lengths = np.array(list(map(len, words)))
    assert (
        merge_table.merge_in_step(np.concatenate(symbols), lengths).tolist() == expected
    )
    for width in (4, 9, 16, 128):
        assert merge_table.merge_in_windows(symbols, width) == expected


def test_job_token_counts_match_sentencepiece(spark, tiny_dir, tmp_path):
    texts = [
        *generate_edge_case_texts(3000),
        *(doc["text"] for doc in read_table_rows(tiny_dir, "documents")),
    ]
    boundary_texts = [" ".join(["a"] * count) for count in (4096, 4097)]
    rows = [*make_edge_case_rows(), *enumerate([*boundary_texts, *texts], 100)]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_VOCABULARY)
    )
    counts = [len(tokenizer.encode(text or "")) for _, text in rows]
    assert {4096, 4097} <= set(counts)
    expected = [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_rows(jobs.document_lengths(spark, write_documents(tmp_path, rows)), expected)


def test_preserves_other_columns_and_handles_empty_input(spark):
    model_path = resolve_tokenizer_path(jobs.PIECE_VOCABULARY)
    counts_df = with_token_counts(documents(spark, [(1, None), (2, "")]), model_path)
    assert_rows(counts_df.select("n_tokens", "row"), [(0, "extra"), (0, "extra")])
    assert with_token_counts(documents(spark, []), model_path).collect() == []
