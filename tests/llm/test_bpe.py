"""Tests of the prefix encoder against naive BPE merging and the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfprice.llm import jobs
from shelfprice.llm.bpe import BpeCodec, PrefixEncoder, with_bpe_round_trip
from shelfprice.llm.chunks import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_edge_case_texts,
    write_documents,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_table_rows


def reference_encode(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        rank, i = min(candidates)
        symbols = [*symbols[:i], merges[rank][2], *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_prefix_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    pairs: dict[tuple[int, int], int] = {}
    while len(pairs) < 30:
        vocab_size = 2 + len(pairs)
        pairs.setdefault(
            (rng.randrange(vocab_size) // 2, rng.randrange(vocab_size)), vocab_size
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    encoder = PrefixEncoder([0, 1], merges)
    for _ in range(300):
        word = rng.choices([0, 1], [3, 1], k=rng.randint(0, 30))
        assert encoder.encode(word) == reference_encode(word, merges)


def test_bpe_digests_match_tokenizers_library(spark, tiny_dir, tmp_path):
    texts = [
        *generate_edge_case_texts(3000),
        *(doc["text"] for doc in read_table_rows(tiny_dir, "documents")),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_VOCABULARY))

    def compute_digests(ids: list[int]) -> list[str]:
        payloads = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return [hashlib.sha256(payload.encode()).hexdigest() for payload in payloads]

    encoded = reference_token_ids(jobs.WORD_VOCABULARY, (text for _, text in rows))
    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for (doc_id, _), ids in zip(rows, encoded)
    ]
    assert_rows(jobs.bpe_digests(spark, write_documents(tmp_path, rows)), expected)


def test_byte_level_vocabulary_round_trips_all_texts(spark):
    rows = [*make_edge_case_rows(), *enumerate(generate_edge_case_texts(3000), 100)]
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_VOCABULARY)
    result = with_bpe_round_trip(documents(spark, rows), tokenizer_path)
    encoded = reference_token_ids(jobs.BYTE_VOCABULARY, (text for _, text in rows))
    expected = [(doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, encoded)]
    assert_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert with_bpe_round_trip(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    settings = json.loads(
        Path(resolve_tokenizer_path(jobs.BYTE_VOCABULARY)).read_text("utf-8")
    )
    settings["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match="not a plain"):
        BpeCodec(spark, str(tmp_path / "random.json"))
