"""Tests for the batching, chunking and caching shared by the tokenisation operators."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from shelfprice.llm.batches import batch_by_size
from shelfprice.llm.chunks import (
    ChunkCache,
    ChunkEncoder,
    split_chunks,
    resolve_tokenizer_path,
)
from shelfprice.llm.token_ids import load_tokenizer


def test_batches_are_size_bounded_and_cover_sliced_array():
    texts = pa.array([b"skipped", b"ab", b"", b"cd", b"x" * 9, b"e"])[1:]
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in batch_by_size(texts, 4)
    ]
    assert batches == [[b"ab", b"", b"cd"], [b"x" * 9], [b"e"]]


def test_splits_each_text_independently_at_word_boundaries():
    chunks, offsets = split_chunks(
        pa.array(["", "One two,  three.\nFour\n ", "five", ""])
    )
    assert chunks.to_pylist() == [
        b"One",
        b" two",
        b",  three",
        b".\n",
        b"Four",
        b"\n ",
        b"five",
    ]
    assert offsets.tolist() == [0, 0, 6, 7, 7]


def test_splits_text_without_spaces():
    chunks, _ = split_chunks(pa.array(["12,5;ab7c", "東京。大阪，䷀。京\n", "東"]))
    expected = ["12", ",5", ";ab", "7", "c", "東京", "。大阪", "，䷀。京", "\n", "東"]
    assert [chunk.decode() for chunk in chunks.to_pylist()] == expected


def test_long_chunks_are_encoded_in_small_batches():
    batch_sizes = []

    def encode(chunks: list[str]) -> list[list[int]]:
        batch_sizes.append(sum(map(len, chunks)))
        return [[len(chunk)] for chunk in chunks]

    lengths = range(10_000, 10_100)
    encoded = ChunkEncoder(encode).encode(
        pa.array(["x" * length for length in lengths])
    )
    assert encoded.to_pylist() == [[length] for length in lengths]
    assert max(batch_sizes) < sum(lengths) / 10


def test_rejects_added_token_spanning_chunk_boundary():
    tokenizer = Tokenizer(models.BPE())
    load_tokenizer(tokenizer.to_str())
    tokenizer.add_special_tokens(["<|end|>", "<end of text>"])
    with pytest.raises(ValueError, match="<end of text>"):
        load_tokenizer(tokenizer.to_str())


@pytest.mark.parametrize("texts", [[], [""], ["", ""], ["a"], [" ", "b"]])
def test_encodes_empty_and_tiny_batches(texts):
    encoder = ChunkEncoder(lambda chunks: [list(chunk.encode()) for chunk in chunks])
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [list(text.encode()) for text in texts]


@pytest.mark.parametrize(
    ("most_bytes", "expected"), [(1000, "a bb ccc"), (0, "a bb ccc a")]
)
def test_chunk_is_computed_once_until_cache_is_full(most_bytes, expected):
    computed = []

    def compute_lengths(chunks: list[str]) -> pa.Array:
        computed.extend(chunks)
        return pa.array(map(len, chunks), pa.int64())

    cache = ChunkCache(compute_lengths, most_bytes)
    for batch in (["a", "bb", "a"], ["bb", "ccc"], ["a", "ccc"]):
        assert cache.values(pa.array(batch, pa.large_binary())).to_pylist() == list(
            map(len, batch)
        )
    assert computed == expected.split()


def test_rejects_tokenizer_that_uses_cross_word_context():
    with pytest.raises(ValueError, match="each word on its own"):
        ChunkEncoder(lambda chunks: [[0]] * len(chunks)).require_same([0])


def test_resolve_tokenizer_path_requires_directory(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert resolve_tokenizer_path("a.json", "models") == "models/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("a.json")
