"""Split texts into word-sized chunks so that each distinct chunk is tokenised only once.

Most words in a corpus are repeats. Texts are split only at boundaries that word-by-word tokenizers
also use, so a text's tokens are the concatenation of its chunks' tokens.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfprice.llm.batches import batch_by_size, flat, to_ragged_array

CACHE_BYTES = 64 << 20
# Limit the input per call: a tokenizer may need a few hundred bytes of memory per input byte.
_BYTES_PER_CALL = 64 << 10
# Covers every split rule. A tokenizer is rejected unless its whole and chunked encodings match.
PROBE_TEXT = (
    "It's one of the  best, isn't it?\nYes: 12.50 €!\n\n  Über\u00a0 naïve; New York 東京\t x \n"
    "1st of 750ml, mp3 x86 的。了，中、人\n"
)

_LETTER = 1
_WORD_START = 2
_VISIBLE = 4
_STOP = 8
_DIGIT = 16
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= _LETTER | _WORD_START
# Digits, and UTF-8 lead bytes that never start a whitespace character.
_BYTE_CLASSES[
    [*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
] |= _WORD_START
_BYTE_CLASSES[0x21:0x7F] |= _VISIBLE
_BYTE_CLASSES[list(b".,!?;:\n")] |= _STOP
_BYTE_CLASSES[list(string.digits.encode())] |= _DIGIT
# UTF-8 encodings as integers: the bounds of the common CJK ideograph range, and CJK punctuation.
_FIRST_IDEOGRAPH, _LAST_IDEOGRAPH = (
    int.from_bytes(char.encode()) for char in "\u4e00\u9fa5"
)
_CJK_PUNCTUATION = [int.from_bytes(char.encode()) for char in "、。！，：；？"]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _read_uint24(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    first, second, third = (
        data.take(positions + n, mode="clip").astype(np.int32) for n in range(3)
    )
    return first << 16 | second << 8 | third


def _find_punctuation_after_ideographs(
    data: np.ndarray, byte_classes: np.ndarray
) -> np.ndarray:
    lead_positions = np.flatnonzero(data[:-3] >= _FIRST_IDEOGRAPH >> 16)
    codes = _read_uint24(data, lead_positions)
    next_positions = (
        lead_positions[(_FIRST_IDEOGRAPH <= codes) & (codes <= _LAST_IDEOGRAPH)] + 3
    )
    return next_positions[
        (byte_classes[next_positions] & _STOP > 0)
        | np.isin(_read_uint24(data, next_positions), _CJK_PUNCTUATION)
    ]


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and the offsets that delimit each text's chunks.

    Texts are split before a single space that precedes a word, before punctuation that follows a
    letter, digit or ideograph, between letters and digits, and between a single line break and a
    letter.
    """
    data, offsets = flat(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_space = data == ord(" ")
    is_letter = byte_classes & _LETTER > 0
    is_digit = byte_classes & _DIGIT > 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        ~is_space[:-2] & is_space[1:-1] & (byte_classes[2:] & _WORD_START > 0)
    )
    # Reset each text's last byte, where the lookahead above read into the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= (is_letter | is_digit)[:-1] & (byte_classes[1:] & _STOP > 0)
    is_boundary[1:-1] |= is_letter[:-1] & is_digit[1:] | is_digit[:-1] & is_letter[1:]
    is_boundary[_find_punctuation_after_ideographs(data, byte_classes)] = True
    is_boundary[2:-1] |= (
        (byte_classes[:-2] & _VISIBLE > 0) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_ragged_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Memory-bounded cache of the result of ``compute`` for each chunk."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._most_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._values = compute([])

    def values(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's value. If the cache is full, evict chunks not used by this call."""
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        distinct_indices = pc.index_in(self._chunks, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[distinct_indices[distinct_indices >= 0]] = np.flatnonzero(
            distinct_indices >= 0
        )

        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = [
            self._compute(
                [chunk.decode(errors="replace") for chunk in misses[batch].to_pylist()]
            )
            for batch in batch_by_size(misses, _BYTES_PER_CALL)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._values = pa.concat_arrays([self._values, *computed])

        distinct_values = self._values.take(cache_indices)
        if self._chunks.nbytes + self._values.nbytes > self._most_bytes:
            self._chunks, self._values = distinct, distinct_values
        return distinct_values.take(encoded.indices)


class ChunkEncoder:
    """Encodes whole texts using a function that maps a list of chunks to their token ids."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[list[int]]]):
        list_type = pa.list_(pa.int32())
        self._cache = ChunkCache(
            lambda chunks: pa.array(encode_chunks(chunks), list_type)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, offsets = split_chunks(texts)
        ids = self._cache.values(chunks)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def require_same(self, expected: list[int]) -> None:
        """Raise if encoding ``PROBE_TEXT`` in chunks does not give the expected whole-text ids."""
        if self.encode(pa.array([PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "Only tokenizers that encode each word on its own are supported"
            )


def require_unsplit_tokens(added_tokens: list[str]) -> None:
    """Reject added tokens that span a chunk boundary, since no single chunk would contain them."""
    _, offsets = split_chunks(pa.array(added_tokens, pa.string()))
    if split_tokens := [
        token
        for token, num_chunks in zip(added_tokens, np.diff(offsets))
        if num_chunks > 1
    ]:
        raise ValueError(
            f"Added tokens of several words, such as {split_tokens[0]!r}, are not supported"
        )
