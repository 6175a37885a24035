"""Encode text with the ``tokenizers`` library and serialise the ids for a training data loader."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from shelfprice.llm.batches import WorkerSingleton, map_text_batches, to_ragged_array
from shelfprice.llm.chunks import PROBE_TEXT, ChunkEncoder, require_unsplit_tokens

# A ``token_bytes`` column holds ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON for encoding chunks, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    require_unsplit_tokens(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_chunk_encoder(definition: str) -> ChunkEncoder:
    # Each task has one core, so tokenizer threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encoder = ChunkEncoder(encode)
    encoder.require_same(encode([PROBE_TEXT])[0])
    return encoder


class DocumentEncoder:
    """Encodes full texts and appends ``end_id`` to each. No other special tokens are added."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        self._encoder = WorkerSingleton(
            spark, _build_chunk_encoder, Path(tokenizer_path).read_text("utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        encoded = self._encoder.get().encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().view(ID_TYPE), offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def token_bytes(self, text: Column | str) -> Column:
        """Encode a text column as binary token ids. Null and empty texts yield only ``end_id``."""

        def encode_to_bytes(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode(texts)
            return to_ragged_array(ids, offsets * ID_TYPE.itemsize)

        return map_text_batches(encode_to_bytes, BinaryType(), text)
