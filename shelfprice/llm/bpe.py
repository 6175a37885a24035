"""Byte-pair encoding (BPE) using dynamic programming over word prefixes, and decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text. Each prefix of a word therefore has one possible last token: the one that ends there
and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the
tokens ending at each position, and backtracking through the last tokens recovers the ids. Runtime
is linear in word length.
"""

import json
import re
from collections import deque
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfprice.llm.batches import WorkerSingleton, map_text_batches
from shelfprice.llm.chunks import PROBE_TEXT, ChunkEncoder
from shelfprice.llm.token_ids import load_tokenizer

_MAX_CACHED_PAIRS = 600_000
_DECODE_BATCH_ROWS = 512


class _Automaton:
    """Aho-Corasick automaton that finds the tokens ending at each position. State 0 is the root."""

    def __init__(self, spellings: Mapping[int, Sequence[int]], alphabet_size: int):
        self.edges: list[dict[int, int]] = [{} for _ in range(alphabet_size)]
        self.matches: list[tuple[int, ...]] = [()]
        children: list[list[tuple[int, int]]] = [[]]
        for token, symbols in spellings.items():
            state = 0
            for symbol in symbols:
                if state not in self.edges[symbol]:
                    self.edges[symbol][state] = len(children)
                    children[state].append((symbol, len(children)))
                    children.append([])
                    self.matches.append(())
                state = self.edges[symbol][state]
            self.matches[state] = (token,)

        self._shorter = [0] * len(children)
        queue = deque(child for _, child in children[0])
        while queue:
            state = queue.popleft()
            self.matches[state] += self.matches[self._shorter[state]]
            for symbol, child in children[state]:
                self._shorter[child] = self.step(self._shorter[state], symbol)
                queue.append(child)

    def step(self, state: int, symbol: int) -> int:
        """Return the next state for ``symbol``, following failure links as needed."""
        edges = self.edges[symbol]
        while state not in edges:
            state = self._shorter[state]
        return edges[state]


class PrefixEncoder:
    """Encodes sequences of base symbols using ``(left, right, merged)`` rules ordered by rank."""

    def __init__(
        self, base_symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        self._span = 1 + max([*base_symbols, *(merged for _, _, merged in merges)])
        self._never = len(merges)
        self._born = [-1] * self._span
        self._parts: dict[int, tuple[int, int]] = {}
        self._ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        spellings = {symbol: (symbol,) for symbol in base_symbols}
        known_tokens = set(base_symbols)
        for rank, (left, right, merged) in enumerate(merges):
            if merged in known_tokens or not known_tokens >= {left, right}:
                raise ValueError("Each merge must make a new token of two earlier ones")
            known_tokens.add(merged)
            # A merge is unreachable if earlier merges prevent its two tokens from being adjacent.
            if spellings.keys() >= {left, right} and self._stay_apart(
                left, right, rank
            ):
                spellings[merged] = spellings[left] + spellings[right]
                self._born[merged], self._parts[merged] = rank, (left, right)
                self._ranks[left * self._span + right] = rank
        self._lengths = [len(spellings.get(token, ())) for token in range(self._span)]
        self._automaton = _Automaton(spellings, 1 + max(base_symbols))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes their merges in reverse rank order, checking the pair at the boundary at each step.
        """
        while self._ranks.get(left * self._span + right, rank_limit) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._parts[left][1]
            elif self._born[right] >= 0:
                # Rank ties go to the leftmost merge, which is the one crossing the boundary.
                rank_limit = self._born[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, symbols: Sequence[int]) -> list[int]:
        """Encode a single word as token ids."""
        step = self._automaton.step
        matches = self._automaton.matches
        lengths = self._lengths
        pair_cache = self._compatible
        vocab_size = self._span
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()

        state, last_tokens = 0, [-1]
        for end, symbol in enumerate(symbols, 1):
            state = step(state, symbol)
            for token in matches[state]:
                prev_token = last_tokens[end - lengths[token]]
                if prev_token < 0:
                    break
                is_compatible = pair_cache.get(key := prev_token * vocab_size + token)
                if is_compatible is None:
                    is_compatible = pair_cache[key] = self._stay_apart(
                        prev_token, token, self._never
                    )
                if is_compatible:
                    break
            last_tokens.append(token)

        ids, end = [], len(symbols)
        while end:
            ids.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return ids[::-1]


class _TextEncoder:
    """Splits text into added tokens and words per the tokenizer definition, then encodes them."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self.probe_ids = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = {char: vocab[char] for char in _byte_level_alphabet()}
        self._final = {char: vocab[char + suffix] for char in _byte_level_alphabet()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        base_symbols = sorted({*self._inner.values(), *self._final.values()})
        self._encoder = PrefixEncoder(base_symbols, merges)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._words(self._normalize(part)):
                symbols = [*map(self._inner.get, word[:-1]), self._final[word[-1]]]
                ids += self._encoder.encode(symbols)
        return ids


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character, mapping non-printable bytes to U+0100 onwards."""
    fallback_code_points = iter(range(0x100, 0x200))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


def _build_chunk_encoder(definition: str) -> ChunkEncoder:
    text_encoder = _TextEncoder(definition)
    chunk_encoder = ChunkEncoder(lambda chunks: list(map(text_encoder.encode, chunks)))
    chunk_encoder.require_same(text_encoder.probe_ids)
    return chunk_encoder


class _Decoder:
    """Decodes ids via their bytes, or joins the tokens with spaces if no decoder is configured."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}

        def to_bytes(token: str) -> bytes:
            if config["decoder"] and char_to_byte.keys() >= set(token):
                return bytes(map(char_to_byte.get, token))
            return token.encode()

        token_bytes = [
            to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = ids.fill_null([])
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten()))
        texts = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in texts], pa.string()
        )


class BpeCodec:
    """Encodes and decodes columns exactly as ``tokenizers`` does for a given tokenizer JSON file.

    Supports byte-level BPE vocabularies, with or without an end-of-word suffix. The library is
    used only for normalisation and pre-tokenisation.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        definition = Path(tokenizer_path).read_text("utf-8")
        config = json.loads(definition)
        model = config["model"]
        decoder = config["decoder"] or {"type": "ByteLevel"}
        unsupported = [
            model.get(n)
            for n in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in config["added_tokens"]:
            unsupported += [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        is_bpe = (model["type"], decoder["type"]) == ("BPE", "ByteLevel")
        if not (is_bpe and is_byte_level) or any(unsupported):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        self._encoder = WorkerSingleton(spark, _build_chunk_encoder, definition)
        self._decoder = WorkerSingleton(spark, _Decoder, definition)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, returning an empty array for null.

        Special tokens are recognised but not added.
        """
        encoder = self._encoder
        return map_text_batches(
            lambda texts: encoder.get().encode(texts), ArrayType(IntegerType()), text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array gives an empty string.

        A null id makes the result null, and an out-of-vocabulary id fails the job.
        """
        decoder = self._decoder
        batch_size = _DECODE_BATCH_ROWS

        def decode(batch: pa.Array) -> pa.Array:
            results = [
                decoder.get().decode(batch[i:][:batch_size])
                for i in range(0, len(batch), batch_size)
            ]
            return pa.chunked_array(results, pa.string()).combine_chunks()

        return F.arrow_udf(decode, "string")(ids)


def with_bpe_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, and ``decoded``, the text decoded from them.

    Null and empty texts produce no ids and decode to an empty string. All rows are preserved,
    including duplicates, and existing ``ids`` or ``decoded`` columns are overwritten. Empty input
    is supported.
    """
    codec = BpeCodec(docs.sparkSession, tokenizer_path)
    return docs.withColumn("ids", codec.encode("text")).withColumn(
        "decoded", codec.decode("ids")
    )
