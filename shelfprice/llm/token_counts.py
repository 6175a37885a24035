"""Count the tokens of a SentencePiece BPE model using vectorised merges.

A batch of pre-tokens is concatenated into one array. Each step merges the lowest-ranked pair of
every pre-token at once. Pre-tokens with no mergeable pair left are counted and removed from the
batch. Long pre-tokens are split into overlapping windows that go through the same steps.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

from shelfprice.llm.batches import WorkerSingleton, map_text_batches
from shelfprice.llm.chunks import PROBE_TEXT, ChunkCache, split_chunks

# A longer pre-token would keep the merge loop running alone, at a cost quadratic in its length.
MAX_VECTORIZED_LENGTH = 128
_WINDOW_BATCH_SIZE = 512
_MAX_CACHED_WINDOWS = 2048
_WORD_BOUNDARY_MARKER = "▁"
_NO_MERGE = 1 << 30
# Matches pieces that would span a chunk boundary.
_CROSS_CHUNK_PATTERN = re.compile(
    r"[^ ] |[A-Za-z0-9\u4e00-\u9fa5][.,!?;:\n]|[\u4e00-\u9fa5][、。！，：；？]"
    r"|[0-9\n][A-Za-z]|[A-Za-z][0-9]"
)


def _merge_window_bounds(
    bounds: array, start: int, window_bounds: Sequence[int]
) -> bool:
    """Extend a prefix's token bounds in place with a window's; return False if no token is shared.

    A token sequence is the encoding of its text if and only if every adjacent pair is the encoding
    of its own text. After splicing, every adjacent pair comes from the prefix or from the window.
    """
    for window_idx, (left, right) in enumerate(pairwise(window_bounds)):
        idx = bisect_left(bounds, start + left)
        if start == 0 or bounds[idx : idx + 2].tolist() == [
            start + left,
            start + right,
        ]:
            del bounds[idx:]
            bounds.extend(start + bound for bound in window_bounds[window_idx:])
            return True
    return False


class MergeTable:
    """BPE merge rules built from piece scores. Two pieces merge if they concatenate to a third."""

    def __init__(self, scores: dict[str, float]):
        ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[
            1
        ].tolist()
        # Sentinel that never merges. It terminates pre-tokens and represents unknown characters.
        self.inert = len(ids)
        self.symbol_of = np.full(0x110000, self.inert, np.int32)
        rows, bigrams = [], set()
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
            for pos in range(1, len(piece)):
                bigrams.add(self._pair(ids[piece[pos - 1]], ids[piece[pos]]))
                if piece[:pos] in ids and piece[pos:] in ids:
                    pair = self._pair(ids[piece[:pos]], ids[piece[pos:]])
                    rows.append((pair, ranks[piece_id], piece_id))
        self._neighbours = np.array(sorted(bigrams), np.int64)
        # A sentinel row sorts after every pair, so binary searches always stay in bounds.
        rows.append((self._pair(self.inert + 1, 0), _NO_MERGE, self.inert))
        self._pairs, self._ranks, self._merged = np.array(
            sorted(rows), np.int64
        ).T.copy()
        self._remembered_bounds = lru_cache(_MAX_CACHED_WINDOWS)(self._bounds_of_one)

    def _pair(self, left, right):
        return left * (self.inert + 1) + right

    def _rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the table row of each pair, or the sentinel row if the pair does not merge."""
        pairs = self._pair(left, right)
        rows = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[rows] == pairs, rows, len(self._pairs) - 1)

    def seams(self, symbols: np.ndarray) -> np.ndarray:
        """Return split positions that no merge can cross, as no piece contains that bigram."""
        pairs = pa.array(self._pair(symbols[:-1], symbols[1:]))
        is_mergeable = pc.is_in(pairs, pa.array(self._neighbours)).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(~is_mergeable) + 1

    def merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each of the pre-tokens concatenated in ``symbols``."""
        return _sum_segments(
            self._surviving(symbols, lengths), np.cumsum(np.insert(lengths, 0, 0))
        )

    def _surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a token after all merges are applied."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        is_token_start = np.ones(len(symbols), bool)
        original_positions = np.insert(np.arange(len(symbols)), np.cumsum(lengths), -1)
        symbols = np.insert(symbols, np.cumsum(lengths), self.inert)
        rows = self._rows(symbols, np.roll(symbols, -1))
        while len(active):
            spans = counts[active] + 1
            # With the position in the low bits, the minimum is the leftmost pair of lowest rank.
            sort_keys = self._ranks[rows] << 32 | np.arange(len(rows))
            min_keys = np.minimum.reduceat(sort_keys, np.cumsum(spans) - spans)
            can_merge = min_keys >> 32 != _NO_MERGE
            active = active[can_merge]
            pos = min_keys[can_merge] & 0xFFFFFFFF
            counts[active] -= 1
            is_token_start[original_positions[pos + 1]] = False
            symbols[pos] = self._merged[rows[pos]]

            keep_mask = np.repeat(can_merge, spans)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            rows = rows[keep_mask]
            original_positions = original_positions[keep_mask]
            pos = np.cumsum(keep_mask)[pos] - 1
            rows[pos - 1] = self._rows(symbols[pos - 1], symbols[pos])
            rows[pos] = self._rows(symbols[pos], symbols[pos + 1])
        return is_token_start

    def merge_in_windows(
        self, pre_tokens: Sequence[np.ndarray], width: int = MAX_VECTORIZED_LENGTH
    ) -> list[int]:
        """Count the tokens in pre-tokens of any length, using overlapping windows of ``width``."""
        overlap = width // 4
        window_starts = [
            range(0, max(len(seq) - overlap, 1), width - overlap) for seq in pre_tokens
        ]
        merged_windows = self._bounds(
            seq[start : start + width]
            for seq, starts in zip(pre_tokens, window_starts)
            for start in starts
        )
        counts = []
        for seq, starts in zip(pre_tokens, window_starts):
            bounds = array("q")
            for start, window_bounds in zip(starts, merged_windows):
                end, lookback = start + window_bounds[-1], 4
                # If a window is misaligned with a repeating pattern, merge it again from a known
                # token boundary. Such windows also repeat, so the results are cached.
                while not _merge_window_bounds(bounds, start, window_bounds):
                    start, lookback = (
                        bounds[max(len(bounds) - lookback, 0)],
                        2 * lookback,
                    )
                    window_bounds = self._remembered_bounds(seq[start:end].tobytes())
            counts.append(len(bounds) - 1)
        return counts

    def _bounds(self, windows: Iterator[np.ndarray]) -> Iterator[list[int]]:
        """Yield each window's token start offsets, followed by the window length."""
        while batch := list(islice(windows, _WINDOW_BATCH_SIZE)):
            lengths = np.array([len(window) for window in batch])
            is_token_start = self._surviving(np.concatenate(batch), lengths)
            for window_mask in np.split(is_token_start, np.cumsum(lengths)[:-1]):
                yield [*np.flatnonzero(window_mask).tolist(), len(window_mask)]

    def _bounds_of_one(self, window: bytes) -> list[int]:
        return next(self._bounds(iter([np.frombuffer(window, np.int64)])))


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Segments may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


class TokenCounter:
    """Counts tokens for a serialised model, relying on SentencePiece only to normalise the text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _WORD_BOUNDARY_MARKER, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        if any(map(_CROSS_CHUNK_PATTERN.search, scores)) or not processor.is_byte(
            processor["<0x00>"]
        ):
            raise ValueError(
                "The model must fall back to bytes and have no piece of several words"
            )
        self._normalize = processor.normalize
        self._table = MergeTable(scores)
        self._cache = ChunkCache(self._count_chunks)
        if self.count(pa.array([PROBE_TEXT.encode()])).to_pylist() != [
            len(processor.encode(PROBE_TEXT))
        ]:
            raise ValueError("Only SentencePiece models of the BPE kind are supported")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = (
            self._normalize(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        spaced = pa.array(
            [text.replace(_WORD_BOUNDARY_MARKER, " ") for text in normalized],
            pa.large_string(),
        )
        chunks, offsets = split_chunks(spaced)
        return pa.array(_sum_segments(self._cache.values(chunks).to_numpy(), offsets))

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        table = self._table
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        offsets = np.cumsum([0, *map(len, chunks)])
        symbols = table.symbol_of[code_points].astype(np.int64)

        bounds = np.union1d(offsets, table.seams(symbols))
        lengths = np.diff(bounds)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        counts = np.zeros_like(lengths)
        counts[is_short] = table.merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        long_pre_tokens = [
            symbols[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(~is_short)
        ]
        counts[~is_short] = table.merge_in_windows(long_pre_tokens)

        # Byte fallback: an unknown character is one symbol but encodes to one token per UTF-8 byte.
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        fallback_counts = _sum_segments(extra_bytes * (symbols == table.inert), offsets)
        return pa.array(
            _sum_segments(counts, np.searchsorted(bounds, offsets)) + fallback_counts
        )


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in each full ``text``.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null
    and empty texts have 0 tokens. All rows are preserved, including duplicates, and an existing
    ``n_tokens`` column is replaced. Empty input returns an empty DataFrame. No shuffle is needed.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, Path(model_path).read_bytes()
    )
    counts = map_text_batches(
        lambda texts: counter.get().count(texts), LongType(), "text"
    )
    return docs.withColumn("n_tokens", counts)
