"""Bounded Levenshtein distances for batches of text pairs.

Ukkonen's algorithm tracks the furthest position reachable with a given number of edits on each
diagonal of the dynamic programming (DP) matrix. A pair therefore costs roughly its length plus the
square of the bound. The computation is vectorised over all diagonals of all pairs.

For distant pairs the quadratic term is too expensive, so Myers' bit-parallel algorithm is used
instead. It stores a DP column in two bit vectors, and pairs with a moderate bound are packed into
shared vectors. Large bounds are reached by doubling, so the cost depends on the actual distance
rather than the requested bound. When the same texts appear in many pairs, ``BatchEditDistance``
preprocesses each text only once.

Bit vectors use the standard notation: ``vp`` and ``vn`` mark positive and negative vertical deltas,
``hp`` marks positive horizontal deltas, and ``d0`` marks zero diagonal deltas.
"""

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 1 << 18
_UNREACHED = -(1 << 40)
# Edit count above which Myers' algorithm is used, and columns between shifts of its row window.
_FEW_EDITS, _COLUMNS_AT_ONCE = 32, 1024
# Approximate size in bits of a shared bit vector, and the maximum length ratio of its pairs.
_SHARED_BITS, _LENGTH_RATIO = 4096, 1.25
# BatchEditDistance reserves one carry bit per word and sizes its batches to fit the CPU cache.
_WORD_BITS, _WORDS_AT_ONCE = 63, 12_000
# BatchEditDistance's maximum alphabet size, and the number of columns between pruning checks.
_CROWD_LETTERS, _CROWD_COLUMNS = 255, 128


class _CodePointBuffer:
    """Flat array of code points, with the non-character sentinel ``end`` after each text."""

    def __init__(self, texts: Sequence[str], end: int):
        self.sizes = np.array([len(text) for text in texts], np.int64)
        end_offsets = np.cumsum(self.sizes)
        self.starts = end_offsets - self.sizes + np.arange(len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        self._points = np.insert(code_points, end_offsets, end)

    def __getitem__(self, text: int) -> np.ndarray:
        return self._points[self.starts[text] : self.starts[text] + self.sizes[text]]

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of ``width`` code points for each start offset."""
        return self._points.take(starts[:, None] + np.arange(width), mode="clip")


def _common_prefix_lengths(
    left: _CodePointBuffer,
    right: _CodePointBuffer,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of left and right start offsets."""
    lengths = np.zeros(len(left_starts), np.int64)
    active, width = np.arange(len(left_starts)), 1
    while len(active):
        width = max(1, min(width, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lengths[active]
        matches = left.windows(left_starts[active] + offsets, width) == right.windows(
            right_starts[active] + offsets, width
        )
        all_match = matches.all(axis=1)
        lengths[active] = offsets + np.where(all_match, width, matches.argmin(axis=1))
        active, width = active[all_match], 4 * width
    return lengths


def _ukkonen_distances(
    left: _CodePointBuffer,
    right: _CodePointBuffer,
    pair_mask: np.ndarray | bool,
    max_edits: int,
) -> np.ndarray:
    """Compute edit distances with Ukkonen's algorithm.

    Pairs that exceed the bound or are not selected by ``pair_mask`` get ``max_edits + 1``.
    """
    length_diffs = right.sizes - left.sizes
    distances = np.full(len(length_diffs), max_edits + 1, np.int32)
    pairs = np.flatnonzero(pair_mask & (abs(length_diffs) <= max_edits))
    frontier = np.zeros((len(pairs), 1), np.int64)
    edits = 0
    while len(pairs) and edits <= max_edits:
        diagonals = np.arange(-edits, edits + 1)
        target_diagonal = length_diffs[pairs, None]
        left_size = left.sizes[pairs, None]
        ends = np.minimum(left_size, right.sizes[pairs, None] - diagonals)
        # Keep diagonals that are inside the matrix and can reach the target in the remaining edits.
        is_feasible = (ends >= np.maximum(0, -diagonals)) & (
            abs(target_diagonal - diagonals) <= max_edits - edits
        )
        frontier = np.where(is_feasible, np.minimum(frontier, ends), _UNREACHED)
        left_starts = (left.starts[pairs, None] + frontier)[is_feasible]
        right_starts = (right.starts[pairs, None] + frontier + diagonals)[is_feasible]
        frontier[is_feasible] += _common_prefix_lengths(
            left, right, left_starts, right_starts
        )

        is_finished = ((diagonals == target_diagonal) & (frontier == left_size)).any(
            axis=1
        )
        distances[pairs[is_finished]] = edits
        padded = np.pad(
            frontier[~is_finished], ((0, 0), (2, 2)), constant_values=_UNREACHED
        )
        inserted = padded[:, :-2]
        replaced = padded[:, 1:-1] + 1
        deleted = padded[:, 2:] + 1
        frontier = np.maximum(inserted, np.maximum(replaced, deleted))
        pairs, edits = pairs[~is_finished], edits + 1
    return distances


def _may_be_within(left: str, right: str, max_edits: int) -> bool:
    """Prefilter a pair, returning False only if its distance exceeds ``max_edits``.

    Each segment of ``left`` with no match near the same offset in ``right`` needs an edit.
    """
    width = max(2 * len(left) // (3 * max_edits), 1)
    missing = [
        right.find(
            left[start : start + width],
            start - max_edits if start > max_edits else 0,
            start + width + max_edits,
        )
        < 0
        for start in range(0, len(left), width)
    ]
    return sum(missing) <= max_edits


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _vertical_delta(vp: int, vn: int, num_rows: int) -> int:
    """Return the net change in distance over the first ``num_rows`` rows of a DP column."""
    mask = (1 << num_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _myers_distance(shorter: np.ndarray, longer: np.ndarray, max_edits: int) -> int:
    """Compute one pair's edit distance with Myers' algorithm, capped at ``max_edits + 1``.

    Only rows reachable within ``max_edits`` are kept. Distances never decrease along a diagonal, so
    the loop exits early once the target diagonal exceeds the bound.
    """
    distance = length_diff = len(longer) - len(shorter)
    slack = (max_edits - length_diff) // 2
    width = min(max_edits, _COLUMNS_AT_ONCE)
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), width):
        chars = shorter[start : start + width].tolist()
        stop = start + len(chars)
        dropped = max(start - slack, 0) - top
        added = min(stop + length_diff + slack, len(longer)) - bottom
        vp |= ((1 << added) - 1) << (bottom - top)
        top_distance += _vertical_delta(vp, vn, dropped) + len(chars)
        vp, vn = vp >> dropped, vn >> dropped
        top, bottom = top + dropped, bottom + added

        row_chars, mask = longer[top:bottom], (1 << (bottom - top)) - 1
        match_masks = {char: _pack_bits(row_chars == char) for char in set(chars)}
        for char in chars:
            match_or_vn = match_masks[char] | vn
            d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = (vn | (mask ^ (d0 | vp))) << 1 | 1
            vp = ((vp & d0) << 1 | (mask ^ (match_or_vn | hp))) & mask
            vn = hp & match_or_vn
        distance = top_distance + _vertical_delta(vp, vn, stop + length_diff - top)
        if distance > max_edits:
            return max_edits + 1
    return distance


def _hyyro_distances(
    pairs: Sequence[Sequence[np.ndarray]], max_edits: int
) -> list[int]:
    """Compute edit distances for (shorter, longer) pairs using shared bit vectors.

    Pairs that exceed the bound get an unspecified value above ``max_edits``. Each pair has a bit
    lane for its diagonal band (Hyyrö, 2003), with a guard bit that stops carries. Both texts of a
    pair get the same padding, which does not change their distance.
    """
    length_diffs = np.array([len(longer) - len(shorter) for shorter, longer in pairs])
    slacks = (max_edits - length_diffs) // 2
    lane_bits = (max_edits + 1) // 8 * 8 + 8
    num_columns = max(len(shorter) for shorter, _ in pairs)
    column_chars, row_chars = (
        np.full((len(pairs), size), -1, np.int32)
        for size in (num_columns, num_columns + lane_bits)
    )
    for pair, ((shorter, longer), slack) in enumerate(zip(pairs, slacks)):
        column_chars[pair, : len(shorter)] = shorter
        row_chars[pair, :slack], row_chars[pair, slack : slack + len(longer)] = (
            -2,
            longer,
        )

    bit_positions = np.tile(np.arange(lane_bits), (len(pairs), 1))
    mask, top_row_mask, vn = map(
        _pack_bits,
        (
            bit_positions < lane_bits - 1,
            bit_positions == 0,
            bit_positions < slacks[:, None],
        ),
    )
    vp = mask ^ vn
    d0_counts = 0
    row_windows = sliding_window_view(row_chars, lane_bits, axis=1)
    for start in range(0, num_columns, _COLUMNS_AT_ONCE):
        batch = slice(start, min(start + _COLUMNS_AT_ONCE, num_columns))
        match_masks = np.packbits(
            row_windows[:, batch] == column_chars[:, batch, None], bitorder="little"
        )
        for column in (
            match_masks.reshape(len(pairs), -1, lane_bits // 8).swapaxes(0, 1).copy()
        ):
            match_or_vn = int.from_bytes(column.tobytes(), "little") | vn
            d0 = ((((match_or_vn & vp) + vp) ^ vp) | match_or_vn) & mask
            hp = vn | (mask ^ (d0 | vp))
            d0_shifted = d0 >> 1 & mask
            vp = (d0 & vp) | (mask ^ (d0_shifted | hp))
            vn = d0_shifted & hp
            d0_counts += d0 & top_row_mask

    distances = []
    for offset, length_diff, slack in zip(
        range(0, bit_positions.size, lane_bits), length_diffs.tolist(), slacks.tolist()
    ):
        top_distance = (
            slack + num_columns - (d0_counts >> offset & (1 << lane_bits) - 1)
        )
        distances.append(
            top_distance
            + _vertical_delta(vp >> offset, vn >> offset, length_diff + slack)
        )
    return distances


def _batch_pairs_by_length(
    pairs: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of similar-length ``pairs`` whose lanes fit in a shared bit vector."""
    length_buckets = np.log1p(sizes[pairs]) // np.log(_LENGTH_RATIO)
    for bucket in np.unique(length_buckets):
        bucket_pairs = pairs[length_buckets == bucket]
        num_lanes = _SHARED_BITS // max_edits[bucket_pairs].max()
        yield from np.split(
            bucket_pairs, range(num_lanes, len(bucket_pairs), num_lanes)
        )


def _distance_by_doubling(shorter: str, longer: str, max_edits: int) -> int:
    """Compute a distant pair's edit distance by doubling the bound, capped at ``max_edits + 1``."""
    left = _CodePointBuffer([shorter], -1)
    right = _CodePointBuffer([longer], -2)
    bound = min(isqrt(len(shorter)), max_edits)
    if (distance := _ukkonen_distances(left, right, True, bound)[0]) <= bound:
        return distance
    while True:
        bound = min(
            max(2 * bound, len(longer) - len(shorter), _COLUMNS_AT_ONCE), max_edits
        )
        is_candidate = _may_be_within(shorter, longer, bound)
        distance = (
            _myers_distance(left[0], right[0], bound) if is_candidate else bound + 1
        )
        if distance <= bound or bound == max_edits:
            return distance


def bounded_edit_distances(
    left_texts: Sequence[str], right_texts: Sequence[str], max_edits: int | np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance in code points, capped at ``max_edits + 1``.

    ``max_edits`` is either a single bound for all pairs or an array with one bound per pair.
    """
    left = _CodePointBuffer(left_texts, -1)
    right = _CodePointBuffer(right_texts, -2)
    max_edits = np.broadcast_to(max_edits, len(left_texts))
    is_candidate = abs(right.sizes - left.sizes) <= max_edits
    high_bound_pairs = np.flatnonzero(is_candidate & (max_edits > _FEW_EDITS))
    prefix_lengths = np.zeros_like(left.sizes)
    prefix_lengths[high_bound_pairs] = _common_prefix_lengths(
        left, right, left.starts[high_bound_pairs], right.starts[high_bound_pairs]
    )
    for pair in high_bound_pairs[max_edits[high_bound_pairs] <= _COLUMNS_AT_ONCE]:
        suffixes = (
            texts[pair][prefix_lengths[pair] :] for texts in (left_texts, right_texts)
        )
        is_candidate[pair] = _may_be_within(*suffixes, int(max_edits[pair]))

    initial_bound = min(int(max_edits.max(initial=0)), _FEW_EDITS)
    initial_distances = _ukkonen_distances(left, right, is_candidate, initial_bound)
    distances = np.where(
        initial_distances <= np.minimum(initial_bound, max_edits),
        initial_distances,
        max_edits + 1,
    ).astype(np.int32)
    unresolved = np.flatnonzero(
        is_candidate & (initial_distances > initial_bound) & (max_edits > initial_bound)
    )
    has_moderate_bound = max_edits[unresolved] <= _COLUMNS_AT_ONCE
    for batch in _batch_pairs_by_length(
        unresolved[has_moderate_bound], left.sizes - prefix_lengths, max_edits
    ):
        suffixes = [
            (left[pair][prefix_lengths[pair] :], right[pair][prefix_lengths[pair] :])
            for pair in batch
        ]
        edits = _hyyro_distances(
            [sorted(suffix_pair, key=len) for suffix_pair in suffixes],
            int(max_edits[batch].max()),
        )
        distances[batch] = np.minimum(edits, max_edits[batch] + 1)
    for pair in unresolved[~has_moderate_bound]:
        suffixes = sorted(
            (
                texts[pair][prefix_lengths[pair] :]
                for texts in (left_texts, right_texts)
            ),
            key=len,
        )
        distances[pair] = _distance_by_doubling(*suffixes, int(max_edits[pair]))
    return distances


def _low_bit_masks(counts: np.ndarray, num_words: int) -> np.ndarray:
    """Return a column of words per count, least significant first, with that many low bits set."""
    bits_per_word = np.clip(
        counts - _WORD_BITS * np.arange(num_words)[:, None], 0, _WORD_BITS
    )
    return (np.uint64(1) << bits_per_word.astype(np.uint64)) - 1


def _shift_right_one_bit(columns: np.ndarray) -> np.ndarray:
    """Shift each column, treated as a multi-word bit vector, right by one bit."""
    shifted = columns >> 1
    shifted[:-1] |= (columns[1:] & 1) << _WORD_BITS - 1
    return shifted


class BatchEditDistance:
    """Checks many pairs of similar-length texts against edit bounds of up to ``max_edits``.

    Uses the algorithm of ``_hyyro_distances`` on arrays of machine words. A text's match masks are
    computed once for all of its pairs. If ``is_exact`` is false, the alphabet is too large and some
    characters are treated as equal, which can only underestimate a distance.
    """

    def __init__(self, texts: Sequence[str], max_edits: int):
        self._sizes = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        ranks = np.cumsum(np.bincount(code_points, minlength=1) > 0)
        self.is_exact = bool(ranks[-1] <= _CROWD_LETTERS)
        self._alphabet = min(int(ranks[-1]), _CROWD_LETTERS) + 1
        self._longest = int(self._sizes.max())
        self._words = min(max_edits, self._longest) // _WORD_BITS + 1
        self._lane = self._words * _WORD_BITS
        # Pad both ends of every text with character code 0, which does not change the distances.
        self._width = self._longest + 2 * self._lane + _CROWD_COLUMNS
        positions = np.arange(self._width) - self._lane
        text_mask = ((positions >= 0) & (positions < self._sizes[:, None])).ravel()
        self._letters = np.zeros(len(text_mask), np.uint8)
        self._letters[text_mask] = ((ranks - 1) % _CROWD_LETTERS + 1).astype(np.uint8)[
            code_points
        ]

    def may_be_within(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of texts, given by index, may be within ``max_edits``.

        There are no false negatives, and no false positives if ``is_exact``. Runs faster with fewer
        distinct texts on the left.
        """
        max_edits = np.minimum(max_edits, self._longest)
        is_within = np.zeros(len(left_indices), bool)
        pairs = np.flatnonzero(
            abs(self._sizes[left_indices] - self._sizes[right_indices]) <= max_edits
        )
        pairs = pairs[np.argsort(left_indices[pairs], kind="stable")]
        for batch in np.array_split(
            pairs, len(pairs) * self._words // _WORDS_AT_ONCE + 1
        ):
            is_within[
                batch[
                    self._survivors(
                        left_indices[batch], right_indices[batch], max_edits[batch]
                    )
                ]
            ] = True
        return is_within

    def _survivors(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        mask = (1 << _WORD_BITS) - 1
        length_diffs = self._sizes[left_indices] - self._sizes[right_indices]
        pairs, top_distance = (
            np.arange(len(left_indices)),
            (max_edits - length_diffs) // 2,
        )
        vn, target_mask = _low_bit_masks(top_distance, self._words), _low_bit_masks(
            top_distance + length_diffs, self._words
        )
        vp = mask ^ vn
        # Pairs with the same left text share its row window, but each has its own column offset.
        unique_left, left_inverse = np.unique(left_indices, return_inverse=True)
        table_offsets = np.arange(len(unique_left)) * self._alphabet
        match_masks = np.zeros(
            (self._words, len(unique_left) * self._alphabet), np.uint64
        )
        match_masks[:, table_offsets] = mask
        row_offsets = unique_left * self._width + self._lane
        column_offsets = right_indices * self._width + top_distance
        for start in range(0, self._lane + self._longest, _CROWD_COLUMNS):
            if not len(pairs):
                break
            active_tables = table_offsets[left_inverse[pairs]]
            active_columns = column_offsets[pairs]
            d0_counts = np.zeros(len(pairs), np.uint64)
            for step in range(start, start + _CROWD_COLUMNS):
                chars = self._letters[step:]
                match_or_vn = (
                    match_masks.take(active_tables + chars.take(active_columns), axis=1)
                    | vn
                )
                d0 = (match_or_vn & vp) + vp
                for word in range(1, self._words):
                    d0[word] += d0[word - 1] >> _WORD_BITS
                d0 = ((d0 ^ vp) | match_or_vn) & mask
                hp = vn | (mask ^ (d0 | vp))
                d0_shifted = _shift_right_one_bit(d0)
                vp, vn = (d0 & vp) | (mask ^ (d0_shifted | hp)), d0_shifted & hp
                d0_counts += d0[0] & 1
                match_masks = _shift_right_one_bit(match_masks)
                match_masks[-1, table_offsets + chars.take(row_offsets)] |= (
                    1 << _WORD_BITS - 1
                )

            top_distance = top_distance + _CROWD_COLUMNS - d0_counts.astype(np.int64)
            vp_counts, vn_counts = (
                np.bitwise_count(bits & target_mask).sum(0, np.int64)
                for bits in (vp, vn)
            )
            is_within = top_distance + vp_counts - vn_counts <= max_edits[pairs]
            pairs, top_distance, vp, vn, target_mask = (
                array.compress(is_within, axis=-1)
                for array in (pairs, top_distance, vp, vn, target_mask)
            )
        return pairs
