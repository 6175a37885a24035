"""Near-duplicate detection using fingerprints that embed edit distance into Hamming distance.

A random walk emits its current character and advances only if a shared random bit for that step and
character is set. After an insertion or deletion, the walks over two texts quickly realign
(Chakraborty, Goldenberg and Koucký, 2016). A fingerprint samples bits from the output of several
walks. Texts that match on a whole band of samples become candidate pairs, which are then verified
by edit distance (Zhang and Zhang, "EmbedJoin", 2017).

Longer texts are allowed more edits, but more edits leave the walks less aligned. Additional bands
therefore restart the walks at *anchors*: content-defined positions in each third of a text. The
match rate of these bands depends on the fraction of the text that was edited rather than on its
length, and a single shared passage is not enough for a match.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from shelfprice.llm.batches import (
    batch_by_size,
    map_text_batches,
    to_ragged_array,
    encode_utf8,
)
from shelfprice.llm.edit_distance import BatchEditDistance, bounded_edit_distances
from shelfprice.llm.sharding import jump_hash
from shelfprice.scaling.components import find_component_roots
from shelfprice.scaling.joins import HotKeys, apply_bloom_filter, salted_join
from shelfprice.scaling.rows import (
    first_per_key,
    get_top_n_per_key,
    with_costly_columns,
)
from shelfprice.sources.storage import store
from shelfprice.sources.tables import empty_table

WALKS = 4
SAMPLES_PER_WALK = 32
SAMPLES = WALKS * SAMPLES_PER_WALK
BAND_SAMPLES = 8
# An anchored band runs one short walk in each part of a text and samples some of its steps.
ANCHORED_BANDS, PARTS = 64, 3
ANCHORED_STEPS, ANCHORED_SAMPLES = 24, 10
# Near duplicates may differ by one edit per this many characters. One edit is always allowed.
CHARACTERS_PER_EDIT = 20
# Walks are vectorised across texts, using this many characters per stride and bytes per batch.
_STRIDE = 64
_BATCH_BYTES = 16 << 20
_ANCHOR_BATCH_SIZE = 64
# Approximate number of pivots per bucket in the first pass, and its growth factor per pass.
_FIRST_PIVOTS, _PIVOT_GROWTH = 4, 16
# A pair includes both texts, so it costs as much in a join as this many ordinary rows.
_ROWS_PER_PAIR = 20
_PAIRS_PER_TASK = 10_000
# Target block weight and per-text overhead. A text's weight is characters + key bytes + overhead.
_BLOCK_WEIGHT, _TEXT_WEIGHT = 1 << 20, 1 << 10
_TILED_TEXTS_PER_TASK = 5000
# Minimum number of pairs, in total and per left text, for a tile to use BatchEditDistance.
_CROWD_PAIRS, _CROWD_PAIRS_PER_TEXT = 64, 4


class EditEmbedding:
    """Seeded random-walk embedding. Fingerprints are comparable only if they share a ``seed``."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        # The random bits form a circular table, indexed by step offset plus character offset.
        self.coins = rng.integers(2, size=1 << 16).astype(bool)
        self.letter_places = rng.permutation(1 << 16).astype(np.uint16)
        self.walk_places = (np.arange(WALKS) * ((1 << 16) // WALKS)).astype(np.uint16)
        self._sample_keys = rng.integers(
            0, 1 << 64, (WALKS, SAMPLES_PER_WALK), np.uint64
        )
        self._context_factors = rng.integers(0, 1 << 32, 4, np.uint32) | 1
        anchor_shape = (PARTS, ANCHORED_BANDS)
        self._marks = rng.integers(0, 1 << 32, anchor_shape, np.uint64) << 32
        self.restart_places = rng.integers(0, 1 << 16, anchor_shape, np.uint16)
        # Sampled steps multiply their output by an odd hash factor; all other steps use 0.
        step_ranks = rng.random((ANCHORED_STEPS, *anchor_shape)).argsort(axis=0)
        factors = rng.integers(0, 1 << 63, step_ranks.shape) | 1
        self.step_factors = np.where(step_ranks < ANCHORED_SAMPLES, factors, 0)
        advance_positions = np.flatnonzero(np.tile(self.coins, 2))
        positions = np.arange(1 << 16)
        self._stay = (
            advance_positions[np.searchsorted(advance_positions, positions)]
            - positions
            + 1
        ).astype(np.uint16)

    def walk(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's permuted character codes and each walk's step count per character."""
        lengths = np.array([len(text) for text in texts], np.int64)
        stride_counts = -(-lengths // _STRIDE)
        first_rows = np.cumsum(stride_counts) - stride_counts
        spans = [
            slice(start, start + length)
            for start, length in zip(first_rows * _STRIDE, lengths)
        ]
        char_codes = np.zeros((stride_counts.sum(), _STRIDE), np.uint16)
        for text, span in zip(texts, spans):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            char_codes.ravel()[span] = self.letter_places.take(code_points, mode="wrap")

        step_counts = np.empty((len(char_codes), _STRIDE, WALKS), np.uint8)
        longest_first = np.argsort(-stride_counts)
        first_rows, stride_counts = (
            first_rows[longest_first],
            stride_counts[longest_first],
        )
        steps = np.tile(self.walk_places, len(texts))
        active_counts = np.searchsorted(
            -stride_counts, -np.arange(stride_counts.max(initial=0))
        )
        for stride, num_active in enumerate(active_counts):
            rows = first_rows[:num_active] + stride
            steps = steps[: num_active * WALKS]
            block = np.repeat(char_codes[rows].T, WALKS, axis=1)
            for column in block:
                self._stay.take(column + steps, out=column, mode="clip")
                steps += column
            step_counts[rows] = block.reshape(_STRIDE, num_active, WALKS).swapaxes(0, 1)
        return [
            (char_codes.ravel()[span], step_counts.reshape(-1, WALKS)[span])
            for span in spans
        ]

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Return one row of ``SAMPLES`` bytes per text, with all zeros for an empty text."""
        walks = self.walk(texts)
        walk_lengths = np.array(
            [[counts.sum() for counts in step_counts.T] for _, step_counts in walks],
            np.int64,
        )
        # Consistent hashing spreads the samples evenly over a walk of any length, and selects
        # nearly the same steps for walks of similar length.
        steps = jump_hash(self._sample_keys, walk_lengths.reshape(-1, WALKS, 1))
        sampled_chars = np.zeros(steps.shape, np.uint64)
        for text_index in np.flatnonzero(walk_lengths[:, 0]):
            char_codes, step_counts = walks[text_index]
            for walk_index, counts in enumerate(step_counts.T):
                end_steps = counts.cumsum(dtype=np.int64)
                sampled_chars[text_index, walk_index] = char_codes[
                    end_steps.searchsorted(steps[text_index, walk_index], "right")
                ]
        # Multiply-shift hashing reduces each (step, character) pair to eight bits.
        hashes = (steps.astype(np.uint64) << 16 | sampled_chars) * (
            self._sample_keys | 1
        ) >> 56
        return hashes.astype(np.uint8).reshape(-1, SAMPLES)

    def anchors(self, char_codes: np.ndarray) -> np.ndarray:
        """Return the walk's restart position for each part of a text and each band.

        A part's positions are placed on a hash ring, keyed by the 8-gram that starts at each one.
        Each band has a fixed point on the ring and selects the next position, so edits elsewhere do
        not move its anchor.
        """
        hashes = char_codes.astype(np.uint32)
        for width, factor in zip((1, 2, 4), self._context_factors):
            hashes = hashes[:-width] * factor + hashes[width:]
        hashes = (hashes ^ hashes >> 16) * self._context_factors[-1]
        keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchors = np.zeros(self._marks.shape, np.int64)
        for part, band_points in enumerate(self._marks):
            ring = np.sort(
                keys[part * len(keys) // PARTS : (part + 1) * len(keys) // PARTS]
            )
            if len(ring):
                anchors[part] = (
                    ring.take(ring.searchsorted(band_points), mode="wrap") & 0xFFFFFFFF
                )
        return anchors

    def anchored_bands(self, texts: list[str]) -> np.ndarray:
        """Return one row of ``ANCHORED_BANDS`` keys per text, hashed from its anchored walks."""
        keys = np.zeros((len(texts), ANCHORED_BANDS), np.int64)
        for batch_start in range(0, len(texts), _ANCHOR_BATCH_SIZE):
            batch, padding = (
                texts[batch_start : batch_start + _ANCHOR_BATCH_SIZE],
                "\0" * ANCHORED_STEPS,
            )
            code_points = np.frombuffer(
                padding.join([*batch, ""]).encode("utf-32-le"), "<u4"
            )
            char_codes = self.letter_places.take(code_points, mode="wrap")
            starts = np.cumsum([0, *(len(text) + len(padding) for text in batch)])
            spans = (
                slice(start, start + len(text)) for start, text in zip(starts, batch)
            )
            positions = np.array(
                [span.start + self.anchors(char_codes[span]) for span in spans]
            )
            hashes = np.zeros_like(positions)
            for step, factors in enumerate(self.step_factors):
                emitted_chars = char_codes.take(positions)
                hashes += emitted_chars * factors
                positions += self.coins.take(
                    emitted_chars + (self.restart_places + step)
                )
            keys[batch_start : batch_start + len(batch)] = hashes.sum(axis=1)
        return keys


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.as_py().decode(errors="replace") for text in texts]


def edit_fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute a ``SAMPLES``-byte fingerprint of the whole text.

    The result is independent of other columns and rows, so equal texts have equal fingerprints.
    Null and empty texts get an all-zero fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = EditEmbedding(seed).fingerprints(_decode_texts(texts))
        return to_ragged_array(fingerprints, np.arange(len(fingerprints) + 1) * SAMPLES)

    return map_text_batches(compute_fingerprints, BinaryType(), text, _BATCH_BYTES)


def _segment_keys(text: str, max_edits: int) -> list[int]:
    """Return blocking keys such that any two texts within ``max_edits`` share at least one.

    By the pigeonhole principle, one of ``max_edits + 1`` segments is unedited and shifts by at most
    ``max_edits`` positions. Segment widths are powers of two, so that a text can cover the widths
    of all shorter texts within the bound.
    """
    sizes = range(max(len(text) - max_edits, 0), len(text) + 1)
    keys = {
        xxhash.xxh64_intdigest(text[start : start + width].encode(), segment) >> 1
        for width in {
            1 << (size // (max_edits + 1)).bit_length() >> 1 for size in sizes
        }
        for segment in range(max_edits + 1)
        for start in range(
            max(segment * width - max_edits, 0), segment * width + max_edits + 1
        )
    }
    return sorted(keys)


def _blocking_keys(text_col: str, max_edits: int | None, seed: int) -> Column:
    """Compute a text's blocking keys: band hashes, or segment hashes if ``max_edits`` is set."""

    def compute_keys(texts: pa.Array) -> pa.Array:
        if max_edits is None:
            return pa.array(
                list(EditEmbedding(seed).anchored_bands(_decode_texts(texts)))
            )
        return pa.array(
            [_segment_keys(text, max_edits) for text in _decode_texts(texts)]
        )

    keys = map_text_batches(compute_keys, ArrayType(LongType()), text_col)
    if max_edits is not None:
        return keys
    fingerprint = edit_fingerprint(text_col, seed)
    starts = range(1, SAMPLES, BAND_SAMPLES)
    bands = (
        F.xxhash64(F.lit(start), F.substring(fingerprint, start, BAND_SAMPLES))
        for start in starts
    )
    return F.concat(F.array(*bands), keys)


def _count_equal_slices(left: Column | str, right: Column | str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.lit(SAMPLES), F.lit(size))
    return F.size(
        F.filter(
            starts,
            lambda start: F.substring(left, start, size)
            == F.substring(right, start, size),
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples that match between two fingerprints, from 0 to 1."""
    return _count_equal_slices(left, right, 1) / SAMPLES


def share_band(left: Column | str, right: Column | str) -> Column:
    """Check whether two fingerprints match on a whole band, making their texts a candidate pair."""
    return _count_equal_slices(left, right, BAND_SAMPLES) > 0


def _edit_budget(size: Column, other_size: Column, max_edits: int | None) -> Column:
    """Return the maximum edit distance allowed between near duplicates of these lengths."""
    if max_edits is not None:
        return F.lit(max_edits)
    relative_budget = F.floor(F.greatest(size, other_size) / CHARACTERS_PER_EDIT)
    return F.greatest(relative_budget.cast("int"), F.lit(1))


def within_length_tolerance(
    size: Column, other_size: Column, max_edits: int | None = None
) -> Column:
    """Check whether the difference between two text lengths is within the edit budget."""
    return F.abs(size - other_size) <= _edit_budget(size, other_size, max_edits)


def _length_bucket(size: Column, max_edits: int | None) -> Column:
    """Bucket lengths so that those within the edit budget fall in the same or adjacent buckets."""
    if max_edits is not None:
        return F.floor(size / (max_edits + 1))
    growth_factor = CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)
    return F.floor(F.log(growth_factor, size + 2 * CHARACTERS_PER_EDIT))


def verified_edit_distance(
    is_candidate: Column,
    left: Column | str,
    right: Column | str,
    max_edits: int | None = None,
    seed: int = 0,
) -> Column:
    """Compute the edit distance of pairs that satisfy ``is_candidate`` or share an anchored band.

    Returns null for other pairs and for distances above the edit budget. The budget is
    ``max_edits`` if set, otherwise 5% of the longer text's length with a minimum of one edit.
    """

    def compute_distances(
        flags: pa.Array, left_texts: pa.Array, right_texts: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        budgets = bounds.to_numpy()
        candidate_mask = flags.to_numpy(zero_copy_only=False)
        distances = budgets + 1
        embedding = EditEmbedding(seed)
        valid_rows = np.flatnonzero(
            left_texts.is_valid().to_numpy(zero_copy_only=False)
        )
        left_texts = left_texts.take(valid_rows)
        right_texts = right_texts.take(valid_rows)
        for batch in batch_by_size(left_texts):
            pairs = np.array(
                [_decode_texts(left_texts[batch]), _decode_texts(right_texts[batch])],
                object,
            )
            rows = valid_rows[batch]
            should_verify = candidate_mask[valid_rows[batch]]
            should_verify[~should_verify] = np.equal(
                *map(embedding.anchored_bands, pairs[:, ~should_verify])
            ).any(axis=1)
            distances[rows[should_verify]] = bounded_edit_distances(
                *pairs[:, should_verify], budgets[rows[should_verify]]
            )
        return pa.array(distances, mask=distances > budgets)

    sizes = F.length(left), F.length(right)
    texts = (
        F.when(within_length_tolerance(*sizes, max_edits), encode_utf8(text))
        for text in (left, right)
    )
    candidate_flag = F.coalesce(is_candidate, F.lit(False))
    return F.arrow_udf(compute_distances, "int")(
        candidate_flag, *texts, _edit_budget(*sizes, max_edits)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int | None
) -> DataFrame:
    """Filter the materialised (``id_a``, ``id_b``) pairs to those within their edit budget."""
    endpoints = pairs.unpivot([], ["id_a", "id_b"], "side", "id")
    hot_keys = HotKeys(endpoints, ["id"], work=F.count("*") * _ROWS_PER_PAIR)
    # Verification is expensive for its input size, so Spark would coalesce it into too few tasks.
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_pairs = pairs.count()
    num_partitions = max(min(num_pairs, parallelism), num_pairs // _PAIRS_PER_TASK, 1)
    for side in "ab":
        side_texts = texts.select("id", F.col("text").alias(f"text_{side}"))
        pairs = hot_keys.join(pairs.withColumn("id", F.col(f"id_{side}")), side_texts)
    distance_columns = {
        "edits": verified_edit_distance(F.lit(True), "text_a", "text_b", max_edits)
    }
    scored_pairs = with_costly_columns(
        pairs.repartition(num_partitions, "id_a", "id_b"), distance_columns
    )
    return store(scored_pairs.filter("edits IS NOT NULL").select("id_a", "id_b"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return store(
        df.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    )


def _build_band_entries(texts: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return one row per text and non-singleton ``bucket``, along with the hot bucket keys.

    ``turn`` is a text's expected rank in the bucket, based on a single random value per text. The
    buckets of a near-duplicate group therefore select the same pivots and generate the same pairs.
    """
    weighted_texts = texts.withColumn(
        "weight", F.col("size") + 8 * F.size("buckets") + _TEXT_WEIGHT
    )
    entries = weighted_texts.select(
        "id", "size", "weight", "draw", F.explode("buckets").alias("bucket")
    )
    shared_buckets = store(entries.groupBy("bucket").count().filter(F.col("count") > 1))
    hot_buckets = HotKeys(shared_buckets, ["bucket"], work=F.sum("count"))
    expected_rank = F.floor(F.col("draw") * F.col("count")).alias("turn")
    output_columns = [
        "bucket",
        "id",
        "size",
        "weight",
        F.col("count").alias("members"),
        expected_rank,
    ]
    return (
        store(hot_buckets.join(entries, shared_buckets).select(*output_columns)),
        hot_buckets,
    )


def _filter_unresolved_buckets(entries: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Keep buckets that span multiple clusters and so can still add an edge.

    Entries outside their bucket's largest cluster are flagged as ``waiting``.
    """
    cluster_sizes = entries.groupBy("bucket", "root").count()
    largest_root = F.when(
        F.count("*") > 1, F.max(F.struct("count", "root")).root
    ).alias("largest")
    unresolved_buckets = cluster_sizes.groupBy("bucket").agg(largest_root).dropna()
    is_waiting = F.col("root") != F.col("largest")
    return store(
        hot_buckets.join(entries, unresolved_buckets)
        .withColumn("waiting", is_waiting)
        .drop("largest")
    )


def _build_pivot_pairs(
    entries: DataFrame, is_pivot: Column, max_edits: int | None
) -> DataFrame:
    """Pair each pivot with the similar-length texts in its bucket that belong to other clusters."""
    size = F.col("size")
    pivot_size = F.col("pivot_size")
    stratum = _length_bucket(size, max_edits)
    nearby_strata = F.explode(F.sequence(stratum - 1, stratum + 1))
    pivots = entries.filter(is_pivot).select(
        "bucket", nearby_strata, "id", "root", "size"
    )
    pivots = pivots.toDF("bucket", "stratum", "pivot", "other", "pivot_size")
    members = entries.select("bucket", stratum.alias("stratum"), "id", "root", "size")
    hot_buckets = HotKeys(entries, ["bucket"], work=F.count("*") * F.count_if(is_pivot))
    candidates = hot_buckets.join(members, pivots, also=["stratum"]).filter(
        "root != other"
    )
    return candidates.filter(
        within_length_tolerance(size, pivot_size, max_edits)
    ).select("id", "pivot")


def _select_top_pivots(pivot_pairs: DataFrame) -> DataFrame:
    """Select each text's top pivots, ranked by the number of shared buckets."""
    pair_counts = pivot_pairs.groupBy("id", "pivot").count()
    return get_top_n_per_key(
        pair_counts, ["id"], [F.desc("count"), "pivot"], _FIRST_PIVOTS
    )


def _blocks(
    entries: DataFrame, hot_buckets: HotKeys, is_pivot: Column, max_edits: int | None
) -> DataFrame:
    """Assign each text a ``block`` of bounded weight, and flag it if a ``pivot`` in any bucket.

    A text's ``home`` is the largest bucket of any text it shares a bucket with. Texts in a block
    have the same ``home`` and similar lengths, so their candidates largely overlap. A block never
    mixes pivots and non-pivots.
    """
    largest_bucket = F.max(F.struct("members", "bucket")).over(Window.partitionBy("id"))
    home_buckets = (
        entries.withColumn("home", largest_bucket)
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    by_text = hot_buckets.join(entries, home_buckets).groupBy("id", "size", "weight")
    texts = by_text.agg(F.max("home").alias("home"), F.max(is_pivot).alias("pivot"))
    group_key = F.xxhash64("home", _length_bucket(F.col("size"), max_edits), "pivot")
    texts = store(texts.select("id", "weight", "pivot", group_key.alias("family")))
    block_counts = texts.groupBy("family").agg(
        F.ceil(F.sum("weight") / _BLOCK_WEIGHT).alias("blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("id"), "blocks")).alias("block")
    return store(
        salted_join(texts, block_counts, ["family"]).select("id", "pivot", block)
    )


def _assign_tiles(
    entries: DataFrame, hot_buckets: HotKeys, max_edits: int | None
) -> DataFrame:
    """Assign each text to every tile in which it may have a candidate.

    A tile is a pair of blocks (``low``, ``high``), at least one of which contains pivots. A block
    may be paired with itself.
    """
    stratum = F.col("stratum")
    block_columns = ("block", "other")
    entries = entries.withColumn("stratum", _length_bucket(F.col("size"), max_edits))
    only_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root")
    bucket_blocks = entries.groupBy("bucket", "stratum", "block", "pivot").agg(
        only_root
    )
    nearby_strata = F.explode(F.sequence(stratum - 1, stratum + 1))
    other_blocks = bucket_blocks.select(
        "bucket", nearby_strata, "block", "pivot", "only_root"
    )
    other_blocks = other_blocks.toDF(
        "bucket", "stratum", "other", "other_pivot", "only_root"
    )
    members = entries.select("bucket", "stratum", "id", "root", "block", "pivot")
    candidates = hot_buckets.join(members, other_blocks, also=["stratum"])
    candidates = candidates.filter(
        "(`pivot` OR other_pivot) AND NOT root <=> only_root"
    )
    tile_columns = F.least(*block_columns).alias("low"), F.greatest(
        *block_columns
    ).alias("high")
    return store(candidates.select("id", "root", "block", *tile_columns).distinct())


def _bucket_overlap_matrix(buckets: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix of which bucket lists overlap. Every list must be non-empty."""
    counts = buckets.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    keys, key_indices = np.unique(buckets.flatten().to_numpy(), return_inverse=True)
    member_bitmaps = np.zeros((len(keys), len(counts) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        member_bitmaps,
        (key_indices, row_indices // 8),
        (128 >> row_indices % 8).astype(np.uint8),
    )
    overlap_bitmaps = np.bitwise_or.reduceat(
        member_bitmaps[key_indices], np.cumsum(counts) - counts
    )
    return np.unpackbits(overlap_bitmaps, axis=1, count=len(counts)).view(bool)


def _screen_tile_pairs(tile: pa.Table, max_edits: int | None) -> pa.Table:
    """Generate and screen the candidate pairs of one tile. See ``_screen_candidate_pairs``."""
    ids, roots, sizes, blocks = (
        tile[column].to_numpy() for column in ("id", "root", "size", "block")
    )
    is_left = blocks == blocks[0]
    is_left ^= 2 * is_left.sum() > len(ids)
    pair_mask = (
        ids[:, None] < ids
        if tile["low"][0] == tile["high"][0]
        else is_left[:, None] > is_left
    )
    pair_mask &= (roots[:, None] != roots) & _bucket_overlap_matrix(
        tile["buckets"].combine_chunks()
    )
    pairs = np.array(np.nonzero(pair_mask))
    relative_budgets = np.maximum(sizes[pairs].max(axis=0) // CHARACTERS_PER_EDIT, 1)
    budgets = (
        relative_budgets
        if max_edits is None
        else np.full(len(relative_budgets), max_edits)
    )
    has_similar_length = np.ptp(sizes[pairs], axis=0) <= budgets
    pairs = pairs[:, has_similar_length]
    budgets = budgets[has_similar_length]
    is_verified = False
    if len(budgets) >= max(
        _CROWD_PAIRS, _CROWD_PAIRS_PER_TEXT * len(np.unique(pairs[0]))
    ):
        matcher = BatchEditDistance(_decode_texts(tile["text"]), int(budgets.max()))
        pairs = pairs[:, matcher.may_be_within(*pairs, budgets)]
        is_verified = matcher.is_exact
    id_a, id_b = np.sort(
        np.unique(roots[pairs], axis=1) if is_verified else ids[pairs], axis=0
    )
    return pa.table(
        {"id_a": id_a, "id_b": id_b, "linked": np.full(len(id_a), is_verified)}
    )


def _screen_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, max_edits: int | None
) -> DataFrame:
    """Return (``id_a``, ``id_b``) pairs: connected roots if ``linked``, else unverified candidates.

    Each text is shuffled once per tile rather than once per pair. A tile's candidates are generated
    within its task and, if there are many, those over the edit budget are filtered out locally.
    """

    def screen_tile(tile: pa.Table) -> pa.Table:
        return _screen_tile_pairs(tile, max_edits)

    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_rows = tiles.count()
    num_partitions = max(
        min(num_rows, parallelism), num_rows // _TILED_TEXTS_PER_TASK, 1
    )
    tile_texts = tiles.join(
        texts.select("id", "size", "buckets", encode_utf8("text").alias("text")), "id"
    )
    by_tile = tile_texts.repartition(num_partitions, "low", "high").groupBy(
        "low", "high"
    )
    return store(
        by_tile.applyInArrow(screen_tile, "id_a long, id_b long, linked boolean")
    )


def _find_near_duplicate_roots(texts: DataFrame, max_edits: int | None) -> DataFrame:
    """Return the roots ``find_component_roots`` would give if every candidate pair were verified.

    The first pass compares each text with its most likely pivots, which resolves a group of near
    duplicates in linear work. Each later pass compares a larger set of pivots with all their
    candidates in other clusters, tile by tile, and then removes those pivots. The loop ends when
    each bucket's remaining texts belong to one cluster, so no pair is left that could add an edge.
    """
    entries, hot_buckets = _build_band_entries(texts)
    entries = entries.withColumn("root", F.col("id"))
    roots = empty_table(texts.sparkSession, "id long, root long")
    pivot_limit = _FIRST_PIVOTS
    while not (entries := _filter_unresolved_buckets(entries, hot_buckets)).isEmpty():
        texts = store(apply_bloom_filter(texts, entries, "id"))
        is_pivot = F.col("waiting") & (F.col("turn") < pivot_limit)
        if pivot_limit == _FIRST_PIVOTS:
            top_pivots = _select_top_pivots(
                _build_pivot_pairs(entries, is_pivot, max_edits)
            )
            pairs = top_pivots.select(F.least("id", "pivot"), F.greatest("id", "pivot"))
            first_pass_pairs = store(pairs.toDF("id_a", "id_b").distinct())
            edges = _verify_pairs(first_pass_pairs, texts, max_edits)
        else:
            entries = entries.join(
                _blocks(entries, hot_buckets, is_pivot, max_edits), "id"
            )
            screened_pairs = _screen_candidate_pairs(
                _assign_tiles(entries, hot_buckets, max_edits), texts, max_edits
            )
            pairs = store(
                screened_pairs.filter("NOT linked")
                .drop("linked")
                .subtract(first_pass_pairs)
            )
            edges = _verify_pairs(pairs, texts, max_edits).union(
                screened_pairs.filter("linked").drop("linked")
            )
            entries = entries.filter(~F.col("pivot")).drop("pivot", "block")
        if not edges.isEmpty():
            roots = find_component_roots(edges.union(roots))
            entries = _with_root(entries.drop("root"), roots)
        pivot_limit *= _PIVOT_GROWTH
    return roots


def cluster_near_duplicates(
    docs: DataFrame, max_edits: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Clusters are the connected components of near-duplicate pairs. Two texts are near duplicates if
    they share a fingerprint band or an anchored band and differ by at most 5% of the longer text's
    length, or by one edit. There are no false positives, but a few true pairs share no band and are
    missed. If ``max_edits`` is set, candidates come from unedited segments instead and no pair is
    missed, but the number of keys per text is quadratic in ``max_edits``.

    Identical texts always cluster together, with null treated as empty. Duplicate rows are
    preserved, a shared ``doc_id`` does not connect rows, and a cluster with only null ids gets a
    null ``class_id``. Other columns are ignored, and the input may be empty.
    """
    text = F.coalesce("text", F.lit(""))
    hashed_docs = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    unique_docs = first_per_key(hashed_docs, ["digest"], [F.asc_nulls_last("doc_id")])
    feature_columns = {
        "size": F.length("text"),
        "draw": F.pmod(F.xxhash64("digest"), F.lit(1 << 52)) / (1 << 52),
        "buckets": _blocking_keys("text", max_edits, seed),
    }
    texts = store(
        unique_docs.withColumns(feature_columns).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    members = _with_root(
        texts.select("id", "digest", "doc_id"),
        _find_near_duplicate_roots(texts, max_edits),
    )
    cluster_ids = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    cluster_by_digest = salted_join(members, cluster_ids, ["root"]).select(
        "digest", "class_id"
    )
    return salted_join(
        store(hashed_docs.drop("text")), cluster_by_digest, ["digest"]
    ).select("doc_id", "class_id")
