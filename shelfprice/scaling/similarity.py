"""Set similarity joins: find pairs that meet a Jaccard threshold without a cross join.

Each method generates a few signatures per set, such that similar sets share one, and compares only
sets with a common signature. The two exact methods use prefix filtering: with members sorted by
ascending frequency, similar sets must have overlapping prefixes (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008; Wang et al., "Can We Beat the Prefix Filtering?", 2012).
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shelfprice.scaling.joins import HotKeys, salted_join
from shelfprice.sources.storage import materialize, store_dense

# Any fixed member order gives exact results. Ranking the top N by frequency improves selectivity.
_COUNTED_MEMBERS = 100_000
# Maximum set size -> members per signature. Larger sets use fewer to limit the combinations.
_SIGNATURE_WIDTHS = {24: 4, 100: 2}
# Limits on set size and unshared members for enumerating a set's possible overlaps ("cores").
_LARGEST_WITH_CORES, _MOST_DROPPED = 16, 2
# Assumed similarity of unrelated sets, used to size the MinHash bands.
_BACKGROUND_SIMILARITY = 0.4
# Target MinHash signatures sorted per task, and maximum sets collected per row for one signature.
_SIGNATURES_PER_TASK = 2_000_000
_SETS_PER_PART = 256
# Spark's size estimates ignore array lengths, so without this hint it may broadcast a huge table.
_SORT_MERGE_HINT = "merge"


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _min_overlaps(size: Column, threshold: Fraction) -> tuple[Column, Column]:
    """Return the minimum overlap with any similar set, and with one of equal or greater size."""
    num = threshold.numerator
    denom = threshold.denominator
    return F.ceil(size * num / denom), F.ceil(size * 2 * num / (num + denom))


def _add_column_suffix(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else name + suffix for name in df.columns)
    )


def _materialize_hashed_sets(sets: DataFrame) -> DataFrame:
    """Return non-empty sets with 64-bit member hashes, a surrogate key ``number`` and ``size``."""
    hashes = F.transform("members", lambda member: F.xxhash64(member)).alias("members")
    stored = store_dense(
        sets.select("id", F.monotonically_increasing_id().alias("number"), hashes)
    )
    return stored.withColumn("size", F.size("members")).filter("size > 0")


def _generate_candidates(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair sets of compatible ``size`` that share a ``signature``, with the smaller set as ``_a``.

    The smaller set only uses signatures where ``as_smaller`` is true. Skewed signatures are split
    across tasks according to the number of comparisons they produce.
    """
    signatures = materialize(signatures)
    hot_keys = HotKeys(
        signatures,
        ["signature"],
        F.count("*").cast("double") * F.count_if("as_smaller"),
    )
    smaller = _add_column_suffix(
        signatures.filter("as_smaller").drop("as_smaller"), "_a", "signature"
    )
    larger = _add_column_suffix(signatures.drop("as_smaller"), "_b", "signature")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("id_a") < F.col("id_b"))
    )
    pairs = hot_keys.join(larger, smaller.hint(_SORT_MERGE_HINT))
    return pairs.filter(is_ordered & meets_threshold(size_a, size_b, threshold))


def _generate_band_candidates(
    signatures: DataFrame, threshold: Fraction, num_partitions: int
) -> DataFrame:
    """Like ``_generate_candidates``, but keyed by ``number`` and shuffling signatures only once.

    Sets that share a signature are sorted by size, collected into chunks and paired within each
    row. Only skewed signatures have several chunks; their chunk pairs are spread across tasks.
    """
    window = Window.partitionBy("signature").orderBy("size", "number")
    window_cols = {
        "place": F.row_number().over(window) - 1,
        "next": F.lead("number").over(window),
    }
    chunks = store_dense(
        signatures.repartition(num_partitions, "signature")
        .withColumns(window_cols)
        .filter("place > 0 OR next IS NOT NULL")
        .groupBy("signature", F.floor(F.col("place") / _SETS_PER_PART).alias("part"))
        .agg(F.collect_list(F.struct("size", "number")).alias("sets"))
    )
    full_chunks = _add_column_suffix(
        chunks.filter(F.size("sets") == _SETS_PER_PART), "_a", "signature"
    )
    later_chunks = _add_column_suffix(chunks.filter("part > 0"), "_b", "signature")
    chunk_pairs = full_chunks.join(
        later_chunks.hint(_SORT_MERGE_HINT), "signature"
    ).filter("part_a < part_b")
    chunk_pairs = chunk_pairs.repartition(
        num_partitions, "signature", "part_a", "part_b"
    ).select("sets_a", "sets_b")
    a, b = F.col("a"), F.col("b")
    return (
        chunk_pairs.union(chunks.select("sets", "sets"))
        .select(F.explode("sets_a").alias("a"), "sets_b")
        .select(a, F.explode("sets_b").alias("b"))
        .filter((a < b) & meets_threshold(a["size"], b["size"], threshold))
        .select(a["number"].alias("number_a"), b["number"].alias("number_b"))
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, key: str = "id"
) -> DataFrame:
    """Filter candidate ``key`` pairs by the threshold, adding ``shared`` and ``similarity``."""
    members = sets.select(*dict.fromkeys([key, "id", "members"])).hint(_SORT_MERGE_HINT)
    overlap = F.col("shared")
    union_size = F.size("members_a") + F.size("members_b") - overlap
    joined = pairs = materialize(candidates.select(f"{key}_a", f"{key}_b").distinct())
    for suffix in ("_a", "_b"):
        joined = HotKeys(pairs, [key + suffix]).join(
            joined, _add_column_suffix(members, suffix)
        )
    return (
        joined.withColumn("shared", F.size(F.array_intersect("members_a", "members_b")))
        .filter(meets_threshold(overlap, union_size, threshold))
        .select("id_a", "id_b", "shared", (overlap / union_size).alias("similarity"))
    )


def _sort_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set with its members sorted by ascending frequency in ``ordered``."""
    members = sets.select("id", "size", F.explode("members").alias("member"))
    frequencies = members.groupBy("member").count().orderBy(F.desc("count"), "member")
    with_counts = members.join(
        F.broadcast(frequencies.limit(_COUNTED_MEMBERS)), "member", "left"
    )
    sorted_members = F.sort_array(F.collect_list(F.struct("count", "member")))["member"]
    return with_counts.groupBy("id", "size").agg(sorted_members.alias("ordered"))


def _signature_width(smaller_size: Column, threshold: Fraction) -> Column:
    width = F.lit(1)
    for max_size, members_per_signature in reversed(_SIGNATURE_WIDTHS.items()):
        width = F.when(smaller_size <= max_size, members_per_signature).otherwise(width)
    return F.least(width, _min_overlaps(smaller_size, threshold)[1])


def _generate_prefix_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a combination of their least frequent members."""
    size = F.col("size")
    width = F.col("width")
    position = F.col("position")
    min_overlap, min_overlap_larger = _min_overlaps(size, threshold)
    candidate_sizes = F.sequence(min_overlap, size)
    widths = F.array_distinct(
        F.transform(candidate_sizes, lambda n: _signature_width(n, threshold))
    )
    signatures = _sort_members_by_frequency(sets).withColumn("width", F.explode(widths))
    signatures = signatures.withColumns({"position": F.lit(0), "signature": width})

    # The n-th shared member of two similar sets is at position max_unshared + n or earlier.
    max_unshared = size - F.greatest(min_overlap, width)
    for nth in range(1, max(_SIGNATURE_WIDTHS.values()) + 1):
        next_positions = F.when(
            width >= nth, F.sequence(position + 1, max_unshared + nth)
        )
        signatures = signatures.withColumn(
            "position", F.explode(F.coalesce(next_positions, F.array(position)))
        )
        member = F.element_at("ordered", position.cast("int"))
        signatures = signatures.withColumn("signature", F.xxhash64("signature", member))

    as_smaller = (position <= size - min_overlap_larger + width).alias("as_smaller")
    return _generate_candidates(
        signatures.select("id", "size", "signature", as_smaller), threshold
    )


def find_similar_small_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all similar pairs among sets given as an ``id`` and an array of distinct ``members``.

    Sets must share several rare members to be compared, so a single frequent member, such as a
    popular brand token in product names, does not make all of its sets candidates.
    """
    sets = _materialize_hashed_sets(sets)
    return _verify_candidates(
        _generate_prefix_candidates(sets, threshold), sets, threshold
    )


def _generate_overlap_hashes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a ``core`` hash for each subset that could be a set's overlap with a similar set."""
    size = F.col("size")
    position = F.col("position")
    subset_size = F.col("kept")
    set_hash = F.aggregate(
        "members", F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subsets = sets.withColumns({"core": set_hash, "position": F.lit(0), "kept": size})
    for _ in range(_MOST_DROPPED):
        can_drop = (subset_size > _min_overlaps(size, threshold)[0]) & (position < size)
        # A null position means that no more members are dropped.
        next_positions = F.when(
            can_drop, F.array_append(F.sequence(position + 1, size), None)
        )
        subsets = subsets.withColumn("position", F.explode_outer(next_positions))
        dropped_hash = F.coalesce(F.get("members", position - 1), F.lit(0))
        subsets = subsets.withColumn("core", F.col("core").bitwiseXOR(dropped_hash))
        subsets = subsets.withColumn(
            "kept", subset_size - position.isNotNull().cast("int")
        )
    return subsets.select("id", "size", "kept", "core")


def find_spanning_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find a sparse subset of ``find_similar_small_sets`` with the same connected components.

    If two sets are similar through an overlap, both are also similar to the smallest set containing
    it. Pairing each set only with that hub avoids quadratic output when many sets are alike. Sets
    with too many possible overlaps fall back to prefix filtering.
    """
    sets = _materialize_hashed_sets(sets)
    size = F.col("size")
    subset_size = F.col("kept")
    hub = F.col("hub")
    sizes = range(1, _LARGEST_WITH_CORES + 1)
    max_size = max(n for n in sizes if n - math.ceil(n * threshold) <= _MOST_DROPPED)

    subsets = _generate_overlap_hashes(sets.filter(size <= max_size), threshold)
    smallest_set = F.min(F.struct("size", "id"))
    hubs = subsets.groupBy("core").agg(
        smallest_set.alias("hub"), F.count("*").alias("sets")
    )
    with_hubs = salted_join(
        subsets, hubs.filter(F.col("sets") > 1).hint(_SORT_MERGE_HINT), ["core"]
    )
    is_similar = meets_threshold(
        subset_size, size + hub["size"] - subset_size, threshold
    )
    edges = with_hubs.filter(is_similar & (F.col("id") != hub["id"]))

    fallback_sets = sets.filter(meets_threshold(size, F.lit(max_size + 1), threshold))
    candidates = _generate_prefix_candidates(fallback_sets, threshold).filter(
        F.col("size_b") > max_size
    )
    verified = _verify_candidates(candidates, fallback_sets, threshold).select(
        "id_a", "id_b"
    )
    return verified.union(edges.select("hub.id", "id").distinct())


def find_overlapping_large_sets(
    memberships: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the shared members of each candidate pair without collecting any set into one row.

    ``memberships`` has one row per set ``id`` and ``member``, with a ``value``. The result has one
    row per pair and shared member, with ``id``, ``size`` and ``value`` of both sets, as ``_a`` and
    ``_b``. It includes all similar pairs plus false positives; count rows per pair to filter those.
    """
    memberships = materialize(memberships)
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("sets"))
    with_counts = materialize(salted_join(memberships, frequencies, ["member"]))

    # Members of equal frequency enter the prefix together, which avoids sorting each set's members.
    size, remaining = F.col("size"), F.col("rest")
    set_window = Window.partitionBy("id")
    min_overlap, min_overlap_larger = _min_overlaps(size, threshold)
    prefixes = (
        with_counts.groupBy("id", "sets")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("rest", F.sum("count").over(set_window.orderBy(F.desc("sets"))))
        .filter((remaining >= min_overlap) & (F.col("sets") > 1))
    )
    signatures = salted_join(with_counts, prefixes, ["id", "sets"]).select(
        "id",
        size,
        remaining,
        F.col("member").alias("signature"),
        (remaining >= min_overlap_larger).alias("as_smaller"),
    )

    max_overlap = F.least("rest_a", "rest_b")
    min_union_size = F.col("size_a") + F.col("size_b") - max_overlap
    pairs = _generate_candidates(signatures, threshold).filter(
        meets_threshold(max_overlap, min_union_size, threshold)
    )
    pairs = materialize(pairs.select("id_a", "id_b", "size_a", "size_b").distinct())
    shared_members = with_counts.filter(F.col("sets") > 1).drop("sets")
    # A set's cost is its size times its candidate count. In the second join, each candidate looks
    # up a given member only once.
    hot_keys = HotKeys(pairs, ["id_a"], work=F.sum("size_a"))
    members_a = hot_keys.join(_add_column_suffix(shared_members, "_a", "member"), pairs)
    members_b = _add_column_suffix(shared_members, "_b", "member")
    return HotKeys(pairs, ["id_b"]).join(members_a, members_b, also=["member"])


def _minhash_bands(
    member_hashes: Column, num_bands: int, band_width: int, seed: int
) -> Column:
    """Compute one signature per LSH band: the sum of ``band_width`` independent MinHash values."""
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(
        0, 2**64, num_bands * band_width, dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf(ArrayType(LongType()))
    def compute_signatures(sets: pa.Array) -> pa.Array:
        minhashes = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for set_minhashes, members in zip(minhashes, sets):
            hashes = members.values.to_numpy().view(np.uint64)
            for start in range(0, len(hashes), 1024):
                permuted = np.outer(hashes[start : start + 1024], multipliers)
                np.minimum(set_minhashes, permuted.min(axis=0), out=set_minhashes)
        sums = minhashes.reshape(-1, band_width).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * num_bands, sums
        )

    return compute_signatures(member_hashes)


def find_similar_sets_minhash(
    sets: DataFrame, threshold: Fraction, recall: float = 0.998, seed: int = 0
) -> DataFrame:
    """Approximate ``find_similar_small_sets`` with MinHash LSH, for sets with no rare members.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Band width grows with the number
    of sets to keep random collisions rare.
    """
    sets = _materialize_hashed_sets(sets)
    num_sets = sets.count()
    band_width = math.ceil(math.log(max(num_sets, 2), 1 / _BACKGROUND_SIMILARITY))
    band_miss_prob = 1 - float(threshold) ** band_width
    num_bands = math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1

    band_hashes = _minhash_bands(F.col("members"), num_bands, band_width, seed)
    signatures = sets.select(
        "number", "size", F.explode(band_hashes).alias("signature")
    )
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, num_sets * num_bands // _SIGNATURES_PER_TASK)
    return _verify_candidates(
        _generate_band_candidates(signatures, threshold, num_partitions),
        sets,
        threshold,
        key="number",
    )
