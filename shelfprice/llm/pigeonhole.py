"""Link 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into partitions and give each a threshold t, so that the t + 1 sum to the
distance + 1. Two fingerprints within the distance then differ in at most t bits on some partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such layout finds every link;
corpus statistics are used only to choose the cheapest one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.scaling.joins import salted_join
from shelfprice.sources.storage import store

BITS = 64
# Partitions consist of consecutive cells; each cell's value frequencies are counted exactly.
CELL_BITS = 4
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# Above this bucket size, pairwise comparison costs more than enumerating Hamming neighbourhoods.
HOT_BUCKET_THRESHOLD = 4096


class BitPartition(NamedTuple):
    """Bit positions, and how many of them may differ between two candidates."""

    bits: tuple[int, ...]
    threshold: int


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``count_fn``, which maps a bit matrix to a fixed-size array, over all fingerprints."""
    zero_counts = count_fn(np.zeros((0, BITS), np.uint8))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(bit_matrix(batch[0].to_numpy())) for batch in batches),
            zero_counts,
        )
        yield pa.record_batch(
            {"at": np.arange(counts.size), "n": counts.ravel().astype(float)}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_batches, "at long, n double"
    )
    total = np.zeros(zero_counts.shape)
    for index, count in partial_counts.groupBy("at").sum("n").collect():
        total.flat[index] = count
    return total


def _co_occurrence(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra constant bit counts the rows."""
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return augmented.T @ augmented


def correlated_order(co_occurrence: np.ndarray) -> list[int]:
    """Order the bits greedily so that each follows those it is most correlated with."""
    joint_probs = co_occurrence[:BITS, :BITS] / max(co_occurrence[BITS, BITS], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    bit_order = [int(abs_correlation.max(axis=1).argmax())]
    while len(bit_order) < BITS:
        scores = abs_correlation[bit_order[-2 * CELL_BITS :]].sum(axis=0)
        scores[bit_order] = -1
        bit_order.append(int(scores.argmax()))
    return bit_order


def _cell_counts(bits: np.ndarray, bit_order: Sequence[int]) -> np.ndarray:
    """Return a histogram of values for each cell."""
    cells = bits[:, bit_order].reshape(-1, BITS // CELL_BITS, CELL_BITS)
    values = np.packbits(cells, axis=2, bitorder="little")[:, :, 0]
    return np.stack([np.bincount(cell, minlength=1 << CELL_BITS) for cell in values.T])


def _distance_distribution(counts: np.ndarray) -> np.ndarray:
    """Return the distribution of pairwise Hamming distances for a cell with these value counts."""
    values = np.arange(len(counts))
    probs = counts / max(counts.sum(), 1)
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.bincount(distances.ravel(), np.outer(probs, probs).ravel())


def allocate_partitions(
    bit_order: Sequence[int], cell_counts: np.ndarray, max_distance: int
) -> list[BitPartition]:
    """Choose partition widths and thresholds by dynamic programming on the estimated cost.

    A state is the number of cells allocated and the sum of t + 1 so far. A partition's cost covers
    its probes and its candidates, estimated as if its cells were independent.
    """
    cell_distributions = [_distance_distribution(counts) for counts in cell_counts]
    pairs_per_row = cell_counts[0].sum() / 2
    best = {(0, 0): (0.0, [])}
    for start, end in combinations(range(len(cell_distributions) + 1), 2):
        bits = tuple(bit_order[start * CELL_BITS : end * CELL_BITS])
        distance_probs = reduce(np.convolve, cell_distributions[start:end])
        for budget_start, budget_end in combinations(range(max_distance + 2), 2):
            if (start, budget_start) not in best:
                continue
            cost, layout = best[start, budget_start]
            threshold = budget_end - budget_start - 1
            num_probes = sum(
                comb(len(bits), num_flips) for num_flips in range(threshold + 1)
            )
            cost += (
                PROBE_COST * num_probes
                + pairs_per_row * distance_probs[: threshold + 1].sum()
            )
            if (end, budget_end) not in best or cost < best[end, budget_end][0]:
                best[end, budget_end] = cost, [*layout, BitPartition(bits, threshold)]
    return best[len(cell_distributions), max_distance + 1][1]


def plan_partitions(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Return the cheapest layout for distinct fingerprints, using statistics over all of them."""
    bit_order = correlated_order(_aggregate_counts(fingerprints, _co_occurrence))
    return allocate_partitions(
        bit_order,
        _aggregate_counts(fingerprints, lambda bits: _cell_counts(bits, bit_order)),
        max_distance,
    )


def _mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with these bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _bit_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    return [
        _mask(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _build_bucket_entries(
    fingerprints: DataFrame, layout: Sequence[BitPartition]
) -> DataFrame:
    """Emit each fingerprint's index entry and probe entries (``visitor``) per bit partition."""
    probes = [
        (_mask(part.bits), flip)
        for part in layout
        for flip in _bit_flip_masks(part.bits, part.threshold)
    ]
    masks, flips = map(_long_array_literal, zip(*probes))
    probe_columns = F.inline(F.arrays_zip(masks, flips)).alias("mask", "flip")
    exploded = fingerprints.select("fingerprint", probe_columns)
    probe_value = (
        F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip"))
    )
    # Hash collisions between buckets only add candidates, which verification removes.
    bucket = F.xxhash64("mask", probe_value).alias("bucket")
    return exploded.select(bucket, (F.col("flip") != 0).alias("visitor"), "fingerprint")


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        parents[left] = right


def _verify_buckets(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare index entries with later entries in their bucket; keep at most one link per entry."""
    entries = buckets.flatten()
    sizes = buckets.value_lengths().to_numpy()
    values = entries.field("fingerprint").to_numpy().view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, nodes = np.unique(values.view(np.int64), return_inverse=True)
    parents = np.arange(len(distinct))
    positions = np.flatnonzero(~entries.field("visitor").to_numpy(zero_copy_only=False))
    offset = 1
    while len(positions := positions[positions + offset < bucket_ends[positions]]):
        matches = positions[
            np.bitwise_count(values[positions] ^ values[positions + offset])
            <= max_distance
        ]
        _union_components(parents, nodes[matches], nodes[matches + offset])
        offset += 1
    roots = distinct[_find_roots(parents, np.arange(len(distinct)))]
    return pa.record_batch(
        {"id_a": distinct[roots != distinct], "id_b": roots[roots != distinct]}
    )


def _verified_links(entries: DataFrame, max_distance: int) -> DataFrame:
    index_entries_first = F.sort_array(
        F.collect_list(F.struct("visitor", "fingerprint"))
    )
    buckets = entries.groupBy("bucket").agg(index_entries_first.alias("entries"))
    candidates = buckets.filter("size(entries) > 1 AND NOT entries[0].visitor").select(
        "entries"
    )
    return candidates.mapInArrow(
        lambda batches: (_verify_buckets(batch[0], max_distance) for batch in batches),
        "id_a long, id_b long",
    )


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through their Hamming midpoints, at a fixed cost per fingerprint.

    A group holds only fingerprints within half the distance of its midpoint, which bounds its size.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    neighbours = fingerprints.select(
        "fingerprint",
        F.explode(
            _long_array_literal(_bit_flip_masks(range(BITS), outer_radius))
        ).alias("flip"),
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    links = neighbours.select(
        F.col("fingerprint").alias("id_a"), representative.alias("id_b")
    )
    return links.filter("id_a != id_b")


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    layout: Sequence[BitPartition] | None = None,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``max_distance``.

    Links have columns ``id_a`` and ``id_b``. ``fingerprints`` must be a materialised DataFrame of
    distinct ``fingerprint`` values. No task collects a bucket of more than ``hot_bucket_threshold``
    entries: those are linked through midpoints, which is also exact.
    """
    entries = _build_bucket_entries(
        fingerprints, layout or plan_partitions(fingerprints, max_distance)
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("crowd"))
    hot_buckets = store(bucket_sizes.filter(F.col("crowd") > hot_bucket_threshold))
    if hot_buckets.isEmpty():
        return _verified_links(entries, max_distance)
    entries = salted_join(entries, hot_buckets, ["bucket"], "left")
    hot_fingerprints = (
        entries.filter("crowd IS NOT NULL").select("fingerprint").distinct()
    )
    verified = _verified_links(entries.filter("crowd IS NULL"), max_distance)
    return verified.unionByName(_midpoint_links(hot_fingerprints, max_distance))
