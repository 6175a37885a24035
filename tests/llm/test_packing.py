"""Tests for document splitting, genetic bin packing and sequence assembly."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from shelfprice.llm import jobs, packing
from shelfprice.llm.chunks import resolve_tokenizer_path
from shelfprice.llm.grouping import Island
from shelfprice.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.support import documents, reference_token_ids, make_edge_case_rows
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.tables import read_table_rows

# Each triplet fills a bin of capacity 100 exactly, but best-fit decreasing pairs the longest items.
TRIPLETS = np.array([44, 29, 27, 40, 32, 28, 42, 31, 27] * 4)


def validate_and_count_sequences(rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = group_rows(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    for pieces in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def test_job_packs_all_pieces_with_near_optimal_sequence_count(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    encoded = reference_token_ids(jobs.WORD_VOCABULARY, (doc["text"] for doc in docs))
    expected = [
        (doc["doc_id"], start // 2048, start, len(piece), zlib.crc32(piece))
        for doc, ids in zip(docs, encoded)
        for start in range(0, len(ids) + 1, 2048)
        for piece in [np.array([*ids, 0][start : start + 2048], "<u4")]
    ]
    rows = collect_rows(jobs.packing_plan(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= sum(row["length"] for row in rows) // 2048 + 2
    )


def test_offspring_are_valid_packings_and_evolution_beats_best_fit():
    island = Island(TRIPLETS, 100, np.random.default_rng(0))
    initial_population = island.founders(4)
    for child in (
        island.crossover(initial_population[0], initial_population[1]),
        island.mutate(initial_population[0]),
    ):
        loads = np.bincount(child, TRIPLETS)
        assert len(child) == len(TRIPLETS) and 0 < loads.min() and loads.max() <= 100
    best = island.evolve(initial_population, 4, 400)[0]
    assert island.cost(best)[0] < island.cost(initial_population[0])[0] == 14


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count using dynamic programming over subsets.

    For each subset, minimise the number of bins and then the load of the last bin.
    """
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = []
        for i in (i for i in range(len(lengths)) if subset >> i & 1):
            (bins, load), length = best[subset ^ 1 << i], lengths[i]
            candidates.append(
                (bins, load + length)
                if load + length <= capacity
                else (bins + 1, length)
            )
        best.append(min(candidates))
    return best[-1][0]


def test_small_pools_reach_optimal_bin_count():
    rng, improved_count = np.random.default_rng(0), 0
    for lengths in rng.integers(15, 56, (150, 11)):
        island = Island(lengths, 100, rng)
        initial_population = island.founders(4)
        optimum = optimal_bin_count(lengths.tolist(), 100)
        assert island.cost(island.evolve(initial_population, 4, 400)[0])[0] == optimum
        improved_count += island.cost(initial_population[0])[0] > optimum
    assert improved_count > 10


def test_search_closes_most_of_best_fit_optimality_gap_on_full_size_pool():
    rng = np.random.default_rng(0)
    optimum = SearchConfig().pool_pieces // 3
    config = SearchConfig()
    long = rng.integers(780, 1004, optimum)
    short = rng.integers(513, (2048 - long) // 2 + 1)
    island = Island(rng.permutation([*long, *short, *(2048 - long - short)]), 2048, rng)
    initial_population = island.founders(config.population)
    best = island.evolve(initial_population, config.population, config.patience)[0]
    assert (
        5 * (island.cost(best)[0] - optimum)
        < island.cost(initial_population[0])[0] - optimum
    )


def test_island_search_improves_every_pool_and_is_deterministic(spark, as_if_large):
    rows = [(n, 0, length) for n, length in enumerate(TRIPLETS.tolist() * 2)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    config = SearchConfig(pool_pieces=len(TRIPLETS))
    packed_rows = collect_rows(pack_pieces(pieces_df, 100, config))
    assert (
        len(packed_rows) == len(rows)
        and validate_and_count_sequences(packed_rows, 100) == 24
    )
    assert_rows(pack_pieces(pieces_df.repartition(3), 100, config), packed_rows)


def test_migration_copies_only_elites_to_next_island(spark):
    rows = [(0, True, "a"), (0, False, "b"), (2, True, "c")]
    packings_df = spark.createDataFrame(rows, "island int, elite boolean, bins string")
    migrated_df = packing._migrate(packings_df, 3).select("bins", "island")
    assert_rows(migrated_df, [("a", 0), ("a", 1), ("b", 0), ("c", 2), ("c", 0)])


def test_sequences_preserve_all_tokens_from_edge_case_rows(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    pieces_df = tokenize_into_pieces(
        documents(spark, make_edge_case_rows()),
        tokenizer_path,
        end_id=0,
        sequence_tokens=64,
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "1 AS key", "2 AS row", "3 AS rank", "4 AS offset"
    )
    packed_df = pack_pieces(conflicting_df, 64).checkpoint()
    rows = collect_rows(packed_df)
    validate_and_count_sequences(rows, 64)

    encoded = reference_token_ids(
        jobs.WORD_VOCABULARY, (text for _, text in make_edge_case_rows())
    )
    expected = [
        (doc_id, start, np.array([*ids, 0][start : start + 64], "<u4").tobytes(), 1)
        for (doc_id, _), ids in zip(make_edge_case_rows(), encoded)
        for start in range(0, len(ids) + 1, 64)
    ]
    assert_rows(packed_df.select("doc_id", "start", "token_bytes", "key"), expected)
    sequences = {
        row["sequence_id"]: row["token_bytes"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    for row in rows:
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(
            row["token_bytes"]
        )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(jobs.checksummed_pieces(documents(spark, []))).collect() == []
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
