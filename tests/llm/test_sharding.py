"""Tests for jump consistent hashing and shard writing."""

import zlib

import numpy as np
import pytest
import xxhash

from shelfprice.llm import jobs
from shelfprice.llm.sharding import (
    jump_hash,
    get_reassigned_rows,
    read_shards,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows, write_documents
from tests.support.compare import assert_rows, group_rows, collect_rows


def reference_jump_hash(key: int, buckets: int) -> int:
    bucket, jump = -1, 0
    while jump < buckets:
        bucket = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def reference_shard(doc_id: int | None, num_shards: int) -> int:
    key = 42 if doc_id is None else xxhash.xxh64(str(doc_id).encode(), 42).intdigest()
    return reference_jump_hash(key, num_shards)


@pytest.mark.parametrize("buckets", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(buckets):
    keys = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    assert jump_hash(keys, buckets).tolist() == [
        reference_jump_hash(key, buckets) for key in keys.tolist()
    ]


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    reassigned = collect_rows(
        get_reassigned_rows(spark.range(17_000).toDF("doc_id"), 16, 17)
    )
    assert {row["new_shard"] for row in reassigned} == {16}
    assert 880 < len(reassigned) < 1120 and len(group_rows(reassigned, "shard")) == 16


def test_job_assigns_contiguous_slots_to_all_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), *((n, f"text {n % 7}") for n in range(100, 300))]
    result_df = jobs.shard_documents(spark, write_documents(tmp_path, rows))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            *(reference_shard(doc_id, n) for n in (16, 17)),
        )
        for doc_id, text in encoded
    ]
    assert_rows(result_df.drop("slot"), expected)
    for shard_rows in group_rows(collect_rows(result_df), "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_slots_are_independent_of_partitioning_and_hot_key_is_split(
    spark, tmp_path, as_if_large
):
    docs_df = documents(
        spark, [*make_edge_case_rows(), *((77, f"copy {n % 40}") for n in range(200))]
    )
    write_shards(docs_df, f"{tmp_path}/one", 3)
    write_shards(docs_df.repartition(5), f"{tmp_path}/other", 3)
    baseline_df, repartitioned_df = (
        read_shards(spark, f"{tmp_path}/{name}") for name in ("one", "other")
    )
    assert_rows(baseline_df, collect_rows(repartitioned_df))
    assert_rows(baseline_df.drop("shard", "slot"), collect_rows(docs_df))
    assert (
        len(list(tmp_path.glob(f"one/rows/shard={reference_shard(77, 3)}/*.parquet")))
        >= 3
    )


def test_preserves_columns_with_duplicate_names(spark, tmp_path):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "1 AS x", "2 AS X", "3 AS x_", "4 AS x"
    )
    write_shards(docs_df, str(tmp_path), 1)
    stored_df = read_shards(spark, str(tmp_path))
    assert stored_df.columns == ["doc_id", "x", "X__", "x_", "x___", "shard", "slot"]
    assert_rows(stored_df, [(0, 1, 2, 3, 4, 0, 0)])


def test_write_shards_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path), 4)
    assert (
        read_shards(spark, str(tmp_path)).select("doc_id", "shard", "slot").collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_shards(documents(spark, []), str(tmp_path), 4)
