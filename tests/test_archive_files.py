"""Test that incremental ingestion reads only new or modified archive files and misses no rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfprice.sources.loads import ArchiveColumns, IngestionTracker
from shelfprice.sources.outputs import Outputs
from tests.support.compare import collect_rows
from tests.support.spoiling import spoilt_rows


def write_archive_file(tmp_path, name, ids):
    file = tmp_path / "archive" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), file)


def ingest_archive(spark, tmp_path, fewest=1):
    tracker = IngestionTracker(
        Outputs(spark, tmp_path / "out"), "job", ArchiveColumns("id", "id")
    )
    return tracker.follow(
        f"{tmp_path}/archive", fewest, lambda load: collect_rows(load.rows)
    )


def sorted_ids(loads):
    return sorted(row["id"] for rows in loads for row in rows)


@pytest.mark.parametrize("history", [10_000, 100_000])
def test_skips_previously_ingested_files_and_ids(spark, tmp_path, history):
    write_archive_file(tmp_path, "old.parquet", range(history))
    assert sorted_ids(ingest_archive(spark, tmp_path)) == list(range(history))
    new_ids = range(history, history + 10_000)
    old_files = [
        tmp_path / "archive/old.parquet",
        *tmp_path.glob("out/job_intake/0*/*.parquet"),
    ]
    assert len(old_files) > 1
    with spoilt_rows(old_files):
        write_archive_file(tmp_path, "new.parquet", new_ids)
        assert sorted_ids(ingest_archive(spark, tmp_path)) == list(new_ids)
        assert list(ingest_archive(spark, tmp_path)) == []


def test_ingests_new_rows_once_from_rewritten_files_and_special_character_paths(
    spark, tmp_path
):
    write_archive_file(tmp_path, "day=1/kept.parquet", [1, 9])
    write_archive_file(tmp_path, "day=2/rewritten.parquet", [2, 8])
    assert sorted_ids(ingest_archive(spark, tmp_path)) == [1, 2, 8, 9]
    write_archive_file(tmp_path, "day=2/rewritten.parquet", [2, 5, 8])
    write_archive_file(tmp_path, "day=3/[late] {ñ} 100%+*.parquet", [9, -4])
    (rows,) = ingest_archive(spark, tmp_path)
    assert sorted((row["id"], row["day"]) for row in rows) == [(-4, 3), (5, 2)]


def test_file_is_not_marked_ingested_until_its_last_load_completes(spark, tmp_path):
    write_archive_file(tmp_path, "one.parquet", range(4))
    assert sorted_ids([next(ingest_archive(spark, tmp_path, fewest=2))]) == [0, 1]
    assert sorted_ids(ingest_archive(spark, tmp_path)) == [2, 3]
