"""Test that scratch tables are deleted after their last use, so long runs do not fill the disk."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from shelfprice.plans import history, streams
from shelfprice.sources.storage import (
    iterate,
    materialize,
    scratch_scope,
    get_shared_folder,
    store,
    write_single_file,
)
from tests.support.tables import (
    DATED_HEADER,
    make_capture,
    make_delivery,
    make_listing,
    write_tables,
)


def list_shared_files(spark) -> set[Path]:
    dir_uris = [get_shared_folder(spark), spark.sparkContext.getCheckpointDir()]
    return {
        file for uri in dir_uris for file in Path(urlsplit(uri).path).rglob("part-*")
    }


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_tables():
        df = spark.range(3)
        return [store(df), materialize(df), iterate(df, store, until=lambda _: True)]

    existing_tables = create_scratch_tables()
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        other_thread_tables = pool.submit(create_scratch_tables).result()
        unscoped_files = list_shared_files(spark)
        outer_scope_tables = create_scratch_tables()
        files_before_inner_scope = list_shared_files(spark)
        with pytest.raises(OSError, match="on purpose"), scratch_scope(spark):
            create_scratch_tables()
            assert list_shared_files(spark) - files_before_inner_scope
            raise OSError("stopped on purpose")
        assert list_shared_files(spark) <= files_before_inner_scope
        assert [df.count() for df in outer_scope_tables] == [3] * 3
    assert list_shared_files(spark) <= unscoped_files
    assert [df.count() for df in existing_tables + other_thread_tables] == [3] * 6


@pytest.mark.parametrize(
    "job", [streams.stream_crawl_sessions, history.merge_csv_corrections]
)
def test_jobs_clean_up_scratch_files(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        page_captures=[make_capture(1, "https://a.example/")],
        raw_listings=[make_listing(1)],
        listing_files=[
            make_delivery(
                1, DATED_HEADER, "2026-05-21,Tienda A,tinto,Vino Uno,4000,,750"
            )
        ],
    )
    files_before = list_shared_files(spark)
    assert job(spark, data_dir, tmp_path / "out").collect()
    assert list_shared_files(spark) <= files_before


def test_write_single_file_deletes_parts_after_concatenation(spark, tmp_path):
    files_before = list_shared_files(spark)
    lines_df = spark.range(3).selectExpr("CAST(id AS string)")
    write_single_file(spark, b"id\n", lines_df.write.text, f"{tmp_path}/joined.csv")
    assert (tmp_path / "joined.csv").read_text() == "id\n0\n1\n2\n"
    assert list_shared_files(spark) <= files_before
