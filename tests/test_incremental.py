"""Test incremental tables and streams for failure recovery, idempotency and out-of-order data."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import extraction, history, indicators, streams
from shelfprice.plans.inputs import Inputs
from shelfprice.schemas import INPUT_SCHEMAS
from shelfprice.sources import batch_tables
from shelfprice.sources.batch_tables import AppendTable, KeyedTable
from shelfprice.sources.loads import LOAD_ROWS_SETTING, ArchiveColumns, IngestionTracker
from shelfprice.sources.outputs import Outputs
from shelfprice.streaming import captures, deliveries, listings
from shelfprice.streaming.jobs import BATCH_BYTES_SETTING, read_stream
from tests.conftest import changed_settings
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.tables import (
    DATED_HEADER,
    USD_INDICATOR,
    NOON,
    make_capture,
    make_delivery,
    make_listing,
    make_rate_response,
    sql_rows,
    read_table_rows,
    write_multi_file_tables,
    write_tables,
)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def feed(spark, job, table_name, rows):
    """Append a batch to the job's streaming source and run the job from its checkpoint."""
    inbox_dir = job.outputs.path("inbox")
    if isinstance(rows, list):
        rows = spark.createDataFrame(rows, INPUT_SCHEMAS[table_name])
    rows.write.mode("append").parquet(inbox_dir)
    job.drain(read_stream(spark, table_name, inbox_dir))


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, n int")

    outputs = Outputs(spark, tmp_path)
    table = KeyedTable(outputs, "t", "key string, n int", ["key"], folders_per_merge=2)
    assert_rows(table.read(), [])
    table.upsert("one", make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        "two", make_df(("a", 6), (None, 7)), replacing=make_df(("a", 0), ("b", 0))
    )
    table.upsert("one", make_df(("a", 99)))
    assert_rows(table.read(), [("a", 6), (None, 7), ("c", 5)])

    table.upsert("three", make_df(("b", 8)))
    table.upsert("four", make_df(("c", 9)))
    assert_rows(table.read(), [("a", 6), (None, 7), ("b", 8), ("c", 9)])
    batch_labels = {
        Path(file).parent.name.partition("-")[2] for file in table.read().inputFiles()
    }
    assert batch_labels == {"merge_of_2", "three", "four"}

    # A tombstone must survive compaction of its batch while an older batch still contains the row.
    table.upsert("five", make_df(), replacing=make_df(("a", 0)))
    table.upsert("six", make_df(("d", 1)))
    table.upsert("seven", make_df(("d", 2)))
    reopened_table = KeyedTable(outputs, "t", "key string, n int", ["key"])
    assert_rows(reopened_table.read(), [(None, 7), ("b", 8), ("c", 9), ("d", 2)])


def test_append_table_compaction_deletes_only_current_run_directories(spark, tmp_path):
    def open_table():
        return AppendTable(
            Outputs(spark, tmp_path), "t", "id bigint", folders_per_merge=3
        )

    open_table().append("0", spark.range(1))
    table = open_table()
    for batch_id in range(1, 11):
        table.append(str(batch_id), spark.range(batch_id, batch_id + 1))
    assert_rows(open_table().read(), [(batch_id,) for batch_id in range(11)])
    batch_labels = [
        batch_dir.name.partition("-")[2] for batch_dir in sorted(tmp_path.glob("t/0*"))
    ]
    assert batch_labels == ["0", "9", "merge_of_3", "10"]


def test_point_lookup_avoids_full_table_scan(spark, tmp_path):
    table = AppendTable(Outputs(spark, tmp_path), "t", "id bigint", ["id"])
    table.append("history", spark.range(1_000_000))
    pruned_df = table.read(near=spark.range(77, 78))
    assert (77,) in pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(Outputs(spark, tmp_path), "t", "id bigint")
    table.append("one", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append("two", spark.range(100).filter(1 / (F.col("id") - 99) < 0))
    assert_rows(table.read(), [(0,), (1,)])
    for retry_df in (spark.range(2, 3), spark.range(9)):
        assert_rows(table.append("two", retry_df), [(2,)])


def test_loads_respect_row_limit_and_ingest_each_row_once(spark, tmp_path):
    def ingest(ids):
        loads = {}
        tracker = IngestionTracker(
            Outputs(spark, tmp_path), "job", ArchiveColumns("id", "id")
        )
        archive_df = spark.createDataFrame([(n,) for n in ids], "id bigint")
        tracker.take(
            archive_df,
            1,
            lambda load: loads.update({load.label: sorted(load.rows.collect())}),
        )
        return {label: [row.id for row in rows] for label, rows in loads.items()}

    ids = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    with changed_settings(spark, {LOAD_ROWS_SETTING: "2"}):
        assert ingest(ids) == {"load_0": ids[:2], "load_1": ids[2:4], "load_2": ids[4:]}
        assert ingest([*ids, 3, 5]) == {"load_3": [3]}
        assert ingest([*ids, 3]) == {}


def test_micro_batch_size_is_bounded_regardless_of_backlog(spark, tmp_path):
    listings_df = spark.createDataFrame(
        [make_listing(n) for n in range(3)], INPUT_SCHEMAS["raw_listings"]
    )
    job = listings.WeeklySummary(Outputs(spark, tmp_path))
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        feed(spark, job, "raw_listings", listings_df.repartitionByRange(3, "row_seq"))
    assert len(job.weeks.labels()) == 3
    assert_rows(job.result().select("listings"), [(3,)])


@pytest.mark.parametrize(
    ("job", "failing_commit"),
    [
        (history.upsert_current_prices, 2),
        (streams.stream_clean_listings, 2),
        (history.price_history_intervals, 2),
        (indicators.upsert_indicator_values, 2),
        (streams.stream_extract_listings, 4),
        (streams.stream_source_health, 4),
        (streams.stream_crawl_sessions, 4),
        (streams.stream_csv_ingest, 5),
        (streams.stream_weekly_summary, 4),
        (streams.stream_price_drop_alerts, 2),
        (streams.stream_usd_listings, 5),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_commit_failures_and_rewritten_archives_do_not_change_result(
    spark, awkward_dir, tmp_path, monkeypatch, job, failing_commit
):
    expected = collect_rows(job(spark, awkward_dir))
    six_file_dir, three_file_dir = (
        write_multi_file_tables(tmp_path / str(n), awkward_dir, n) for n in (6, 3)
    )
    create_marker = batch_tables.create_marker
    commits = []

    def fail_before_then_after_commit(session, path):
        if "_intake/" in path:
            return create_marker(session, path)
        commits.append(path)
        if len(commits) != failing_commit:
            create_marker(session, path)
        if len(commits) in (failing_commit, failing_commit + 1):
            raise OSError("stopped on purpose")

    monkeypatch.setattr(batch_tables, "create_marker", fail_before_then_after_commit)
    for archive_dir in (six_file_dir, three_file_dir):
        with pytest.raises(Exception, match="stopped on purpose"):
            job(spark, archive_dir, tmp_path)
    assert_rows(job(spark, three_file_dir, tmp_path), expected)
    assert_rows(job(spark, awkward_dir, tmp_path), expected)
    assert (
        len(commits) == len(set(commits)) + 1
    ), "only the uncommitted batch is written again"


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (captures.SourceHealth, "page_captures", "stream_source_health"),
        (captures.CrawlSessions, "page_captures", "stream_crawl_sessions"),
        (listings.CleanListings, "raw_listings", "stream_clean_listings"),
        (listings.PriceDropAlerts, "raw_listings", "stream_price_drop_alerts"),
    ],
)
def test_streams_handle_out_of_order_rows(
    spark, awkward_dir, tmp_path, job_type, table, statement
):
    rows = read_table_rows(awkward_dir, table)
    for offset in range(3):
        job = job_type(Outputs(spark, tmp_path))
        feed(spark, job, table, rows[offset::3])
    assert_rows(job.result(), sql_rows(awkward_dir, statement))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_weekly_summary,
        history.upsert_current_prices,
        history.daily_prices,
    ],
)
def test_rerun_ingests_new_archive_rows(spark, awkward_dir, tmp_path, job):
    rows = read_table_rows(awkward_dir, "raw_listings")
    partial_dir = write_tables(tmp_path / "half", raw_listings=rows[::2])
    job(spark, partial_dir, tmp_path)
    assert_rows(job(spark, awkward_dir, tmp_path), sql_rows(awkward_dir, job.__name__))


def test_multi_file_archive_is_batched_and_staging_files_are_removed(
    spark, awkward_dir, tmp_path
):
    archive_dir = write_multi_file_tables(tmp_path / "archive", awkward_dir, 5)
    result_df = streams.stream_clean_listings(spark, archive_dir, tmp_path / "out")
    assert_rows(result_df, sql_rows(awkward_dir, "stream_clean_listings"))
    assert len(list(tmp_path.glob("out/live_clean_listings/*-batch_*"))) == 3
    assert not list(tmp_path.glob("out/*_inbox/**/*.parquet"))


def test_streaming_extraction_matches_batch_job(spark, awkward_dir, tmp_path):
    job = captures.ExtractListings(
        Outputs(spark, tmp_path), Inputs(spark, awkward_dir).catalog()
    )
    rows = read_table_rows(awkward_dir, "page_captures")
    for batch in (rows[::2], rows):
        feed(spark, job, "page_captures", batch)
    assert_rows(
        job.result(), collect_rows(extraction.extract_listings(spark, awkward_dir))
    )

    failures = group_rows(collect_rows(job.failures.read()), "capture_id")
    for scan in sql_rows(awkward_dir, "page_scan"):
        recorded_outcomes = [row["outcome"] for row in failures[scan["capture_id"]]]
        assert recorded_outcomes == (
            [] if scan["outcome"] == "ok" else [scan["outcome"]]
        )


def test_late_capture_merges_two_sessions(spark, tmp_path):
    def make_capture_at(minute):
        return make_capture(
            minute, "https://a.example/", fetched_at=NOON + timedelta(minutes=minute)
        )

    job = captures.CrawlSessions(Outputs(spark, tmp_path))
    feed(
        spark,
        job,
        "page_captures",
        [make_capture_at(0), make_capture_at(30), make_capture_at(80)],
    )
    assert job.result().count() == 3
    feed(spark, job, "page_captures", [make_capture_at(55), make_capture_at(30)])
    expected = [(NOON, 1), (NOON + timedelta(minutes=30), 3)]
    assert_rows(job.result().select("started_at", "captures"), expected)


def test_late_price_retracts_alert(spark, tmp_path):
    def make_listing_on(day, price):
        return make_listing(day, price=price, fecha_extraccion=f"2026-05-0{day}")

    job = listings.PriceDropAlerts(Outputs(spark, tmp_path))
    feed(
        spark,
        job,
        "raw_listings",
        [make_listing_on(1, 10000), make_listing_on(3, 8000)],
    )
    assert_rows(
        job.result().select("price_day", "drop_share"), [(date(2026, 5, 3), 0.2)]
    )
    feed(spark, job, "raw_listings", [make_listing_on(2, 9000)])
    assert_rows(job.result(), [])


def test_rows_past_allowed_lateness_go_to_late_listings_table(spark, tmp_path):
    cutoff = NOON + timedelta(days=7, hours=12)
    before_cutoff = cutoff - timedelta(microseconds=1)
    rows = [make_listing(1, loaded_at=before_cutoff), make_listing(2, loaded_at=cutoff)]
    job = listings.WeeklySummary(Outputs(spark, tmp_path))
    feed(spark, job, "raw_listings", rows)
    assert_rows(job.late_listings.read().select("row_seq"), [(2,)])
    assert_rows(job.result(), [("tienda a", date(2026, 5, 18), 1, 1, 5000, 5000, 5000)])


def test_late_exchange_rate_reprices_listings(spark, tmp_path):
    def backfill(subdir, *responses):
        rows = [
            make_listing(n, price=6000, loaded_at=NOON + timedelta(hours=n))
            for n in (1, 2)
        ]
        tables = {
            "indicator_catalog": [USD_INDICATOR],
            "indicator_responses": list(responses),
        }
        data_dir = write_tables(tmp_path / subdir, raw_listings=rows, **tables)
        return streams.stream_usd_listings(spark, data_dir, tmp_path).select(
            "row_seq", "price_usd"
        )

    first_response = make_rate_response(1, {"2026-05-20": 500})
    late_response = make_rate_response(
        2, {"2026-05-21": 600}, fetched_at=NOON + timedelta(hours=2)
    )
    assert_rows(backfill("before", first_response), [(1, 12), (2, 12)])
    assert_rows(backfill("after", first_response, late_response), [(1, 12), (2, 10)])


def test_streaming_csv_ingest_quarantines_invalid_input_once(spark, tmp_path):
    valid_line = "2026-05-21,A,tinto,Uno,100,,750"
    overlong_line = "2026-05-21,A,tinto,Dos,100,,750,extra"
    lines = [DATED_HEADER, valid_line, overlong_line, '"cut']
    files = [make_delivery(1, *lines), make_delivery(2, "producto"), make_delivery(3)]
    job = deliveries.CsvIngest(Outputs(spark, tmp_path))
    feed(spark, job, "listing_files", files)
    feed(
        spark,
        job,
        "listing_files",
        [file | {"file_id": file["file_id"] + 10} for file in files],
    )
    rejected_df = job.refused.read().select("file_id", "verdict")
    assert_rows(rejected_df, [(2, "missing_columns"), (3, "empty")])
    assert_rows(
        job.broken.read(),
        [(1, 2, "overlong", overlong_line), (1, 3, "unclosed", '"cut')],
    )
    assert_rows(job.result(), [("a", 1, 1, 1)])


STORED_LISTINGS = [
    make_listing(5),
    make_listing(6, "Vino Dos"),
    make_listing(7, fecha_extraccion="2026-05-22"),
]
# Has the earliest load time and sorts first in the archive, so only its ID identifies it as new.
LATE_LISTING = make_listing(1, price=4000, loaded_at=NOON - timedelta(3))


def test_incremental_load_rewrites_only_affected_partitions(spark, tmp_path):
    out_dir = tmp_path / "out"
    history.daily_prices(
        spark, write_tables(tmp_path / "a", raw_listings=STORED_LISTINGS), out_dir
    )
    original_mtimes = get_file_mtimes(out_dir / "daily_prices" / "price_day=2026-05-22")
    updated_dir = write_tables(
        tmp_path / "b",
        raw_listings=[*STORED_LISTINGS, LATE_LISTING, make_listing(9, "Vino Dos", 1)],
    )
    merged_df = history.daily_prices(spark, updated_dir, out_dir)
    assert_rows(merged_df.select("row_seq", "price"), [(1, 4000), (6, 5000), (7, 5000)])
    assert (
        original_mtimes
        == get_file_mtimes(out_dir / "daily_prices" / "price_day=2026-05-22")
        != {}
    )


def test_retry_after_failed_partition_overwrite_preserves_existing_rows(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    write_by_day = Outputs.write_by_day
    history.daily_prices(
        spark, write_tables(tmp_path / "a", raw_listings=STORED_LISTINGS), out_dir
    )
    updated_dir = write_tables(
        tmp_path / "b", raw_listings=[*STORED_LISTINGS, LATE_LISTING]
    )

    def fail_after_partial_write(outputs, name, df, day):
        write_by_day(outputs, name, df.filter("row_seq = 1"), day)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(Outputs, "write_by_day", fail_after_partial_write)
        history.daily_prices(spark, updated_dir, out_dir)
    assert_rows(
        history.daily_prices(spark, updated_dir, out_dir).select("row_seq"),
        [(1,), (6,), (7,)],
    )


def test_late_row_rewrites_only_the_interval_it_splits(spark, tmp_path):
    for subdir, rows, expected_count in [
        ("a", STORED_LISTINGS, 2),
        ("b", [*STORED_LISTINGS, LATE_LISTING], 4),
    ]:
        data_dir = write_tables(tmp_path / subdir, raw_listings=rows)
        intervals_df = history.price_history_intervals(spark, data_dir, tmp_path)
        assert (
            spark.read.parquet(f"{tmp_path}/price_intervals/0*").count()
            == expected_count
        )
    assert_rows(
        intervals_df.filter("product = 'vino uno'").select("price"), [(4000,), (5000,)]
    )


def test_corrections_preserve_other_partitions_and_override_late_listings(
    spark, tmp_path
):
    def merge(subdir, rows, files):
        data_dir = write_tables(
            tmp_path / subdir, raw_listings=rows, listing_files=files
        )
        merged_df = history.merge_csv_corrections(spark, data_dir, tmp_path)
        return merged_df.filter("price_day = '2026-05-21'").select(
            "price", "merge_action"
        )

    files = [
        make_delivery(1, DATED_HEADER, "2026-05-21,Tienda A,tinto,Vino Uno,4000,,750")
    ]
    merge("a", STORED_LISTINGS, [])
    original_mtimes = get_file_mtimes(
        tmp_path / "corrected_prices" / "price_day=2026-05-22"
    )
    assert_rows(merge("b", STORED_LISTINGS, files), [(4000, "updated"), (5000, "kept")])
    assert_rows(
        merge("c", [*STORED_LISTINGS, LATE_LISTING], files),
        [(4000, "confirmed"), (5000, "kept")],
    )
    assert (
        original_mtimes
        == get_file_mtimes(tmp_path / "corrected_prices" / "price_day=2026-05-22")
        != {}
    )


@pytest.mark.parametrize(
    "job",
    [
        history.daily_prices,
        history.merge_csv_corrections,
        history.upsert_current_prices,
        history.price_history_intervals,
        indicators.upsert_indicator_values,
    ],
)
def test_rerun_on_unchanged_archive_writes_nothing(spark, tmp_path, job):
    rates = [make_rate_response(1, {"2026-05-20": 500})]
    tables = {
        "raw_listings": STORED_LISTINGS,
        "indicator_catalog": [USD_INDICATOR],
        "indicator_responses": rates,
    }
    data_dir = write_tables(tmp_path, **tables)
    out_dir = tmp_path / "out"
    first_run_rows = collect_rows(job(spark, data_dir, out_dir))
    original_mtimes = get_file_mtimes(out_dir)
    assert_rows(job(spark, data_dir, out_dir), first_run_rows)
    assert first_run_rows and get_file_mtimes(out_dir) == original_mtimes
