"""Test that micro-batch cost scales with batch size and is independent of history size."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfprice.schemas import INPUT_SCHEMAS
from shelfprice.sources.outputs import Outputs
from shelfprice.streaming import captures, listings, state
from shelfprice.streaming.jobs import read_stream
from tests.support.compare import assert_rows
from tests.support.tables import make_capture, make_catalog_entry, make_listing

NUM_KEYS = 10_000
URL = "https://a.example/"


def replicate_row(spark, table, row, ids):
    df = spark.createDataFrame([row], INPUT_SCHEMAS[table])
    return df.withColumn(
        "n", F.explode(F.sequence(F.lit(ids[0]).cast("long"), F.lit(ids[-1])))
    )


def count_state_operations(spark, job, table, history_df, batch_df) -> tuple[int, int]:
    """Count state store lookups and updates for ``batch_df`` after processing ``history_df``.

    Existing table files are deliberately corrupted during the batch, so reading them would fail.
    """
    input_dir = job.outputs.path("inbox")
    output_dir = Path(job.outputs.folder)
    for df in (history_df, batch_df):
        originals = {
            file: file.read_bytes() for file in output_dir.glob("*/0*/*.parquet")
        }
        for file in originals:
            file.write_bytes(b"spoilt")
        df.drop("n").write.mode("append").parquet(input_dir)
        query = job.start(read_stream(spark, table, input_dir), availableNow=True)
        query.awaitTermination()
    assert originals
    for file, content in originals.items():
        file.write_bytes(content)
    (operator,) = query.lastProgress.stateOperators
    return operator.customMetrics["rocksdbGetCount"], operator.numRowsUpdated


def test_extraction_deduplicates_without_reading_history(spark, tmp_path):
    def make_captures_df(ids):
        page = make_capture(0, URL, "<p>Vino Uno</p><p>₡5.000</p>")
        return replicate_row(spark, "page_captures", page, ids).withColumn(
            "capture_id", F.col("n")
        )

    catalog_df = spark.createDataFrame(
        [make_catalog_entry(1, "A", ("t", URL))], INPUT_SCHEMAS["retailer_catalog"]
    )
    op_counts = set()
    for history_size in (NUM_KEYS // 2, 5 * NUM_KEYS):
        job = captures.ExtractListings(
            Outputs(spark, tmp_path / str(history_size)), catalog_df
        )
        batch_df = make_captures_df(range(-NUM_KEYS // 2, NUM_KEYS // 2))
        op_counts.add(
            count_state_operations(
                spark,
                job,
                "page_captures",
                make_captures_df(range(history_size)),
                batch_df,
            )
        )
        assert job.result().count() == history_size + NUM_KEYS // 2
    ((lookups, updates),) = op_counts
    assert lookups <= 2 * NUM_KEYS and updates == NUM_KEYS // 2


@pytest.mark.parametrize("items", [500, pytest.param(NUM_KEYS, marks=pytest.mark.slow)])
def test_alerts_update_only_days_affected_by_late_batch(spark, tmp_path, items):
    def make_prices_df(days, base_price):
        ids = range(days.start * items, days.stop * items)
        df = replicate_row(spark, "raw_listings", make_listing(0), ids)
        day = F.floor(F.col("n") / items).cast("int")
        return df.withColumns(
            {
                "row_seq": F.col("n"),
                "producto": F.format_string("Vino %d", F.pmod("n", F.lit(items))),
                "fecha_extraccion": F.date_add(F.lit("2026-01-01"), day).cast("string"),
                "precio_lista_crc": (base_price + day).cast("string"),
            }
        )

    op_counts = set()
    for days in (2, 20):
        job = listings.PriceDropAlerts(Outputs(spark, tmp_path / str(days)))
        history_df = make_prices_df(range(days), 5000)
        late_df = make_prices_df(range(-400, -399), 9000)
        op_counts.add(
            count_state_operations(spark, job, "raw_listings", history_df, late_df)
        )
        assert_rows(
            job.result().groupBy("previous_price", "price").count(),
            [(8600, 5000, items)],
        )
        written_df = spark.read.parquet(job.outputs.path(f"{job.name}/*-batch_1"))
        assert written_df.count() == 3 * items
    ((lookups, updates),) = op_counts
    assert lookups <= 3 * items and updates == items


def make_daily_attempts(df):
    """Build fetch attempts from ``url``, ``day`` (days since the Unix epoch) and ``failed``."""
    return df.withColumns(
        {
            "capture_id": F.xxhash64("url", "day"),
            "site": F.lit(""),
            "captured_on": F.date_from_unix_date("day"),
            "fetched_at": F.timestamp_seconds(F.col("day") * 86_400),
        }
    )


def test_source_health_handles_late_attempts_without_reading_history(spark, tmp_path):
    def make_attempts_df(days, failed):
        url = F.format_string(f"{URL}%d", "id")
        day = F.explode(F.lit(list(days)))
        df = spark.range(NUM_KEYS).select(url, day, F.lit(failed))
        return make_daily_attempts(df.toDF("url", "day", "failed"))

    for days in (8, 80):
        job = captures.SourceHealth(
            Outputs(spark, tmp_path / str(days)), tail_attempts=4
        )
        late_day = days - 3
        job.store(
            make_attempts_df(set(range(days)) - {late_day}, failed=True), "history"
        )
        history_files = list(Path(job.outputs.folder).glob("*_attempts/0*/*.parquet"))
        assert history_files
        for file in history_files:
            # Deliberately corrupt the file so that any read fails.
            file.write_bytes(b"spoilt")
        job.store(make_attempts_df([late_day], failed=False), "late")

        result_df = job.result().drop("url")
        expected = (
            days,
            days - 1,
            2,
            late_day,
            date(1970, 1, 1) + timedelta(late_day),
            NUM_KEYS,
        )
        assert_rows(result_df.groupBy(result_df.columns).count(), [expected])
        assert (
            spark.read.parquet(job.outputs.path(f"{job.name}_tails/0*")).count()
            == 10 * NUM_KEYS
        )


def test_source_health_is_exact_for_late_attempts_within_and_beyond_tail(
    spark, tmp_path
):
    rng = random.Random(0)
    batches = [[], [], []]
    expected = []
    for index in range(60):
        url, outcomes = f"{URL}{index}", "".join(rng.choices("xx.", k=12))
        for day, outcome in enumerate(outcomes):
            arrival_day = day + rng.randint(0, index % 12)
            batches[min(arrival_day // 6, 2)].append((url, day, outcome == "x"))
        streaks = [len(run) for run in outcomes.split(".")]
        last_ok = outcomes.rfind(".")
        last_ok_day = date(1970, 1, 1 + last_ok) if last_ok >= 0 else None
        expected.append((url, 12, sum(streaks), streaks[-1], max(streaks), last_ok_day))

    for index, rows in enumerate(batches):
        batch_df = make_daily_attempts(
            spark.createDataFrame(rows, "url string, day int, failed boolean")
        )
        for _ in ("first try", "retry"):
            job = captures.SourceHealth(Outputs(spark, tmp_path), tail_attempts=2)
            job.store(batch_df, f"batch_{index}")
    assert_rows(job.result(), expected)


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(30_000, 0, -1, 1).withColumn("key", F.least("id", F.lit(3)))
    deduplicated_df = state._deduplicate_within_batches(df, ["key"], "id")
    assert_rows(deduplicated_df, [(20_001, 3), (10_001, 3), (3, 3), (2, 2), (1, 1)])
