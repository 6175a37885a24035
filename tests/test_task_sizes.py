"""Test that tasks sorting listings for deduplication get bounded input at any table size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfprice.operators import cleaning
from shelfprice.plans import listings
from shelfprice.sources.storage import SPLIT_BYTES_SETTING
from tests.conftest import changed_settings
from tests.support.compare import assert_rows
from tests.support.tables import make_listing, write_tables

ROWS, WINES = 4000, 1000


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    """Yield a data directory with many splits, then check that no cleaning task was oversized."""
    price_fields = {
        "precio_lista_crc": "5000",
        "precio_oferta_crc": None,
        "presentacion_ml": "750",
    }
    rows = [
        make_listing(seq) | price_fields | {"producto": f"Vino {seq % WINES}"}
        for seq in range(ROWS)
    ]
    data_dir = write_tables(tmp_path / "data", raw_listings=rows)
    path = f"{data_dir}/raw_listings.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    first_per_key = cleaning.first_per_key
    partition_sizes = []

    def first_per_key_spy(df, keys, order):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return first_per_key(df, keys, order)

    monkeypatch.setattr(cleaning, "first_per_key", first_per_key_spy)
    with changed_settings(spark, {SPLIT_BYTES_SETTING: "4000"}):
        yield data_dir
    assert sum(partition_sizes) == ROWS and max(partition_sizes) <= ROWS / 8
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_histogram_has_bounded_input_partitions(spark, archive):
    assert_rows(
        listings.chart_price_histogram(spark, archive).agg(F.sum("listings")),
        [(WINES,)],
    )


def test_bar_chart_has_bounded_input_partitions(spark, archive):
    assert_rows(
        listings.chart_retailer_means(spark, archive).select("bar_height"), [(5000.0,)]
    )


def test_deduplication_keeps_first_occurrence_across_partitions(spark, archive):
    clean_df = listings.clean_listings(spark, archive).select("row_seq", "producto")
    assert_rows(clean_df, [(seq, f"Vino {seq}") for seq in range(WINES)])


def test_export_has_bounded_input_partitions(spark, archive):
    exported_df = listings.export_clean_csv(spark, archive).select(
        "row_seq", "producto"
    )
    assert_rows(exported_df, [(seq, f"Vino {seq}") for seq in range(WINES)])


def test_preview_has_bounded_input_partitions_and_prunes_columns(spark, archive):
    preview_df = listings.listing_preview(spark, archive)
    assert (
        "url_fuente" not in preview_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = [(stage, seq) for stage in ("raw", "clean") for seq in range(5)]
    assert_rows(preview_df.select("stage", "row_seq"), expected)
