"""Test that cleaning bounds post-shuffle partition sizes regardless of the session config."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfprice.operators import cleaning
from shelfprice.plans import listings
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.storage import INITIAL_PARTITIONS_SETTING, SPLIT_BYTES_SETTING
from tests.conftest import changed_settings
from tests.support.compare import assert_rows
from tests.support.tables import make_listing, write_tables

ROWS, WINES = 4000, 2000
FIRST_OCCURRENCES = [(seq, f"Vino {seq}") for seq in range(WINES)]


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    """Yield a data directory with many splits, failing any task that gets over 1/8 of the wines."""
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
    path = tmp_path / "data/raw_listings.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    first_per_key = cleaning.first_per_key

    def first_per_key_with_size_check(df, keys, order):
        partition_row_index = F.monotonically_increasing_id() % (1 << 33)
        size_check = F.assert_true(
            partition_row_index < WINES / 8, "A task got too many listings"
        )
        return first_per_key(df, keys, order).filter(size_check.isNull())

    monkeypatch.setattr(cleaning, "first_per_key", first_per_key_with_size_check)
    conf_overrides = {
        SPLIT_BYTES_SETTING: str(path.stat().st_size // 8),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with changed_settings(spark, conf_overrides):
        yield data_dir
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None


def test_clean_input_has_bounded_shuffle_partitions(spark, archive):
    assert_rows(
        Inputs(spark, archive).clean().select("row_seq", "producto"), FIRST_OCCURRENCES
    )


def test_histogram_has_bounded_shuffle_partitions(spark, archive):
    assert_rows(
        listings.chart_price_histogram(spark, archive).agg(F.sum("listings")),
        [(WINES,)],
    )


@pytest.fixture
def without_scratch_copy(monkeypatch):
    def fail_on_scratch_write(df):
        pytest.fail("The clean listings were copied to a scratch table")

    monkeypatch.setattr(cleaning, "store_dense", fail_on_scratch_write)


def test_bar_chart_has_bounded_shuffle_partitions(spark, archive, without_scratch_copy):
    assert_rows(
        listings.chart_retailer_means(spark, archive).select("bar_height"), [(5000.0,)]
    )


def test_clean_table_is_written_directly_from_bounded_partitions(
    spark, archive, without_scratch_copy
):
    assert_rows(
        listings.clean_listings(spark, archive).select("row_seq", "producto"),
        FIRST_OCCURRENCES,
    )


def test_export_is_written_directly_from_bounded_partitions(
    spark, archive, without_scratch_copy
):
    exported_df = listings.export_clean_csv(spark, archive)
    assert_rows(exported_df.select("row_seq", "producto"), FIRST_OCCURRENCES)


def test_preview_has_bounded_shuffle_partitions_and_prunes_columns(
    spark, archive, without_scratch_copy, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    expected = [(stage, seq) for stage in ("raw", "clean") for seq in range(5)]
    assert_rows(
        listings.listing_preview(spark, archive).select("stage", "row_seq"), expected
    )
    (plan,) = plans
    assert "producto_normalizado" in plan and "url_fuente" not in plan
