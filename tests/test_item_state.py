"""Test that per-item price streams use native Spark stateful operators with off-heap RocksDB state."""

from random import Random

from shelfprice.operators import history
from shelfprice.schemas import INPUT_SCHEMAS
from shelfprice.sources.outputs import Outputs
from shelfprice.streaming import listings
from shelfprice.streaming.jobs import read_stream
from tests.conftest import changed_settings
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import make_listing

STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"


def stream_daily_prices(spark, job):
    """Stream randomly ordered rows through a job with no state store provider configured."""
    rng = Random(3)
    inbox_dir = job.outputs.path("inbox")
    rows = [
        make_listing(row_seq)
        | {
            "producto": f"Vino {rng.randrange(60)}",
            "fecha_extraccion": f"{rng.choice((1969, 2026))}-01-0{rng.randint(1, 5)}",
            "precio_lista_crc": rng.choice(("4000", "5000", "5000", "9000")),
        }
        for row_seq in rng.sample(range(600), 600)
    ]
    with changed_settings(
        spark,
        {STATE_STORE_PROVIDER_SETTING: spark.conf.get(STATE_STORE_PROVIDER_SETTING)},
    ):
        spark.conf.unset(STATE_STORE_PROVIDER_SETTING)
        for batch in (rows[:100], rows[100:400], rows[350:]):
            batch_df = spark.createDataFrame(batch, INPUT_SCHEMAS["raw_listings"])
            batch_df.write.mode("append").parquet(inbox_dir)
            query = job.start(
                read_stream(spark, "raw_listings", inbox_dir), availableNow=True
            )
            query.awaitTermination()
        assert spark.conf.get(STATE_STORE_PROVIDER_SETTING, None) is None
    (operator,) = query.lastProgress.stateOperators
    assert operator.operatorName == "stateStoreSave"
    assert "rocksdbGetCount" in operator.customMetrics
    return history.daily_prices(spark.read.parquet(inbox_dir))


def test_price_intervals_use_native_stateful_aggregation(spark, tmp_path):
    job = listings.PriceIntervals(Outputs(spark, tmp_path))
    expected_df = history.price_intervals(stream_daily_prices(spark, job))
    assert_rows(job.result(), collect_rows(expected_df))


def test_price_drop_alerts_use_native_stateful_aggregation(spark, tmp_path):
    job = listings.PriceDropAlerts(Outputs(spark, tmp_path))
    expected = collect_rows(
        history.filter_sharp_drops(history.price_steps(stream_daily_prices(spark, job)))
    )
    assert expected
    assert_rows(job.result(), expected)
