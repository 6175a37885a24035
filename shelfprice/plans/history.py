"""Jobs that incrementally update the stored price history as batches and corrections arrive.

When rerun with the same ``out_dir``, each job ingests only the rows newly added to the archive.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import history
from shelfprice.plans.deliveries import load_deliveries
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.batch_tables import DayPartitionedTable
from shelfprice.sources.loads import LoadBatch
from shelfprice.sources.outputs import Outputs
from shelfprice.streaming.listings import CurrentPrices, PriceIntervals


def daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Write the day-partitioned price history: one valid price per retailer, product and day."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    schema = history.daily_prices(inputs.table("raw_listings")).schema
    table = DayPartitionedTable(outputs, "daily_prices", schema, "price_day")

    def merge_batch(batch: LoadBatch) -> None:
        table.merge(
            history.get_price_observations(batch.rows, "row_seq"), history.first_of_day
        )

    inputs.take_in("raw_listings", outputs, "daily_prices", loads, merge_batch)
    return table.read()


def merge_csv_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the price history and merge delivered CSV corrections into the affected partitions."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    versions = history.get_archived_versions(inputs.table("raw_listings"))
    schema = history.corrected_prices(versions).schema
    table = DayPartitionedTable(outputs, "corrected_prices", schema, "price_day")

    def merge_listings(batch: LoadBatch) -> None:
        table.merge(history.get_archived_versions(batch.rows), history.corrected_prices)

    def merge_files(batch: LoadBatch) -> None:
        records = load_deliveries(batch.rows, outputs, batch.label)
        table.merge(history.get_delivered_versions(records), history.corrected_prices)

    inputs.take_in("raw_listings", outputs, "corrected_listings", 1, merge_listings)
    inputs.take_in("listing_files", outputs, "correction_files", 1, merge_files)
    value_columns = ("price", "ml", "unit_price", "file_id", "merge_action")
    return table.read().select(*history.ITEM_DAY_KEY, *value_columns)


def upsert_current_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the latest known price for each product and retailer."""
    return CurrentPrices(Outputs(spark, out_dir)).backfill(data_dir, loads)


def price_history_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Maintain price validity intervals, closing or splitting them as new and late rows arrive."""
    return PriceIntervals(Outputs(spark, out_dir)).backfill(data_dir, loads)
