"""Cleaning and reporting jobs for the raw listings archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.errors import require_rows
from shelfprice.functions.prices import parse_price
from shelfprice.operators import charts, cleaning, estimates, quality, reports
from shelfprice.plans.deliveries import load_saved
from shelfprice.plans.inputs import Inputs
from shelfprice.schemas import FINAL_PRICE, LIST_PRICE, OFFER_PRICE, UNIT_PRICE, VOLUME
from shelfprice.sources.csv_files import read_csv
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import materialize, sized_shuffles


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse list prices that contain currency symbols and mixed separators."""
    price = parse_price(F.col(LIST_PRICE)).alias("price")
    return Inputs(spark, data_dir).table("raw_listings").select("row_seq", price)


def parse_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse volumes from product names and flag mismatches with the stated volume."""
    return cleaning.validate_volumes(Inputs(spark, data_dir).raw())


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric and date columns and add the final price and join keys, keeping all rows."""
    keys = ("retailer_normalizado", "categoria_normalizada", "producto_normalizado")
    typed = cleaning.typed_listings(Inputs(spark, data_dir).raw())
    return typed.select(
        "row_seq", "listed_on", *keys, LIST_PRICE, OFFER_PRICE, FINAL_PRICE, VOLUME
    )


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated listings with their price per 750 ml and price segment."""
    inputs = Inputs(spark, data_dir)
    with sized_shuffles(inputs.table("raw_listings")):
        return Outputs(spark, out_dir).write("clean_listings", inputs.clean())


def rejected_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return the rejection reasons."""
    rejected = cleaning.rejected_listings(Inputs(spark, data_dir).raw())
    stored = Outputs(spark, out_dir).write("rejected_listings", rejected)
    return stored.select("row_seq", "reason", "kept_row_seq")


def recoverable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows with a recoverable price or volume, along with the repaired values."""
    return cleaning.find_recoverable_listings(Inputs(spark, data_dir).raw())


def export_clean_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the clean listings as CSV and return the data read back from the files."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    with sized_shuffles(inputs.table("raw_listings")):
        clean = inputs.clean()
        outputs.write_csv("clean_listings_csv", clean)
    return read_csv(spark, outputs.path("clean_listings_csv"), clean.schema)


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw and clean listings."""
    inputs = Inputs(spark, data_dir)
    return inputs.clean_report(
        partial(reports.listing_preview, inputs.table("raw_listings"))
    )


def retailer_category_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a summary of prices per 750 ml by retailer and category."""
    summary = Inputs(spark, data_dir).clean_report(reports.retailer_category_summary)
    outputs = Outputs(spark, out_dir)
    return outputs.publish("retailer_category_summary", summary, reports.SUMMARY_ORDER)


def retailer_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers by price in ascending order."""
    return Inputs(spark, data_dir).clean_report(reports.retailer_price_ranking)


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each retailer's assortment across price segments."""
    return Inputs(spark, data_dir).clean_report(reports.segment_mix)


def _load_chart_prices(
    outputs: Outputs, data_dir: str, clean_table: str | None
) -> DataFrame:
    """Load chartable prices from ``clean_table``, or clean the archive first if none is given."""
    if clean_table:
        return charts.chartable_prices(
            load_saved(clean_table, outputs, charts.CHART_COLUMNS)
        )
    return charts.chartable_prices(
        clean_listings(outputs.spark, data_dir, outputs.folder)
    )


def chart_retailer_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Publish a bar chart of mean prices per retailer from saved clean listings."""
    outputs = Outputs(spark, out_dir)
    prices = _load_chart_prices(outputs, data_dir, clean_table)
    require_rows(prices, charts.NOTHING_TO_CHART)
    bars = charts.retailer_bars(prices, Inputs(spark, data_dir).catalog())
    return outputs.publish("chart_retailer_means", bars, ["bar_pos"])


def chart_price_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Publish a histogram of unit prices from saved clean listings."""
    outputs = Outputs(spark, out_dir)
    prices = _load_chart_prices(outputs, data_dir, clean_table)
    return outputs.publish(
        "chart_price_histogram", charts.price_histogram(prices), ["bin_no"]
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish nine data quality metrics comparing the raw and clean listings."""
    inputs = Inputs(spark, data_dir)
    with sized_shuffles(inputs.table("raw_listings")):
        clean = materialize(inputs.clean().select("retailer", "categoria", UNIT_PRICE))
    report = quality.quality_report(inputs.table("raw_listings"), clean)
    return Outputs(spark, out_dir).publish("quality_report", report, ["metric_pos"])


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality metrics, approximating the median and distinct counts."""
    inputs = Inputs(spark, data_dir)
    return inputs.clean_report(
        partial(estimates.quality_metrics, inputs.table("raw_listings"))
    )


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality metrics per extraction date to help detect bad runs."""
    return quality.daily_quality_report(Inputs(spark, data_dir).raw())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw listings."""
    return quality.column_profile(Inputs(spark, data_dir).raw())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names in the raw listings, such as headings misparsed as products."""
    return estimates.find_frequent_products(Inputs(spark, data_dir).raw())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in the clean listings whose price or volume was probably misparsed."""
    return Inputs(spark, data_dir).clean_report(quality.price_outliers)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample, stratified by retailer and segment, for manual review."""
    return Inputs(spark, data_dir).clean_report(
        partial(quality.audit_sample, seed=seed)
    )
