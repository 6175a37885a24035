"""Backfills of the streaming jobs: each replays the archive as a stream and returns its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators.extraction import RENDERED_SITES
from shelfprice.operators.indicators import DEFAULT_START
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.outputs import Outputs
from shelfprice.streaming import captures, deliveries, listings


def stream_extract_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Extract listings as page captures arrive."""
    catalog = Inputs(spark, data_dir).catalog()
    outputs = Outputs(spark, out_dir)
    return captures.ExtractListings(outputs, catalog, rendered_sites).backfill(data_dir)


def stream_source_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track failures and outages per URL as captures arrive."""
    return captures.SourceHealth(Outputs(spark, out_dir)).backfill(data_dir)


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group incoming captures into sessions per host and count crawl delay violations."""
    return captures.CrawlSessions(Outputs(spark, out_dir)).backfill(data_dir)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, rejecting invalid files and skipping duplicates."""
    return deliveries.CsvIngest(Outputs(spark, out_dir)).backfill(data_dir)


def stream_clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean table from the raw listings stream."""
    return listings.CleanListings(Outputs(spark, out_dir)).backfill(data_dir)


def stream_weekly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain weekly price aggregates per retailer, quarantining rows that arrive too late."""
    return listings.WeeklySummary(Outputs(spark, out_dir)).backfill(data_dir)


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a product's price at a retailer drops by 20% or more."""
    return listings.PriceDropAlerts(Outputs(spark, out_dir)).backfill(data_dir)


def stream_usd_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Convert incoming listing prices to USD at the latest exchange rate known at load time."""
    catalog = Inputs(spark, data_dir).table("indicator_catalog")
    return listings.UsdListings(Outputs(spark, out_dir), catalog, start, end).backfill(
        data_dir
    )
