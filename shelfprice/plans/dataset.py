"""The study's analysis table: prices from all feeds joined to daily economic indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import economy, extraction, history, indicators
from shelfprice.plans.deliveries import load_deliveries
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import materialize


def build_study_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = indicators.DEFAULT_START,
    end: str = indicators.MAX_END_DATE,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Merge delivered, archived and extracted prices, add daily indicators and write the result.

    Rejected files, failed pages and failed responses are quarantined in separate tables.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    delivered_df = load_deliveries(inputs.table("listing_files"), outputs)
    pages = extraction.scan_pages(
        inputs.catalog(), inputs.table("page_captures"), rendered_sites
    )
    outputs.quarantine("failed_pages", pages.filter("outcome != 'ok'"))
    extracted_df = extraction.extract_listings(
        inputs.catalog(), inputs.captures(), rendered_sites
    )
    prices = history.merge_price_feeds(delivered_df, inputs.raw(), extracted_df)

    responses = materialize(inputs.responses(economy.DAILY_CONTEXT_INDICATORS))
    outputs.quarantine("failed_responses", indicators.failed_responses(responses))
    values = indicators.get_latest_values(
        inputs.table("indicator_catalog"), responses, start, end
    )
    return outputs.write(
        "study_dataset", economy.with_daily_context(prices, materialize(values))
    )
