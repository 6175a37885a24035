"""Extraction and monitoring jobs for the retailer catalog and page captures."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.errors import require_rows
from shelfprice.operators import catalog, extraction, monitoring, pages, source_rules
from shelfprice.plans.inputs import Inputs
from shelfprice.scaling.joins import HotKeys
from shelfprice.sources.blocks import materialize_scan
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.saved_files import reconcile_with_index, read_index


def store_extracted(
    catalog_df: DataFrame,
    captures: DataFrame,
    outputs: Outputs,
    rendered_sites: Sequence[str],
) -> DataFrame:
    """Extract and write raw listings. Raises if there are none, leaving existing output intact."""
    require_rows(
        catalog.get_enabled_sources(catalog_df), "The catalog has no enabled source"
    )
    raw_df = extraction.extract_listings(catalog_df, captures, rendered_sites)
    error_message = "No listing was extracted; check the sources and their captures"
    return outputs.write_unless_empty(
        "extracted_listings", raw_df, "tipo_extraccion", error_message
    )


def _read_valid_page_files(
    input_dir: str, outputs: Outputs, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the files, join them to the index and quarantine invalid ones."""
    spark = outputs.spark
    index = read_index(
        spark, input_dir, "capture_id bigint, url string, captured_on date"
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(input_dir, pathGlobFilter="*.htm{,l}")
    files = files.select(F.col("_metadata.file_path").alias("file_id"), "content")
    pages_df = materialize_scan(
        reconcile_with_index(transform(files), index, input_dir)
    )
    is_valid = F.isnull("problem")
    invalid_df = pages_df.filter(~is_valid).drop("structured", "textual", "html")
    outputs.quarantine("unreadable_page_files", invalid_df)
    return pages_df.filter(is_valid)


def extract_page_files(
    catalog_df: DataFrame, input_dir: str, outputs: Outputs
) -> DataFrame:
    """Extract raw listings from a directory of HTML files and write them with their ``encoding``.

    The directory's index provides each file's ``capture_id``, ``url`` and ``captured_on``. Files
    that are undecodable, missing or not in the index are quarantined without failing the job.
    """
    valid_df = _read_valid_page_files(input_dir, outputs, extraction.parse_page_files)
    sources = catalog.get_enabled_sources(catalog_df)
    raw_df = extraction.source_listings(
        sources, valid_df, HotKeys(valid_df, ["url"]), per=["encoding"]
    )
    return outputs.write("page_file_listings", raw_df)


def read_page_files(input_dir: str, outputs: Outputs) -> DataFrame:
    """Read indexed HTML files as successful captures, for per-source rules and discount extraction.

    Unlike ``extract_page_files``, this shuffles each page body once to look up its URL in the index.
    """
    valid_df = _read_valid_page_files(input_dir, outputs, extraction.decode_page_files)
    response_columns = {
        "status": F.lit(200),
        "rendered_text": F.lit(None).cast("string"),
    }
    return valid_df.select("capture_id", "url", "captured_on", "html").withColumns(
        response_columns
    )


def extract_with_rules(
    catalog_df: DataFrame,
    captures: DataFrame,
    rules: DataFrame,
    outputs: Outputs,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Extract listings using per-source rules and write them in their original currency."""
    listings = source_rules.extract_by_rules(
        catalog_df, captures, rules, rendered_sites
    )
    return outputs.write("listings_by_currency", listings)


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Extract raw listings from the captures of all enabled sources and write them to a table."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    return store_extracted(inputs.catalog(), inputs.captures(), outputs, rendered_sites)


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source pages to process, in order."""
    return catalog.get_numbered_sources(Inputs(spark, data_dir).catalog())


def enabled_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the retailers enabled in the catalog, in order."""
    return catalog.get_enabled_retailers(Inputs(spark, data_dir).catalog())


def page_scan(
    spark: SparkSession,
    data_dir: str,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Join captures to sources and classify each page as usable or failed."""
    inputs = Inputs(spark, data_dir)
    return extraction.scan_pages(
        inputs.catalog(), inputs.table("page_captures"), rendered_sites
    )


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visible text from captured HTML for matching against the listing rules."""
    return pages.extract_page_texts(Inputs(spark, data_dir).captures())


def jsonld_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON-LD blocks from the pages and flag malformed ones."""
    return pages.extract_jsonld_blocks(Inputs(spark, data_dir).captures())


def jsonld_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product and its offer price from the pages' structured data."""
    return pages.extract_jsonld_products(Inputs(spark, data_dir).captures())


def text_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name and price pairs from the pages' visible text."""
    return pages.extract_text_listings(Inputs(spark, data_dir).captures())


def fallback_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fallback extraction on pages where the name and price rule finds no matches."""
    return pages.extract_fallback_listings(Inputs(spark, data_dir).captures())


def rendered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the product lines of browser-rendered pages with their price lines."""
    return pages.extract_rendered_listings(Inputs(spark, data_dir).captures())


def extract_page_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list price, offer price and discount for each discounted listing."""
    return pages.page_discounts(Inputs(spark, data_dir).captures())


def source_yield(
    spark: SparkSession,
    data_dir: str,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Report the listing count per source and which sources failed."""
    inputs = Inputs(spark, data_dir)
    return monitoring.source_yield(inputs.catalog(), inputs.captures(), rendered_sites)


def source_yield_drops(
    spark: SparkSession,
    data_dir: str,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Detect sources whose pages still load but whose listing counts drop sharply."""
    inputs = Inputs(spark, data_dir)
    return monitoring.source_yield_drops(
        inputs.catalog(), inputs.captures(), rendered_sites=rendered_sites
    )


def rendered_site_audit(
    spark: SparkSession,
    data_dir: str,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Identify sites that need browser rendering by comparing static and rendered extraction."""
    inputs = Inputs(spark, data_dir)
    return monitoring.audit_rendered_sites(
        inputs.catalog(), inputs.captures(), rendered_sites
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the page captures."""
    inputs = Inputs(spark, data_dir)
    return monitoring.audit_catalog(inputs.catalog(), inputs.table("page_captures"))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content changes between consecutive captures of the same URL."""
    return monitoring.detect_page_changes(Inputs(spark, data_dir).captures())


def extraction_agreement(
    spark: SparkSession,
    data_dir: str,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Check per retailer whether structured data and visible text agree."""
    inputs = Inputs(spark, data_dir)
    return monitoring.extraction_agreement(
        inputs.catalog(), inputs.captures(), rendered_sites
    )
