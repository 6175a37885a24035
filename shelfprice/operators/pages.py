"""Apply each extraction rule to captured pages, independently of the catalog.

Captures may contain duplicates. Each function extracts the fields it needs before
deduplicating, so page bodies are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions import jsonld, listing_text, markup
from shelfprice.functions.prices import parse_price
from shelfprice.functions.text import clean_display_name
from shelfprice.scaling.rows import with_costly_columns
from shelfprice.schemas import LIST_PRICE, OFFER_PRICE

FIRST_ERROR_STATUS = 400


def is_successful_response() -> Column:
    """Return whether the request received a non-error HTTP status. Never null."""
    return F.col("status").isNotNull() & (F.col("status") < FIRST_ERROR_STATUS)


def _explode_capture_items(
    captures: DataFrame, items: Column, position_column: str
) -> DataFrame:
    """Explode ``items`` for each successful capture into ``item`` rows with 1-based positions."""
    pages = captures.filter(is_successful_response()).select(
        "capture_id", items.alias("items")
    )
    return (
        pages.dropDuplicates(["capture_id"])
        .select("capture_id", F.posexplode("items").alias(position_column, "item"))
        .withColumn(position_column, F.col(position_column) + 1)
    )


def _name_and_price() -> list[Column]:
    return [
        clean_display_name(F.col("item.name")).alias("producto"),
        parse_price(F.col("item.price_text")).alias("price"),
    ]


def extract_page_texts(captures: DataFrame) -> DataFrame:
    """Extract the visible text of every successful capture that has HTML."""
    return (
        captures.filter(is_successful_response() & F.col("html").isNotNull())
        .select(
            "capture_id", markup.extract_visible_text(F.col("html")).alias("page_text")
        )
        .dropDuplicates(["capture_id"])
    )


def extract_jsonld_blocks(captures: DataFrame) -> DataFrame:
    """Extract every embedded JSON-LD script and flag whether it is valid JSON."""
    blocks = _explode_capture_items(
        captures, markup.extract_jsonld_bodies(F.col("html")), "block_pos"
    )
    is_valid = jsonld.is_valid_json(F.col("body"))
    return blocks.withColumnRenamed("item", "body").withColumn("is_valid", is_valid)


def extract_jsonld_products(captures: DataFrame) -> DataFrame:
    """Extract every JSON-LD product, including those with no name or price."""
    products = jsonld.find_products(markup.extract_jsonld_bodies(F.col("html")))
    return _explode_capture_items(captures, products, "match_pos").select(
        "capture_id",
        "item.block_pos",
        "item.product_pos",
        F.col("item.name").alias("product_name"),
        parse_price(F.col("item.price_text")).alias("price"),
    )


def extract_text_listings(captures: DataFrame) -> DataFrame:
    """Extract listings from visible text: names starting with the keyword, followed by a price."""
    pairs = listing_text.keyword_pairs(markup.extract_visible_text(F.col("html")))
    matches = _explode_capture_items(captures, pairs, "match_pos")
    return matches.select("capture_id", "match_pos", *_name_and_price())


def extract_fallback_listings(captures: DataFrame) -> DataFrame:
    """Extract listings chunk by chunk from pages where ``extract_text_listings`` finds none."""
    pairs = listing_text.fallback_pairs(markup.extract_visible_text(F.col("html")))
    matches = _explode_capture_items(captures, pairs, "match_pos")
    return matches.select("capture_id", "match_pos", *_name_and_price())


def extract_rendered_listings(captures: DataFrame) -> DataFrame:
    """Pair each product line in browser-rendered text with the nearest price line below it."""
    pairs = listing_text.line_pairs(F.col("rendered_text"))
    matches = _explode_capture_items(captures, pairs, "match_pos")
    return matches.select(
        "capture_id", "item.line_no", "item.price_line_no", *_name_and_price()
    )


def page_discounts(captures: DataFrame) -> DataFrame:
    """Return listings from the three text rules whose price is followed by a higher list price."""
    offers = listing_text.shown_offers(
        markup.extract_visible_text(F.col("html")), F.col("rendered_text")
    )
    price_columns = {
        LIST_PRICE: parse_price(F.col("item.former_text")),
        OFFER_PRICE: parse_price(F.col("item.current_text")),
    }
    parsed_offers = with_costly_columns(
        _explode_capture_items(captures, offers, "match_pos"), price_columns
    )
    list_price, offer_price = map(F.col, price_columns)
    return parsed_offers.filter((offer_price > 0) & (list_price > offer_price)).select(
        "capture_id",
        "item.found_by",
        "item.listing_pos",
        clean_display_name(F.col("item.name")).alias("producto"),
        list_price,
        offer_price,
        (100 * (list_price - offer_price) / list_price).alias("descuento_pct"),
    )
