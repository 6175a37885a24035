"""The retailer catalog: which retailers are tracked and which of their listing pages are read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.ordering import with_row_number

# A source is one listing page of one catalog entry.
SOURCE_KEY = ("catalog_pos", "category_pos")


def is_enabled() -> Column:
    """Return true unless the entry's ``enabled`` flag is explicitly set to false or null."""
    return ~F.col("has_enabled") | F.coalesce("enabled", F.lit(False))


def get_enabled_retailers(catalog: DataFrame) -> DataFrame:
    """Return enabled entries, even those without pages, with ``retailer_seq`` in catalog order."""
    entries = catalog.filter(is_enabled()).select("catalog_pos", "retailer")
    return with_row_number(entries, "retailer_seq", ["catalog_pos"])


def get_enabled_sources(catalog: DataFrame) -> DataFrame:
    """Return one row per listing page of each enabled entry, keeping duplicate names and URLs."""
    pages = catalog.filter(is_enabled()).select("*", F.posexplode("categories"))
    return pages.select(
        "catalog_pos",
        (F.col("pos") + 1).alias("category_pos"),
        "retailer",
        F.col("col.name").alias("categoria"),
        F.col("col.url").alias("url"),
    )


def get_numbered_sources(catalog: DataFrame) -> DataFrame:
    """Return the enabled sources with a ``source_seq`` row number in read order."""
    sources = with_row_number(get_enabled_sources(catalog), "source_seq", SOURCE_KEY)
    return sources.select(*SOURCE_KEY, "source_seq", "retailer", "categoria", "url")
