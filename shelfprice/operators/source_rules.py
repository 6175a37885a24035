"""Rule-driven listing extraction for retailers with different languages, currencies and layouts.

Each page is joined to the rules of the sources that reference its URL, and the compiled patterns
are added as columns. This lets a single scan apply any number of different rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.errors import InputError, require_columns
from shelfprice.functions import listing_text
from shelfprice.operators import extraction
from shelfprice.operators.catalog import SOURCE_KEY, get_enabled_sources
from shelfprice.operators.pages import is_successful_response
from shelfprice.scaling.joins import HotKeys
from shelfprice.scaling.rows import with_costly_columns
from shelfprice.schemas import LIST_PRICE, VOLUME
from shelfprice.sources.storage import store

RULES_SCHEMA = """
    catalog_pos bigint, category_pos int, keyword string, sign string, currency string,
    lines_ahead int"""


def _validate_rules(rules: DataFrame) -> None:
    require_columns(rules, [*SOURCE_KEY, *listing_text.DEFAULT_RULE], "Source rules")
    error_reason = (
        F.when(F.count("*") > 1, "more than one rule")
        .when(F.bool_or(F.col("keyword") == ""), "an empty keyword")
        .when(F.bool_or(F.length("sign") != 1), "a sign that is not one character")
        .when(F.bool_or(F.col("currency") == ""), "an empty currency")
        .when(F.bool_or(F.col("lines_ahead") < 1), "no line to look ahead")
    )
    validation_df = rules.groupBy(*SOURCE_KEY).agg(error_reason.alias("problem"))
    if (
        invalid_row := validation_df.filter(F.col("problem").isNotNull())
        .orderBy(*SOURCE_KEY)
        .first()
    ):
        raise InputError("Page {1} of catalog entry {0} has {2}".format(*invalid_row))


def get_sources_with_rules(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the enabled sources with a ``rule`` struct, using defaults for missing values.

    Raises ``InputError`` if a source has multiple rules or a rule that can never match.
    """
    _validate_rules(rules)
    defaults = listing_text.DEFAULT_RULE
    rule_fields = (
        F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()
    )
    sources = get_enabled_sources(catalog)
    joined_df = sources.join(
        rules.select(*SOURCE_KEY, *defaults), list(SOURCE_KEY), "left"
    )
    return joined_df.select(*sources.columns, F.struct(*rule_fields).alias("rule"))


def extract_by_rules(
    catalog: DataFrame,
    captures: DataFrame,
    rules: DataFrame,
    rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
) -> DataFrame:
    """Extract listings for all enabled sources, with their original ``price`` and ``currency``.

    Each page is parsed once per distinct rule among the sources that reference it. Page bodies are
    not shuffled as long as the URL-to-rule lookup is small enough for Spark to broadcast.
    """
    sources = store(get_sources_with_rules(catalog, rules))
    url_rules = store(sources.select("url", "rule").distinct())
    hot_urls = HotKeys(captures, ["url"])
    patterns = listing_text.compile_rule(F.col("rule"))
    pages = hot_urls.join(captures.filter(is_successful_response()), url_rules)
    pages = with_costly_columns(pages, {"patterns": patterns})
    parsed = extraction.parse_pages(pages, rendered_sites, rule=F.col("patterns"))
    return extraction.source_listings(sources, parsed, hot_urls, per=["rule"]).select(
        *SOURCE_KEY,
        "capture_id",
        "item_pos",
        "fecha_extraccion",
        "retailer",
        "categoria",
        "producto",
        F.col(LIST_PRICE).alias("price"),
        "rule.currency",
        VOLUME,
    )
