"""Data quality checks for crawl coverage and listing extraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.markup import extract_visible_text
from shelfprice.functions.prices import parse_price
from shelfprice.functions.text import clean_display_name
from shelfprice.operators.catalog import SOURCE_KEY, get_enabled_sources, is_enabled
from shelfprice.operators.crawl import url_host
from shelfprice.operators.extraction import (
    RENDERED_SITES,
    needs_rendering,
    page_listings,
    parse_pages,
    route_pages,
    worth_parsing,
)
from shelfprice.operators.pages import is_successful_response
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.ordering import with_preceding_max
from shelfprice.scaling.rows import with_costly_columns


def audit_catalog(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Reconcile the catalog with the captures, returning a ``finding`` for every URL in either."""
    catalog_urls = catalog.select(
        F.explode("categories.url").alias("url"), is_enabled().alias("enabled")
    )
    captured_urls = captures.select("url", "capture_id").distinct()
    urls = (
        catalog_urls.unionByName(captured_urls, allowMissingColumns=True)
        .filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count_if("enabled").alias("enabled_listings"),
            F.count_if(~F.col("enabled")).alias("disabled_listings"),
            F.count("capture_id").alias("captures"),
        )
    )
    enabled_count = F.col("enabled_listings")
    never_captured = F.col("captures") == 0
    finding = (
        F.when(enabled_count + F.col("disabled_listings") == 0, "unknown")
        .when((enabled_count == 0) & never_captured, "disabled")
        .when(enabled_count == 0, "disabled_but_captured")
        .when(never_captured, "never_captured")
        .when(enabled_count > 1, "listed_twice")
        .otherwise("ok")
    )
    return urls.withColumn("finding", finding)


def _count_listings_per_capture(
    captures: DataFrame, rendered_sites: Sequence[str]
) -> DataFrame:
    """Return the ``is_ok`` flag and ``listings`` count for each distinct capture."""
    capture_key = ["url", "captured_on", "capture_id"]
    is_ok = (F.col("outcome") == "ok").alias("is_ok")
    attempts = route_pages(captures, rendered_sites).select(*capture_key, is_ok)
    listings = page_listings(
        parse_pages(captures.filter(is_successful_response()), rendered_sites)
    )
    return (
        attempts.unionByName(
            listings.select(*capture_key, "producto"), allowMissingColumns=True
        )
        .groupBy(capture_key)
        .agg(F.bool_or("is_ok").alias("is_ok"), F.count("producto").alias("listings"))
    )


def source_yield(
    catalog: DataFrame,
    captures: DataFrame,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Count captures and listings for each enabled source and classify its ``yield_state``."""
    counts = {
        "captures": F.count("*"),
        "ok_captures": F.count_if("is_ok"),
        "listings": F.sum("listings"),
    }
    per_url = _count_listings_per_capture(
        worth_parsing(catalog, captures), rendered_sites
    ).groupBy("url")
    per_url = per_url.agg(*(count.alias(name) for name, count in counts.items()))
    state = (
        F.when(F.col("captures") == 0, "never_captured")
        .when(F.col("ok_captures") == 0, "failed")
        .when(F.col("listings") == 0, "empty")
        .otherwise("ok")
    )
    sources = get_enabled_sources(catalog)
    source_counts = salted_join(sources, per_url, ["url"], "left").fillna(
        0, list(counts)
    )
    return source_counts.select(*sources.columns, *counts, state.alias("yield_state"))


def source_yield_drops(
    catalog: DataFrame,
    captures: DataFrame,
    baseline_days: int = 7,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Return daily listing counts per source, flagging those below half the trailing median."""
    # There is one row per URL and day, so the frame holds at most ``baseline_days`` values.
    baseline_window = (
        Window.partitionBy("url")
        .orderBy(F.unix_date("captured_on"))
        .rangeBetween(-baseline_days, -1)
    )
    recent, count = F.col("recent"), F.size("recent")
    middle_values = [
        F.get(recent, F.floor(index / 2).cast("int")) for index in (count - 1, count)
    ]
    daily_counts = (
        _count_listings_per_capture(worth_parsing(catalog, captures), rendered_sites)
        .filter("is_ok")
        .groupBy("url", "captured_on")
        .agg(F.max("listings").alias("listings"))
        .withColumn(
            "recent", F.sort_array(F.collect_list("listings").over(baseline_window))
        )
        .withColumn("baseline", (middle_values[0] + middle_values[1]) / 2)
    )
    is_drop = F.coalesce(F.col("listings") < F.col("baseline") / 2, F.lit(False))
    return salted_join(get_enabled_sources(catalog), daily_counts, ["url"]).select(
        *SOURCE_KEY, "captured_on", "listings", "baseline", is_drop.alias("is_drop")
    )


def _count_listings_per_route(captures: DataFrame) -> DataFrame:
    """Count each distinct capture's listings on both the ``static`` and ``rendered`` routes."""
    capture_key = ["url", "capture_id"]
    # An empty marker list routes every page as static; an empty string routes all as rendered.
    routes = {"static": [], "rendered": [""]}
    rows = captures.select(*capture_key, F.lit(None).alias("route"))
    for route, markers in routes.items():
        listings = page_listings(parse_pages(captures, markers))
        rows = rows.unionByName(
            listings.select(*capture_key, F.lit(route).alias("route"))
        )
    return rows.groupBy(capture_key).agg(
        *(F.count_if(rows.route == name).alias(name) for name in routes)
    )


def audit_rendered_sites(
    catalog: DataFrame,
    captures: DataFrame,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Compare listing counts from the static, rendered and configured routes for each site."""
    static = F.col("static")
    rendered = F.col("rendered")
    configured = F.when(needs_rendering(rendered_sites), rendered).otherwise(static)
    counts = {
        "captures": F.count("*"),
        "static_listings": F.sum(static),
        "rendered_listings": F.sum(rendered),
        "configured_listings": F.sum(configured),
        "missed_captures": F.count_if((configured == 0) & (static + rendered > 0)),
    }
    per_capture = _count_listings_per_route(
        worth_parsing(catalog, captures.filter(is_successful_response()))
    )
    per_url = per_capture.groupBy("url").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    per_enabled_url = per_url.join(
        get_enabled_sources(catalog).select("url").distinct(), "url"
    )
    per_site = per_enabled_url.groupBy(url_host()).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    is_rendered_better = F.col("rendered_listings") > F.col("static_listings")
    return per_site.withColumn(
        "better_route", F.when(is_rendered_better, "rendered").otherwise("static")
    )


def detect_page_changes(captures: DataFrame) -> DataFrame:
    """Detect text and markup changes between consecutive captures of each URL.

    Pages are compared by SHA-256 digests, so their bodies are never shuffled.
    """

    def sha256(text: Column | str) -> Column:
        return F.sha2(text, 256)

    order_by = ["fetched_at", "capture_id"]
    text_hashes = F.struct(
        sha256(extract_visible_text(F.col("html"))), sha256("rendered_text")
    )
    pages = (
        captures.filter(is_successful_response() & (F.col("html") != ""))
        .select(
            "url", *order_by, text_hashes.alias("texts"), sha256("html").alias("markup")
        )
        .distinct()
    )
    current_page = F.struct(*order_by, "texts", "markup")
    change_kind = (
        F.when(F.col("previous").isNull(), "first")
        .when(F.col("previous.texts") != F.col("texts"), "text_changed")
        .when(F.col("previous.markup") != F.col("markup"), "markup_only")
        .otherwise("identical")
    )
    return with_preceding_max(
        pages, "previous", current_page, order_by, keys=["url"]
    ).select(
        "capture_id",
        "url",
        F.col("previous.capture_id").alias("previous_capture_id"),
        change_kind.alias("change_kind"),
    )


def _compute_name_agreement(parsed: DataFrame) -> DataFrame:
    """Classify ``agreement`` per capture and product name; null for pages with no products."""
    candidates = parsed.dropDuplicates(["capture_id"]).select(
        "url",
        "capture_id",
        F.size("structured").alias("structured_count"),
        F.posexplode_outer(F.concat("structured", "textual")).alias(
            "found_at", "candidate"
        ),
    )
    parsed_columns = {
        "name": F.lower(clean_display_name(F.col("candidate.name"))),
        "price": parse_price(F.col("candidate.price_text")),
    }
    is_valid = F.col("name").isNotNull() & F.col("price").isNotNull()
    is_structured = F.col("found_at") < F.col("structured_count")
    prices = (
        with_costly_columns(candidates, parsed_columns)
        .groupBy("url", "capture_id", "name", "price")
        .agg(
            F.bool_or(is_valid & is_structured).alias("in_data"),
            F.bool_or(is_valid & ~is_structured).alias("in_text"),
        )
    )
    in_data = F.bool_or("in_data")
    in_text = F.bool_or("in_text")
    agreement = (
        F.when(F.bool_or(F.col("in_data") & F.col("in_text")), "same_price")
        .when(in_data & in_text, "other_price")
        .when(in_data, "structured_only")
        .when(in_text, "text_only")
    )
    return prices.groupBy("url", "capture_id", "name").agg(agreement.alias("agreement"))


def extraction_agreement(
    catalog: DataFrame,
    captures: DataFrame,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Compare products and prices from structured data and visible text for each retailer."""
    kinds = ("same_price", "other_price", "structured_only", "text_only")
    parsed = parse_pages(
        worth_parsing(catalog, captures.filter(is_successful_response())),
        rendered_sites,
    )
    per_capture = (
        _compute_name_agreement(parsed.filter("route = 'static' AND outcome = 'ok'"))
        .groupBy("url", "capture_id")
        .agg(*(F.count_if(F.col("agreement") == kind).alias(kind) for kind in kinds))
        .withColumn("captures", F.lit(1))
    )
    totals = [F.sum(name).alias(name) for name in ("captures", *kinds)]
    per_url = per_capture.groupBy("url").agg(*totals)
    retailer_urls = get_enabled_sources(catalog).select("retailer", "url").distinct()
    return salted_join(retailer_urls, per_url, ["url"]).groupBy("retailer").agg(*totals)
