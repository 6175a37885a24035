"""Jobs that analyse price levels, price changes, promotions, assortments and product names."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import (
    assortment,
    brands,
    estimates,
    fitting,
    history,
    market,
    names,
    promotions,
)
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.outputs import Outputs


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute price aggregates for every combination of retailer, category and month."""
    return market.build_price_cube(Inputs(spark, data_dir).daily())


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quantiles per category and month."""
    return market.price_quantiles(Inputs(spark, data_dir).daily())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per retailer over the full history."""
    return estimates.estimate_retailer_price_quantiles(Inputs(spark, data_dir).daily())


def cheapest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings per category and day."""
    return market.get_cheapest_per_category(Inputs(spark, data_dir).daily())


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across retailers per product and day."""
    return market.compute_product_price_spread(Inputs(spark, data_dir).daily())


def matched_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across retailers per wine and size, grouping name variants."""
    return market.compute_matched_price_spread(Inputs(spark, data_dir).daily())


def retailer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's monthly price index against the market on identical products."""
    return market.compute_retailer_price_position(Inputs(spark, data_dir).daily())


def retailer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's price level, controlling for product mix."""
    return fitting.fit_retailer_price_levels(Inputs(spark, data_dir).daily())


def basket_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per retailer of a basket of the twenty most widely sold products."""
    return market.compute_basket_costs(Inputs(spark, data_dir).daily())


def pack_size_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price per 750 ml of other pack sizes against the standard bottle."""
    return market.compute_pack_size_savings(Inputs(spark, data_dir).daily())


def fitted_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the four price segments by clustering observed prices."""
    return fitting.fit_price_tiers(Inputs(spark, data_dir).clean())


def clipped_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices per category, clipping outliers such as misparsed prices."""
    return fitting.compute_clipped_category_means(Inputs(spark, data_dir).daily())


def price_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of price changes per retailer."""
    return history.compute_price_change_stats(Inputs(spark, data_dir).daily())


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price trend per product and retailer."""
    return history.fit_price_trends(Inputs(spark, data_dir).daily())


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly like-for-like price index per category."""
    return history.compute_chained_price_index(Inputs(spark, data_dir).daily())


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month product transitions between price segments."""
    return history.count_segment_transitions(Inputs(spark, data_dir).daily())


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise promotion share, discount depth and the accuracy of advertised discounts."""
    return promotions.summarize_promotions(
        Inputs(spark, data_dir).daily("descuento_pct")
    )


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily offers into promotions with start and end dates and surrounding prices."""
    return promotions.promotion_spells(Inputs(spark, data_dir).daily())


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new offer against the lowest price in the preceding 30 days."""
    return promotions.detect_inflated_discounts(Inputs(spark, data_dir).daily())


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products each retailer adds, relists and delists between crawls."""
    return assortment.compute_assortment_changes(Inputs(spark, data_dir).daily())


def availability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a product was temporarily unavailable at a retailer."""
    return assortment.find_availability_gaps(Inputs(spark, data_dir).daily())


def similar_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retailers with similar assortments and compute the price gap between them."""
    return assortment.find_similar_assortments(Inputs(spark, data_dir).daily())


def approx_distinct_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per category and month and use them to estimate distinct product counts."""
    sketches = estimates.build_product_sketches(Inputs(spark, data_dir).daily())
    return estimates.estimate_distinct_products(
        Outputs(spark, out_dir).write("product_sketches", sketches)
    )


def wine_style_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each retailer's red, white, rosé and sparkling wines."""
    return names.summarize_wine_styles(Inputs(spark, data_dir).daily())


def name_term_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and price level of product name terms, such as brands and grapes."""
    return names.compute_name_term_prices(Inputs(spark, data_dir).daily())


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate product names that probably refer to the same wine."""
    return names.find_similar_product_names(Inputs(spark, data_dir).daily())


def approx_misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product names that differ by typos."""
    return names.find_misspelt_names(Inputs(spark, data_dir).daily())


def product_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each wine's name variants to its canonical name."""
    clusters = names.cluster_product_names(Inputs(spark, data_dir).daily())
    return Outputs(spark, out_dir).write("product_clusters", clusters)


def tag_declared_brands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the brands declared on retailer pages and tag each product with its brand."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    declared = outputs.write(
        "declared_brands", brands.extract_declared_brands(inputs.captures())
    )
    return brands.tag_brands(inputs.daily(), declared)
