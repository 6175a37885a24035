"""Compare prices across retailers, categories and pack sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.calendar import month_start
from shelfprice.functions.prices import to_cents
from shelfprice.functions.text import clean_display_name
from shelfprice.functions.volumes import STANDARD_BOTTLE_ML, name_stem
from shelfprice.operators.history import ITEM_KEY, ITEM_DAY_KEY
from shelfprice.operators.names import cluster_product_names
from shelfprice.scaling.joins import HotKeys, salted_join
from shelfprice.scaling.quantiles import (
    RATIO_BUCKET_RESOLUTION,
    compute_exact_median,
    compute_exact_quantiles,
)
from shelfprice.scaling.rows import get_top_n_per_key
from shelfprice.sources.storage import materialize, store, store_dense

PRICE_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}

_PRODUCT_DAY_KEY = ["product", "price_day"]
_BOTTLE_DAY_KEY = ["wine", "ml", "price_day"]


def build_price_cube(daily: DataFrame) -> DataFrame:
    """Build a cube of price statistics by retailer, category and month; null means all values."""
    # The cube expands each input row into eight, so pre-aggregate by month.
    monthly = daily.groupBy(
        "retailer", "category", month_start("price_day"), "product"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(to_cents(F.col("unit_price"))).alias("cents"),
        F.min("unit_price").alias("lowest"),
        F.max("unit_price").alias("highest"),
    )
    return monthly.cube("retailer", "category", "month_start").agg(
        F.sum("rows").alias("observations"),
        F.count_distinct("product").alias("products"),
        (F.sum("cents") / F.sum("rows") / 100).alias("mean_unit_price"),
        F.min("lowest").alias("min_unit_price"),
        F.max("highest").alias("max_unit_price"),
    )


def price_quantiles(daily: DataFrame) -> DataFrame:
    """Compute exact unit price quantiles per category and month."""
    prices = daily.select("category", month_start("price_day"), "unit_price")
    return compute_exact_quantiles(
        prices, ["category", "month_start"], "unit_price", PRICE_QUANTILES
    )


def get_cheapest_per_category(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items with the lowest unit price per category and day."""
    cheapest = get_top_n_per_key(
        daily, ["category", "price_day"], ["unit_price", "row_seq"], top_n
    )
    rank = F.col("place").alias("price_rank")
    return cheapest.select(
        "category", "price_day", rank, "retailer", "product", "price", "unit_price"
    )


def _compute_spread(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the range and median of multi-retailer groups, given one price per retailer."""
    prices = materialize(prices.select(*keys, "retailer", "unit_price"))
    cheapest = F.min(F.struct("unit_price", "retailer"))
    ranges = prices.groupBy(keys).agg(
        F.count("*").alias("retailers"),
        cheapest["unit_price"].alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        cheapest["retailer"].alias("cheapest_retailer"),
    )
    medians = compute_exact_median(prices, keys, "unit_price", "median_unit_price")
    multi_retailer = ranges.filter("retailers > 1").join(
        medians.filter("observations > 1"), keys
    )
    return multi_retailer.select(
        *keys,
        "retailers",
        "min_unit_price",
        "median_unit_price",
        "max_unit_price",
        "cheapest_retailer",
        (F.col("max_unit_price") / F.col("min_unit_price")).alias("price_ratio"),
    )


def compute_product_price_spread(daily: DataFrame) -> DataFrame:
    """Compute each product's min, median and max unit price on days with multiple retailers."""
    return _compute_spread(daily, _PRODUCT_DAY_KEY)


def _compute_unskewed_spread(matched: DataFrame) -> DataFrame:
    """Compute the price spread and ``spellings`` count for wines whose rows fit in one task."""
    keys = [*_BOTTLE_DAY_KEY, "spellings"]
    window = Window.partitionBy(_BOTTLE_DAY_KEY)
    window_columns = {
        "spellings": F.size(F.collect_set("spelling").over(window)).cast("long"),
        "is_contested": F.min("retailer").over(window)
        != F.max("retailer").over(window),
    }
    multi_retailer = matched.withColumns(window_columns).filter("is_contested")
    min_prices = multi_retailer.groupBy(*keys, "retailer").agg(
        F.min("unit_price").alias("unit_price")
    )
    return min_prices.groupBy(keys).agg(
        F.count("*").alias("retailers"),
        F.min("unit_price").alias("min_unit_price"),
        F.median("unit_price").alias("median_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.min(F.struct("unit_price", "retailer"))["retailer"].alias(
            "cheapest_retailer"
        ),
        (F.max("unit_price") / F.min("unit_price")).alias("price_ratio"),
    )


def _compute_skewed_spread(matched: DataFrame) -> DataFrame:
    """Like ``_compute_unskewed_spread``, but with extra shuffles so no task gets a whole group."""
    min_prices = matched.groupBy(*_BOTTLE_DAY_KEY, "retailer").agg(
        F.min("unit_price").alias("unit_price")
    )
    spelling_counts = matched.groupBy(_BOTTLE_DAY_KEY).agg(
        F.count_distinct("spelling").alias("spellings")
    )
    return _compute_spread(min_prices, _BOTTLE_DAY_KEY).join(
        spelling_counts, _BOTTLE_DAY_KEY
    )


def compute_matched_price_spread(daily: DataFrame) -> DataFrame:
    """Like ``compute_product_price_spread``, but per wine and volume across all name variants.

    A retailer that lists the wine under several names counts once, at its lowest price.
    """
    daily = store_dense(daily.select(*ITEM_DAY_KEY, "ml", "unit_price"))
    # Shuffle numeric surrogate keys instead of names. A wine uses the ID of its canonical name.
    names = store(
        cluster_product_names(daily).withColumn(
            "spelling", F.monotonically_increasing_id()
        )
    )
    canonical = names.filter("product = canonical_product")
    wines = canonical.select("canonical_product", F.col("spelling").alias("wine"))
    id_lookup = salted_join(names, wines, ["canonical_product"]).select(
        "product", "spelling", "wine"
    )
    matched = store_dense(salted_join(daily, id_lookup, ["product"]).drop("product"))

    hot_keys = HotKeys(matched, ["wine"])
    unskewed_rows, skewed_rows = hot_keys.split(matched)
    spread = _compute_unskewed_spread(unskewed_rows)
    if skewed_rows is not None:
        spread = spread.unionByName(_compute_skewed_spread(skewed_rows))
    return hot_keys.join(spread, wines).select(
        *(
            "canonical_product",
            "ml",
            "price_day",
            "retailers",
            "spellings",
            "min_unit_price",
        ),
        *("median_unit_price", "max_unit_price", "cheapest_retailer", "price_ratio"),
    )


def compute_retailer_price_position(daily: DataFrame) -> DataFrame:
    """Compute each retailer's monthly price index relative to the median for identical products."""
    prices = materialize(daily.select(*ITEM_DAY_KEY, "unit_price"))
    market_prices = compute_exact_quantiles(
        prices, _PRODUCT_DAY_KEY, "unit_price", {"lowest": 0.0, "median": 0.5}
    )
    price = F.col("unit_price")
    return (
        salted_join(prices, market_prices.filter("observations > 1"), _PRODUCT_DAY_KEY)
        .groupBy("retailer", month_start("price_day"))
        .agg(
            F.count("*").alias("comparisons"),
            (100 * F.exp(F.avg(F.log(price / F.col("median"))))).alias("price_index"),
            F.count_if(price == F.col("lowest")).alias("times_cheapest"),
        )
    )


def compute_basket_costs(daily: DataFrame, basket_size: int = 20) -> DataFrame:
    """Price a basket of the most widely sold products per retailer, counting only those it sells.

    ``market_cost`` prices the same products at the median of all retailers' latest unit prices.
    """
    latest = daily.groupBy(*ITEM_KEY).agg(
        F.max_by("unit_price", "price_day").alias("unit_price")
    )
    latest = materialize(latest)
    retailer_counts = latest.groupBy("product").count()
    basket = (
        retailer_counts.orderBy(F.desc("count"), "product")
        .limit(basket_size)
        .select("product")
    )
    basket_prices = latest.join(F.broadcast(basket), "product")
    medians = compute_exact_median(basket_prices, ["product"], "unit_price", "median")
    by_retailer = basket_prices.join(F.broadcast(medians), "product").groupBy(
        "retailer"
    )
    return by_retailer.agg(
        F.count("*").alias("products"),
        F.sum("unit_price").alias("cost"),
        F.sum("median").alias("market_cost"),
        (100 * F.sum("unit_price") / F.sum("median")).alias("cost_index"),
    )


def compute_pack_size_savings(daily: DataFrame) -> DataFrame:
    """Compare unit prices with the same wine's standard bottle, per retailer and pack size."""
    join_keys = ["retailer", "price_day", "stem"]
    cleaned = daily.withColumn("name", clean_display_name(F.col("product")))
    stemmed = cleaned.withColumn("stem", name_stem(F.col("name")))
    pack_prices = materialize(stemmed.select(*join_keys, "ml", "unit_price")).filter(
        F.col("stem") != ""
    )

    is_standard = F.col("ml") == STANDARD_BOTTLE_ML
    standard_prices = (
        pack_prices.filter(is_standard)
        .groupBy(join_keys)
        .agg(F.min("unit_price").alias("bottle"))
    )
    ratio = (F.col("unit_price") / F.col("bottle")).alias("ratio")
    group_keys = ["retailer", "ml"]
    joined = salted_join(pack_prices.filter(~is_standard), standard_prices, join_keys)
    ratios = materialize(joined.select(*group_keys, ratio))

    counts = ratios.groupBy(group_keys).agg(
        F.count("*").alias("comparisons"),
        F.count_if(F.col("ratio") < 1).alias("cheaper"),
    )
    medians = compute_exact_median(
        ratios, group_keys, "ratio", "median_ratio", RATIO_BUCKET_RESOLUTION
    )
    return counts.join(medians.drop("observations"), group_keys)
