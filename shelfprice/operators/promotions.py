"""Measure promotion frequency and duration, and detect inflated discounts in the price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.calendar import month_start
from shelfprice.functions.coercion import to_number
from shelfprice.operators.history import ITEM_KEY, item_history_window


def summarize_promotions(daily: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Summarize offers, discount depth and misstated discounts per retailer, category and month.

    ``daily`` must include the advertised discount, ``descuento_pct``. ``tolerance`` is in
    percentage points.
    """
    on_offer = F.col("on_offer")
    list_price = F.col("list_price")
    discount = F.when(on_offer, 100 * (list_price - F.col("price")) / list_price)
    is_within_tolerance = (
        F.abs(discount - to_number(F.col("descuento_pct"))) <= tolerance
    )
    return daily.groupBy("retailer", "category", month_start("price_day")).agg(
        F.count("*").alias("observations"),
        F.count_if(on_offer).alias("offers"),
        F.avg(discount).alias("mean_discount"),
        F.max(discount).alias("max_discount"),
        F.count_if(on_offer & ~is_within_tolerance.eqNullSafe(True)).alias("misstated"),
    )


def _with_promotion_start_flag(daily: DataFrame) -> DataFrame:
    was_on_offer = F.lag("on_offer", default=False).over(item_history_window())
    return daily.withColumn("starts_spell", F.col("on_offer") & ~was_on_offer)


def promotion_spells(daily: DataFrame) -> DataFrame:
    """Return one row per continuous promotion period, with the prices before and after it."""
    history_window = item_history_window()
    history = _with_promotion_start_flag(daily).withColumns(
        {
            "first_day": F.max(F.when(F.col("starts_spell"), F.col("price_day"))).over(
                history_window
            ),
            "previous_price": F.lag("price").over(history_window),
            "next_price": F.lead("price").over(history_window),
        }
    )
    return (
        history.filter("on_offer")
        .groupBy(*ITEM_KEY, "first_day")
        .agg(
            F.max("price_day").alias("last_day"),
            F.count("*").alias("observations"),
            F.min("price").alias("lowest_price"),
            F.min_by("previous_price", "price_day").alias("price_before"),
            F.max_by("next_price", "price_day").alias("price_after"),
        )
    )


def detect_inflated_discounts(daily: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each new offer with the item's actual prices over the preceding ``lookback_days``."""
    lookback_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy(F.unix_date("price_day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_prices = {
        "prior_low": F.min("price").over(lookback_window),
        "prior_high": F.max("price").over(lookback_window),
    }
    verdict = (
        F.when(F.col("prior_low").isNull(), "unknown")
        .when(F.col("price") < F.col("prior_low"), "genuine")
        .otherwise("no_saving")
    )
    new_offers = (
        _with_promotion_start_flag(daily)
        .withColumns(prior_prices)
        .filter("starts_spell")
    )
    return new_offers.select(
        *ITEM_KEY,
        F.col("price_day").alias("first_day"),
        "price",
        "list_price",
        *prior_prices,
        verdict.alias("verdict"),
        (F.col("list_price") > F.col("prior_high")).alias("list_inflated"),
    )
