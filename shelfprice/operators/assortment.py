"""Retailer assortment analysis: launches, delistings, availability gaps and similarity.

A retailer's *visits* are the days on which it has at least one price.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.history import ITEM_KEY, ITEM_DAY_KEY, item_history_window
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.similarity import find_overlapping_large_sets, meets_threshold
from shelfprice.sources.storage import materialize

_VISIT_KEY = ["retailer", "price_day"]


def compute_assortment_changes(daily_prices: DataFrame) -> DataFrame:
    """For each visit, count products launched, relisted and dropped since the previous visit."""
    cohorts = (
        daily_prices.withColumn(
            "last_seen", F.lag("price_day").over(item_history_window())
        )
        .groupBy(*_VISIT_KEY, "last_seen")
        .agg(F.count("*").alias("size"))
    )
    # Retained products were last seen at the previous visit, so they form the latest cohort.
    visits = cohorts.groupBy(_VISIT_KEY).agg(
        F.sum("size").alias("products"),
        F.sum(F.when(F.col("last_seen").isNull(), F.col("size")).otherwise(0)).alias(
            "launched"
        ),
        F.max(F.struct("last_seen", "size")).alias("newest"),
    )
    visit_window = Window.partitionBy("retailer").orderBy("price_day")
    previous_day = F.lag("price_day").over(visit_window)
    retained = F.when(
        F.col("newest.last_seen") == previous_day, F.col("newest.size")
    ).otherwise(0)
    return visits.select(
        *_VISIT_KEY,
        previous_day.alias("previous_day"),
        "products",
        "launched",
        (F.col("products") - F.col("launched") - retained).alias("relisted"),
        (F.lag("products", default=0).over(visit_window) - retained).alias("dropped"),
    )


def find_availability_gaps(daily_prices: DataFrame) -> DataFrame:
    """Find periods in which an item was absent for one or more visits and then reappeared."""
    prices = materialize(daily_prices.select(*ITEM_DAY_KEY, "price"))
    visit_no = F.row_number().over(Window.partitionBy("retailer").orderBy("price_day"))
    visits = (
        prices.select(_VISIT_KEY)
        .distinct()
        .withColumn("visit_no", visit_no.cast("bigint"))
    )
    item_window = item_history_window()
    intervals = salted_join(prices, visits, _VISIT_KEY).select(
        *ITEM_KEY,
        F.lag("price_day").over(item_window).alias("last_seen"),
        F.col("price_day").alias("back_on"),
        (F.col("visit_no") - F.lag("visit_no").over(item_window) - 1).alias(
            "missed_visits"
        ),
        F.lag("price").over(item_window).alias("price_before"),
        F.col("price").alias("price_after"),
    )
    return intervals.filter(F.col("missed_visits") > 0)


def find_similar_assortments(
    daily_prices: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all retailer pairs whose assortments have Jaccard similarity of at least ``threshold``.

    ``price_ratio`` is the geometric mean ratio of their latest unit prices for shared products.
    """
    assortments = daily_prices.groupBy(
        F.col("retailer").alias("id"), F.col("product").alias("member")
    ).agg(F.log(F.max_by("unit_price", "price_day")).alias("value"))
    pairs = (
        find_overlapping_large_sets(assortments, threshold)
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(
            F.count("*").alias("shared"),
            F.avg(F.col("value_a") - F.col("value_b")).alias("gap"),
        )
    )
    intersection_size = F.col("shared")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    sign = F.when(F.col("id_a") < F.col("id_b"), 1).otherwise(-1)
    return pairs.filter(
        meets_threshold(intersection_size, union_size, threshold)
    ).select(
        F.least("id_a", "id_b").alias("retailer_a"),
        F.greatest("id_a", "id_b").alias("retailer_b"),
        intersection_size.alias("shared_products"),
        (intersection_size / union_size).alias("similarity"),
        F.exp(sign * F.col("gap")).alias("price_ratio"),
    )
