"""Build the price history (one price per retailer, product and day) and analyse price changes.

An *item* is a (retailer, product) pair. After ``daily_prices`` it has at most one row per
day, so a window over an item is bounded by the date range, regardless of scrape frequency.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfprice.functions.calendar import month_start, week_start
from shelfprice.operators.cleaning import typed_listings, with_unit_price
from shelfprice.scaling.quantiles import RATIO_BUCKET_RESOLUTION, compute_exact_median
from shelfprice.scaling.rows import first_per_key
from shelfprice.schemas import FINAL_PRICE, LIST_PRICE, SEGMENT, UNIT_PRICE, VOLUME
from shelfprice.sources.storage import materialize

ITEM_KEY = ("retailer", "product")
ITEM_DAY_KEY = (*ITEM_KEY, "price_day")
NO_CATEGORY = "sin categoria"

_MEASURE_COLUMNS = ("price", "ml", "unit_price")
_MEASURE_FIELDS_DDL = ", ".join(f"{name}: double" for name in _MEASURE_COLUMNS)
_ARCHIVED_VERSION_TYPE = f"struct<row_seq: bigint, {_MEASURE_FIELDS_DDL}>"
_DELIVERED_VERSION_TYPE = f"struct<received_at: timestamp, file_id: bigint, earliness: int, {_MEASURE_FIELDS_DDL}>"


def item_history_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by day, oldest first."""
    return Window.partitionBy(*ITEM_KEY).orderBy("price_day")


def get_price_observations(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rows with a valid day, retailer, product and price, keeping ``extra_columns``."""
    category = F.col("categoria_normalizada")
    observations = with_unit_price(typed_listings(raw)).select(
        F.col("retailer_normalizado").alias("retailer"),
        F.col("producto_normalizado").alias("product"),
        F.col("listed_on").alias("price_day"),
        *extra_columns,
        F.when(category != "", category).otherwise(NO_CATEGORY).alias("category"),
        F.col(FINAL_PRICE).alias("price"),
        F.col(LIST_PRICE).alias("list_price"),
        F.col(VOLUME).alias("ml"),
        F.col(UNIT_PRICE).alias("unit_price"),
        F.col(SEGMENT).alias("segment"),
        F.coalesce(F.col(FINAL_PRICE) < F.col(LIST_PRICE), F.lit(False)).alias(
            "on_offer"
        ),
    )
    return observations.filter(
        "price_day IS NOT NULL AND retailer != '' AND product != ''"
        " AND price > 0 AND segment IS NOT NULL"
    )


def first_of_day(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by item and day, keeping the row with the lowest ``row_seq``."""
    return first_per_key(observations, ITEM_DAY_KEY, ["row_seq"])


def daily_prices(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the daily price history from raw listings."""
    return first_of_day(get_price_observations(raw, "row_seq", *extra_columns))


def get_archived_versions(raw: DataFrame) -> DataFrame:
    """Extract price versions from raw listings, as input to ``corrected_prices``."""
    return get_price_observations(raw, "row_seq").select(
        *ITEM_DAY_KEY,
        F.struct("row_seq", *_MEASURE_COLUMNS).alias("archived"),
        F.lit(None).cast(_DELIVERED_VERSION_TYPE).alias("delivered"),
    )


def get_delivered_versions(records: DataFrame) -> DataFrame:
    """Extract price versions from delivered CSV records, as input to ``corrected_prices``."""
    negated_pos = (-F.col("record_pos")).alias("earliness")
    return get_price_observations(
        records, "file_id", "record_pos", "received_at"
    ).select(
        *ITEM_DAY_KEY,
        F.lit(None).cast(_ARCHIVED_VERSION_TYPE).alias("archived"),
        F.struct("received_at", "file_id", negated_pos, *_MEASURE_COLUMNS).alias(
            "delivered"
        ),
    )


def corrected_prices(versions: DataFrame) -> DataFrame:
    """Upsert delivered prices into the archived daily prices, recording each ``merge_action``.

    Uses the archive's first row and the latest file's first record. Both are kept in the result,
    so merging further versions into it is idempotent and order-independent.
    """
    archived = F.col("archived")
    delivered = F.col("delivered")
    action = (
        F.when(delivered.isNull(), "kept")
        .when(archived.isNull(), "inserted")
        .when(
            (archived.price == delivered.price) & (archived.ml == delivered.ml),
            "confirmed",
        )
        .otherwise("updated")
    )
    merged = versions.groupBy(*ITEM_DAY_KEY).agg(
        F.min(archived).alias("archived"), F.max(delivered).alias("delivered")
    )
    measures = {
        name: F.coalesce(delivered[name], archived[name]) for name in _MEASURE_COLUMNS
    }
    return merged.withColumns(
        {**measures, "file_id": delivered.file_id, "merge_action": action}
    )


def merge_price_feeds(
    delivered: DataFrame, archived: DataFrame, extracted: DataFrame
) -> DataFrame:
    """Merge the feeds into one price per item and day, tagged with its ``origin``.

    Files take precedence over the archive, and the archive over pages. Among files, the latest is
    used. Remaining ties are broken by taking the first row in the feed.
    """
    latest_first = [
        -F.unix_micros("received_at"),
        F.bitwise_not("file_id"),
        "record_pos",
    ]
    feeds = {
        "file": (delivered, latest_first),
        "archive": (archived, ["row_seq"]),
        "page": (extracted, ["catalog_pos", "category_pos", "capture_id", "item_pos"]),
    }
    observations = []
    for priority, (origin, (df, order_by)) in enumerate(feeds.items()):
        tags = {
            "origin": F.lit(origin),
            "precedence": F.array(F.lit(priority), *order_by),
        }
        observations.append(get_price_observations(df.withColumns(tags), *tags))
    merged = first_per_key(
        reduce(DataFrame.unionByName, observations), ITEM_DAY_KEY, ["precedence"]
    )
    discount = 100 * (F.col("list_price") - F.col("price")) / F.col("list_price")
    priced = merged.withColumn(
        "discount_pct", F.when(F.col("on_offer"), discount).otherwise(0.0)
    )
    return priced.drop("precedence", "list_price", "on_offer")


def merge_latest_prices(latest: DataFrame) -> DataFrame:
    """Merge latest-price rows into one per item, regardless of input order or duplicates."""
    latest_first = F.struct(-F.unix_date("last_day"), "row_seq")
    latest_row = F.min_by(
        F.struct("last_day", "row_seq", "price", "unit_price"), latest_first
    )
    merged = latest.groupBy(*ITEM_KEY).agg(
        F.min("first_day").alias("first_day"), latest_row.alias("last")
    )
    return merged.select(*ITEM_KEY, "first_day", "last.*")


def get_latest_prices(raw: DataFrame) -> DataFrame:
    """Return each item's first-seen day, last-seen day and latest price."""
    day = F.col("price_day")
    observations = get_price_observations(raw, "row_seq")
    return merge_latest_prices(
        observations.withColumns({"first_day": day, "last_day": day})
    )


def price_intervals(daily: DataFrame) -> DataFrame:
    """Collapse runs of unchanged prices into validity intervals; ``valid_to`` is exclusive."""
    window = item_history_window()
    interval_starts = daily.withColumns(
        {
            "previous_price": F.lag("price").over(window),
            "position": F.row_number().over(window),
            "end_position": F.count("*").over(Window.partitionBy(*ITEM_KEY)) + 1,
        }
    ).filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    next_start = F.coalesce(F.lead("position").over(window), "end_position")
    return interval_starts.select(
        *ITEM_KEY,
        F.col("price_day").alias("valid_from"),
        F.lead("price_day").over(window).alias("valid_to"),
        "price",
        "previous_price",
        (next_start - F.col("position")).alias("observations"),
    )


def price_steps(daily: DataFrame) -> DataFrame:
    """Pair each daily price with the item's previous one, regardless of the gap between them."""
    return daily.select(
        *ITEM_DAY_KEY,
        F.lag("price_day").over(item_history_window()).alias("previous_day"),
        F.lag("price").over(item_history_window()).alias("previous_price"),
        "price",
    ).filter(F.col("previous_day").isNotNull())


def filter_sharp_drops(price_pairs: DataFrame) -> DataFrame:
    """Filter the output of ``price_steps`` to price drops of at least 20%."""
    price = F.col("price")
    previous = F.col("previous_price")
    drops = price_pairs.filter(5 * price <= 4 * previous)
    return drops.withColumn("drop_share", 1 - price / previous)


def compute_price_change_stats(daily: DataFrame) -> DataFrame:
    """Count price changes and compute their median relative size per retailer and month."""
    price = F.col("price")
    previous = F.col("previous_price")
    price_pairs = materialize(
        price_steps(daily).select("retailer", month_start("price_day"), price, previous)
    )
    keys = ["retailer", "month_start"]
    counts = price_pairs.groupBy(keys).agg(
        F.count("*").alias("comparisons"),
        F.count_if(price > previous).alias("rises"),
        F.count_if(price < previous).alias("cuts"),
    )
    changes = price_pairs.filter(price != previous).withColumn(
        "size", F.abs(price - previous) / previous
    )
    medians = compute_exact_median(
        changes, keys, "size", "median_change", RATIO_BUCKET_RESOLUTION
    )
    return counts.join(medians.drop("observations"), keys, "left")


def fit_price_trends(daily: DataFrame, min_observations: int = 5) -> DataFrame:
    """Fit an exponential trend to each item's unit prices by log-linear regression."""
    day = F.unix_date("price_day").cast("double")
    log_price = F.log("unit_price")
    slope = F.regr_slope(log_price, day)
    fitted_last = F.avg(log_price) + slope * (F.max(day) - F.avg(day))
    trends = daily.groupBy(*ITEM_KEY).agg(
        F.count("*").alias("observations"),
        F.max("price_day").alias("last_day"),
        F.exp(30 * slope).alias("growth_30_days"),
        F.exp(fitted_last).alias("trend_unit_price"),
    )
    return trends.filter(F.col("observations") >= min_observations)


def compute_chained_price_index(daily: DataFrame) -> DataFrame:
    """Compute a weekly chained price index per category from items priced in consecutive weeks."""
    weekly = daily.groupBy("category", *ITEM_KEY, week_start("price_day")).agg(
        F.avg(F.log("unit_price")).alias("log_price")
    )
    item_window = Window.partitionBy("category", *ITEM_KEY).orderBy("week_start")
    is_matched = F.lag("week_start").over(item_window) == F.date_sub("week_start", 7)
    log_change = F.when(
        is_matched, F.col("log_price") - F.lag("log_price").over(item_window)
    )
    links = (
        weekly.withColumn("log_change", log_change)
        .groupBy("category", "week_start")
        .agg(
            F.count("log_change").alias("matched_items"),
            F.coalesce(F.avg("log_change"), F.lit(0.0)).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    index_columns = {
        "weekly_link": F.exp("log_link"),
        "price_index": 100 * F.exp(log_index),
    }
    return links.withColumns(index_columns).drop("log_link")


def count_segment_transitions(daily: DataFrame) -> DataFrame:
    """Count item transitions between price segments across consecutive months."""
    month_ends = first_per_key(
        daily.select(
            *ITEM_DAY_KEY,
            month_start("price_day"),
            F.col("segment").alias("to_segment"),
        ),
        [*ITEM_KEY, "month_start"],
        [F.desc("price_day")],
    )
    is_adjacent = F.lag("month_start").over(item_history_window()) == F.add_months(
        "month_start", -1
    )
    from_segment = F.when(is_adjacent, F.lag("to_segment").over(item_history_window()))
    from_segment_total = F.sum("listings").over(
        Window.partitionBy("month_start", "from_segment")
    )
    return (
        month_ends.withColumn("from_segment", from_segment)
        .filter(F.col("from_segment").isNotNull())
        .groupBy("month_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("listings"))
        .withColumn("share_of_origin", F.col("listings") / from_segment_total)
    )
