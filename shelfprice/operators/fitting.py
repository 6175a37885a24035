"""Iterative price models: k-means tiers, sigma-clipped means and retailer effects."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import SEGMENT_UPPER_BOUNDS
from shelfprice.operators.history import ITEM_KEY
from shelfprice.scaling.joins import HotKeys
from shelfprice.schemas import SEGMENT, UNIT_PRICE
from shelfprice.sources.storage import iterate, materialize

# Prevents floating-point error from removing prices that lie exactly on the clipping limit.
_CLIPPING_EPSILON = 1e-9


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("rows")) / F.sum("rows")


def fit_price_tiers(clean: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Fit price tiers by k-means on the log unit price, initialised from the price segments.

    Each iteration reads one row per distinct price and collects one centroid per tier.
    """
    log_price = F.log(UNIT_PRICE)
    segmented = clean.filter(F.col(SEGMENT).isNotNull())
    prices = materialize(
        segmented.groupBy(SEGMENT, UNIT_PRICE).agg(F.count("*").alias("rows"))
    )

    def aggregate_by_tier(tier: Column) -> DataFrame:
        return prices.groupBy(tier.cast("int").alias("tier")).agg(
            F.sum("rows").alias("listings"),
            F.exp(_weighted_mean(log_price)).alias("typical_unit_price"),
            F.min(UNIT_PRICE).alias("min_unit_price"),
            F.max(UNIT_PRICE).alias("max_unit_price"),
            _weighted_mean(log_price).alias("centre"),
        )

    tiers = aggregate_by_tier(
        F.array_position(F.lit(list(SEGMENT_UPPER_BOUNDS)), F.col(SEGMENT))
    )
    previous_sizes = {}
    for _ in range(max_iterations):
        current_tiers = tiers.collect()
        # Tiers are adjacent price ranges, so unchanged sizes mean that no row was reassigned.
        sizes = {row.tier: row.listings for row in current_tiers}
        if sizes == previous_sizes:
            break
        previous_sizes = sizes
        distances = [
            F.struct(
                F.abs(log_price - row.centre).alias("distance"),
                F.lit(row.tier).alias("tier"),
            )
            for row in current_tiers
        ]
        tiers = aggregate_by_tier(F.array_min(F.array(*distances))["tier"])
    return tiers.drop("centre")


def compute_clipped_category_means(
    daily: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each category's geometric mean price after iterative sigma clipping of log prices.

    The retained prices always form a contiguous range, so the state is one row per category.
    """
    log_price = F.col("x")
    prices = materialize(
        daily.groupBy("category", F.log("unit_price").alias("x")).agg(
            F.count("*").alias("rows")
        )
    )
    hot_categories = HotKeys(prices, ["category"])
    initial_state = prices.groupBy("category").agg(
        F.sum("rows").alias("total"),
        F.sum("rows").alias("kept"),
        _weighted_mean(log_price).alias("mean"),
        F.min(log_price).alias("low"),
        F.max(log_price).alias("high"),
        F.lit(0).alias("rounds"),
        F.lit(False).alias("settled"),
    )

    def clip_outliers(state: DataFrame) -> DataFrame:
        unconverged = hot_categories.join(prices, state.filter("NOT settled"))
        # Centre on the previous mean so the variance is numerically stable for near-equal prices.
        offset = log_price - F.col("mean")
        variance = _weighted_mean(offset * offset) - _weighted_mean(offset) ** 2
        limit = (
            num_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0))) + _CLIPPING_EPSILON
        )
        mean = _weighted_mean(log_price)
        has_outliers = (F.min(log_price) < mean - limit) | (
            F.max(log_price) > mean + limit
        )
        clipped = (
            unconverged.filter(log_price.between(F.col("low"), F.col("high")))
            .groupBy("category", "total")
            .agg(
                F.sum("rows").alias("kept"),
                mean.alias("mean"),
                F.greatest(F.min(log_price), mean - limit).alias("low"),
                F.least(F.max(log_price), mean + limit).alias("high"),
                (F.max("rounds") + has_outliers.cast("int")).alias("rounds"),
                (~has_outliers).alias("settled"),
            )
        )
        return clipped.unionByName(state.filter("settled"))

    final_state = iterate(
        initial_state,
        clip_outliers,
        until=lambda state: state.filter("NOT settled").isEmpty(),
    )
    removed_count = (F.col("total") - F.col("kept")).alias("removed")
    geometric_mean = F.exp("mean").alias("typical_unit_price")
    return final_state.select(
        "category", "kept", removed_count, "rounds", geometric_mean
    )


def _chebyshev_schedule(least_progress: float) -> Iterator[tuple[float, float]]:
    """Yield each step's momentum and step size for Chebyshev acceleration of a linear iteration."""
    centre = (1 + least_progress) / 2
    radius = (1 - least_progress) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * previous_ratio, 2 * ratio / radius


def fit_retailer_price_levels(
    daily: DataFrame, shrinkage: float = 0.1, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each retailer's price level, controlling for product mix; 1 is the market level.

    An item's mean log price is modelled as a retailer effect plus a product effect, with a ridge
    penalty of ``shrinkage`` on the former. The effects are fitted by alternating least squares with
    momentum, until the log levels are provably within ``tolerance`` of the optimum.
    """
    items = materialize(
        daily.groupBy(*ITEM_KEY).agg(F.avg(F.log("unit_price")).alias("log_price"))
    )
    hot_products = HotKeys(items, ["product"])
    # A product's own effect explains its price completely unless several retailers sell it.
    shared_products = (
        items.groupBy("product").count().filter(F.col("count") > 1).select("product")
    )
    shared_items = materialize(hot_products.join(items, shared_products))
    hot_retailers = HotKeys(shared_items, ["retailer"])

    # An unaccelerated step removes at least this fraction of the error, so the last correction
    # bounds the remaining error.
    schedule = _chebyshev_schedule(least_progress=shrinkage / (1 + shrinkage))
    effect = F.col("effect")
    velocity = F.col("velocity")
    correction = F.col("correction")

    def with_correction(state: DataFrame) -> DataFrame:
        """Add each retailer effect's ``correction`` from one alternating least squares step."""
        net_prices = hot_retailers.join(
            shared_items, state.select("retailer", "effect")
        ).select(*ITEM_KEY, (F.col("log_price") - effect).alias("net"))
        product_effects = net_prices.groupBy("product").agg(
            F.avg("net").alias("product_effect")
        )
        residuals = hot_products.join(net_prices, product_effects).groupBy("retailer")
        residuals = residuals.agg(
            F.sum(F.col("net") - F.col("product_effect")).alias("residual")
        )
        neg_gradient = (
            F.coalesce("residual", F.lit(0.0)) / F.col("products") - shrinkage * effect
        )
        joined = state.join(residuals, "retailer", "left")
        return joined.withColumn("correction", neg_gradient / (1 + shrinkage)).drop(
            "residual"
        )

    def update_effects(state: DataFrame) -> DataFrame:
        momentum, step_size = next(schedule)
        with_velocity = state.withColumn(
            "velocity", momentum * velocity + step_size * correction
        )
        return with_correction(with_velocity.withColumn("effect", effect + velocity))

    def has_converged(state: DataFrame) -> bool:
        return state.filter(F.abs(correction) / shrinkage > tolerance).isEmpty()

    initial_state = items.groupBy("retailer").agg(F.count("*").alias("products"))
    initial_state = initial_state.withColumns(
        {"effect": F.lit(0.0), "velocity": F.lit(0.0)}
    )
    final_state = iterate(
        with_correction(initial_state), update_effects, until=has_converged
    )
    return final_state.select(
        "retailer", "products", F.exp(effect + correction).alias("price_level")
    )
