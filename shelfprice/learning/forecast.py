"""Forecast unit prices up to four weeks ahead.

Shelf prices are mostly stable, while offers and parsing errors are temporary. The forecast therefore
reverts from the last price towards the item's regular price. The reversion rate for each price
situation and horizon is selected by backtesting on the four weeks before the forecast origin.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.learning.validation import TEST_PERIOD_DAYS, start_of_test_period
from shelfprice.operators.history import ITEM_DAY_KEY, item_history_window
from shelfprice.sources.storage import materialize

# Candidate rates for the backtest: 0 keeps the last price, 1 fully reverts to the regular price.
REVERSION_RATES = (0.0, 0.25, 0.5, 0.75, 1.0)
# A price beyond this factor above or below the regular price is a jump; no discount is that large.
JUMP_FACTOR = 2.0
# With fewer backtest cases than this, offers and jumps default to full reversion.
MIN_BACKTEST_CASES = 30


def _with_forecast_features(daily_prices: DataFrame) -> DataFrame:
    """Add point-in-time forecast features, using only each item's current and earlier rows."""
    price = F.col("unit_price")
    on_offer = F.col("on_offer")
    regular = F.col("regular_price")
    prior_window = item_history_window().rowsBetween(Window.unboundedPreceding, -1)
    # Check the current undiscounted price against the last two non-offer prices, because list
    # prices are sometimes parsed incorrectly or inflated for an offer.
    undiscounted = F.when(
        on_offer, price * (F.col("list_price") / F.col("price"))
    ).otherwise(price)
    daily_prices = daily_prices.withColumn(
        "last_plain", F.last(F.when(~on_offer, price), True).over(prior_window)
    )
    second_last = F.last(F.when(~on_offer, F.col("last_plain")), True).over(
        prior_window
    )
    reference_prices = F.array_sort(
        F.array_compact(F.array("last_plain", second_last, undiscounted))
    )
    median = F.get("evidence", F.when(F.size("evidence") == 3, 1).otherwise(0))

    is_jump = F.greatest(price / regular, regular / price) > JUMP_FACTOR
    feature_struct = F.struct(
        F.col("price_day").alias("last_day"),
        price.alias("last_unit_price"),
        F.when(on_offer, "offer")
        .when(is_jump, "jump")
        .otherwise("steady")
        .alias("situation"),
        F.when(on_offer, F.least(regular, price * JUMP_FACTOR))
        .when(is_jump, regular)
        .otherwise(price)
        .alias("regular_price"),
    )
    enriched = daily_prices.withColumn("evidence", reference_prices).withColumn(
        "regular_price", median
    )
    return enriched.select(*ITEM_DAY_KEY, price, feature_struct.alias("outlook"))


def _build_backtest_cases(features: DataFrame, cutoff: date) -> DataFrame:
    """Return rows on or after ``cutoff``, each with its item's latest features from before it."""
    known_features = F.when(F.col("price_day") < cutoff, F.col("outlook"))
    weeks_ahead = F.least(F.ceil(F.datediff("price_day", "last_day") / 7), F.lit(5))
    return (
        features.withColumn(
            "outlook", F.last(known_features, True).over(item_history_window())
        )
        .filter((F.col("price_day") >= cutoff) & F.col("outlook").isNotNull())
        .select(*ITEM_DAY_KEY, "unit_price", "outlook.*")
        .withColumn("weeks_ahead", weeks_ahead)
    )


def _forecast() -> Column:
    last_price = F.col("last_unit_price")
    return last_price * F.pow(F.col("regular_price") / last_price, F.col("reversion"))


def _abs_log_error(forecast: Column) -> Column:
    return F.abs(F.log(forecast / F.col("unit_price")))


def forecast_prices(daily_prices: DataFrame) -> DataFrame:
    """Forecast the last four weeks of the price history using only earlier rows."""
    features = materialize(_with_forecast_features(daily_prices))
    cutoff = start_of_test_period(features)
    backtest = _build_backtest_cases(
        features.filter(F.col("price_day") < cutoff),
        cutoff - timedelta(TEST_PERIOD_DAYS),
    )
    group_keys = ["situation", "weeks_ahead"]
    # Small enough to broadcast: three situations by five horizons gives at most 15 rows.
    model = (
        backtest.withColumn("reversion", F.explode(F.lit(list(REVERSION_RATES))))
        .groupBy(*group_keys, "reversion")
        .agg(
            F.round(F.avg(_abs_log_error(_forecast())), 9).alias("error"),
            F.count("*").alias("cases"),
        )
        .filter(F.col("cases") >= MIN_BACKTEST_CASES)
        .groupBy(group_keys)
        .agg(F.min_by("reversion", F.struct("error", "reversion")).alias("reversion"))
    )
    default_reversion = F.when(F.col("situation") == "steady", 0.0).otherwise(1.0)
    return (
        _build_backtest_cases(features, cutoff)
        .join(F.broadcast(model), group_keys, "left")
        .withColumn("reversion", F.coalesce("reversion", default_reversion))
        .withColumn("forecast_unit_price", _forecast())
        .select(
            *ITEM_DAY_KEY,
            "unit_price",
            "last_unit_price",
            "forecast_unit_price",
            "situation"
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute mean absolute log error for the forecast and the last-price baseline.

    Errors are reported per situation and overall.
    """
    errors = forecasts.rollup("situation").agg(
        F.count("*").alias("forecasts"),
        F.avg(_abs_log_error(F.col("forecast_unit_price"))).alias("forecast_error"),
        F.avg(_abs_log_error(F.col("last_unit_price"))).alias("last_price_error"),
    )
    return errors.fillna("all", "situation")
