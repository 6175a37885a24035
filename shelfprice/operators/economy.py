"""Enrich shelf prices with exchange rates and inflation data.

``values`` is the table of current indicator values, one per indicator and day. The size of a series
depends on the date range rather than the data volume, so it can be broadcast in joins with prices.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.calendar import month_start
from shelfprice.operators import indicators
from shelfprice.operators.history import (
    ITEM_DAY_KEY,
    item_history_window,
    price_intervals,
)
from shelfprice.scaling.ordering import with_preceding_max
from shelfprice.scaling.quantiles import compute_exact_median
from shelfprice.sources.storage import materialize

PASS_THROUGH_LAGS = (0, 7, 14, 28, 56)
DAILY_CONTEXT_INDICATORS = (
    indicators.USD_BUY,
    indicators.USD_SELL,
    indicators.CONSUMER_PRICES,
)
MACRO_SERIES = {
    indicators.USD_BUY: "usd_buy",
    indicators.USD_SELL: "usd_sell",
    indicators.CONSUMER_PRICES: "ipc",
    indicators.ECONOMIC_ACTIVITY: "imae",
}


class AsOfLookup:
    """Looks up the latest positive value of one indicator on or before a day, without a shuffle."""

    def __init__(self, values: DataFrame, code: int):
        series = materialize(
            values.filter((values.codigo_indicador == code) & (values.valor > 0))
        )
        self._last_day = series.agg(F.max("fecha")).first()[0] or date.today()
        self._calendar = indicators.forward_fill_daily(series, self._last_day)

    def attach(self, df: DataFrame, day: Column, name: str) -> DataFrame:
        """Add the value as ``name`` and its publication date as ``<name>_day``, or nulls."""
        lookup = self._calendar.select(
            "calendar_day",
            F.col("source_day").alias(f"{name}_day"),
            F.col("valor").alias(name),
        )
        keyed = df.withColumn("calendar_day", F.least(day, F.lit(self._last_day)))
        return keyed.join(F.broadcast(lookup), "calendar_day", "left").drop(
            "calendar_day"
        )


def build_monthly_macro_table(values: DataFrame) -> DataFrame:
    """Build a wide table of monthly mean exchange rates, CPI and economic activity."""
    code_col = F.col("codigo_indicador")
    value_col = F.col("valor")
    series = (
        F.max(F.when(code_col == code, value_col)).alias(name)
        for code, name in MACRO_SERIES.items()
    )
    daily_values = (
        values.filter(code_col.isin(*MACRO_SERIES))
        .groupBy("fecha")
        .agg(*series)
        .withColumn("usd_spread", F.col("usd_sell") - F.col("usd_buy"))
    )
    columns = ("usd_buy", "usd_sell", "usd_spread", "ipc", "imae")
    return daily_values.groupBy(month_start("fecha")).agg(
        *(F.avg(name).alias(name) for name in columns)
    )


def with_daily_context(prices: DataFrame, values: DataFrame) -> DataFrame:
    """Add the exchange rates and the consumer price index as of each ``price_day``."""
    for code in DAILY_CONTEXT_INDICATORS:
        name = MACRO_SERIES[code]
        prices = AsOfLookup(values, code).attach(prices, F.col("price_day"), name)
        prices = prices.drop(f"{name}_day")
    return prices


def prices_in_usd(daily: DataFrame, values: DataFrame) -> DataFrame:
    """Convert daily prices to USD at the selling rate as of each ``price_day``."""
    with_rates = AsOfLookup(values, indicators.USD_SELL).attach(
        daily, F.col("price_day"), "rate"
    )
    return with_rates.select(
        *ITEM_DAY_KEY,
        "rate_day",
        F.col("rate").alias("usd_rate"),
        (F.col("price") / F.col("rate")).alias("price_usd"),
        (F.col("unit_price") / F.col("rate")).alias("unit_price_usd"),
    )


def compute_real_monthly_prices(daily: DataFrame, values: DataFrame) -> DataFrame:
    """Compute median unit prices per category and month, inflation-adjusted to the first month."""
    keys = ["category", "month_start"]
    prices = daily.select("category", month_start("price_day"), "unit_price")
    medians = compute_exact_median(prices, keys, "unit_price", "median_unit_price")
    cpi_lookup = AsOfLookup(values, indicators.CONSUMER_PRICES)
    monthly = materialize(cpi_lookup.attach(medians, F.col("month_start"), "ipc"))
    base_cpi = monthly.agg(F.min_by("ipc", "month_start")).scalar()
    real_price = (F.col("median_unit_price") * base_cpi / F.col("ipc")).alias(
        "real_unit_price"
    )
    return monthly.select(*keys, "observations", "median_unit_price", "ipc", real_price)


def estimate_exchange_rate_pass_through(
    daily: DataFrame, values: DataFrame, lags: Sequence[int] = PASS_THROUGH_LAGS
) -> DataFrame:
    """Regress log price changes on log USD rate changes since the previous price, per lag.

    ``lags`` are given in days.
    """
    lag_days = F.explode(F.lit(list(lags))).alias("lag_days")
    changes = (
        price_intervals(daily)
        .withColumnRenamed("valid_from", "price_day")
        .withColumn("previous_day", F.lag("price_day").over(item_history_window()))
        .filter(F.col("previous_day").isNotNull())
        .select("*", lag_days)
    )
    rate_lookup = AsOfLookup(values, indicators.USD_SELL)
    changes = rate_lookup.attach(changes, F.date_sub("price_day", "lag_days"), "rate")
    changes = rate_lookup.attach(
        changes, F.date_sub("previous_day", "lag_days"), "previous_rate"
    )
    log_changes = changes.dropna(subset=["rate", "previous_rate"]).select(
        "lag_days",
        F.log(F.col("rate") / F.col("previous_rate")).alias("x"),
        F.log(F.col("price") / F.col("previous_price")).alias("y"),
    )

    def variance_or_null(column: str) -> Column:
        return F.when(F.min(column) < F.max(column), F.var_pop(column))

    covariance = F.covar_pop("x", "y")
    regressions = log_changes.groupBy("lag_days").agg(
        F.count("*").alias("price_changes"),
        F.try_divide(covariance, variance_or_null("x")).alias("slope"),
        F.try_divide(
            covariance, F.sqrt(variance_or_null("x") * variance_or_null("y"))
        ).alias("correlation"),
    )
    all_lags = daily.sparkSession.range(1, numPartitions=1).select(lag_days)
    return all_lags.join(regressions, "lag_days", "left").fillna(0, "price_changes")


def convert_to_usd_point_in_time(listings: DataFrame, reports: DataFrame) -> DataFrame:
    """Convert listing prices to USD at the latest rate that had been fetched at load time.

    ``listings`` has ``row_seq``, ``loaded_at`` and ``price``; ``reports`` holds one exchange rate
    series. Both grow without bound, so they are unioned and ordered by time instead of joined.
    """
    fetches = reports.select(
        F.col("fetched_at").alias("loaded_at"),
        F.struct("fecha", *indicators.REPORT_ORDER, "valor").alias("report"),
    )
    latest_reports = fetches.groupBy("loaded_at").agg(F.max("report").alias("report"))
    timeline = listings.unionByName(latest_reports, allowMissingColumns=True)
    order_by = ["loaded_at", F.asc_nulls_first("row_seq")]
    with_rates = with_preceding_max(timeline, "known", F.col("report"), order_by)
    return with_rates.filter(F.col("row_seq").isNotNull()).select(
        *listings.columns,
        F.col("known.fecha").alias("rate_day"),
        F.col("known.valor").alias("usd_rate"),
        (F.col("price") / F.col("known.valor")).alias("price_usd"),
    )
