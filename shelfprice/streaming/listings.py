"""Streaming jobs on raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfprice.functions.calendar import to_utc_date, week_start
from shelfprice.functions.prices import to_cents
from shelfprice.operators import cleaning, economy, history, indicators
from shelfprice.operators.indicators import USD_SELL, IndicatorSelection, parse_day
from shelfprice.schemas import FINAL_PRICE, SEGMENT, UNIT_PRICE, VOLUME
from shelfprice.sources.batch_tables import AppendTable, KeyedTable
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.run_settings import RunSettings
from shelfprice.sources.storage import materialize
from shelfprice.streaming.jobs import StreamJob, min_timestamp_literal
from shelfprice.streaming.state import compute_interval_changes


class CleanListings(StreamJob):
    """Maintains the clean listings table, with each listing's occurrence count in ``sightings``.

    The state store holds one entry per listing, so the cost of a batch depends only on its size.
    """

    name = "live_clean_listings"
    reads = ("raw_listings",)
    schema = f"""
        row_seq bigint, retailer_normalizado string, producto_normalizado string,
        {FINAL_PRICE} double, {UNIT_PRICE} double, {SEGMENT} string, sightings bigint"""

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.listings = KeyedTable(
            outputs, self.name, self.schema, cleaning.LISTING_KEY
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        listings = cleaning.get_valid_listings(raw).groupBy(*cleaning.LISTING_KEY)
        return listings.agg(
            F.min("row_seq").alias("row_seq"),
            F.min_by(VOLUME, "row_seq").alias(VOLUME),
            F.count("*").alias("sightings"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.listings.upsert(label, cleaning.with_unit_price(batch))

    def result(self) -> DataFrame:
        return self.listings.read()


class WeeklySummary(StreamJob):
    """Maintains price aggregates per retailer and week; late rows go to a separate table."""

    name = "weekly_summary"
    reads = ("raw_listings",)
    keys = ("retailer", "week_start")
    schema = """
        retailer string, week_start date, listings bigint, late_listings bigint, cents double,
        min_unit_price double, max_unit_price double"""
    late_schema = """
        row_seq bigint, retailer string, product string, price_day date, loaded_at timestamp,
        unit_price double"""

    def __init__(self, outputs: Outputs, allowed_delay_days: int = 7):
        super().__init__(outputs)
        self.weeks = KeyedTable(outputs, self.name, self.schema, self.keys)
        self.late_listings = AppendTable(outputs, "late_listings", self.late_schema)
        self._allowed_delay_days = allowed_delay_days

    def prepare(self, raw: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(to_utc_date("loaded_at"), "price_day") > self._allowed_delay_days
        )
        return history.get_price_observations(raw, "row_seq", "loaded_at").select(
            "row_seq",
            *history.ITEM_DAY_KEY,
            "loaded_at",
            "unit_price",
            is_late.alias("is_late"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.late_listings.append(label, batch.filter("is_late"))
        on_time_price = F.when(~F.col("is_late"), F.col("unit_price"))
        totals = batch.groupBy("retailer", week_start("price_day")).agg(
            F.count(on_time_price).alias("listings"),
            F.count_if("is_late").alias("late_listings"),
            F.sum(to_cents(on_time_price)).alias("cents"),
            F.min(on_time_price).alias("min_unit_price"),
            F.max(on_time_price).alias("max_unit_price"),
        )
        self.weeks.merge(label, materialize(totals), self._add_up)

    def result(self) -> DataFrame:
        mean = (F.try_divide("cents", "listings") / 100).alias("mean_unit_price")
        return self.weeks.read().select(
            *self.keys,
            "listings",
            "late_listings",
            mean,
            "min_unit_price",
            "max_unit_price",
        )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.keys).agg(
            *(
                F.sum(name).alias(name)
                for name in ("listings", "late_listings", "cents")
            ),
            F.min("min_unit_price").alias("min_unit_price"),
            F.max("max_unit_price").alias("max_unit_price"),
        )


class CurrentPrices(StreamJob):
    """Maintains each item's first and last day and its latest price; one state entry per item."""

    name = "current_prices"
    reads = ("raw_listings",)
    schema = """
        retailer string, product string, first_day date, last_day date, row_seq bigint,
        price double, unit_price double"""

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.prices = KeyedTable(outputs, self.name, self.schema, history.ITEM_KEY)

    def prepare(self, raw: DataFrame) -> DataFrame:
        return history.get_latest_prices(raw)

    def store(self, batch: DataFrame, label: str) -> None:
        self.prices.upsert(label, batch)

    def result(self) -> DataFrame:
        return self.prices.read()


class PriceIntervals(StreamJob):
    """Maintains the price history as validity intervals. A batch writes only changed intervals."""

    name = "price_intervals"
    reads = ("raw_listings",)
    has_large_state = True
    schema = """
        retailer string, product string, valid_from date, valid_to date, price double,
        previous_price double, observations bigint"""

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        key = [*history.ITEM_KEY, "valid_from"]
        self.intervals = KeyedTable(
            outputs, self.name, self.schema, key, history.ITEM_KEY
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return compute_interval_changes(history.get_price_observations(raw, "row_seq"))

    def store(self, batch: DataFrame, label: str) -> None:
        is_deleted = F.col("price").isNull()
        self.intervals.upsert(
            label, batch.filter(~is_deleted), replacing=batch.filter(is_deleted)
        )

    def result(self) -> DataFrame:
        return self.intervals.read()


class PriceDropAlerts(StreamJob):
    """Maintains an alert for each day on which an item's price dropped by 20% or more.

    Every drop starts a new price interval, so alerts are derived from the interval changes.
    """

    name = "price_drop_alerts"
    reads = ("raw_listings",)
    has_large_state = True
    schema = """
        retailer string, product string, price_day date, previous_day date,
        previous_price double, price double, drop_share double"""

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.alerts = KeyedTable(
            outputs, self.name, self.schema, history.ITEM_DAY_KEY, history.ITEM_KEY
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        changes = compute_interval_changes(
            history.get_price_observations(raw, "row_seq")
        )
        return changes.withColumnRenamed("valid_from", "price_day")

    def store(self, batch: DataFrame, label: str) -> None:
        self.alerts.upsert(label, history.filter_sharp_drops(batch), replacing=batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


class UsdListings(StreamJob):
    """Converts listing prices to USD at the latest selling rate fetched before they were loaded.

    Every rate report is stored; the catalog and date range apply only at conversion time. When a
    report arrives late, or a change to these settings includes or excludes it, the listings loaded
    after it was fetched are repriced.
    """

    name = "usd_listings"
    reads = ("raw_listings", "indicator_responses")
    schema = """
        row_seq bigint, loaded_at timestamp, price double, rate_day date, usd_rate double,
        price_usd double"""
    rates_schema = """
        codigo_indicador bigint, fetched_at timestamp, response_id bigint, row_pos int, fecha date,
        valor double"""
    _listing = ("row_seq", "loaded_at", "price")

    def __init__(
        self,
        outputs: Outputs,
        indicator_catalog: DataFrame,
        start: str = indicators.DEFAULT_START,
        end: str | None = None,
    ):
        super().__init__(outputs)
        # Rows are stored in arrival order. The key includes the load time as a number, for which
        # Parquet keeps statistics, so a filter on it skips older files.
        table_schema = f"{self.schema}, loaded_micros bigint"
        self.listings = KeyedTable(
            outputs, self.name, table_schema, ["row_seq", "loaded_micros"], ()
        )
        self.rates = AppendTable(outputs, "usd_rates", self.rates_schema)
        self.settings = RunSettings(outputs, self.name, self.listings)
        usd_indicator = indicator_catalog.filter(F.col("codigo_indicador") == USD_SELL)
        self._selection = IndicatorSelection.of(usd_indicator, start, end)
        self._end = end

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        self._follow_settings()
        return super().start(*streams, **trigger)

    def prepare(self, raw: DataFrame, responses: DataFrame) -> DataFrame:
        listings = raw.select(
            "row_seq", "loaded_at", cleaning.final_price().alias("price")
        )
        rates = responses.filter(F.col("codigo_indicador") == USD_SELL)
        return listings.filter("price > 0").unionByName(rates, allowMissingColumns=True)

    def store(self, batch: DataFrame, label: str) -> None:
        self._follow_settings()
        parsed = indicators.parse_responses(
            batch.filter(F.col("response_id").isNotNull())
        )
        new_rates = self.rates.append(
            label, indicators.get_dated_reports(parsed).filter("valor > 0")
        )
        new_listings = batch.filter(F.col("row_seq").isNotNull()).select(*self._listing)
        affected_listings = self._loaded_after(
            new_rates.filter(self._selection.holds())
        )
        self._price(
            label, new_listings.unionByName(affected_listings, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.listings.read().drop("loaded_at", "loaded_micros", "price")

    def _follow_settings(self) -> None:
        """Reprice listings when the settings change, which is every midnight if no end is set."""
        self._selection = self._selection._replace(last_day=parse_day(self._end))
        previous = self.settings.latest()
        current = self._selection.as_note()
        if previous != current:
            was_selected = (
                IndicatorSelection.from_note(previous).holds()
                if previous
                else F.lit(False)
            )
            affected_rates = self.rates.read().filter(
                was_selected != self._selection.holds()
            )
            self._price(
                self.settings.propose(current).label, self._loaded_after(affected_rates)
            )

    def _loaded_after(self, reports: DataFrame) -> DataFrame:
        """Return the stored listings these rate reports may affect, each with its ``old_rate``."""
        since = F.unix_micros(min_timestamp_literal(reports, "fetched_at"))
        affected = self.listings.read().filter(F.col("loaded_micros") >= since)
        return affected.select(
            *self._listing, F.struct("rate_day", "usd_rate").alias("old_rate")
        )

    def _price(self, label: str, listings: DataFrame) -> None:
        priced = economy.convert_to_usd_point_in_time(
            listings, self.rates.read().filter(self._selection.holds())
        )
        changed = priced.filter(
            ~F.struct("rate_day", "usd_rate").eqNullSafe(F.col("old_rate"))
        )
        self.listings.upsert(
            label, changed.withColumn("loaded_micros", F.unix_micros("loaded_at"))
        )
