"""Streaming jobs on page captures.

Each job keeps capture ids in the state store, so duplicates are detected however late they arrive,
without scanning historical data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators import crawl, extraction
from shelfprice.operators.catalog import get_enabled_sources
from shelfprice.scaling.joins import HotKeys, salted_join, with_bloom_match_flag
from shelfprice.sources.batch_tables import AppendTable, KeyedTable
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import materialize
from shelfprice.streaming.jobs import StreamJob, min_timestamp_literal
from shelfprice.streaming.state import deduplicate_stream

ATTEMPTS_SCHEMA = """
    capture_id bigint, url string, site string, captured_on date, fetched_at timestamp,
    failed boolean"""


class ExtractListings(StreamJob):
    """Appends the listings of each new capture to a raw table, and failed captures to another."""

    name = "live_raw_listings"
    reads = ("page_captures",)
    schema = """
        catalog_pos bigint, category_pos int, capture_id bigint, item_pos int,
        fecha_extraccion date, retailer string, categoria string, producto string,
        precio_lista_crc double, precio_oferta_crc double, descuento_pct double,
        presentacion_ml double, url_fuente string, tipo_extraccion string"""
    failures_schema = (
        "capture_id bigint, url string, captured_on date, status int, outcome string"
    )

    def __init__(
        self,
        outputs: Outputs,
        catalog: DataFrame,
        rendered_sites: Sequence[str] = extraction.RENDERED_SITES,
    ):
        super().__init__(outputs)
        self.listings = AppendTable(outputs, self.name, self.schema)
        self.failures = AppendTable(outputs, "failed_captures", self.failures_schema)
        self._sources = get_enabled_sources(catalog)
        self._rendered_sites = rendered_sites

    def prepare(self, captures: DataFrame) -> DataFrame:
        flagged = with_bloom_match_flag(captures, "is_listed", self._sources, "url")
        parsed = extraction.parse_pages(
            flagged, self._rendered_sites, wanted=F.col("is_listed")
        )
        return deduplicate_stream(parsed, "capture_id")

    def store(self, batch: DataFrame, label: str) -> None:
        listings = extraction.source_listings(
            self._sources, batch, HotKeys(batch, ["url"])
        )
        self.listings.append(label, listings)
        self.failures.append(label, batch.filter("outcome != 'ok'"))

    def result(self) -> DataFrame:
        return self.listings.read()


class SourceHealth(StreamJob):
    """Maintains failure counts and streaks per URL.

    Each URL has a *tail*: its latest ``tail_attempts`` attempts plus one aggregate of all earlier
    ones. New and late attempts are merged into the tail, so their cost does not grow with history.
    A URL is recomputed from all its attempts only when it receives one older than its tail.
    """

    name = "source_health"
    reads = ("page_captures",)
    schema = """
        url string, captures bigint, failures bigint, current_streak bigint, longest_streak bigint,
        last_ok_day date, last_attempt struct<fetched_at: timestamp, capture_id: bigint>"""

    def __init__(self, outputs: Outputs, tail_attempts: int = 16):
        super().__init__(outputs)
        self.health = KeyedTable(outputs, self.name, self.schema, ["url"])
        self._tails = KeyedTable(outputs, f"{self.name}_tails", self.schema, ["url"])
        self._tail_attempts = tail_attempts
        self._attempts = AppendTable(
            outputs, f"{self.name}_attempts", ATTEMPTS_SCHEMA, ["url"]
        )

    def prepare(self, captures: DataFrame) -> DataFrame:
        return deduplicate_stream(crawl.get_fetch_attempts(captures), "capture_id")

    def store(self, batch: DataFrame, label: str) -> None:
        new_records = crawl.build_health_records(self._attempts.append(label, batch))
        batch_urls = new_records.groupBy("url").agg(
            F.min("last_attempt").alias("first_new")
        )
        if not self._tails.has(label):
            records = new_records.unionByName(self._records_before(batch_urls, label))
            self._tails.upsert(
                label, crawl.compact_old_attempts(records, self._tail_attempts)
            )
        self.health.upsert(
            label, crawl.combine_health(self._tails.read(matching=batch_urls))
        )

    def _records_before(self, batch_urls: DataFrame, label: str) -> DataFrame:
        """Return each URL's tail, or all its prior attempts if ``first_new`` predates the tail."""
        tails = materialize(
            self._tails.read(matching=batch_urls).join(batch_urls, "url")
        )
        urls_to_rebuild = tails.filter(
            "captures > 1 AND last_attempt > first_new"
        ).select("url")
        records = tails.drop("first_new")
        if urls_to_rebuild.isEmpty():
            return records
        prior_attempts = self._attempts.read(before=label, near=urls_to_rebuild)
        rebuilt = crawl.build_health_records(
            salted_join(prior_attempts, urls_to_rebuild, ["url"])
        )
        return records.join(urls_to_rebuild, "url", "left_anti").unionByName(rebuilt)

    def result(self) -> DataFrame:
        return self.health.read().drop("last_attempt")


class CrawlSessions(StreamJob):
    """Maintains crawl sessions per site. A batch extends or merges those within the session gap.

    Prior attempts are read only for the hours the batch affects, regardless of session length.
    """

    name = "crawl_sessions"
    reads = ("page_captures",)
    _figures = (
        "started_at timestamp, ended_at timestamp, captures bigint, failures bigint"
    )
    schema = f"site string, {_figures}, short_pauses bigint"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        # Rows are stored in arrival order, and Parquet keeps statistics for numeric timestamps,
        # so a batch can skip files outside its time range.
        key = ["site", "started_at", "ended_micros"]
        self.sessions = KeyedTable(
            outputs, self.name, f"{self.schema}, ended_micros long", key, ()
        )
        ticks_schema = f"site string, tick bigint, {self._figures}"
        self._ticks = AppendTable(outputs, f"{self.name}_ticks", ticks_schema)

    def prepare(self, captures: DataFrame) -> DataFrame:
        return deduplicate_stream(crawl.get_fetch_attempts(captures), "capture_id")

    def store(self, batch: DataFrame, label: str) -> None:
        ticks = self._ticks.append(label, crawl.count_attempts_per_tick(batch))
        prior_ticks = self._ticks.read(before=label).filter(
            crawl.build_adjacent_hours_filter(ticks)
        )
        affected = materialize(self._reached(ticks))
        updated = crawl.update_sessions(
            ticks, prior_ticks, affected.drop("ended_micros")
        )
        upserts = updated.withColumn("ended_micros", F.unix_micros("ended_at"))
        self.sessions.upsert(label, upserts, replacing=affected)

    def _reached(self, ticks: DataFrame) -> DataFrame:
        """Return stored sessions within one session gap of the time range of their site's ticks."""
        gap = crawl.SESSION_GAP_MICROS
        time_ranges = ticks.groupBy("site").agg(
            (F.unix_micros(F.min("started_at")) - gap).alias("since"),
            (F.unix_micros(F.max("ended_at")) + gap).alias("until"),
        )
        is_recent = (
            F.col("ended_micros")
            > F.unix_micros(min_timestamp_literal(ticks, "started_at")) - gap
        )
        candidates = self.sessions.read().filter(is_recent).join(time_ranges, "site")
        affected = candidates.filter(
            "ended_micros > since AND unix_micros(started_at) < until"
        )
        return affected.drop("since", "until")

    def result(self) -> DataFrame:
        return self.sessions.read().drop("ended_micros")
