"""Crawler politeness and health metrics: sessions per host and failures per URL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.calendar import to_utc_date
from shelfprice.operators.pages import is_successful_response
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.ordering import with_preceding_max
from shelfprice.scaling.rows import get_top_n_per_key
from shelfprice.sources.storage import materialize

# The minimum delay between requests to a host, and the inactivity gap that ends a session.
CRAWL_DELAY_MICROS = 2 * 1_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
HOUR_MICROS = 60 * 60 * 1_000_000

ATTEMPT_ORDER = ("fetched_at", "capture_id")
_SESSION_COUNTS = ("captures", "failures", "short_pauses")


def url_host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if it has none."""
    return F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)).alias("site")


def get_fetch_attempts(captures: DataFrame) -> DataFrame:
    """Return captures without response bodies, adding the ``site`` and a ``failed`` flag."""
    failed = (~is_successful_response()).alias("failed")
    return captures.select(
        "capture_id", "url", url_host(), "captured_on", "fetched_at", failed
    )


def build_health_records(attempts: DataFrame) -> DataFrame:
    """Build one health record per attempt, to be merged by ``combine_health``."""
    failures = F.col("failed").cast("bigint")
    return attempts.select(
        "url",
        F.lit(1).cast("bigint").alias("captures"),
        *(
            failures.alias(name)
            for name in ("failures", "current_streak", "longest_streak")
        ),
        F.when(~F.col("failed"), F.col("captured_on")).alias("last_ok_day"),
        F.struct(*ATTEMPT_ORDER).alias("last_attempt"),
    )


def combine_health(records: DataFrame) -> DataFrame:
    """Aggregate health records into one per URL.

    A URL's input may hold single attempts and at most one summary record, which must precede them.
    """
    attempt = F.col("last_attempt")
    successful_attempt = F.when(F.col("last_ok_day").isNotNull(), attempt)
    # Group each success with the consecutive failures that follow it.
    streaks = (
        with_preceding_max(
            records, "last_success", successful_attempt, [attempt], keys=["url"]
        )
        .groupBy("url", F.coalesce(successful_attempt, "last_success"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("captures", "failures", "current_streak")
            ),
            F.max("longest_streak").alias("longest_streak"),
            F.max("last_ok_day").alias("last_ok_day"),
            F.max(attempt).alias("last_attempt"),
        )
    )
    return streaks.groupBy("url").agg(
        F.sum("captures").alias("captures"),
        F.sum("failures").alias("failures"),
        F.max_by("current_streak", attempt).alias("current_streak"),
        F.max(F.greatest("current_streak", "longest_streak")).alias("longest_streak"),
        F.max_by("last_ok_day", attempt).alias("last_ok_day"),
        F.max(attempt).alias("last_attempt"),
    )


def compact_old_attempts(records: DataFrame, keep_n: int) -> DataFrame:
    """Keep the latest ``keep_n`` attempts per URL and compact older ones into a summary record.

    ``combine_health`` gives the same output for the result as for ``records``. Further attempts
    can be combined with the result, provided they are later than the summary record.
    """
    records = materialize(records)
    latest = materialize(
        get_top_n_per_key(records, ["url"], [F.desc("last_attempt")], keep_n + 1)
    )
    cutoffs = latest.filter(F.col("place") > keep_n).select(
        "url", F.col("last_attempt").alias("cut")
    )
    old = (
        salted_join(records, cutoffs, ["url"]).filter("last_attempt <= cut").drop("cut")
    )
    return (
        latest.filter(F.col("place") <= keep_n)
        .drop("place")
        .unionByName(combine_health(old))
    )


def _floor_to_interval(micros: Column, interval: int) -> Column:
    return micros - F.pmod(micros, F.lit(interval))


def count_attempts_per_tick(attempts: DataFrame) -> DataFrame:
    """Count already deduplicated attempts per site and ``tick``, a bucket one crawl delay long.

    Every gap within a tick violates the crawl delay, and other violations only occur between
    adjacent ticks. The number of ticks per host and day is bounded regardless of request volume.
    ``tick`` holds the bucket's start in microseconds.
    """
    tick = _floor_to_interval(F.unix_micros("fetched_at"), CRAWL_DELAY_MICROS).alias(
        "tick"
    )
    return attempts.groupBy("site", tick).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("captures"),
        F.count_if("failed").alias("failures"),
    )


def build_adjacent_hours_filter(ticks: DataFrame) -> Column:
    """Build a ``tick`` predicate covering the hours that contain these ticks or adjacent ones.

    The number of hours collected is bounded by the date range. The predicate uses ranges because
    Parquet pushdown reduces a long IN list to its min and max, which would skip no data between
    a late-arriving attempt and the new ones.
    """
    adjacent_ticks = (F.col("tick") + offset * CRAWL_DELAY_MICROS for offset in (-1, 1))
    hours = F.array(*(_floor_to_interval(tick, HOUR_MICROS) for tick in adjacent_ticks))
    starts = set(
        ticks.select(F.explode(hours).alias("hour"))
        .agg(F.collect_set("hour"))
        .first()[0]
    )
    ends = {start + HOUR_MICROS for start in starts}
    ranges = zip(sorted(starts - ends), sorted(ends - starts))
    predicates = [f"tick >= {start} AND tick < {end}" for start, end in ranges]
    return F.expr(" OR ".join(predicates) or "false")


def _compute_count_deltas(new_ticks: DataFrame, old_ticks: DataFrame) -> DataFrame:
    """Compute the captures, failures and delay violations ``new_ticks`` add to ``old_ticks``."""
    is_new, is_old = F.col("is_new"), ~F.col("is_new")
    all_ticks = new_ticks.withColumn("is_new", F.lit(True))
    all_ticks = all_ticks.unionByName(old_ticks.withColumn("is_new", F.lit(False)))
    merged = all_ticks.groupBy("site", "tick").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min(F.when(is_old, F.col("started_at"))).alias("old_start"),
        F.max(F.when(is_old, F.col("ended_at"))).alias("old_end"),
        *(
            F.sum(is_new.cast("int") * F.col(name)).alias(name)
            for name in ("captures", "failures")
        ),
    )
    previous = merged.select(
        "site", F.col("tick") + CRAWL_DELAY_MICROS, "ended_at", "old_end"
    )
    previous = previous.toDF("site", "tick", "end_before", "old_end_before")

    def flag_violation(end_col: str, start_col: str) -> Column:
        gap = F.unix_micros(start_col) - F.unix_micros(end_col)
        return F.when(gap < CRAWL_DELAY_MICROS, 1).otherwise(0)

    within_tick = F.col("captures") - F.col("old_start").isNull().cast("int")
    across_ticks = flag_violation("end_before", "started_at") - flag_violation(
        "old_end_before", "old_start"
    )
    deltas = merged.join(previous, ["site", "tick"], "left")
    deltas = deltas.withColumn("short_pauses", within_tick + across_ticks).filter(
        "captures + short_pauses > 0"
    )
    return deltas.select("site", "started_at", "ended_at", *_SESSION_COUNTS)


def _merge_sessions(partial_sessions: DataFrame, *partition_by: str) -> DataFrame:
    """Merge partial sessions that overlap or are less than a session gap apart."""
    window = Window.partitionBy(*partition_by).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "gap", F.unix_micros("started_at") - F.unix_micros(previous_end)
        )
        .withColumn(
            "session", F.count_if(F.col("gap") >= SESSION_GAP_MICROS).over(window)
        )
        .groupBy(*partition_by, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNTS),
        )
        .drop("session")
    )


def update_sessions(
    new_ticks: DataFrame, old_ticks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Incrementally update each site's sessions and their counts of crawl delay violations.

    ``new_ticks`` comes from ``count_attempts_per_tick``. ``sessions`` must include the existing
    sessions within a session gap of a new tick, and ``old_ticks`` the existing ticks that match
    ``build_adjacent_hours_filter(new_ticks)``. This lets a long-running session be extended
    without rereading its history. Ticks are merged per day first.
    """
    deltas = _compute_count_deltas(new_ticks, old_ticks).withColumn(
        "day", to_utc_date("started_at")
    )
    return _merge_sessions(
        _merge_sessions(deltas, "site", "day").drop("day").unionByName(sessions), "site"
    )
