"""Resumable listing extraction and cleaning, partitioned by capture date."""

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.prices import mean_price
from shelfprice.operators.cleaning import clean_listings
from shelfprice.operators.extraction import (
    EXTRACTION_ORDER,
    RENDERED_SITES,
    extract_listings,
)
from shelfprice.plans.inputs import Inputs
from shelfprice.schemas import UNIT_PRICE
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import create_marker, glob_paths, materialize

log = logging.getLogger(__name__)

RAW_TABLE = "raw_by_day"
CLEAN_TABLE = "clean_by_day"
LEDGER = "day_ledger"
_PARTITION_COLUMN = "fecha_extraccion"


class DailyRuns:
    """Maintains raw and clean listings partitioned by day, tracking completed days in a ledger.

    Each day's status is recorded before and after its partitions are written, so an interrupted day
    is pending even if an earlier run completed it. Late-arriving captures also make a day pending.
    """

    def __init__(
        self,
        catalog: DataFrame,
        captures: DataFrame,
        outputs: Outputs,
        rendered_sites: Sequence[str] = RENDERED_SITES,
    ):
        self._catalog = catalog
        self._captures = captures
        self._outputs = outputs
        self._rendered_sites = rendered_sites
        self._capture_days = materialize(captures.groupBy("captured_on").count())
        self._finished = {
            day: f"finished-{row_count}"
            for day, row_count in self._capture_days.collect()
        }

    def outstanding_days(self) -> list[date]:
        """Return the pending capture days, oldest first."""
        states = dict(entry[1:] for entry in self._ledger())
        return sorted(
            day
            for day, state in self._finished.items()
            if states.get(str(day)) != state
        )

    def resume(self, max_days: int | None = None) -> list[date]:
        """Process and return the pending days, limited to the oldest ``max_days`` if given."""
        days = self.outstanding_days()[:max_days]
        if days:
            self.run(days)
        return days

    def run(self, days: Sequence[date]) -> None:
        """Extract and clean the given days in one pass, overwriting their partitions."""
        self._record(dict.fromkeys(days, "started"))
        captures = self._captures.filter(F.col("captured_on").isin(*days))
        raw_df = extract_listings(self._catalog, captures, self._rendered_sites)
        stored_df = self._outputs.replace_days(
            RAW_TABLE, raw_df, _PARTITION_COLUMN, days
        )
        clean_df = clean_listings(
            stored_df.filter(F.col(_PARTITION_COLUMN).isin(*days)),
            EXTRACTION_ORDER,
            [_PARTITION_COLUMN],
        )
        self._outputs.replace_days(CLEAN_TABLE, clean_df, _PARTITION_COLUMN, days)
        self._record({day: self._finished.get(day, "finished-0") for day in days})
        log.info("Finished %d capture days, up to %s", len(days), max(days))

    def report(self) -> DataFrame:
        """Return the stored row counts, retailer count and mean unit price per capture day."""
        day = F.col(_PARTITION_COLUMN).alias("captured_on")
        raw_df = self._outputs.read(
            RAW_TABLE, f"producto string, {_PARTITION_COLUMN} date"
        )
        clean_schema = f"retailer string, {UNIT_PRICE} double, {_PARTITION_COLUMN} date"
        clean_df = self._outputs.read(CLEAN_TABLE, clean_schema)
        raw_stats = raw_df.groupBy(day).agg(F.count("*").alias("raw_rows"))
        clean_stats = clean_df.groupBy(day).agg(
            F.count("*").alias("clean_rows"),
            F.count_distinct("retailer").alias("retailers"),
            mean_price(UNIT_PRICE).alias("mean_unit_price"),
        )
        return (
            self._capture_days.select("captured_on")
            .join(raw_stats, "captured_on", "left")
            .join(clean_stats, "captured_on", "left")
            .fillna(0, ["raw_rows", "clean_rows", "retailers"])
        )

    def _ledger(self) -> list[list[str]]:
        """Return ledger entries, oldest first, from marker files named ``number_day_state``."""
        paths = glob_paths(self._outputs.spark, f"{self._outputs.path(LEDGER)}/*")
        return [path.rpartition("/")[2].split("_") for path in paths]

    def _record(self, states: Mapping[date, str]) -> None:
        for sequence_number, (day, state) in enumerate(
            states.items(), len(self._ledger())
        ):
            marker_name = f"{sequence_number:09d}_{day}_{state}"
            create_marker(
                self._outputs.spark, f"{self._outputs.path(LEDGER)}/{marker_name}"
            )


def resume_daily_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instalments: int = 2,
    rendered_sites: Sequence[str] = RENDERED_SITES,
) -> DataFrame:
    """Process pending days in up to ``instalments`` batches and return metrics for every day."""
    inputs = Inputs(spark, data_dir)
    runs = DailyRuns(
        inputs.catalog(), inputs.captures(), Outputs(spark, out_dir), rendered_sites
    )
    days_per_batch = math.ceil(len(runs.outstanding_days()) / instalments)
    for _ in range(instalments):
        runs.resume(days_per_batch)
    return runs.report()
