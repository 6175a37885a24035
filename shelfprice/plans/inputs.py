"""Access to a data directory's input tables and the derived tables that most jobs depend on."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import cleaning, history, indicators
from shelfprice.sources.loads import ARCHIVE_COLUMNS, IngestionTracker, LoadBatch
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import (
    materialize,
    read_with_small_splits,
    sized_shuffles,
)
from shelfprice.sources.tables import read_table, repartition_if_needed, table_path


class Inputs:
    """Lazy access to a data directory. Nothing is read or cached until a result is computed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    def catalog(self) -> DataFrame:
        """Read the retailer catalog."""
        return self.table("retailer_catalog")

    def captures(self) -> DataFrame:
        """Read the page captures, repartitioning if needed to parallelize parsing."""
        return repartition_if_needed(self.table("page_captures"))

    def raw(self) -> DataFrame:
        """Read the raw listings archive, with partitions sized for parsing and local sorting."""
        return repartition_if_needed(
            read_with_small_splits(
                self._spark, table_path(self._data_dir, "raw_listings")
            )
        )

    def clean(self) -> DataFrame:
        """Return the cleaned listings from the archive."""
        return cleaning.clean_listings(self.raw().drop("loaded_at"))

    def clean_report(self, build_report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``build_report`` to the cleaned listings, reading only the columns it needs.

        The result is materialized if the archive is too large for the session's shuffle partitions.
        """
        with sized_shuffles(self.table("raw_listings")) as partitions_increased:
            report_df = build_report(self.clean())
            return materialize(report_df) if partitions_increased else report_df

    def daily(self, *extra_columns: str) -> DataFrame:
        """Build the daily price history from the archive."""
        return history.daily_prices(self.raw(), *extra_columns)

    def responses(self, codes: Sequence[int] | None = None) -> DataFrame:
        """Return parsed, deduplicated responses for ``codes``, or for all indicators if None."""
        parsed = indicators.parse_responses(self.table("indicator_responses"), codes)
        return parsed.dropDuplicates(["response_id"])

    def indicator_values(
        self, codes: Sequence[int] | None, start: str, end: str | None
    ) -> DataFrame:
        """Return the latest value per indicator and day in the range, for ``codes`` if given."""
        parsed = indicators.parse_responses(self.table("indicator_responses"), codes)
        return indicators.get_latest_values(
            self.table("indicator_catalog"), parsed, start, end
        )

    def take_in(
        self,
        table_name: str,
        outputs: Outputs,
        job_name: str,
        num_batches: int,
        process_batch: Callable[[LoadBatch], None],
    ) -> None:
        """Call ``process_batch`` on each batch of table rows that the job has not yet ingested."""
        tracker = IngestionTracker(outputs, job_name, ARCHIVE_COLUMNS[table_name])
        path = table_path(self._data_dir, table_name)
        list(
            tracker.follow(
                path,
                num_batches,
                lambda batch: process_batch(
                    LoadBatch(batch.label, repartition_if_needed(batch.rows))
                ),
            )
        )
