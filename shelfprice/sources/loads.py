"""Incremental, exactly-once ingestion of a growing archive in batches."""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfprice.sources.batch_tables import AppendTable
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import create_marker, scratch_scope, store

LOAD_ROWS_SETTING = "spark.shelfprice.loadRows"
DEFAULT_LOAD_ROWS = 500_000_000

_FILES_SCHEMA = "path string, length bigint, modified bigint"
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class ArchiveColumns(NamedTuple):
    """Names of an input table's row ID and arrival columns."""

    id: str
    arrival: str


ARCHIVE_COLUMNS = {
    "page_captures": ArchiveColumns("capture_id", "fetched_at"),
    "raw_listings": ArchiveColumns("row_seq", "loaded_at"),
    "listing_files": ArchiveColumns("file_id", "received_at"),
    "indicator_responses": ArchiveColumns("response_id", "fetched_at"),
}


class LoadBatch(NamedTuple):
    """A batch of rows to ingest and the label under which target tables commit it."""

    label: str
    rows: DataFrame


def split_arrival_ranges(
    df: DataFrame, arrival_col: str, min_batches: int
) -> list[Column]:
    """Return predicates that split rows into batches of similar size, in arrival order.

    Targets ``min_batches`` batches, or more if needed to keep each near
    ``spark.shelfprice.loadRows``. Rows with the same arrival value stay in the same batch.
    """
    arrival = F.col(arrival_col)
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampType)
    range_key = F.unix_micros(arrival) if is_timestamp else arrival
    row_count, max_key = df.agg(F.count("*"), F.max(range_key)).first()
    if not row_count:
        return []

    max_rows = int(df.sparkSession.conf.get(LOAD_ROWS_SETTING, str(DEFAULT_LOAD_ROWS)))
    num_batches = max(min_batches, math.ceil(row_count / max_rows))
    percentiles = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        percentiles and df.agg(F.percentile_approx(range_key, percentiles)).first()[0]
    )
    bounds = [
        F.lit(quantile) for quantile in sorted(set(quantiles)) if quantile < max_key
    ]
    bounds = [F.timestamp_micros(bound) for bound in bounds] if is_timestamp else bounds
    lower_filters = [F.lit(True), *(arrival > bound for bound in bounds)]
    upper_filters = [*(arrival <= bound for bound in bounds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


class IngestionTracker:
    """Tracks which archive rows a job has ingested, by row ID.

    Tracking IDs means late-arriving rows are never missed and archive files can be rewritten between
    runs. A batch's IDs are recorded before processing, so an interrupted job replays the same batch.
    """

    def __init__(self, outputs: Outputs, name: str, columns: ArchiveColumns):
        self._outputs = outputs
        self._name = f"{name}_intake"
        self._id, self._arrival = columns
        self._ids = AppendTable(outputs, self._name, f"{self._id} bigint")
        self._files = AppendTable(outputs, f"{self._name}/files", _FILES_SCHEMA)

    def take(
        self,
        archive_df: DataFrame,
        min_batches: int,
        process_batch: Callable[[LoadBatch], object],
    ) -> None:
        """Process all new rows, targeting ``min_batches`` batches or more if the volume requires."""
        list(self.step_through(archive_df, min_batches, process_batch))

    def step_through(
        self,
        archive_df: DataFrame,
        min_batches: int,
        process_batch: Callable[[LoadBatch], object],
    ) -> Iterator[object]:
        """Like ``take``, but yield the result of ``process_batch`` after each completed batch."""
        for batch in self._loads(archive_df, min_batches):
            with scratch_scope(self._outputs.spark):
                result = process_batch(batch)
            create_marker(
                self._outputs.spark, self._outputs.path(self._finished(batch.label))
            )
            yield result

    def follow(
        self, path: str, min_batches: int, process_batch: Callable[[LoadBatch], object]
    ) -> Iterator[object]:
        """Like ``step_through``, but read only the new or modified files of a Parquet table.

        Files are identified by path, size and modification time, and marked as processed once all
        their rows are ingested, so a run's cost scales with the new data. Rewritten files are read
        again, and rows that were already ingested are skipped by ID.
        """
        spark = self._outputs.spark
        modified = F.unix_micros("modificationTime").alias("modified")
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length", modified)
        )
        # Snapshot the listing before reading rows, so a file modified mid-run is read again next run.
        new_files = files_df.join(
            self._files.read(), files_df.columns, "left_anti"
        ).toArrow()
        if not len(new_files):
            return
        if self._files.labels() and len(new_files) < files_df.count():
            escaped_paths = (
                _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", name)
                for name in new_files["path"].to_pylist()
            )
            archive_df = spark.read.option("basePath", path).parquet(*escaped_paths)
        else:
            archive_df = spark.read.parquet(path)
        yield from self.step_through(archive_df, min_batches, process_batch)
        self._files.append(
            f"listing_{len(self._files.labels())}", spark.createDataFrame(new_files)
        )

    def _finished(self, label: str) -> str:
        return f"{self._name}/_finished/{label}"

    def _loads(self, archive_df: DataFrame, min_batches: int) -> Iterator[LoadBatch]:
        labels = self._ids.labels()
        if labels and not self._outputs.has(self._finished(labels[-1])):
            yield LoadBatch(
                labels[-1], self._rows(archive_df, self._ids.batch(labels[-1]))
            )

        new_df = archive_df.select(*dict.fromkeys([self._id, self._arrival]))
        if labels:
            new_df = store(
                new_df.join(
                    self._nearby(self._ids.read(), new_df), self._id, "left_anti"
                )
            )
        for in_range in split_arrival_ranges(new_df, self._arrival, min_batches):
            label = f"load_{len(self._ids.labels())}"
            batch_df = archive_df.filter(in_range)
            ids_df = self._ids.append(label, new_df.filter(in_range))
            yield LoadBatch(label, self._rows(batch_df, ids_df) if labels else batch_df)

    def _nearby(self, df: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Filter to the ID range of ``ids_df``. Predicate pushdown lets the scan skip older files."""
        min_id, max_id = ids_df.agg(F.min(self._id), F.max(self._id)).first()
        return df.filter(F.col(self._id).between(min_id, max_id))

    def _rows(self, archive_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        return self._nearby(archive_df, ids_df).join(ids_df, self._id, "left_semi")
