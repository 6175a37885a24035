"""Shared logic for starting, restarting and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfprice.schemas import INPUT_SCHEMAS
from shelfprice.session import ROCKSDB_STATE_SETTINGS, default_settings
from shelfprice.sources.loads import ARCHIVE_COLUMNS, IngestionTracker
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import TempFolderRegistry, create_folder, scratch_scope
from shelfprice.sources.tables import repartition_if_needed, table_path

BATCH_BYTES_SETTING = "spark.shelfprice.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30


def read_stream(
    spark: SparkSession, table: str, path: str, **options: object
) -> DataFrame:
    """Stream the Parquet files of an input table as they arrive in a folder.

    A micro-batch reads at most ``spark.shelfprice.batchBytes`` of files, regardless of the backlog.
    """
    if "maxFilesPerTrigger" not in options:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        options = {"maxBytesPerTrigger": max_bytes, **options}
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options).parquet(path)
    )


def min_timestamp_literal(df: DataFrame, timestamp_col: str) -> Column:
    """Return a column's minimum timestamp as a literal, so a filter on it can skip older files."""
    micros = df.agg(F.min(F.unix_micros(timestamp_col))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


class StreamJob(ABC):
    """A streaming query that writes each micro-batch to its tables idempotently.

    Combined with the query's checkpoint, this ensures a restart neither loses nor duplicates rows.
    """

    name: str
    # The input tables whose streams are passed to ``prepare``, in argument order.
    reads: tuple[str, ...]
    # If true, state is kept in RocksDB unless the session configures its own state store.
    has_large_state = False

    def __init__(self, outputs: Outputs):
        self.outputs = outputs

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job or resume from its checkpoint. ``trigger`` is as in ``writeStream``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.outputs.path(f"{self.name}_checkpoint"))
            .foreachBatch(self._store_batch)
        )
        with default_settings(
            self.outputs.spark, ROCKSDB_STATE_SETTINGS if self.has_large_state else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def backfill(self, data_dir: str, num_loads: int = 3) -> DataFrame:
        """Run the archived input tables of a data folder through the job, in several batches.

        A file stream tracks progress only by file name. To be independent of the archive layout,
        rows not yet ingested are selected by id and staged in an inbox folder, one load at a time.
        """
        spark = self.outputs.spark
        temp_folders = TempFolderRegistry(self.outputs.spark)
        streams, load_iterators = [], []
        for table in self.reads:
            inbox = self.outputs.path(f"{self.name}_inbox/{table}")
            create_folder(spark, inbox)
            streams.append(read_stream(spark, table, inbox, recursiveFileLookup=True))
            load_iterators.append(
                self._deliveries(data_dir, table, num_loads, inbox, temp_folders)
            )

        # Drain at least once: a previous run may have left a load in the inbox.
        staged_loads = zip_longest(*load_iterators)
        for folders in chain([next(staged_loads, ())], staged_loads):
            self.drain(*streams)
            for folder in filter(None, folders):
                temp_folders.remove(folder)
        return self.result()

    def _deliveries(
        self,
        data_dir: str,
        table: str,
        num_loads: int,
        inbox: str,
        temp_folders: TempFolderRegistry,
    ) -> Iterator[str]:
        """Stage a table's loads in its inbox one at a time, yielding the folder of each."""
        tracker = IngestionTracker(
            self.outputs, f"{self.name}_{table}", ARCHIVE_COLUMNS[table]
        )
        return tracker.follow(
            table_path(data_dir, table),
            num_loads,
            lambda load: temp_folders.write(
                f"{inbox}/{load.label}", repartition_if_needed(load.rows)
            ),
        )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Streaming state only advances if the whole batch is computed, even on a replay.
            if batch.count():
                with scratch_scope(batch.sparkSession):
                    self.store(batch, f"batch_{batch_id}")
        finally:
            batch.unpersist()
