"""Read and write tables in a job's output folder."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfprice.errors import NoDataError
from shelfprice.functions.csv_text import BYTE_ORDER_MARK
from shelfprice.sources.csv_files import CSV_DIALECT
from shelfprice.sources.storage import (
    glob_paths,
    materialize,
    new_temp_path,
    read_with_small_splits,
    write_single_file,
)
from shelfprice.sources.tables import empty_table

log = logging.getLogger(__name__)

# Spark's CSV reader cannot split multiline files across tasks, so keep the files small.
CSV_ROWS_PER_FILE = 250_000


class Outputs:
    """Named tables in an output folder, which defaults to a new folder on shared storage.

    Writing a table overwrites only that table and leaves the rest of the folder untouched.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output with this name exists."""
        return bool(glob_paths(self.spark, self.path(name)))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.has(name):
            return empty_table(self.spark, schema)
        return read_with_small_splits(self.spark, self.path(name), schema).select(
            schema.names
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name, df.schema)

    def write_unless_empty(
        self, name: str, df: DataFrame, partition_col: str, error_message: str
    ) -> DataFrame:
        """Like ``write``, but raise ``NoDataError`` and keep the existing data if ``df`` is empty.

        ``partition_col`` must be a constant column. Dynamic partition overwrite replaces its
        partition only if there are rows for it, so ``df`` is computed and written just once.
        """
        # Check for new files to tell whether rows were written. Counting rows with an Observation
        # would make the session unserialisable and break any MLlib model used in it afterwards.
        file_pattern = f"{self.path(name)}/*/*.parquet"
        existing_files = glob_paths(self.spark, file_pattern)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_col).parquet(self.path(name))
        if glob_paths(self.spark, file_pattern) == existing_files:
            raise NoDataError(error_message)
        return self.read(name, df.schema)

    def quarantine(
        self, name: str, rejected_df: DataFrame, load_label: str | None = None
    ) -> DataFrame:
        """Write the rejected rows of a job or a single load, and log a warning if there are any."""
        name = f"{name}/load={load_label}" if load_label else name
        quarantined_df = self.write(name, rejected_df)
        if count := quarantined_df.count():
            log.warning("Set %d rows aside in %s", count, self.path(name))
        return quarantined_df

    def write_by_day(
        self, name: str, df: DataFrame, day_col: str, keep_other_days: bool = True
    ) -> DataFrame:
        """Overwrite the day partitions present in ``df`` and return the full table."""
        (
            # Rebalancing avoids small files and spreads large partitions across many tasks.
            df.hint("rebalance", day_col)
            .write.mode("overwrite")
            .option(
                "partitionOverwriteMode", "dynamic" if keep_other_days else "static"
            )
            .partitionBy(day_col)
            .parquet(self.path(name))
        )
        return self.read(name, df.schema)

    def replace_days(
        self, name: str, df: DataFrame, day_col: str, days: Sequence[date]
    ) -> DataFrame:
        """Like ``write_by_day``, but also truncate partitions in ``days`` with no rows in ``df``."""
        empty_df = empty_table(self.spark, df.drop(day_col).schema)
        for partition in filter(self.has, (f"{name}/{day_col}={day}" for day in days)):
            self.write(partition, empty_df)
        return self.write_by_day(name, df, day_col)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as UTF-8 CSV files, each with a header.

        Each file starts with a byte order mark so spreadsheets decode accented characters correctly.
        """
        first_col = df.columns[0]
        bom_df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
        writer = bom_df.write.mode("overwrite").option(
            "maxRecordsPerFile", CSV_ROWS_PER_FILE
        )
        writer.csv(self.path(name), **CSV_DIALECT)

    def write_csv_file(self, name: str, df: DataFrame) -> None:
        """Write a table as a single CSV file, for tools that cannot read a folder.

        Row order is preserved. Part files are written in parallel, then concatenated as raw bytes.
        """
        write_parts = partial(df.write.csv, **{**CSV_DIALECT, "header": False})
        header = f"{BYTE_ORDER_MARK}{','.join(df.columns)}\n".encode()
        write_single_file(self.spark, header, write_parts, self.path(name))

    def publish(
        self, name: str, report_df: DataFrame, sort_cols: Sequence[str]
    ) -> DataFrame:
        """Write a report as CSV files, globally sorted in file name order, and return its rows."""
        materialized_df = materialize(report_df)
        self.write_csv(name, materialized_df.orderBy(*sort_cols))
        return materialized_df
