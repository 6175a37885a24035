"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import normalize_text
from shelfprice.operators import deliveries
from shelfprice.operators.cleaning import final_price
from shelfprice.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from shelfprice.sources.batch_tables import AppendTable
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import materialize
from shelfprice.streaming.jobs import StreamJob
from shelfprice.streaming.state import deduplicate_stream

_RECORD_ID_SCHEMA = "file_id bigint, record_pos int"


class CsvIngest(StreamJob):
    """Ingests CSV files as they arrive, and quarantines rejected files and malformed records.

    Files are deduplicated by the SHA-256 digest of their content, regardless of path.
    """

    name = "ingested_listings"
    reads = ("listing_files",)
    schema = ", ".join(
        [_RECORD_ID_SCHEMA, *(f"{column} string" for column in RAW_COLUMNS)]
    )
    refused_schema = (
        f"{INPUT_SCHEMAS['listing_files']}, verdict string, missing_columns string"
    )
    broken_schema = f"{_RECORD_ID_SCHEMA}, problem string, record string"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.listings = AppendTable(outputs, self.name, self.schema)
        self.refused = AppendTable(outputs, "ingest_refused_files", self.refused_schema)
        self.broken = AppendTable(outputs, "ingest_broken_records", self.broken_schema)

    def prepare(self, files: DataFrame) -> DataFrame:
        # Files with null content have no digest. Fall back to file_id so each one is reported.
        digest = F.coalesce(F.sha2("csv_text", 256), F.col("file_id").cast("string"))
        return deduplicate_stream(files.withColumn("digest", digest), "digest")

    def store(self, batch: DataFrame, label: str) -> None:
        self.refused.append(label, deliveries.refused_files(batch))
        records = materialize(deliveries.parse_records(batch))
        self.listings.append(label, deliveries.accepted_records(records))
        self.broken.append(label, deliveries.broken_records(records))

    def result(self) -> DataFrame:
        """Return per-retailer counts of the distinct files and the records loaded so far."""
        retailer = F.coalesce(normalize_text(F.col("retailer")), F.lit("")).alias(
            "retailer"
        )
        by_retailer = self.listings.read().groupBy(retailer)
        return by_retailer.agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("loaded_records"),
            F.count_if(final_price() > 0).alias("priced_records"),
        )
