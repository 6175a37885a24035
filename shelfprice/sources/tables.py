"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfprice.errors import require_columns
from shelfprice.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use half of them.

    Compressed text takes far longer to parse than its size suggests, so Spark gives a small
    table too few tasks. A large table has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 < num_cores else df
    )


def read_csv_or_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a possibly hand-maintained table (CSV with a header, or Parquet), cast to ``schema``."""
    is_csv = path.rstrip("/").endswith(".csv")
    df = (
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )
    target_schema = StructType.fromDDL(schema)
    require_columns(df, target_schema.names, f"The rows of {path}")
    return df.select(*(df[field.name].cast(field.dataType) for field in target_schema))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the retailer catalog from a Parquet table or a hand-written YAML file.

    The YAML file lists its entries under ``scraping_sources``, each with a ``retailer``, and
    optionally ``base_url``, ``enabled`` and ``categories`` (each with a ``name`` and ``url``).
    """
    if not path.endswith((".yaml", ".yml")):
        return spark.read.parquet(path)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML catalogs need PyYAML: pip install 'shelfprice[yaml]'"
        ) from error

    document = spark.read.text(path, wholetext=True).first()
    settings = (document and yaml.safe_load(document.value)) or {}
    entries = [
        {**entry, "catalog_pos": position, "has_enabled": "enabled" in entry}
        for position, entry in enumerate(settings.get("scraping_sources") or (), 1)
    ]
    return spark.createDataFrame(entries, INPUT_SCHEMAS["retailer_catalog"])
