"""Read and write folders of saved pages or responses.

A file's content does not identify its request, so each folder has an *index* (``index.csv`` or
``index.parquet``) holding each file's relative path as ``file_name`` and its request metadata.
"""

import posixpath
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.errors import InputError
from shelfprice.scaling.rows import first_per_key
from shelfprice.session import default_settings
from shelfprice.sources.storage import get_qualified_uri, glob_paths
from shelfprice.sources.tables import read_csv_or_parquet

# A Python worker holds several copies of its batch, which by default contains 10,000 whole files.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def save_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its unique ``file_name``, and the other columns to a new index.

    Executors write through PyArrow, and retries are idempotent. The index is committed last, so its
    presence marks the folder as complete. Upstream Python steps that produce the content use the
    same small Arrow batches as the writer, unless the session sets its own byte limit.
    """
    uri = get_qualified_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [
                posixpath.normpath(f"{root}/{name.as_py()}")
                for name in batch["file_name"]
            ]
            if not all(path.startswith(f"{root}/") for path in paths):
                raise ValueError(f"A file name leads out of {uri}")
            for parent in set(map(posixpath.dirname, paths)):
                file_system.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content")

    index_df = files_df.mapInArrow(write_batches, files_df.drop("content").schema)
    with default_settings(files_df.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
        index_df.write.parquet(f"{folder}/index.parquet")


def read_index(spark: SparkSession, folder: str, metadata_schema: str) -> DataFrame:
    """Read a folder's index, selecting ``file_name`` and the columns in ``metadata_schema``.

    The first metadata column must be the request ID. Rows containing nulls are dropped, and the rest
    are deduplicated by request ID, keeping the first file by name.
    """
    index_paths = glob_paths(spark, f"{folder}/index.{{csv,parquet}}")
    if len(index_paths) != 1:
        raise InputError(f"{folder} needs either an index.csv or an index.parquet")
    index_df = read_csv_or_parquet(
        spark, index_paths[0], f"file_name string, {metadata_schema}"
    ).dropna()
    return first_per_key(index_df, [index_df.columns[1]], index_df.columns)


def reconcile_with_index(
    files_df: DataFrame, index_df: DataFrame, folder: str
) -> DataFrame:
    """Full outer join the scanned files to the index and flag unmatched rows on both sides.

    A file with no index row gets the ``problem`` ``not_in_index``, unless it already has a problem.
    An index row whose file is absent or empty gets ``missing_file``.
    """
    depth = (
        urlsplit(get_qualified_uri(files_df.sparkSession, folder))
        .path.rstrip("/")
        .count("/")
    )
    relative_path = F.regexp_replace(
        "file_id", f"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    problem = F.coalesce(
        "problem",
        F.when(F.col("file_id").isNull(), "missing_file"),
        F.when(F.col(index_df.columns[1]).isNull(), "not_in_index"),
    )
    joined_df = files_df.withColumn("file_name", file_name).join(
        index_df, "file_name", "full"
    )
    return joined_df.withColumn("problem", problem)
