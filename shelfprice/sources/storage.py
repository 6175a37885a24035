"""Shared storage utilities, built on the Hadoop FileSystem API to support any file system.

Intermediate results are written to ``spark.checkpoint.dir``, where they survive executor loss.
"""

import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import accumulate
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfprice.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_BYTES_SETTING = "spark.shelfprice.splitBytes"
DEFAULT_SPLIT_BYTES = 16 << 20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Scratch folders created by this thread in its innermost active scope.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by libraries other than Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def write_metadata(spark: SparkSession, path: str, note: object) -> None:
    """Write metadata, such as a run's settings, to a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_metadata``, or return None if it is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        content = bytes(file.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


class TempFolderRegistry:
    """Tracks the Parquet folders written in this run, so that only those can be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def write(self, path: str, table: DataFrame) -> str:
        """Write a table, overwriting any output left by an interrupted attempt."""
        table.write.mode("overwrite").parquet(path)
        self._paths.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a folder only if this registry wrote it."""
        if path in self._paths:
            self._paths.remove(path)
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


def _mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def _concatenate_on_executors(
    spark: SparkSession, head: bytes, parts: Sequence[Path], path: Path
) -> None:
    """Copy each part to its offset in the target file, one task per part. Retries are idempotent."""

    def copy_part(part_and_offset: tuple[Path, int]) -> None:
        part, offset = part_and_offset
        with part.open("rb") as source, path.open("r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    path.write_bytes(head)
    offsets = accumulate((part.stat().st_size for part in parts), initial=len(head))
    spark.sparkContext.parallelize(zip(parts, offsets), max(len(parts), 1)).foreach(
        copy_part
    )


def _join_in_one_stream(
    spark: SparkSession, head: bytes, parts: Sequence[str], path: str
) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as target:
        target.write(head)
        for part in parts:
            part_file_system, part_path = _resolve_hadoop_path(spark, part)
            with closing(part_file_system.open(part_path)) as source:
                source.transferTo(target)


def concatenate(
    spark: SparkSession, head: bytes, parts: Sequence[str], path: str
) -> None:
    """Concatenate ``head`` and the files in ``parts`` into a single file.

    On a shared mount, executors write in parallel. Other file systems allow only one writer per
    file, so the parts are copied through a single stream.
    """
    local_paths = [_mounted_path(spark, file_path) for file_path in (path, *parts)]
    if None in local_paths:
        _join_in_one_stream(spark, head, parts, path)
    else:
        local_paths[0].parent.mkdir(parents=True, exist_ok=True)
        _concatenate_on_executors(spark, head, local_paths[1:], local_paths[0])


def _write_part_files(
    spark: SparkSession, write: Callable[[str], None], folder: str
) -> list[str]:
    """Write part files under ``folder`` and return their paths, sorted by part number."""
    write(f"{folder}/parts")
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/parts")
    files = (status.getPath() for status in file_system.listStatus(hadoop_path))
    parts = [file.toString() for file in files if file.getName().startswith("part-")]
    return sorted(parts, key=lambda part: (len(part), part))


def _supports_native_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system supports concat at this path, as unencrypted HDFS does."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    supports_concat = file_system.hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )
    if not supports_concat or _mounted_path(spark, path):
        return False
    folder = file_system.makeQualified(hadoop_path).getParent()
    file_system.mkdirs(folder)
    return not file_system.getFileStatus(folder).isEncrypted()


def write_single_file(
    spark: SparkSession, head: bytes, write_parts: Callable[[str], None], path: str
) -> None:
    """Merge ``head`` and the part files that ``write_parts`` writes to a new folder into one file.

    File systems with native concat reuse the parts' blocks, so no data is copied.
    """

    if not _supports_native_concat(spark, path):
        with scratch_scope(spark):
            parts = _write_part_files(
                spark, write_parts, create_scratch_folder(spark, "parts")
            )
            concatenate(spark, head, parts, path)
        return

    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    staging_dir = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/_parts-{uuid.uuid4().hex}"
    _join_in_one_stream(spark, head, [], f"{staging_dir}/head")
    file_system.deleteOnExit(path_class(staging_dir))
    # HDFS concat requires non-empty source files in the same directory as the target.
    staged_parts = []
    for part in map(
        path_class,
        [f"{staging_dir}/head", *_write_part_files(spark, write_parts, staging_dir)],
    ):
        if file_system.getFileStatus(part).getLen():
            staged_parts.append(path_class(f"{staging_dir}-{len(staged_parts)}"))
            if not file_system.rename(part, staged_parts[-1]):
                raise OSError(f"Could not move {part.toString()} beside {path}")
            file_system.deleteOnExit(staged_parts[-1])
    create_marker(spark, path)
    if staged_parts:
        sources = spark.sparkContext._gateway.new_array(path_class, len(staged_parts))
        for i, part in enumerate(staged_parts):
            sources[i] = part
        file_system.concat(hadoop_path, sources)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfprice-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit, including on error.

    Final results must be written elsewhere. Tables created earlier or by another thread are not
    affected, and those created outside any scope are kept until the application exits.
    """
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    """Register a new folder for deletion when the active scope, or else the application, exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _scope.get([]).append(path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when its scope or the application exits."""
    path = new_temp_path(spark, purpose)
    create_folder(spark, path)
    _register_cleanup(spark, path)
    return path


def store(table: DataFrame) -> DataFrame:
    """Materialize a table as Parquet, so that downstream reads benefit from column pruning."""
    spark = table.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _get_split_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES)))


def read_with_small_splits(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a highly compressed Parquet table with at most ``spark.shelfprice.splitBytes`` per task.

    Listings expand to about 20 times their on-disk size in memory, so a task that sorts or groups
    a default-sized split needs gigabytes and spills to disk.
    """

    def read_parquet(session: SparkSession) -> DataFrame:
        return (session.read.schema(schema) if schema else session.read).parquet(path)

    table = read_parquet(spark)
    max_split_bytes = _get_split_bytes(spark)
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        min(
            size_bytes,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        <= max_split_bytes
    ):
        return table
    # A scan's split size comes from the session that created it. Using a separate session leaves the
    # caller's other scans unaffected, and the union binds the result to the caller's session.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", str(max_split_bytes))
    return table.limit(0).union(read_parquet(scan_session))


def store_dense(table: DataFrame) -> DataFrame:
    """Like ``store``, but use zstd and ``read_with_small_splits`` for short, repetitive rows."""
    spark = table.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    # Row groups are not splittable, so they must not exceed the split size.
    table.write.option("parquet.block.size", _get_split_bytes(spark)).parquet(
        path, compression="zstd"
    )
    return read_with_small_splits(spark, path, table.schema)


def _get_scan_bytes(table: DataFrame) -> int:
    """Return the total size of the files that a table scans, after partition pruning."""
    leaves = table._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    file_scans = (
        scan
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return sum(scan.selectedPartitions().totalFileSize() for scan in file_scans)


@contextmanager
def sized_shuffles(table: DataFrame) -> Iterator[bool]:
    """Temporarily raise the shuffle partition count to two per input split of ``table``.

    Post-shuffle tasks then get fewer rows than scan tasks, regardless of table size. Yields whether
    the session's count was raised; if so, results must be computed inside the context.
    """
    spark = table.sparkSession
    get_num_partitions = spark._jsparkSession.sessionState().conf().numShufflePartitions
    configured = get_num_partitions()
    required = 2 * _get_scan_bytes(table) // _get_split_bytes(spark)
    settings = (
        {INITIAL_PARTITIONS_SETTING: str(required)} if required > configured else {}
    )
    with default_settings(spark, settings):
        yield get_num_partitions() > configured


def materialize(table: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, so that a table read by several steps is computed only once."""
    get_shared_folder(table.sparkSession)
    checkpointed_df = table.checkpoint()
    # Spark generates the checkpoint folder name, which is only available from the query plan.
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_cleanup(table.sparkSession, folder)
    return checkpointed_df


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` to a table repeatedly and return the first state that satisfies ``until``.

    States are written as Parquet rather than checkpointed: a checkpoint inherits the size estimate
    of its plan, which repeated joins inflate without bound. Superseded states are deleted.
    """
    spark = state.sparkSession
    previous_path = None
    while True:
        path = new_temp_path(spark, "state")
        state.write.parquet(path)
        _register_cleanup(spark, path)
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if previous_path is not None:
            file_system.delete(previous_path, True)
        state = spark.read.schema(state.schema).parquet(path)
        previous_path = hadoop_path
        if until(state):
            return state
        state = step(state)
