"""Parquet tables that incremental jobs update one batch at a time.

Each batch is written to its own folder, ``<number>-<label>``, and becomes visible only once its
marker exists in ``_commits``. An interrupted job leaves the table unchanged, and already committed
labels are skipped, which gives retries exactly-once semantics. A table allows one writer at a time.

A batch writes only the rows it changes. Rows are sorted by a hash bucket of their key, so small
lookups can skip other buckets using Parquet statistics. Thousands of keys touch every bucket, so
data that a stream looks up in every batch belongs in its state store instead.
Tiered compaction merges small folders to keep the folder count low. Superseded folders are deleted
one batch later, so a reader must finish by then or read the table again.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.sources.outputs import Outputs
from shelfprice.sources.storage import (
    TempFolderRegistry,
    create_marker,
    glob_paths,
    store,
)
from shelfprice.sources.tables import empty_table

KEY_BUCKETS = 4096
FOLDERS_PER_MERGE = 8
_MERGE_LABEL_PREFIX = "merge_of_"


class _Folder(NamedTuple):
    name: str
    tier: int


class _CommitLog:
    """Table state replayed from commit markers: the folder for each label and the live folders."""

    def __init__(self, names: Sequence[str]):
        self.count = 0
        self.labelled: dict[str, str] = {}
        self.live: list[_Folder] = []
        for name in names:
            self.add(name)

    def add(self, name: str) -> None:
        """Record a commit. A compaction of n folders replaces the n before the latest batch."""
        label = name.partition("-")[2]
        self.count += 1
        if label.startswith(_MERGE_LABEL_PREFIX):
            compacted = slice(-1 - int(label.removeprefix(_MERGE_LABEL_PREFIX)), -1)
            self.live[compacted] = [_Folder(name, self.live[-2].tier + 1)]
        else:
            self.labelled[label] = name
            self.live.append(_Folder(name, 0))

    def smallest(self) -> list[str]:
        """Return the lowest-tier folders, excluding the latest batch, which a retry may need."""
        older = self.live[-2::-1]
        return [
            folder.name
            for folder in takewhile(lambda f: f.tier == older[0].tier, older)
        ]


class _BatchFolders:
    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str,
        clustered_by: Sequence[str] = (),
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ):
        self._spark = outputs.spark
        self._path = outputs.path(name)
        self._schema = schema
        self._clustered_by = list(clustered_by)
        self._folders_per_merge = folders_per_merge
        self._own_folders = TempFolderRegistry(outputs.spark)
        self._superseded: list[str] = []
        self._written: _CommitLog | None = None

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return list(self._commits().labelled)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label is committed."""
        return label in self._commits().labelled

    def _commits(self) -> _CommitLog:
        """Return the commit log. Writers cache it after a commit; readers reload it each time."""
        if self._written:
            return self._written
        markers = glob_paths(self._spark, f"{self._path}/_commits/*")
        return _CommitLog([marker.rpartition("/")[2] for marker in markers])

    def _live(self) -> list[str]:
        return [folder.name for folder in self._commits().live]

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        # Cast to string so that a key hashes to the same bucket regardless of its column type.
        key_cols = [
            F.lit(""),
            *(F.col(name).cast("string") for name in self._clustered_by),
        ]
        return rows.withColumn("_bucket", F.pmod(F.hash(*key_cols), F.lit(KEY_BUCKETS)))

    def _scan(self, folders: Sequence[str], near: DataFrame | None = None) -> DataFrame:
        """Read the folders, pruning to the buckets of the keys in ``near`` if given."""
        if not folders:
            return empty_table(self._spark, self._schema)
        paths = [f"{self._path}/{folder}" for folder in folders]
        rows = self._spark.read.schema(f"{self._schema}, _bucket int").parquet(*paths)
        if near is not None and self._clustered_by:
            (buckets,) = self._with_bucket(near).agg(F.collect_set("_bucket")).first()
            rows = rows.filter(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
        return rows.drop("_bucket")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _add_batch(self, label: str, rows: DataFrame) -> None:
        self._commit(label, rows)
        # These folders were compacted a batch ago, so any plans that referenced them have run.
        while self._superseded:
            self._own_folders.remove(f"{self._path}/{self._superseded.pop()}")
        while len(folders := self._commits().smallest()) >= self._folders_per_merge:
            self._commit(
                f"{_MERGE_LABEL_PREFIX}{len(folders)}",
                self._merged(folders),
                is_merge=True,
            )
            self._superseded += folders

    def _commit(self, label: str, rows: DataFrame, is_merge: bool = False) -> None:
        commits, self._written = self._commits(), None
        name = f"{commits.count:09d}-{label}"
        rows = self._with_bucket(rows.to(StructType.fromDDL(self._schema)))
        if self._clustered_by:
            if is_merge:
                rows = rows.repartitionByRange("_bucket", F.hash(*rows.columns))
            rows = rows.sortWithinPartitions("_bucket")
        self._own_folders.write(f"{self._path}/{name}", rows)
        create_marker(self._spark, f"{self._path}/_commits/{name}")
        commits.add(name)
        self._written = commits


class AppendTable(_BatchFolders):
    """An append-only table. ``clustered_by`` names the lookup columns."""

    def read(
        self, before: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the committed rows, excluding the latest batch if its label is ``before``.

        With ``near``, bucket pruning skips most rows whose ``clustered_by`` key is not in ``near``.
        """
        excluded = self._commits().labelled.get(before)
        return self._scan(
            [folder for folder in self._live() if folder != excluded], near
        )

    def batch(self, label: str) -> DataFrame:
        """Return the stored rows for ``label``, which must identify the latest batch."""
        return self._scan([self._commits().labelled[label]])

    def append(self, label: str, rows: DataFrame) -> DataFrame:
        """Append a batch, unless it is a retry of the latest one, and return its stored rows."""
        if not self.has(label):
            self._add_batch(label, rows)
        return self.batch(label)


class KeyedTable(_BatchFolders):
    """An upsert table in which the latest batch containing a key replaces all rows for that key.

    It is clustered by its keys, or by the subset of them given in ``clustered_by``.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str,
        keys: Sequence[str],
        clustered_by: Sequence[str] | None = None,
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ):
        storage_schema = f"{schema}, _batch int, _deleted boolean"
        clustered_by = keys if clustered_by is None else clustered_by
        super().__init__(outputs, name, storage_schema, clustered_by, folders_per_merge)
        self._keys = list(keys)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the clustering keys in ``matching``."""
        folders = self._live()
        changes = self._scan(folders, matching)
        if matching is not None:
            lookup_keys = matching.select(self._clustered_by)
            changes = changes.join(lookup_keys, self._clustered_by, "left_semi")
        if len(folders) > 1:
            changes = self._latest(changes)
        return changes.filter(~F.col("_deleted")).drop("_batch", "_deleted")

    def upsert(
        self, label: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, also deleting existing rows whose key is in ``replacing``."""
        if self.has(label):
            return
        changes = rows.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self._keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add_batch(
            label, changes.withColumn("_batch", F.lit(self._commits().count))
        )

    def merge(
        self, label: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``rows`` with the matching stored rows, apply ``combine`` and upsert the result."""
        self.upsert(label, combine(rows.unionByName(self.read(matching=rows))))

    def _latest(self, changes: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(self._keys).orderBy(F.desc("_batch"))
        )
        return changes.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Return compacted rows, keeping tombstones while an older folder may hold deleted rows."""
        latest = self._latest(self._scan(folders))
        return (
            latest.filter(~F.col("_deleted")) if self._live()[0] in folders else latest
        )


class DayPartitionedTable:
    """A plain Parquet table partitioned by day, with crash-safe merges.

    New partition contents go to a write-ahead journal, then are published between a ``begun`` and a
    ``done`` marker. A merge with only ``begun`` is replayed from the journal before any read.
    """

    def __init__(self, outputs: Outputs, name: str, schema: StructType, day: str):
        self._outputs = outputs
        self._name = name
        self._schema = schema
        self._day = day

    def read(self) -> DataFrame:
        """Recover any interrupted merges, then read all partitions."""
        spark = self._outputs.spark
        journal_path = self._outputs.path(f"{self._name}_journal")
        begun, done = (
            {
                marker.removesuffix(suffix)
                for marker in glob_paths(spark, f"{journal_path}/*{suffix}")
            }
            for suffix in (".begun", ".done")
        )
        for entry_path in begun - done:
            self._publish(entry_path)
        return self._outputs.read(self._name, self._schema)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the affected partitions with ``combine`` applied to their old and new rows.

        ``combine`` must make merging the same rows idempotent. No other partition is read or written.
        """
        spark = self._outputs.spark
        if not self._outputs.has(self._name):
            self._outputs.write_by_day(self._name, combine(rows), self._day)
            return
        rows = store(rows)
        (days,) = rows.agg(F.collect_set(self._day)).first()
        existing = self.read().filter(F.col(self._day).isin(days)).select(rows.columns)

        entry_path = self._outputs.path(f"{self._name}_journal/{uuid.uuid4().hex}")
        temp_folders = TempFolderRegistry(spark)
        temp_folders.write(entry_path, combine(existing.unionByName(rows)))
        create_marker(spark, f"{entry_path}.begun")
        self._publish(entry_path)
        temp_folders.remove(entry_path)

    def _publish(self, entry_path: str) -> None:
        spark = self._outputs.spark
        staged = spark.read.schema(self._schema).parquet(entry_path)
        self._outputs.write_by_day(self._name, staged, self._day)
        create_marker(spark, f"{entry_path}.done")
