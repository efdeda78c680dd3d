"""A keyed table kept as a snapshot and the changes since, quick to read however long its history.

Batches are stored as changes.  Compaction folds the newest snapshot and the changes since
into the next snapshot, and a lookup reads the same: one snapshot and the few batches after it.

Folders are written once and never changed, and only complete ones are read.  A new snapshot
therefore replaces the old one in the moment in which it is complete; lookups that run
meanwhile keep reading the files they began with.  A batch or a compaction that broke off
leaves a folder that nobody reads, and runs again under a new name.  Folders that a later
snapshot covers can be removed by a retention rule of the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGES, SNAPSHOTS = "changes", "snapshots"


class CompactedTable:
    """One row per ``key``, folded from the rows of many batches.

    ``fold`` turns any rows of ``schema`` into one row per key, of the same schema.  It must not matter
    how the rows are grouped before: sums, largest values and latest values qualify.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.key, self.schema, self.fold = spark, path, key, schema, fold

    def store(self, rows: DataFrame, batch: int) -> None:
        """Store a batch of changes.  Batches come in ascending order; one that is stored already is left alone."""
        if any(number == batch for number, _ in takewhile(lambda f: f[0] >= batch, self._complete(CHANGES))):
            return
        covered, _ = self._snapshot()
        if covered is not None and batch <= covered:
            raise ValueError(f"batch {batch} comes after a snapshot of batch {covered}, which lacks it")
        self._write(self.fold(rows), CHANGES, batch)

    def compact(self) -> None:
        """Fold all changes stored by now into a new snapshot."""
        snapshot, later = self._current()
        if later:
            ordered = self.fold(self._read([*snapshot, *later.values()])).repartitionByRange(self.key).sortWithinPartitions(self.key)
            self._write(ordered, SNAPSHOTS, max(later))

    def lookup(self, keys: list | None = None) -> DataFrame:
        """The rows of some keys, or of all.  Snapshots are sorted by key, so a few keys touch a small part of them."""
        snapshot, later = self._current()
        rows = self._read([*snapshot, *later.values()])
        return self.fold(rows if keys is None else rows.where(F.col(self.key).isin(keys)))

    def _snapshot(self) -> tuple[int | None, str | None]:
        """The newest snapshot: number of the last batch it covers, and its folder."""
        return next(self._complete(SNAPSHOTS), (None, None))

    def _current(self) -> tuple[list[str], dict[int, str]]:
        """The folder of the newest snapshot, if any, and those of the batches after it."""
        covered, folder = self._snapshot()
        # A batch stored twice at the same time has two equal folders; one of them counts.
        later = dict(takewhile(lambda f: covered is None or f[0] > covered, self._complete(CHANGES)))
        return ([] if folder is None else [folder]), later

    def _complete(self, kind: str) -> Iterator[tuple[int, str]]:
        """Numbers and folders of complete writes, newest first."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        storage = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in storage.listStatus(root)] if storage.exists(root) else []
        for number, name in sorted(((int(name.split("_")[0]), name) for name in names), reverse=True):
            if storage.exists(self.spark._jvm.org.apache.hadoop.fs.Path(root, f"{name}/_SUCCESS")):
                yield number, f"{self.path}/{kind}/{name}"

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        rows.write.parquet(f"{self.path}/{kind}/{number}_{uuid.uuid4().hex}")

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
