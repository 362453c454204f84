"""Publishing running results from ``foreachBatch``.

Spark's Parquet sink accepts no ``complete`` output, and sorted running results
need it, so each micro-batch's full result is written by a ``foreachBatch``
function instead. Writes are keyed by the micro-batch id, so a micro-batch that
Spark retries after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.sources import fs
from hotelpulse.streaming.versions import VersionedTable

Transform = Callable[[DataFrame], DataFrame]

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("label", T.StringType(), True),
    ]
)


class SnapshotPublisher:
    """Writes each micro-batch's full result as a snapshot; readers get the newest.

    Each micro-batch has a folder of its own (``batch-<id>``) and a commit marker
    (``commits/batch-<id>``), which is written last. A retried micro-batch takes its marker
    away before it rewrites the data, so readers meanwhile get the snapshot before. Of the
    snapshots that this publisher wrote, those older than the newest ``keep`` are removed;
    those of earlier runs are left to the folder's retention rule.
    """

    def __init__(self, root: str, keep: int = 3, transform: Transform | None = None):
        if keep < 2:
            raise ValueError("keep at least two snapshots so readers never race a rewrite")
        self.root = root.rstrip("/")
        self.keep = keep
        self.transform = transform
        self.label: str | None = None
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.transform:
            self._publish(batch, batch_id)
            return
        batch = batch.persist()  # a transform may use it twice, and its state is to be evaluated once
        try:
            self._publish(self.transform(batch), batch_id)
        finally:
            batch.unpersist()

    def _publish(self, result: DataFrame, batch_id: int) -> None:
        spark = result.sparkSession
        path, marker = f"{self.root}/batch-{batch_id}", f"{self.root}/commits/batch-{batch_id}"
        fs.delete_own(spark, marker)
        counted = Observation()
        result.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        commit = spark.createDataFrame([(int(batch_id), int(counted.get["rows"]), self.label)], _MARKER_SCHEMA)
        commit.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(marker)
        self._written = [b for b in self._written if b != batch_id] + [batch_id]
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            fs.delete_own(spark, f"{self.root}/commits/batch-{old}")
            fs.delete_own(spark, f"{self.root}/batch-{old}")


def commit_markers(spark: SparkSession, root: str) -> DataFrame:
    """The markers of the complete snapshots under ``root``: micro-batch, rows, label and time."""
    return spark.read.parquet(f"{root.rstrip('/')}/commits/batch-*")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot under ``root`` (see :class:`SnapshotPublisher`)."""
    root = root.rstrip("/")
    complete = [p for p in fs.glob_dirs(spark, f"{root}/commits/batch-*") if fs.exists(spark, f"{p}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    newest = max(int(p.rstrip("/").rpartition("-")[2]) for p in complete)
    return spark.read.parquet(f"{root}/batch-{newest}")


def ranked_top(order: list, rank_column: str = "rank") -> Transform:
    """A snapshot transform numbering the (at most k) rows of a top-k result."""
    def transform(batch: DataFrame) -> DataFrame:
        return batch.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
            rank_column, *batch.columns
        )
    return transform


class UpsertTable:
    """A keyed table kept current by merging the groups each micro-batch changed.

    Only the partitions that hold a changed group are written anew: their rows without the
    changed keys (matched null-safely) plus the changed rows. ``part`` follows from the keys.
    A retried micro-batch starts from the version before it, so replays are harmless.
    """

    def __init__(self, root: str, keys: list[str], part: Column | None = None, keep: int = 3):
        self.keys = keys
        self.table = VersionedTable(root, part, keep)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()  # used more than once, and its state is to be evaluated once
        try:
            parts = self.table.changed_parts(changed)
            if parts:
                self.table.replace(self._merged(changed, parts, batch_id), parts, batch_id)
        finally:
            changed.unpersist()

    def _merged(self, changed: DataFrame, parts: list[str], batch_id: int) -> DataFrame:
        before = self.table.read(changed.sparkSession, parts, before=batch_id)
        if before is None:
            return changed
        same = [before[k].eqNullSafe(changed[k]) for k in self.keys]
        return before.join(changed.select(*self.keys), same, "left_anti").unionByName(changed)

    def read(self, spark: SparkSession) -> DataFrame:
        found = self.table.read(spark)
        if found is None:
            raise FileNotFoundError(f"no rows under {self.table.root}")
        return found
