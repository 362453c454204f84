"""Tables that change a partition at a time, for results that a stream keeps current.

A version of the table is a manifest: the folders of every partition. A micro-batch writes
only the partitions it changes, to a folder of its own, and then a new manifest that takes
over all others as they are. So its cost follows what it changes, not how much there is, and
readers see the version before until the new one is whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotelpulse.functions.measures import is_iso_date
from hotelpulse.sources import fs

PART = "part"
#: Folders of partial groups that a partition may have before they are merged into one.
MOST_FOLDERS = 8


def day_part(date: str = "wthr_date") -> Column:
    """The observation day as a partition; all values that are no yyyy-MM-dd date share one."""
    return F.coalesce(F.when(is_iso_date(date), F.col(date)), F.lit("other"))


class VersionedTable:
    """A table under ``root`` in partitions that ``part`` names, with plain letters, digits and hyphens.

    Versions are numbered by micro-batch. One that is written again after a failure starts from
    the version before it, gets new folders, and takes the place of the first attempt. Of the
    versions that this object wrote, the newest ``keep`` stay readable, or all if it is None; the
    folders that no version needs any more are removed. Those of earlier runs are left to the
    deployment's retention rule.
    """

    def __init__(self, root: str, part: Column | None = None, keep: int | None = 3):
        self.root = root.rstrip("/")
        self.part = F.lit("all") if part is None else part
        self.keep = None if keep is None else max(2, keep)
        self._written: list[tuple[str, dict[str, str]]] = []
        self._names: set[str] = set()  # of all folders that this object made
        self._schema: StructType | None = None

    def versions(self, spark: SparkSession) -> list[str]:
        """The names of all whole versions, oldest first; a retried one follows its first attempt."""
        return sorted(fs.file_names(spark, f"{self.root}/versions"))

    def manifest(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """The folders of each partition, with spaces between, in the newest version, or the newest below micro-batch ``before``."""
        names = [v for v in self.versions(spark) if before is None or int(v.split("-")[1]) < before]
        return json.loads(fs.read_text(spark, f"{self.root}/versions/{names[-1]}"))["parts"] if names else {}

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The table, or only some of its partitions, and no others are touched; None if there is nothing."""
        folders = self.manifest(spark, before)
        chosen = [f for p in (folders if parts is None else parts) if p in folders for f in folders[p].split()]
        if not chosen:
            return None
        paths = [f"{self.root}/data/{f}" for f in chosen]
        self._schema = self._schema or spark.read.parquet(paths[0]).schema  # else Spark looks for it at every read
        return spark.read.schema(self._schema).parquet(*paths)

    def changed_parts(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` fall in, one name each."""
        return sorted(r[0] for r in rows.select(self.part.alias(PART)).distinct().collect())

    def replace(self, rows: DataFrame, parts: Iterable[str], batch_id: int, label: str | None = None, add: bool = False) -> None:
        """Make ``rows`` the whole content of ``parts``, a partition without rows thus empty.

        With ``add`` the partitions keep what they have, and ``rows`` join it.
        """
        spark, parts = rows.sparkSession, set(parts)
        self._schema = rows.schema
        attempts = sum(int(v.split("-")[1]) == batch_id for v in self.versions(spark))
        name = f"v-{batch_id:012d}-{attempts:04d}-{uuid4().hex[:8]}"  # never that of an attempt that failed
        folder = f"{self.root}/data/{name}"
        placed = rows.withColumn(PART, self.part).hint("rebalance", PART)  # else every task writes a file for every part
        placed.write.partitionBy(PART).parquet(folder)
        written = {path.rpartition("=")[2]: f"{name}/{path.rpartition('/')[2]}" for path in fs.glob_dirs(spark, f"{folder}/{PART}=*")}
        before = self.manifest(spark, batch_id)
        if add:
            manifest = before | {p: f"{before[p]} {f}" if p in before else f for p, f in written.items()}
        else:
            manifest = {p: f for p, f in before.items() if p not in parts} | written
        fs.write_text(spark, f"{self.root}/versions/{name}", json.dumps({"label": label, "parts": manifest}))
        self._written.append((name, manifest))
        self._names.add(name)
        self._tidy(spark)

    def _tidy(self, spark: SparkSession) -> None:
        if self.keep is None:
            return
        while len(self._written) > self.keep:
            name, manifest = self._written.pop(0)
            fs.delete_own(spark, f"{self.root}/versions/{name}")
            needed = {f for _, later in self._written for f in " ".join(later.values()).split()}
            for folder in set(" ".join(manifest.values()).split()) - needed:
                if folder.partition("/")[0] in self._names:
                    fs.delete_own(spark, f"{self.root}/data/{folder}")

    def history(self, spark: SparkSession, label_column: str = "label") -> DataFrame:
        """All labelled versions side by side, each row with its version's label; every file is read once."""
        newest = {}
        for name in self.versions(spark):
            version = json.loads(fs.read_text(spark, f"{self.root}/versions/{name}"))
            newest[version["label"]] = version["parts"]
        uses = [(label, folder) for label, parts in newest.items() for folder in " ".join(parts.values()).split()]
        files = spark.read.parquet(*[f"{self.root}/data/{f}" for f in sorted({f for _, f in uses})])
        placed = files.withColumn("_folder", F.regexp_extract("_metadata.file_path", f"/data/([^/]+/{PART}=[^/]+)/", 1))
        # a row for each version and partition, far fewer than the result's
        return placed.join(F.broadcast(spark.createDataFrame(uses, f"{label_column} string, _folder string")), "_folder").select(label_column, *files.columns)


class RunningGroups:
    """Results by group over all rows so far, from a state of which a micro-batch touches little.

    ``group`` turns the rows of a micro-batch into partial groups, ``merge`` makes one of all
    partials of a group, and ``finish`` makes the results of whole partitions from their merged
    groups. Only the partitions with new rows are read. Their new partials are written beside the
    old ones, so that a few late rows don't rewrite a whole day, and merged with them now and
    then. Without ``finish`` only the groups are kept. Use it as the sink of a query over plain
    rows in ``append`` mode, and keep ``root`` with its checkpoint.
    """

    def __init__(self, root: str, group: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame] | None = None, part: Column | None = None, keep: int | None = 3):
        self.group, self.merge, self.finish = group, merge, finish
        self.state = VersionedTable(f"{root}/state", part)
        self.results = VersionedTable(f"{root}/results", part, keep)
        self.label: str | None = None

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        new = self.group(rows).persist()  # used twice, and the new files are to be read once
        try:
            parts = self.state.changed_parts(new)
            if not parts:
                return
            folders = self.state.manifest(spark, before=batch_id)
            if max(len(folders.get(p, "").split()) for p in parts) < MOST_FOLDERS:
                self.state.replace(new, parts, batch_id, add=True)
            else:
                old = self.state.read(spark, parts, before=batch_id)
                self.state.replace(self.merge(old.unionByName(new)), parts, batch_id)
        finally:
            new.unpersist()
        if self.finish:
            self.results.replace(self.finish(self.merge(self.state.read(spark, parts))), parts, batch_id, self.label)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest results; an empty table if the groups so far give none."""
        found = self.results.read(spark)
        if found is None:
            groups = self.state.read(spark)
            if groups is None:
                raise FileNotFoundError(f"no results under {self.results.root}")
            return spark.createDataFrame([], self.finish(self.merge(groups)).schema)
        return found
