"""The day-partitioned archive: reading it, one day of it, and its day list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.schema import DECLARED_SCHEMA, PARTITION_COLUMNS
from hotelpulse.sources import fs


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive under the declared schema.

    ``path`` may be a ``year=/month=/day=`` directory tree, a part of one (such
    as a single ``.../year=2024/month=07/day=05`` leaf), or a flat dataset that
    carries the three partition columns. Declaring the schema keeps ``year``,
    ``month`` and ``day`` as zero-padded strings ('07', not 7) and avoids an
    inference pass over the footers; for a part of a tree the tree's root is
    passed as ``basePath`` so the partition values still come from the path.
    """
    reader = spark.read.schema(DECLARED_SCHEMA)
    root = _tree_root(path)
    if root is not None:
        reader = reader.option("basePath", root)
    return reader.parquet(path)


def _tree_root(path: str) -> str | None:
    """The folder above ``year=...`` when ``path`` points inside a day tree."""
    parts = path.rstrip("/").split("/")
    for i, part in enumerate(parts):
        if part.startswith("year=") and i > 0:
            return "/".join(parts[:i])
    return None


def select_day(archive: DataFrame, year: str, month: str, day: str) -> DataFrame:
    """Rows filed under one partition day; pruned to that day's files or row groups."""
    return archive.filter(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    )


def scan_day(spark: SparkSession, archive_path: str, year: str, month: str, day: str) -> DataFrame:
    """Read one partition day of the archive with its partition columns kept as strings."""
    return select_day(read_archive(spark, archive_path), year, month, day)


def partition_days(archive: DataFrame, start: str | None = None, end: str | None = None) -> list[tuple[str, str, str]]:
    """Partition days of the archive, oldest first, optionally within [start, end].

    ``start`` and ``end`` are ``yyyy-MM-dd``. The list has one entry per archive
    day, so it stays small however large the archive grows.
    """
    days = within_days(archive.select(*PARTITION_COLUMNS), start, end).distinct()
    rows = days.orderBy(*PARTITION_COLUMNS).collect()
    return [(r["year"], r["month"], r["day"]) for r in rows]


def listed_days(spark: SparkSession, path: str, start: str | None = None,
                end: str | None = None) -> list[tuple[str, str, str]]:
    """Partition days of a ``year=/month=/day=`` tree from its directory names.

    Listing three directory levels costs one entry per day, whereas a distinct
    over the partition columns would open every data file's footer.
    """
    days = set()
    for found in fs.glob_dirs(spark, f"{path.rstrip('/')}/year=*/month=*/day=*"):
        parts = dict(seg.split("=", 1) for seg in found.rstrip("/").split("/")[-3:])
        days.add((parts["year"], parts["month"], parts["day"]))
    keep = [d for d in days if (start is None or "-".join(d) >= start) and (end is None or "-".join(d) <= end)]
    return sorted(keep)


def archive_days(spark: SparkSession, path: str, start: str | None = None,
                 end: str | None = None) -> list[tuple[str, str, str]]:
    """Partition days of the archive at ``path``: listed for a day tree, else queried."""
    if is_day_partitioned(spark, path):
        return listed_days(spark, path, start, end)
    return partition_days(read_archive(spark, path), start, end)


def rebalanced_by_day(rows: DataFrame) -> DataFrame:
    """Rows grouped towards their partition day for a ``year=/month=/day=`` write.

    The rebalance hint lets adaptive execution split a heavy day over several
    tasks and merge light ones, so files come out evenly sized and each task
    writes few days.
    """
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def write_archive(observations: DataFrame, path: str) -> None:
    """Write observations as a new ``year=/month=/day=`` archive with even files."""
    (
        rebalanced_by_day(observations)
        .write.mode("errorifexists")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def is_day_partitioned(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a ``year=...`` directory tree (only its top level is listed)."""
    return fs.has_child_dir(spark, path, "year=")


def within_days(archive: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose partition day lies in [start, end] (``yyyy-MM-dd``, inclusive).

    The columns are compared one by one, so that the range reaches the scan.
    """
    year, month, day = (F.col(c) for c in PARTITION_COLUMNS)
    if start is not None:
        y, m, d = start.split("-")
        archive = archive.filter((year > y) | (year == y) & ((month > m) | (month == m) & (day >= d)))
    if end is not None:
        y, m, d = end.split("-")
        archive = archive.filter((year < y) | (year == y) & ((month < m) | (month == m) & (day <= d)))
    return archive


def day_partitioned_path(spark: SparkSession, path: str, staging: str | None,
                         start: str | None = None, end: str | None = None) -> str:
    """A path to the archive (or its days in [start, end]) where one day is cheap to read.

    A ``year=/month=/day=`` tree is used as it is: selecting a day prunes to its
    files. A flat dataset would be scanned in full for every selected day, so
    when ``staging`` is given its selected days are first rewritten there once as
    a day tree (one distributed pass) and that copy is used.
    """
    if staging is None or is_day_partitioned(spark, path):
        return path
    write_archive(within_days(read_archive(spark, path), start, end), staging)
    return staging
