"""The landing table: appending days to it and replaying an archive into it.

The landing table is a plain, unpartitioned Parquet directory that only ever
grows by appends. It must never be the target of a streaming file sink: that
sink's metadata log would hide later batch appends from every reader.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS, PARTITION_COLUMNS
from hotelpulse.sources import fs
from hotelpulse.sources.archive import archive_days, day_partitioned_path, read_archive, select_day

Day = tuple[str, str, str]


class ReplayMismatch(RuntimeError):
    """A landed day holds a different number of rows than its archive day."""


def append_landing(rows: DataFrame, landing: str) -> None:
    """Append rows unchanged to the landing table as Parquet (a plain directory)."""
    rows.select(*OBSERVATION_COLUMNS).write.mode("append").parquet(landing)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read the landing table back under the declared schema."""
    return spark.read.schema(DECLARED_SCHEMA).parquet(landing)


def append_days(spark: SparkSession, archive_path: str, landing: str, days: Sequence[Day]) -> DataFrame:
    """Append the given archive days, in order and repeats included, then read back."""
    archive = read_archive(spark, archive_path)
    for y, m, d in days:
        append_landing(select_day(archive, y, m, d), landing)
    return read_landing(spark, landing)


def landed_day_counts(spark: SparkSession, landing: str) -> dict[Day, int]:
    """Rows per partition day already in the landing table (one entry per day)."""
    if not fs.has_data_files(spark, landing):
        return {}
    rows = read_landing(spark, landing).groupBy(*PARTITION_COLUMNS).count().collect()
    return {(r["year"], r["month"], r["day"]): r["count"] for r in rows}


def replay(
    spark: SparkSession,
    archive_path: str,
    landing: str,
    delay_seconds: float = 30.0,
    start: str | None = None,
    end: str | None = None,
    skip_landed: bool = True,
    on_cycle: Callable[[int, Day], None] | None = None,
    staging: str | None = None,
) -> list[tuple[int, Day]]:
    """Copy the archive into the landing table, one partition day per cycle.

    Days run oldest first, optionally limited to ``start``..``end`` (inclusive,
    ``yyyy-MM-dd`` of the partition day, not of ``wthr_date``). Each cycle is one
    distributed scan of that day (partition-pruned) appended to ``landing``; the
    pause comes between cycles. With ``skip_landed`` a restarted replay skips days
    whose landed row count equals the archive's and stops with
    :class:`ReplayMismatch` on a partial or doubled day, since appending again
    would count its rows twice. ``on_cycle(cycle, day)`` runs after each append,
    e.g. to let a stream take the new files. A flat (not day-partitioned) archive
    is first rewritten as a day tree under ``staging`` when one is given, so each
    cycle reads one day instead of the whole archive. Returns the (cycle, day)
    pairs copied.
    """
    source = day_partitioned_path(spark, archive_path, staging, start, end)
    archive = read_archive(spark, source)
    days = archive_days(spark, source, start, end)
    landed: dict[Day, int] = {}
    archive_counts: dict[Day, int] = {}
    if skip_landed:
        landed = landed_day_counts(spark, landing)
        if landed:
            counts = archive.groupBy(*PARTITION_COLUMNS).count().collect()
            archive_counts = {(r["year"], r["month"], r["day"]): r["count"] for r in counts}
    copied: list[tuple[int, Day]] = []
    for day in days:
        if day in landed:
            if landed[day] == archive_counts.get(day):
                continue
            raise ReplayMismatch(
                f"day {'-'.join(day)} holds {landed[day]} landed rows against "
                f"{archive_counts.get(day, 0)} in the archive; repair it before resuming"
            )
        if copied and delay_seconds > 0:
            time.sleep(delay_seconds)
        # few files of even size, into however many the archive's day is split
        append_landing(select_day(archive, *day).hint("rebalance"), landing)
        cycle = len(copied) + 1
        copied.append((cycle, day))
        if on_cycle is not None:
            on_cycle(cycle, day)
    return copied


def with_cycles(landed: DataFrame) -> DataFrame:
    """Label landed rows with the replay cycle that copied their partition day.

    A replay copies one day per cycle, oldest first, so the cycle is the day's position
    among all landed days, also when several runs landed them.
    """
    days = landed.select(*PARTITION_COLUMNS).distinct()
    # one row per day, so the window is short
    cycles = days.withColumn("cycle", F.row_number().over(Window.orderBy(*PARTITION_COLUMNS)).cast("bigint"))
    return landed.join(cycles, PARTITION_COLUMNS).select(*OBSERVATION_COLUMNS, "cycle")
