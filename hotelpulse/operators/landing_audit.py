"""Auditing a landing listing against the archive before a replay resumes.

The listing has one row per landed file and the archive side is reduced to one
row per partition day, so every join here is between small, day-keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.schema import PARTITION_COLUMNS


def _day_key():
    return F.concat_ws("-", *PARTITION_COLUMNS)


def archive_day_rows(archive: DataFrame) -> DataFrame:
    """Rows per archive partition day (only the partition columns are read)."""
    return archive.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("archive_rows"))


def replay_resume_plan(archive: DataFrame, listing: DataFrame) -> DataFrame:
    """For every partition day: done, copy or repair, with the order to resume in."""
    landed = listing.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(F.when(F.col("committed"), F.col("n_rows")).otherwise(F.lit(0))).alias("landed_rows"),
        F.sum(F.when(~F.col("committed"), F.col("n_rows")).otherwise(F.lit(0))).alias("uncommitted_rows"),
    )
    days = archive_day_rows(archive).join(landed, PARTITION_COLUMNS, "full_outer")
    has_files = F.col("landed_rows").isNotNull()
    archive_rows = F.coalesce(F.col("archive_rows"), F.lit(0)).cast("bigint")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    uncommitted = F.coalesce(F.col("uncommitted_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(~has_files, F.lit("copy"))
        .when((landed_rows == archive_rows) & (uncommitted == 0), F.lit("done"))
        .otherwise(F.lit("repair"))
    )
    planned = days.select(
        *PARTITION_COLUMNS,
        archive_rows.alias("archive_rows"),
        landed_rows.alias("landed_rows"),
        uncommitted.alias("uncommitted_rows"),
        status.alias("status"),
    )
    # One row per partition day: the ordering window spans days, not data rows.
    pending = Window.partitionBy(F.col("status") == "done").orderBy(*PARTITION_COLUMNS)
    return planned.withColumn(
        "copy_order",
        F.when(F.col("status") != "done", F.row_number().over(pending)).cast("int"),
    )


def landing_reconcile(archive: DataFrame, listing: DataFrame) -> DataFrame:
    """Each replay cycle of the listing checked against the archive day it copied."""
    cycles = listing.groupBy("cycle").agg(
        F.min(_day_key()).alias("day_key"),
        F.count(F.lit(1)).alias("files"),
        F.sum("n_rows").alias("landed_rows"),
        F.bool_and("committed").alias("committed"),
        F.min("modified_at").alias("first_written"),
        F.max("modified_at").alias("last_written"),
    )
    per_day = archive_day_rows(archive).select(_day_key().alias("day_key"), "archive_rows")
    # One row per archive day: bounded by the time span, not by the data volume.
    joined = cycles.join(F.broadcast(per_day), "day_key", "left")
    archive_rows = F.coalesce(F.col("archive_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "cycle",
        "day_key",
        "files",
        F.col("landed_rows").cast("bigint").alias("landed_rows"),
        archive_rows.alias("archive_rows"),
        "committed",
        "first_written",
        "last_written",
        (F.col("committed") & (F.col("landed_rows") == archive_rows)).alias("complete"),
    )


def landing_cleanup_list(listing: DataFrame) -> DataFrame:
    """Landing files to remove so each landed day is held once, by its first cycle.

    Only a report: removing files is a separate, explicit step.
    """
    first = (
        listing.filter(F.col("committed"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("cycle").alias("_kept_cycle"))
    )
    # One row per landed day: bounded by the time span, however many files a day has.
    marked = listing.join(F.broadcast(first), PARTITION_COLUMNS, "left")
    reason = (
        F.when(~F.col("committed"), F.lit("uncommitted"))
        .when(F.col("cycle") > F.col("_kept_cycle"), F.lit("repeated_day"))
    )
    return marked.select(
        "file_path", "cycle", _day_key().alias("day_key"), reason.alias("reason"), "n_rows"
    ).filter(F.col("reason").isNotNull())
