"""Data-quality results: repeats, defects, quarantine and unit checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.measures import is_iso_date, is_late, partition_day_key
from hotelpulse.schema import OBSERVATION_COLUMNS, PARTITION_COLUMNS
from hotelpulse.sources.archive import rebalanced_by_day

# A Fahrenheit value further than this from 1.8 * C + 32 does not match.
UNIT_TOLERANCE_F = 0.11


def expected_fahrenheit() -> Column:
    return F.col("avg_tmpr_c") * F.lit(1.8) + F.lit(32)


def unit_mismatch() -> Column:
    c, f = F.col("avg_tmpr_c"), F.col("avg_tmpr_f")
    return (
        c.isNotNull() & f.isNotNull() & ~F.isnan(c) & ~F.isnan(f)
        & (F.abs(f - expected_fahrenheit()) > F.lit(UNIT_TOLERANCE_F))
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Every distinct row delivered more than once, with its number of occurrences.

    Rows are grouped on all 17 columns (NULL equals NULL, NaN equals NaN). Copies
    collapse in the partial aggregate before the shuffle, so even a group of
    copies holding a large share of the data ships one row per task.
    """
    return (
        observations.groupBy(*OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def dedup_observations(observations: DataFrame) -> DataFrame:
    """Each distinct row once, all 17 columns unchanged."""
    return observations.select(*OBSERVATION_COLUMNS).dropDuplicates()


def write_partitioned(rows: DataFrame, path: str) -> None:
    """Write rows as a ``year=/month=/day=`` table with evenly sized files."""
    (
        rebalanced_by_day(rows)
        .write.mode("overwrite")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def bad_date() -> Column:
    return F.col("wthr_date").isNull() | ~is_iso_date("wthr_date")


def observation_quality_report(observations: DataFrame) -> DataFrame:
    """Per partition day, how many rows carry each defect; a row may count twice."""
    def flagged(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, F.lit(1))).alias(name)

    t = F.col("avg_tmpr_c")
    return observations.groupBy(partition_day_key().alias("day_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        flagged(F.col("id").isNull(), "null_id"),
        flagged(F.col("id") == "", "empty_id"),
        flagged(F.col("city").isNull(), "null_city"),
        flagged(t.isNull(), "null_temperature"),
        flagged(F.isnan(t), "nan_temperature"),
        flagged(bad_date(), "bad_date"),
        flagged(unit_mismatch(), "unit_mismatch"),
        flagged(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates"),
    )


def quarantine_reason() -> Column:
    """Why a row cannot be placed in the city and day results; NULL when it can."""
    t = F.col("avg_tmpr_c")
    return (
        F.when(F.col("city").isNull(), F.lit("null_city"))
        .when(bad_date(), F.lit("bad_date"))
        .when(F.col("id").isNull() | (F.col("id") == ""), F.lit("no_hotel"))
        .when(t.isNull() | F.isnan(t), F.lit("bad_temperature"))
    )


def classify_observations(observations: DataFrame) -> DataFrame:
    """Every row once with its quarantine reason (NULL for a valid row)."""
    return observations.select(*OBSERVATION_COLUMNS, quarantine_reason().alias("reason"))


def write_validated(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to the clean table and the rest, with reasons, to quarantine.

    The reason is a deterministic function of the row, so the two writes scan
    the input independently (each a single pass with no shuffle) and together
    hold every row exactly once; materialising the classified rows first would
    cost a full extra write and read.
    """
    classified.filter(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS).write.mode("overwrite").parquet(
        clean_path
    )
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def temperature_unit_check(observations: DataFrame) -> DataFrame:
    """Rows whose Fahrenheit temperature does not match their Celsius one."""
    return observations.filter(unit_mismatch()).select(
        "id", "city", "wthr_date", "year", "month", "day", "avg_tmpr_c", "avg_tmpr_f",
        expected_fahrenheit().alias("expected_f"),
    )


def archive_day_profile(observations: DataFrame) -> DataFrame:
    """Profile each archive partition day: rows, repeats, late rows, hotels, cities.

    Rows are first grouped on all 17 columns (copies collapse map-side); every
    per-day figure, the count of distinct rows included, follows from that one
    aggregate.
    """
    distinct_rows = observations.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return distinct_rows.groupBy(partition_day_key().alias("day_key")).agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(is_late(), n)), F.lit(0)).alias("late_rows"),
        F.count_distinct("id").alias("hotels"),
        F.count_distinct("city").alias("cities"),
        F.coalesce(F.sum(F.when(F.col("avg_tmpr_c").isNull(), n)), F.lit(0)).alias("null_temperature_rows"),
    ).select(
        "day_key",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["rows", "repeated_rows", "late_rows", "hotels", "cities", "null_temperature_rows"]],
    )
