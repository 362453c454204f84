"""Late rows and how they revise daily groups, drop by drop.

A drop is all rows of one archive partition day; drops arrive oldest first. A
row is late when its observation day precedes its drop. Every result here is
computed from per-(group, drop) partial aggregates and running sums over drops,
so no step holds more than one group's drops at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.functions.measures import is_late, partition_day_key
from hotelpulse.schema import DAY_KEYS


def _with_drop(observations: DataFrame) -> DataFrame:
    return observations.withColumn("drop_key", partition_day_key())


def late_rows_by_drop(observations: DataFrame) -> DataFrame:
    """Per drop: rows, late rows, and the daily groups it creates or revises."""
    dropped = _with_drop(observations)
    per_group = dropped.groupBy(*DAY_KEYS, "drop_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(is_late(F.col("drop_key")), F.lit(1))).alias("_late")
    )
    first_seen = Window.partitionBy(*DAY_KEYS)
    marked = per_group.withColumn("_first", F.min("drop_key").over(first_seen))
    return marked.groupBy("drop_key").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_late").cast("bigint").alias("late_rows"),
        F.count(F.when(F.col("drop_key") == F.col("_first"), F.lit(1))).alias("new_groups"),
        F.count(F.when(F.col("drop_key") > F.col("_first"), F.lit(1))).alias("revised_groups"),
    )


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def late_revised_groups(observations: DataFrame) -> DataFrame:
    """Daily groups that a drop's late rows revise, with values before and after.

    Distinct hotels up to a drop are counted from each hotel's first drop in the
    group, so the running count is a running sum of first appearances.
    """
    dropped = _with_drop(observations)
    t = F.col("avg_tmpr_c")
    per_drop = dropped.groupBy(*DAY_KEYS, "drop_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(is_late(F.col("drop_key")), F.lit(1))).alias("late_rows"),
        F.sum(t).alias("_sum"),
        F.count(t).alias("_n"),
    )
    first_hotel = (
        dropped.filter(F.col("id").isNotNull())
        .groupBy(*DAY_KEYS, "id")
        .agg(F.min("drop_key").alias("drop_key"))
        .groupBy(*DAY_KEYS, "drop_key")
        .agg(F.count(F.lit(1)).alias("_new_hotels"))
    )
    # Null-safe join on the group keys: a NULL date or city is a group of its own.
    keys = [per_drop[k].eqNullSafe(first_hotel[k]) for k in DAY_KEYS] + [
        per_drop["drop_key"] == first_hotel["drop_key"]
    ]
    merged = per_drop.join(first_hotel, keys, "left").select(
        *[per_drop[k] for k in DAY_KEYS], per_drop["drop_key"], "_rows", "late_rows", "_sum", "_n",
        F.coalesce(F.col("_new_hotels"), F.lit(0)).alias("_new_hotels"),
    )
    upto = Window.partitionBy(*DAY_KEYS).orderBy("drop_key").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        merged.withColumn("hotels_after", F.sum("_new_hotels").over(upto))
        .withColumn("rows_after", F.sum("_rows").over(upto))
        .withColumn("_sum_after", F.sum("_sum").over(upto))
        .withColumn("_n_after", F.sum("_n").over(upto))
    )
    before = running.select(
        "*",
        (F.col("hotels_after") - F.col("_new_hotels")).alias("hotels_before"),
        (F.col("rows_after") - F.col("_rows")).alias("rows_before"),
        (F.col("_n_after") - F.col("_n")).alias("_n_before"),
    )
    sum_before = F.sum("_sum").over(
        Window.partitionBy(*DAY_KEYS).orderBy("drop_key").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        before.withColumn("_sum_before", sum_before)
        .filter((F.col("late_rows") > 0) & (F.col("rows_before") > 0))
        .select(
            "drop_key",
            *DAY_KEYS,
            F.col("late_rows").cast("bigint").alias("late_rows"),
            F.col("hotels_before").cast("bigint").alias("hotels_before"),
            F.col("hotels_after").cast("bigint").alias("hotels_after"),
            F.col("rows_before").cast("bigint").alias("rows_before"),
            F.col("rows_after").cast("bigint").alias("rows_after"),
            _mean("_sum_before", "_n_before").alias("average_before"),
            _mean("_sum_after", "_n_after").alias("average_after"),
        )
    )
