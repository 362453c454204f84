"""Ordering helpers: stable orders, top-k and distributed global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.session import checkpoint_root


def hotels_first_order(keys: Sequence[str]) -> list[Column]:
    """Largest hotel count first, then the keys ascending with NULLs last.

    Spark compares strings by their UTF-8 bytes, which is code point order.
    """
    return [F.col("hotels_count").desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_column: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, optionally with a 1-based rank.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most k rows per partition, so no task sees more than that. The
    rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_column is None:
        return top
    ranked = top.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_column, *df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank.

    A rank filter over a window lets Spark insert a partial group limit before the
    shuffle, so each group ships at most k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w).cast("int")).filter(
        F.col(rank_column) <= k
    )


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows into one task.

    Rows are range-partitioned on the order and sorted within partitions; each
    row gets its partition and its place inside it, and the result is checkpointed
    so both stay fixed. A table with one row per partition then gives each
    partition its starting offset; it is bounded by the partition count and is
    broadcast. Requires a checkpoint directory on the session.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count, adaptive execution may merge small range
    # partitions; it only merges neighbours, so partition ids stay in order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    placed = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return placed.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part").select(
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias(name), *df.columns
    )
