"""Snapshot publishing, keyed upserts and distributed global positions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hotelpulse.operators.ranking import with_global_position
from hotelpulse.streaming.sinks import SnapshotPublisher, UpsertTable, commit_markers, latest_snapshot


def test_snapshots_rotate_and_retries_overwrite(spark, scratch):
    root = f"{scratch}/snaps"
    pub = SnapshotPublisher(root, keep=2)
    for batch_id in range(5):
        pub(spark.range(batch_id + 1).toDF("v"), batch_id)
    pub(spark.range(5).toDF("v"), 4)
    assert latest_snapshot(spark, root).count() == 5
    assert {r["batch_id"]: r["rows"] for r in commit_markers(spark, root).collect()} == {3: 4, 4: 5}


def test_readers_get_the_snapshot_before_while_the_newest_is_rewritten(spark, scratch):
    root = f"{scratch}/snaps"
    pub = SnapshotPublisher(root, keep=3)
    pub(spark.range(1).toDF("v"), 0)
    pub(spark.range(2).toDF("v"), 1)
    assert latest_snapshot(spark, root).count() == 2
    failing = spark.range(2).select(F.raise_error(F.lit("made up")).cast("bigint").alias("v"))
    with pytest.raises(Exception, match="made up"):
        pub(failing, 1)
    assert latest_snapshot(spark, root).count() == 1
    pub(spark.range(2).toDF("v"), 1)
    assert latest_snapshot(spark, root).count() == 2


def test_upsert_replaces_changed_keys_null_safely_and_is_idempotent(spark, scratch):
    table = UpsertTable(f"{scratch}/t", keys=["k"])
    schema = "k string, v int"
    table(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    changed = spark.createDataFrame([(None, 3), ("b", 4)], schema)
    table(changed, 1)
    table(changed, 1)
    got = sorted((tuple(r) for r in table.read(spark).collect()), key=str)
    assert got == sorted([("a", 1), (None, 3), ("b", 4)], key=str)


def test_global_position_matches_a_single_ordered_window(spark):
    # Made-up rows with ties, NULL keys and repeated counts.
    rows = [(i % 7, None if i % 11 == 0 else f"c{i % 13}", f"d{i % 5}") for i in range(400)]
    df = spark.createDataFrame(rows, "hotels_count int, city string, wthr_date string").dropDuplicates()
    order = [F.col("hotels_count").desc(), F.col("wthr_date").asc_nulls_last(), F.col("city").asc_nulls_last()]
    got = {(r["hotels_count"], r["city"], r["wthr_date"]): r["position"]
           for r in with_global_position(df, order, num_partitions=5).collect()}
    want = {(r["hotels_count"], r["city"], r["wthr_date"]): r["p"]
            for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_global_position_with_adaptive_partitions(spark):
    # Made-up distinct rows; the partition count is left to adaptive execution.
    df = spark.range(5000).select((F.col("id") % 97).alias("hotels_count"), F.col("id").cast("string").alias("city"))
    order = [F.col("hotels_count").desc(), F.col("city").asc_nulls_last()]
    got = {r["city"]: r["position"] for r in with_global_position(df, order).collect()}
    want = {r["city"]: r["p"] for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
