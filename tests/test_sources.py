"""Reading under the declared schema, the archive layout and the landing table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS
from hotelpulse.sources.archive import partition_days, read_archive, scan_day, write_archive
from hotelpulse.sources.declared import drift_issues, read_declared
from hotelpulse.sources.landing import ReplayMismatch, append_landing, read_landing, replay, with_cycles
from hotelpulse.streaming.source import read_landing_stream
from tests.fixture_rows import edge_observations


def test_missing_extra_and_cased_columns(spark, scratch):
    path = f"{scratch}/drifted"
    obs = edge_observations(spark).withColumnRenamed("geoHash", "geohash").withColumn("geohash", F.lit("u09t"))
    obs.drop("address").withColumn("source_file", F.lit("f1")).write.parquet(path)
    back = read_declared(spark, [path])
    assert back.columns == OBSERVATION_COLUMNS
    rows = back.collect()
    assert all(r["address"] is None for r in rows)
    assert all(r["geoHash"] == "u09t" for r in rows)
    assert back.count() == obs.count()


def test_contradicting_type_fails(spark, scratch):
    path = f"{scratch}/typed"
    edge_observations(spark).withColumn("id", F.lit(7).cast("bigint")).write.parquet(path)
    with pytest.raises(Exception):
        read_declared(spark, [path]).collect()


def test_drift_issues_name_every_difference():
    from pyspark.sql import types as T

    stored = T.StructType([f for f in DECLARED_SCHEMA.fields if f.name not in ("address", "geoHash", "id")]
                          + [T.StructField("geohash", T.StringType()), T.StructField("id", T.LongType()),
                             T.StructField("source_file", T.StringType())])
    issues = {(c, i) for _, c, i, _, _ in drift_issues("t", stored)}
    assert issues == {("address", "missing"), ("geohash", "case"), ("id", "type"), ("source_file", "extra")}
    assert drift_issues("t", DECLARED_SCHEMA) == []
    both = [f for f in DECLARED_SCHEMA.fields if f.name != "geoHash"] + [T.StructField("GEOHASH", T.LongType())]
    assert drift_issues("t", T.StructType(both)) == [("t", "GEOHASH", "case", "string", "bigint"), ("t", "GEOHASH", "type", "string", "bigint")]


def test_footers_are_opened_by_the_store_that_the_caller_names(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

    from hotelpulse.sources.declared import stored_schema

    (tmp_path / "bucket").mkdir()
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "bucket" / "x.parquet")
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    assert stored_schema("s3a://bucket/x.parquet", store).names == ["id"]
    assert stored_schema(f"file://{tmp_path}/bucket/x.parquet").names == ["id"]


def test_partition_days_stay_zero_padded(spark, scratch):
    archive = f"{scratch}/archive"
    write_archive(edge_observations(spark), archive)
    assert partition_days(read_archive(spark, archive)) == [("2024", "01", "01"), ("2024", "01", "02"),
                                                           ("2024", "01", "03")]
    day = scan_day(spark, archive, "2024", "01", "02")
    assert day.count() == 5
    assert {(r["year"], r["month"], r["day"]) for r in day.collect()} == {("2024", "01", "02")}


def test_replay_copies_each_day_once_and_resumes(spark, scratch):
    archive, landing = f"{scratch}/archive", f"{scratch}/landing"
    write_archive(edge_observations(spark), archive)
    first = replay(spark, archive, landing, 0, end="2024-01-02")
    assert [c for c, _ in first] == [1, 2]
    rest = replay(spark, archive, landing, 0)
    assert [d for _, d in rest] == [("2024", "01", "03")]
    landed = read_landing(spark, landing)
    assert landed.count() == 10
    labelled = with_cycles(landed)
    assert labelled.count() == 10
    assert {(r["day"], r["cycle"]) for r in labelled.collect()} == {("01", 1), ("02", 2), ("03", 3)}


def test_replay_stops_on_a_doubled_day(spark, scratch):
    archive, landing = f"{scratch}/archive", f"{scratch}/landing"
    write_archive(edge_observations(spark), archive)
    replay(spark, archive, landing, 0, end="2024-01-01")
    append_landing(edge_observations(spark, (1,)), landing)
    with pytest.raises(ReplayMismatch):
        replay(spark, archive, landing, 0)


def test_stream_takes_each_file_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    from hotelpulse.plans.streams import stream_ingest

    append_landing(edge_observations(spark, (1,)), landing)
    assert stream_ingest(spark, landing, out, max_files_per_trigger=1).count() == 4
    assert stream_ingest(spark, landing, out, max_files_per_trigger=1).count() == 4
    append_landing(edge_observations(spark, (2, 3)), landing)
    assert stream_ingest(spark, landing, out, max_files_per_trigger=1).count() == 10
    assert read_landing_stream(spark, landing).isStreaming


def test_flat_archive_is_staged_as_a_day_tree_once(spark, scratch):
    from hotelpulse.sources.archive import is_day_partitioned

    flat, landing, staging = f"{scratch}/flat", f"{scratch}/landing", f"{scratch}/staged"
    edge_observations(spark).write.parquet(flat)
    assert not is_day_partitioned(spark, flat)
    copied = replay(spark, flat, landing, 0, start="2024-01-02", staging=staging)
    assert [d for _, d in copied] == [("2024", "01", "02"), ("2024", "01", "03")]
    assert is_day_partitioned(spark, staging)
    assert read_archive(spark, staging).count() == 6
    assert read_landing(spark, landing).count() == 6


def test_listed_days_match_the_partition_columns(spark, scratch):
    from hotelpulse.sources.archive import listed_days

    archive = f"{scratch}/archive"
    write_archive(edge_observations(spark), archive)
    assert listed_days(spark, archive) == partition_days(read_archive(spark, archive))
    assert listed_days(spark, archive, start="2024-01-02", end="2024-01-02") == [("2024", "01", "02")]


def test_drift_in_one_of_several_files_is_reported(spark, scratch):
    from hotelpulse.sources.declared import schema_drift_report

    rows, path = edge_observations(spark), f"{scratch}/feed"
    rows.write.parquet(path)
    rows.drop("address").withColumn("sensor", F.lit("x")).write.mode("append").parquet(path)
    found = {(r["column_name"], r["issue"]) for r in schema_drift_report(spark, {"feed": path}).collect()}
    assert found == {("address", "missing"), ("sensor", "extra")}


@pytest.mark.parametrize("stored", ["int", "float", "string"])
def test_a_contradicting_stored_type_fails_the_declared_read(spark, scratch, stored):
    from hotelpulse.sources.declared import ContradictingType, read_declared

    rows, path = edge_observations(spark), f"{scratch}/feed"
    rows.write.parquet(path)
    assert read_declared(spark, [path]).count() == rows.count()
    rows.withColumn("avg_tmpr_c", F.lit(None).cast(stored)).write.mode("append").parquet(path)
    with pytest.raises(ContradictingType, match="avg_tmpr_c"):
        read_declared(spark, [path])


def test_a_leaf_day_directory_keeps_its_partition_strings(spark, scratch):
    archive = f"{scratch}/archive"
    write_archive(edge_observations(spark), archive)
    leaf = read_archive(spark, f"{archive}/year=2024/month=01/day=02")
    assert leaf.columns == OBSERVATION_COLUMNS
    assert {(r["year"], r["month"], r["day"]) for r in leaf.collect()} == {("2024", "01", "02")}
    assert leaf.count() == 5


def test_nan_makes_mean_and_max_nan_but_not_min(spark):
    import math

    from hotelpulse.operators.daily import daily_temperatures

    # Made-up temperatures: one NaN next to ordinary values, and a NaN-only group.
    obs = edge_observations(spark, (1,)).select(*OBSERVATION_COLUMNS)
    nan_row = obs.limit(1).withColumn("avg_tmpr_c", F.lit(float("nan")))
    only_nan = nan_row.withColumn("city", F.lit("Nowhere"))
    rows = {(r["city"]): r for r in daily_temperatures(obs.unionByName(nan_row).unionByName(only_nan)).collect()}
    paris = rows["Paris"]
    assert math.isnan(paris["average_temperature"]) and math.isnan(paris["max_temperature"])
    assert paris["min_temperature"] == 10.0
    assert math.isnan(rows["Nowhere"]["min_temperature"])


def test_a_day_lands_as_one_file_however_the_archive_is_split(spark, scratch):
    flat, landing = f"{scratch}/flat", f"{scratch}/landing"
    for _ in range(6):
        edge_observations(spark).coalesce(1).write.mode("append").parquet(flat)
    assert len(replay(spark, flat, landing, 0)) == 3
    files = spark.read.format("binaryFile").load(landing).count()
    assert files == 3 and read_landing(spark, landing).count() == 60
