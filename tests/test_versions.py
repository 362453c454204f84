"""Tables in versions: small changes touch little, and readers never see half of one. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse.operators.hotels import hotel_coverage
from hotelpulse.plans.streams import stream_daily_results, stream_hotel_coverage
from hotelpulse.sources import fs
from hotelpulse.sources.landing import append_landing
from hotelpulse.streaming import aggregates as agg
from hotelpulse.streaming.sinks import UpsertTable
from hotelpulse.streaming.versions import VersionedTable, day_part
from tests.fixture_rows import edge_observations


def days(spark, *numbers, value=1):
    return spark.createDataFrame([(f"2024-07-{d:02d}", value) for d in numbers], "wthr_date string, v int")


def content(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_version_rewrites_only_the_parts_it_changes(spark, scratch):
    table = VersionedTable(scratch, day_part())
    table.replace(days(spark, *range(1, 21)), [f"2024-07-{d:02d}" for d in range(1, 21)], 0)
    first = table.manifest(spark)
    table.replace(days(spark, 3, value=2), ["2024-07-03", "2024-07-04"], 1)
    second = table.manifest(spark)
    assert {p for p in first if first[p] != second.get(p)} == {"2024-07-03", "2024-07-04"} and len(second) == 19
    assert content(table.read(spark)) == sorted([(f"2024-07-{d:02d}", 2 if d == 3 else 1) for d in range(1, 21) if d != 4])


def test_a_retry_starts_from_the_version_before_and_readers_see_whole_versions(spark, scratch):
    table = UpsertTable(scratch, ["wthr_date"], day_part())
    table(days(spark, 1, 2), 0)
    table(days(spark, 2, value=5), 1)
    before = content(table.read(spark))
    with pytest.raises(Exception, match="made up"):
        table.table.replace(days(spark, 1).withColumn("v", F.raise_error(F.lit("made up")).cast("int")), ["2024-07-01"], 1)
    assert content(table.read(spark)) == before
    table(days(spark, 2, value=5), 1)
    assert content(table.read(spark)) == before == [("2024-07-01", 1), ("2024-07-02", 5)]


def test_only_own_folders_that_no_version_needs_are_removed(spark, scratch):
    earlier = VersionedTable(scratch, day_part(), keep=2)
    earlier.replace(days(spark, 1, 2), ["2024-07-01", "2024-07-02"], 0)
    later = VersionedTable(scratch, day_part(), keep=2)
    for batch in range(1, 6):
        later.replace(days(spark, 2, value=batch), ["2024-07-02"], batch)
    assert len(later.versions(spark)) == 3  # the first run's and two of its own
    assert len(fs.glob_dirs(spark, f"{scratch}/data/*/part=*")) == 4
    assert content(later.read(spark)) == [("2024-07-01", 1), ("2024-07-02", 5)]
    assert content(later.read(spark, before=1)) == [("2024-07-01", 1), ("2024-07-02", 1)]


def test_one_new_day_leaves_the_state_of_all_others_unread(spark, scratch, monkeypatch):
    landing, read = f"{scratch}/landing", []
    rows = edge_observations(spark)
    append_landing(spread_over_days(rows, spark), landing)
    stream_daily_results(spark, landing, scratch)
    plain = VersionedTable.read
    monkeypatch.setattr(VersionedTable, "read", lambda self, spark, parts=None, before=None: read.append((self.root, parts)) or plain(self, spark, parts, before))
    state = VersionedTable(f"{scratch}/days/state")
    before = state.manifest(spark)
    append_landing(rows.withColumn("wthr_date", F.lit("2024-06-07")), landing)
    found = stream_daily_results(spark, landing, scratch)
    after = state.manifest(spark)
    assert len(before) == 28 and {p for p in after if after[p] != before.get(p)} == {"2024-06-07"}
    assert all(parts == ["2024-06-07"] for root, parts in read if root.endswith("state"))
    everything = spark.read.parquet(landing)
    expected = agg.group_results(agg.hotel_groups(everything, ["wthr_date", "city"]), ["wthr_date", "city"])
    exact = ["wthr_date", "city", "hotels_count", "rows"]
    assert found.select(exact).exceptAll(expected.select(exact)).isEmpty() and found.count() == expected.count()


def spread_over_days(rows, spark):
    """The rows once for each of 28 days."""
    numbered = spark.range(1, 29).withColumnRenamed("id", "n")
    return rows.drop("wthr_date").crossJoin(numbered).withColumn("wthr_date", F.format_string("2024-06-%02d", "n")).drop("n")


def test_versions_side_by_side(spark, scratch):
    table = VersionedTable(scratch, day_part(), keep=None)
    for batch in range(1, 4):
        table.replace(days(spark, batch), [f"2024-07-{batch:02d}"], batch, label=f"drop {min(batch, 2)}")
    found = content(table.history(spark, "drop"))
    assert found == sorted([("drop 1", "2024-07-01", 1)] + [("drop 2", f"2024-07-{d:02d}", 1) for d in (1, 2, 3)])


def test_late_rows_join_a_days_state_without_rewriting_it(spark, scratch):
    rows, days_of, most = edge_observations(spark), agg.daily_results(scratch), 0
    days_of(rows, 0)
    first = days_of.state.manifest(spark)
    late = rows.limit(1)
    for batch in range(1, 10):
        days_of(late, batch)
        folders = days_of.state.manifest(spark)["2024-01-01"].split()
        assert batch > 1 or first["2024-01-01"] in folders
        most = max(most, len(folders))
    assert most == 8  # then they are merged
    everything = rows
    for _ in range(9):
        everything = everything.unionByName(late)
    expected = agg.group_results(agg.hotel_groups(everything, ["wthr_date", "city"]), ["wthr_date", "city"])
    exact = ["wthr_date", "city", "hotels_count", "rows", "max_temperature", "min_temperature"]
    assert sorted(map(repr, days_of.read(spark).select(exact).collect())) == sorted(map(repr, expected.select(exact).collect()))


def test_hotel_coverage_keeps_its_hotel_days_in_files_by_day(spark, scratch):
    landing = f"{scratch}/landing"
    for drop in (1, 2, 3):
        append_landing(edge_observations(spark, (drop,)), landing)
        found = stream_hotel_coverage(spark, landing, scratch)
    assert not fs.exists(spark, f"{scratch}/checkpoint/state")
    assert set(VersionedTable(f"{scratch}/days/state").manifest(spark)) == {"2024-01-01", "2024-01-02"}
    expected = hotel_coverage(edge_observations(spark)).select(found.columns)
    assert content(found) == content(expected)


def test_hotel_coverage_without_any_hotel_is_empty(spark, scratch):
    append_landing(edge_observations(spark).withColumn("id", F.lit(None).cast("string")), f"{scratch}/landing")
    assert stream_hotel_coverage(spark, f"{scratch}/landing", scratch).isEmpty()
