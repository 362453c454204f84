"""Batch and streamed results on the hand-built edge drops."""

from __future__ import annotations

import pytest

from hotelpulse.operators import city, daily
from hotelpulse.plans import streams
from hotelpulse.sources.landing import append_landing
from tests.fixture_rows import CITY_AFTER_ALL, DAILY_AFTER_ALL, DAILY_ORDER, edge_observations


def _daily_map(hotels, temps):
    counts = {(r["wthr_date"], r["city"]): r["hotels_count"] for r in hotels.collect()}
    out = {}
    for r in temps.collect():
        key = (r["wthr_date"], r["city"])
        out[key] = (counts[key], r["average_temperature"], r["max_temperature"], r["min_temperature"])
    return out


@pytest.mark.parametrize("exact", [True, False])
def test_batch_daily_results(spark, exact):
    obs = edge_observations(spark)
    hotels = daily.daily_hotel_counts(obs, exact=exact)
    assert [(r["wthr_date"], r["city"]) for r in hotels.collect()] == DAILY_ORDER
    assert _daily_map(hotels, daily.daily_temperatures(obs)) == DAILY_AFTER_ALL


def test_batch_city_results_are_not_rollups_of_days(spark):
    obs = edge_observations(spark)
    got = [tuple(r) for r in city.top_cities(obs, k=10, exact=True).drop("rank").collect()]
    assert got == CITY_AFTER_ALL
    paris = [r for r in got if r[0] == "Paris"][0]
    assert paris[1] == 3 and paris[2] == 16.0


def test_top_city_daily_series_keeps_a_null_city(spark):
    series = city.top_city_daily_series(edge_observations(spark), k=3)
    keys = sorted(((r["wthr_date"], r["city"]) for r in series.collect()), key=str)
    assert ("2024-01-02", "Milan") not in keys
    assert len(keys) == 5 and ("2024-01-02", None) in keys


def test_streamed_daily_results_follow_each_drop(spark, scratch):
    landing, work_h, work_t = f"{scratch}/landing", f"{scratch}/hotels", f"{scratch}/temps"
    for drop in (1, 2, 3):
        append_landing(edge_observations(spark, (drop,)), landing)
        hotels = streams.stream_daily_hotel_counts(spark, landing, work_h, exact=True, partitions=4)
        temps = streams.stream_daily_temperatures(spark, landing, work_t, partitions=4)
        got = _daily_map(hotels, temps)
        if drop == 2:
            assert got[("2024-01-01", "London")] == (1, -2.0, -2.0, -2.0)
    assert got == DAILY_AFTER_ALL
    assert [(r["wthr_date"], r["city"]) for r in hotels.collect()] == DAILY_ORDER


def test_streamed_top_cities_and_series(spark, scratch):
    landing = f"{scratch}/landing"
    for drop in (1, 2, 3):
        append_landing(edge_observations(spark, (drop,)), landing)
        top = streams.stream_top_cities(spark, landing, f"{scratch}/top", k=10, exact=True, partitions=4)
        series = streams.stream_top_city_daily_series(spark, landing, f"{scratch}/series", k=3, exact=True,
                                                      partitions=4)
        rollup = streams.stream_city_rollup(spark, landing, f"{scratch}/rollup", partitions=4)
    assert [tuple(r) for r in top.drop("rank").collect()] == CITY_AFTER_ALL
    assert [r["rank"] for r in top.collect()] == [1, 2, 3, 4]
    assert sorted(((r["wthr_date"], r["city"]) for r in series.collect()), key=str) == sorted(
        [k for k in DAILY_AFTER_ALL if k[1] != "Milan"], key=str
    )
    day_rows = {(r["wthr_date"], r["city"]): (r["hotels_count"], r["average_temperature"], r["max_temperature"],
                                               r["min_temperature"])
                for r in rollup.filter("grain = 'day'").collect()}
    assert day_rows == DAILY_AFTER_ALL
    city_rows = sorted((tuple(r) for r in rollup.filter("grain = 'city'").drop("grain", "wthr_date").collect()),
                       key=str)
    assert city_rows == sorted(CITY_AFTER_ALL, key=str)


def test_upserted_daily_temperatures(spark, scratch):
    landing = f"{scratch}/landing"
    for drop in (1, 2, 3):
        append_landing(edge_observations(spark, (drop,)), landing)
        table = streams.stream_upsert_daily_temperatures(spark, landing, f"{scratch}/upsert", partitions=4)
    got = {(r["wthr_date"], r["city"]): (r["average_temperature"], r["max_temperature"], r["min_temperature"])
           for r in table.collect()}
    assert table.count() == len(DAILY_AFTER_ALL)
    assert got == {k: v[1:] for k, v in DAILY_AFTER_ALL.items()}


def test_weeks_merge_stored_daily_sketches(spark, scratch):
    from hotelpulse.operators.daily import daily_hotel_sketches, weekly_from_daily_sketches

    path = f"{scratch}/sketches"
    daily_hotel_sketches(edge_observations(spark, (1, 2))).write.parquet(path)
    daily_hotel_sketches(edge_observations(spark, (3,))).write.mode("append").parquet(path)
    weeks = {(r["week_start"], r["city"]): (r["hotels_count"], r["rows"])
             for r in weekly_from_daily_sketches(spark.read.parquet(path)).collect()}
    # 2024-01-01 is a Monday: every edge day falls in that week.
    assert weeks[("2024-01-01", "Paris")] == (3, 5)
    assert weeks[("2024-01-01", "London")] == (2, 3)
    assert weeks[("2024-01-01", "Milan")] == (0, 1)
