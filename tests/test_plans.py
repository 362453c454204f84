"""Physical-plan properties the results rely on at scale."""

from __future__ import annotations

import re
import uuid

import pytest

from hotelpulse.plans import batch


def _plan(spark, df) -> str:
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect()[0][0]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_scans_read_only_used_columns(spark, tables):
    plan = _plan(spark, batch.daily_temperatures(spark, tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) == {"avg_tmpr_c:double", "city:string", "wthr_date:string"}
                           for s in schemas)


def test_day_selection_is_pushed_to_the_scan(spark, tables):
    plan = _plan(spark, batch.scan_day(spark, tables))
    assert "EqualTo(day,15)" in plan and "EqualTo(month,07)" in plan


def test_exact_distinct_spreads_a_hot_city_over_ids(spark, tables):
    plan = _plan(spark, batch.daily_hotel_counts_exact(spark, tables))
    assert re.search(r"hashpartitioning\(wthr_date#\d+, city#\d+, id#\d+", plan)


def test_top_cities_reach_the_series_as_a_bounded_broadcast(spark, tables):
    plan = _plan(spark, batch.top_city_daily_series(spark, tables))
    assert "BroadcastHashJoin LeftSemi" in plan and "TakeOrderedAndProject" in plan


def test_daily_results_aggregate_partially_before_shuffling(spark, tables):
    plan = _plan(spark, batch.daily_temperatures(spark, tables))
    assert plan.index("HashAggregate") < plan.index("Exchange") < plan.rindex("HashAggregate")


def test_outliers_use_city_day_sums_not_a_window(spark, tables):
    plan = _plan(spark, batch.hotel_temperature_outliers(spark, tables))
    assert "Join" in plan and "Window" not in plan


def test_partitioned_writes_are_rebalanced_by_day(spark, tables):
    from hotelpulse.operators.quality import dedup_observations
    from hotelpulse.sources.archive import read_archive, rebalanced_by_day

    obs = read_archive(spark, f"{tables}/hotel_weather.parquet")
    plan = _plan(spark, rebalanced_by_day(dedup_observations(obs)))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "hashpartitioning(year" in plan


def test_hotel_estimates_keep_a_sketch_per_group_not_per_hotel(spark, tables):
    plan = _plan(spark, batch.approx_hotel_count_check(spark, tables))
    steps = re.findall(r"Keys \[\d+\]: \[(.*)\]\nFunctions \[\d+\]: \[(.*)\]", plan)
    sketched = [keys for keys, functions in steps if "approx_count_distinct" in functions]
    assert sketched and not any(re.search(r"\bid#", keys) for keys in sketched)
