"""Streaming plans: exact results read every file once and keep one state row per group
and hotel, with no set of ids in any of them."""

from __future__ import annotations

import pytest

from hotelpulse.sources.landing import append_landing
from hotelpulse.streaming import aggregates as agg
from hotelpulse.streaming.source import read_landing_stream
from tests.fixture_rows import edge_observations

EXACT_RESULTS = {
    "summary": agg.running_city_summary,
    "rollup": agg.running_rollup,
    "coverage": agg.running_hotel_coverage,
    "retention": agg.running_monthly_retention,
}


@pytest.mark.parametrize("name", EXACT_RESULTS)
def test_exact_results_read_the_files_once(spark, scratch, capsys, name):
    landing = f"{scratch}/landing"
    append_landing(edge_observations(spark), landing)
    state = EXACT_RESULTS[name](read_landing_stream(spark, landing)).state
    query = (
        state.writeStream.outputMode("complete").format("memory").queryName(f"plan_probe_{name}")
        .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") + plan.count("BatchScan") == 1
    assert "collect_set" not in plan
    assert plan.rindex("StateStoreRestore") < plan.rindex("HashAggregate")
