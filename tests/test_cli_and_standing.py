"""The command line replay and the standing queries on the edge drops."""

from __future__ import annotations

from hotelpulse.__main__ import main
from hotelpulse.plans.flows import latest_standing_result, standing_query_status, start_standing_queries
from hotelpulse.sources.archive import write_archive
from hotelpulse.sources.landing import read_landing
from tests.fixture_rows import CITY_AFTER_ALL, edge_observations


def test_command_line_replay(spark, scratch, capsys):
    archive, landing = f"{scratch}/archive", f"{scratch}/landing"
    write_archive(edge_observations(spark), archive)
    main(["replay", "--archive", archive, "--landing", landing, "--delay", "0", "--end", "2024-01-02"])
    assert capsys.readouterr().out.splitlines() == ["cycle 1: 2024-01-01", "cycle 2: 2024-01-02"]
    assert read_landing(spark, landing).count() == 9


def test_standing_queries_publish_each_result(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    edge_observations(spark).write.parquet(landing)
    started = start_standing_queries(spark, landing, work, trigger=None, exact=True, partitions=4)
    for query in started.values():
        query.awaitTermination()
    assert {r["query"] for r in standing_query_status(spark, work).collect()} == set(started)
    top = latest_standing_result(spark, work, "top_cities")
    assert sorted(map(tuple, top.collect()), key=str) == sorted(CITY_AFTER_ALL, key=str)
    assert latest_standing_result(spark, work, "daily_temperatures").count() == 6


def test_command_line_batch_job(spark, scratch, data_root):
    out = f"{scratch}/daily"
    main(["batch", "--tables", f"{data_root}/sf0.001", "--job", "daily_temperatures", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["wthr_date", "city", "average_temperature", "max_temperature", "min_temperature"]
    assert written.count() > 0
