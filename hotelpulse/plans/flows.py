"""Whole flows: replaying an archive into landing while streams keep results.

These are the jobs that tie the two halves together. The replay copies one
archive partition day per cycle into the landing directory; streaming queries
over the landing directory keep their results in checkpointed state. Every
folder a flow uses lives below ``work``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators.ranking import hotels_first_order
from hotelpulse.schema import CITY_KEYS
from hotelpulse.sources import fs
from hotelpulse.sources.archive import archive_days, day_partitioned_path, read_archive, select_day
from hotelpulse.sources.landing import append_landing, replay
from hotelpulse.streaming import aggregates as agg
from hotelpulse.streaming.runner import rows_read, run_available, start_foreach, state_partitions
from hotelpulse.streaming.sinks import SnapshotPublisher, commit_markers, latest_snapshot
from hotelpulse.streaming.source import read_landing_stream



def replay_and_stream_top_cities(spark: SparkSession, archive_path: str, work: str, delay_seconds: float = 30.0,
                                 k: int = 10, exact: bool = False, trigger: str = "2 seconds",
                                 partitions: int | None = None) -> DataFrame:
    """Replay the archive into landing day by day while a stream keeps the top k cities.

    The landing directory is created before the stream is declared; the stream
    publishes the top list after each micro-batch. When the replay ends the
    stream drains what is left and stops; the newest complete list is returned.
    """
    landing = f"{work}/landing"
    fs.mkdirs(spark, landing)
    result = agg.running_top_cities(read_landing_stream(spark, landing), k=k, exact=exact)
    publisher = SnapshotPublisher(f"{work}/snapshots", keep=3, transform=result.finish)
    with state_partitions(spark, partitions):
        query = start_foreach(result.state, publisher, f"{work}/checkpoint", processing_time=trigger)
    try:
        replay(spark, archive_path, landing, delay_seconds, staging=f"{work}/archive")
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"top-cities stream failed: {query.exception()}")
    return latest_snapshot(spark, f"{work}/snapshots").orderBy(*hotels_first_order(CITY_KEYS))


def running_snapshots(spark: SparkSession, archive_path: str, work: str, partitions: int | None = None) -> DataFrame:
    """The running daily results after each arriving day of files.

    One query runs throughout. Each archive partition day (a drop) is written aside and moved
    into landing as one folder, so the query takes it as one micro-batch. That writes only the
    days it changes, and a version of the results, labelled with the drop, that shares the
    files of all others with the version before.
    """
    landing, incoming = f"{work}/landing", f"{work}/incoming"
    fs.mkdirs(spark, landing)
    days = agg.daily_results(f"{work}/days", keep=None)
    source = day_partitioned_path(spark, archive_path, f"{work}/archive")
    archive = read_archive(spark, source)
    with state_partitions(spark, partitions):
        query = start_foreach(read_landing_stream(spark, landing, nested=True), days, f"{work}/checkpoint", "append")
        try:
            for day in archive_days(spark, source):
                days.label = "-".join(day)
                append_landing(select_day(archive, *day), f"{incoming}/{days.label}")
                fs.move(spark, f"{incoming}/{days.label}", f"{landing}/{days.label}")
                query.processAllAvailable()
        finally:
            query.stop()
    return days.results.history(spark, "drop_key").drop("rows")


class IdleRestartReadRows(RuntimeError):
    """A restart with no new files read rows: files would be counted twice."""


def idle_and_resume(spark: SparkSession, archive_path: str, work: str, pause_after: str = "2024-08-15",
                    trigger: str = "1 second", partitions: int | None = None) -> DataFrame:
    """Stop a daily-temperature stream, restart it idle, then resume after more files.

    1. Landing holds the days up to ``pause_after``; the stream runs, waits idle
       for more input, and is stopped.
    2. It restarts from its checkpoint with no new files: it must read nothing
       and publish nothing new.
    3. The remaining days land; it restarts, reads only those, and stops.
    Returns the final daily temperatures.
    """
    landing = f"{work}/landing"
    fs.mkdirs(spark, landing)
    snapshots = f"{work}/snapshots"
    publisher = SnapshotPublisher(snapshots, keep=3)
    result = agg.running_daily_temperatures(read_landing_stream(spark, landing))

    def run_once() -> int:
        query = start_foreach(result, publisher, f"{work}/checkpoint", processing_time=trigger)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"daily-temperature stream failed: {query.exception()}")
        return rows_read(query)

    archive_path = day_partitioned_path(spark, archive_path, f"{work}/archive")
    with state_partitions(spark, partitions):
        replay(spark, archive_path, landing, 0, end=pause_after)
        run_once()
        before = commit_markers(spark, snapshots).agg(F.max("batch_id")).first()[0]
        if run_once() != 0:
            raise IdleRestartReadRows("the idle restart read rows")
        after = commit_markers(spark, snapshots).agg(F.max("batch_id")).first()[0]
        if after != before:
            raise IdleRestartReadRows("the idle restart published a new result")
        replay(spark, archive_path, landing, 0)
        run_once()
    return latest_snapshot(spark, snapshots)


STANDING_QUERIES = ("daily_hotel_counts", "daily_temperatures", "top_cities")


def start_standing_queries(spark: SparkSession, landing: str, work: str, trigger: str | None = "30 seconds",
                           k: int = 10, exact: bool = False, partitions: int | None = None,
                           max_files_per_trigger: int | None = 1000) -> dict:
    """Start the three standing queries over one landing directory.

    Each query has its own checkpoint (``work/<name>/checkpoint``) and snapshots
    (``work/<name>/snapshots``). With ``trigger`` None the queries process what is
    available now and stop; otherwise they poll at that interval and wait for new
    files when input runs out. A micro-batch takes at most
    ``max_files_per_trigger`` files, so a backlog (a first start on a full
    landing directory, or a restart after an outage) is drained in bounded
    steps. Returns the started queries by name.
    """
    stream = read_landing_stream(spark, landing, max_files_per_trigger)
    results = {
        "daily_hotel_counts": agg.Running(agg.running_daily_hotel_counts(stream, exact=exact)),
        "daily_temperatures": agg.Running(agg.running_daily_temperatures(stream)),
        "top_cities": agg.running_top_cities(stream, k=k, exact=exact),
    }
    started = {}
    with state_partitions(spark, partitions):
        for name in STANDING_QUERIES:
            publisher = SnapshotPublisher(f"{work}/{name}/snapshots", keep=3, transform=results[name].finish)
            started[name] = start_foreach(
                results[name].state, publisher, f"{work}/{name}/checkpoint", query_name=name,
                available_now=trigger is None, processing_time=trigger,
            )
    return started


def standing_query_status(spark: SparkSession, work: str) -> DataFrame:
    """Per standing query: its newest complete snapshot's micro-batch and row count."""
    parts = []
    for name in STANDING_QUERIES:
        marker = commit_markers(spark, f"{work}/{name}/snapshots")
        parts.append(
            marker.orderBy(F.col("batch_id").desc()).limit(1).select(
                F.lit(name).alias("query"), "batch_id", "rows", "committed_at"
            )
        )
    status = parts[0]
    for p in parts[1:]:
        status = status.unionByName(p)
    return status


def latest_standing_result(spark: SparkSession, work: str, name: str) -> DataFrame:
    """The newest complete snapshot of one standing query."""
    return latest_snapshot(spark, f"{work}/{name}/snapshots")
