"""Replay-driven flows over a table folder: the archive is ``hotel_weather``.

Each job takes a fresh work folder below the session's checkpoint directory for
its landing directory, checkpoints and snapshots. ``partitions`` sets the number of
state partitions, which a checkpoint keeps for good; it defaults to the session's
shuffle partitions, so size those to the expected state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.plans import flows
from hotelpulse.session import new_work_dir
from hotelpulse.tables import table_path

def replay_and_stream_top_cities(spark: SparkSession, tables_dir: str, delay_seconds: float = 30.0,
                                 partitions: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "replay_and_stream_top_cities")
    return flows.replay_and_stream_top_cities(
        spark, table_path(tables_dir, "hotel_weather"), work, delay_seconds=delay_seconds,
        trigger="1 second", partitions=partitions,
    )


def running_snapshots(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "running_snapshots")
    return flows.running_snapshots(
        spark, table_path(tables_dir, "hotel_weather"), work, partitions=partitions
    )


def idle_and_resume(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "idle_and_resume")
    return flows.idle_and_resume(spark, table_path(tables_dir, "hotel_weather"), work, partitions=partitions)
