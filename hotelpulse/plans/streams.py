"""Streaming jobs over a landing directory.

Each job declares the landing directory as a stream under the declared schema,
keeps its running result in checkpointed state below ``work``, publishes the
full result after every micro-batch, and runs until the files present now are
processed; rerunning it on the same ``work`` folder picks up only new files.
It returns the newest complete snapshot as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators.ranking import hotels_first_order
from hotelpulse.schema import CITY_KEYS, DAY_KEYS, OBSERVATION_COLUMNS
from hotelpulse.streaming import aggregates as agg
from hotelpulse.streaming.deliveries import MissingDeliveries, both_feeds
from hotelpulse.streaming.runner import run_available, state_partitions
from hotelpulse.streaming.sinks import SnapshotPublisher, UpsertTable, latest_snapshot, ranked_top
from hotelpulse.streaming.source import read_landing_stream
from hotelpulse.streaming.versions import day_part



def _publish(spark: SparkSession, result: DataFrame, work: str, transform=None, partitions: int | None = None) -> DataFrame:
    publisher = SnapshotPublisher(f"{work}/snapshots", keep=3, transform=transform)
    with state_partitions(spark, partitions):
        run_available(result, publisher, f"{work}/checkpoint")
    return latest_snapshot(spark, f"{work}/snapshots")


def _run_groups(spark: SparkSession, groups, landing: str, work: str, partitions: int | None) -> None:
    """Merge the rows of all new files into running groups, whose state lies beside the results."""
    with state_partitions(spark, partitions):
        run_available(read_landing_stream(spark, landing), groups, f"{work}/checkpoint", output_mode="append")


def stream_daily_hotel_counts(spark: SparkSession, landing: str, work: str, exact: bool = False,
                              partitions: int | None = None) -> DataFrame:
    """Running distinct hotels per city and day (estimate by default), largest first."""
    result = agg.running_daily_hotel_counts(read_landing_stream(spark, landing), exact=exact)
    return _publish(spark, result, work, partitions=partitions).orderBy(*hotels_first_order(DAY_KEYS))


def stream_daily_temperatures(spark: SparkSession, landing: str, work: str,
                              partitions: int | None = None) -> DataFrame:
    """Running mean, highest and lowest temperature per city and day."""
    result = agg.running_daily_temperatures(read_landing_stream(spark, landing))
    return _publish(spark, result, work, partitions=partitions)


def stream_top_cities(spark: SparkSession, landing: str, work: str, k: int = 10, exact: bool = False,
                      partitions: int | None = None) -> DataFrame:
    """The running top k cities; with ``exact`` the snapshot carries a rank column."""
    result = agg.running_top_cities(read_landing_stream(spark, landing), k=k, exact=exact)
    number = ranked_top(hotels_first_order(CITY_KEYS))
    transform = (lambda hotels: number(result.finish(hotels))) if exact else None
    snap = _publish(spark, result.state, work, transform, partitions)
    return snap.orderBy("rank") if exact else snap.orderBy(*hotels_first_order(CITY_KEYS))


def stream_city_summary(spark: SparkSession, landing: str, work: str, partitions: int | None = None) -> DataFrame:
    """Running exact distinct hotels and all-time temperatures for every city."""
    result = agg.running_city_summary(read_landing_stream(spark, landing), exact=True)
    return _publish(spark, result.state, work, result.finish, partitions)


def stream_city_rollup(spark: SparkSession, landing: str, work: str, partitions: int | None = None) -> DataFrame:
    """Running results per city and day and per city, from one streaming query."""
    days, cities = agg.daily_results(f"{work}/days"), agg.city_results(f"{work}/cities")

    def both(rows: DataFrame, batch_id: int) -> None:
        rows = rows.select("wthr_date", "city", "id", "avg_tmpr_c").persist()  # the new files are read once
        try:
            days(rows, batch_id)
            cities(rows, batch_id)
        finally:
            rows.unpersist()

    _run_groups(spark, both, landing, work, partitions)
    day_rows = days.read(spark).select(F.lit("day").alias("grain"), "*")
    city_rows = cities.read(spark).select(F.lit("city").alias("grain"), F.lit(None).cast("string").alias("wthr_date"), "*")
    return day_rows.unionByName(city_rows).drop("rows")


def daily_series_of_top(k: int):
    """Snapshot transform: the day rows of the k biggest cities of a two-grain result.

    The chosen cities are at most k rows, broadcast to a null-safe semi join.
    """
    def transform(batch: DataFrame) -> DataFrame:
        chosen = (
            batch.filter(F.col("grain") == "city")
            .orderBy(*hotels_first_order(CITY_KEYS))
            .limit(k)
            .select("city")
        )
        days = batch.filter(F.col("grain") == "day")
        return days.join(F.broadcast(chosen), days["city"].eqNullSafe(chosen["city"]), "left_semi").select(
            "wthr_date", "city", "hotels_count", "average_temperature", "max_temperature", "min_temperature"
        )
    return transform


def stream_top_city_daily_series(spark: SparkSession, landing: str, work: str, k: int = 10, exact: bool = False,
                                 partitions: int | None = None) -> DataFrame:
    """Running daily series of the k biggest cities, both grains from one stream."""
    result = agg.running_rollup(read_landing_stream(spark, landing), exact=exact)
    series = daily_series_of_top(k)
    transform = (lambda hotels: series(result.finish(hotels))) if exact else series
    return _publish(spark, result.state, work, transform, partitions)


def stream_upsert_daily_temperatures(spark: SparkSession, landing: str, work: str,
                                     partitions: int | None = None) -> DataFrame:
    """Daily temperatures merged into a keyed table, only changed groups per micro-batch."""
    table = UpsertTable(f"{work}/table", keys=DAY_KEYS, part=day_part())
    result = agg.running_daily_temperatures(read_landing_stream(spark, landing))
    with state_partitions(spark, partitions):
        run_available(result, table, f"{work}/checkpoint", output_mode="update")
    return table.read(spark)


def stream_ingest(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Every row of every landing file, each file once, into an exactly-once Parquet table.

    The output table lives in ``work`` (never in the landing directory); its
    metadata log and the checkpoint together make restarts read only new files.
    """
    out = f"{work}/observations"
    stream = read_landing_stream(spark, landing, max_files_per_trigger).select(*OBSERVATION_COLUMNS)
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest failed: {query.exception()}")
    return spark.read.parquet(out)


def live_snapshot(spark: SparkSession, landing: str, work: str, k: int = 10,
                  partitions: int | None = None) -> DataFrame:
    """Exact top cities published per micro-batch; the newest complete snapshot."""
    return stream_top_cities(spark, landing, work, k=k, exact=True, partitions=partitions)


def stream_late_rows_by_drop(spark: SparkSession, landing: str, work: str,
                             partitions: int | None = None) -> DataFrame:
    """Running rows and late rows per arriving day, to see a producer falling behind."""
    result = agg.running_late_rows_by_drop(read_landing_stream(spark, landing))
    return _publish(spark, result, work, partitions=partitions)


def stream_daily_results(spark: SparkSession, landing: str, work: str, partitions: int | None = None) -> DataFrame:
    """Running exact hotels, rows and temperature measures per city and day."""
    days = agg.daily_results(f"{work}/days")
    _run_groups(spark, days, landing, work, partitions)
    return days.read(spark)


def stream_hotel_coverage(spark: SparkSession, landing: str, work: str, partitions: int | None = None) -> DataFrame:
    """Running per-hotel coverage, to see hotels that stop reporting."""
    days, publisher = agg.hotel_days(f"{work}/days"), SnapshotPublisher(f"{work}/snapshots")

    def publish(rows: DataFrame, batch_id: int) -> None:
        days(rows, batch_id)
        seen = days.state.read(rows.sparkSession)
        if seen is None:  # no row has an id yet
            seen = agg.count_hotel_days(rows)
        # dealt by hotel first, so that both groupings follow without another shuffle
        publisher(agg.coverage_of_days(agg.merge_hotel_days(seen.repartition("id"))), batch_id)

    _run_groups(spark, publish, landing, work, partitions)
    return latest_snapshot(spark, f"{work}/snapshots")


def stream_city_name_variants(spark: SparkSession, landing: str, work: str,
                              partitions: int | None = None) -> DataFrame:
    """Running spelling variants of city names, to catch a producer's new spelling.

    State holds one row count per raw name; each snapshot groups those names by
    their normal form, so the Python normaliser sees distinct names only.
    """
    from hotelpulse.operators.hotels import city_name_counts, variants_of_names

    result = city_name_counts(read_landing_stream(spark, landing))
    return _publish(spark, result, work, transform=variants_of_names, partitions=partitions)


def stream_monthly_hotel_retention(spark: SparkSession, landing: str, work: str,
                                   partitions: int | None = None) -> DataFrame:
    """Running hotels per city and month, of the month before and in both."""
    result = agg.running_monthly_retention(read_landing_stream(spark, landing))
    return _publish(spark, result.state, work, result.finish, partitions)


def stream_temperature_outliers(spark: SparkSession, landing: str, work: str,
                                partitions: int | None = None) -> DataFrame:
    """The current list of hotel-days that stand apart from their city, to find faulty stations."""
    hotels = agg.temperature_outliers(f"{work}/hotels")
    _run_groups(spark, hotels, landing, work, partitions)
    return hotels.read(spark)


def stream_missing_deliveries(spark: SparkSession, landing: str, second_landing: str, work: str,
                              partitions: int | None = None) -> DataFrame:
    """Hotel-days that the second producer delivered and the first still owed a week later."""
    missing = MissingDeliveries(f"{work}/deliveries")
    with state_partitions(spark, partitions):
        run_available(both_feeds(spark, landing, second_landing), missing, f"{work}/checkpoint", output_mode="append")
    return missing.read(spark)
