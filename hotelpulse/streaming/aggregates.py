"""Running results over a stream of observations.

All results keep every group in the state store and use no watermark, so a late
row revises its own day whenever it arrives. Because results are sorted or cover
all groups, they run in ``complete`` output mode (the daily temperatures can also
run in ``update`` mode, emitting only the groups a micro-batch changed).

Exact results need each hotel once per group. Their state is one small row per
group and hotel, spread over all state partitions by both, so a hot city never
sits in one of them. The result of a micro-batch is then an ordinary aggregation
of that state, which the snapshot's writer runs: a :class:`Running` holds both
parts. Every file is read once, and several results can follow from one state.

State per hotel and day grows with history, though a micro-batch changes few days. Results of
that grain are kept as :class:`~hotelpulse.streaming.versions.RunningGroups`, which read and
write only the days with new rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.measures import DEFAULT_RSD, is_iso_date, is_late, partition_day_key, temperature_measures
from hotelpulse.operators.city import apart_from_others, ordinary_temperature
from hotelpulse.operators.hotels import is_month, retention_by_month
from hotelpulse.operators.ranking import hotels_first_order
from hotelpulse.schema import CITY_KEYS, DAY_KEYS
from hotelpulse.streaming.versions import RunningGroups, day_part


class Running(NamedTuple):
    """What a stream keeps, and how the result follows from it after each micro-batch."""

    state: DataFrame
    finish: Callable[[DataFrame], DataFrame] | None = None


def running_daily_temperatures(stream: DataFrame) -> DataFrame:
    """Mean, highest and lowest temperature per (wthr_date, city), kept current."""
    return stream.groupBy(*DAY_KEYS).agg(*temperature_measures())


def hotel_groups(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and hotel: rows, and what the temperature measures are made of."""
    t = F.col("avg_tmpr_c")
    return stream.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(t).alias("t_sum"), F.count(t).alias("t_count"),
        F.max(t).alias("t_max"), F.min(t).alias("t_min"),
    )


def merged_groups(hotels: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and hotel from several of :func:`hotel_groups`; ``keys`` may be coarser."""
    return hotels.groupBy(*keys, "id").agg(
        F.sum("rows").alias("rows"), F.sum("t_sum").alias("t_sum"), F.sum("t_count").alias("t_count"),
        F.max("t_max").alias("t_max"), F.min("t_min").alias("t_min"),
    )


def group_results(hotels: DataFrame, keys: list[str]) -> DataFrame:
    """Exact hotels, rows and temperature measures per group, from :func:`hotel_groups`.

    ``keys`` may be coarser than those of ``hotels``.
    """
    return merged_results(merged_groups(hotels, keys), keys)


def merged_results(hotels: DataFrame, keys: list[str]) -> DataFrame:
    """The same from :func:`merged_groups` with the same ``keys``."""
    return hotels.groupBy(*keys).agg(
        F.count("id").alias("hotels_count"), F.sum("rows").alias("rows"),
        F.try_divide(F.sum("t_sum"), F.sum("t_count")).alias("average_temperature"),
        F.max("t_max").alias("max_temperature"), F.min("t_min").alias("min_temperature"),
    )


def running_daily_hotel_counts(stream: DataFrame, exact: bool = False, rsd: float = DEFAULT_RSD,
                               sort: bool = False) -> DataFrame:
    """Distinct hotels per (wthr_date, city), kept current.

    Published snapshots are sorted largest first when read, so the stream itself
    skips the global sort (a range shuffle per micro-batch) unless ``sort``.
    """
    if exact:
        seen = stream.select(*DAY_KEYS, "id").dropDuplicates([*DAY_KEYS, "id"])
        counts = seen.groupBy(*DAY_KEYS).agg(F.count("id").alias("hotels_count"))
    else:
        counts = stream.groupBy(*DAY_KEYS).agg(F.approx_count_distinct("id", rsd).alias("hotels_count"))
    return counts.orderBy(*hotels_first_order(DAY_KEYS)) if sort else counts


def running_city_summary(stream: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> Running:
    """Distinct hotels and all-time temperature measures per city, kept current."""
    if exact:
        return Running(hotel_groups(stream, CITY_KEYS), lambda hotels: group_results(hotels, CITY_KEYS).drop("rows"))
    return Running(stream.groupBy(*CITY_KEYS).agg(
        F.approx_count_distinct("id", rsd).alias("hotels_count"), *temperature_measures()))


def running_top_cities(stream: DataFrame, k: int = 10, exact: bool = False, rsd: float = DEFAULT_RSD) -> Running:
    """The k cities with the most distinct hotels; every city stays in state.

    The limit sits above the state, so a city outside the top k keeps its
    running counts and can enter the list later.
    """
    state, finish = running_city_summary(stream, exact, rsd)

    def top(cities: DataFrame) -> DataFrame:
        return cities.orderBy(*hotels_first_order(CITY_KEYS)).limit(k)

    return Running(state, lambda hotels: top(finish(hotels))) if finish else Running(top(state))


def running_rollup(stream: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> Running:
    """Per (wthr_date, city) and per city over all days, from one streaming query.

    Output columns: grain (``day`` or ``city``), wthr_date (NULL at the city grain),
    city, hotels_count, average_temperature, max_temperature, min_temperature. Exact
    results of both grains follow from the same state; for estimates each row counts
    once for its day and once for its city.
    """
    if exact:
        def both(hotels: DataFrame) -> DataFrame:
            days, cities = group_results(hotels, DAY_KEYS), group_results(hotels, CITY_KEYS)
            days = days.select(F.lit("day").alias("grain"), "*")
            cities = cities.select(F.lit("city").alias("grain"), F.lit(None).cast("string").alias("wthr_date"), "*")
            return days.unionByName(cities).drop("rows")

        return Running(hotel_groups(stream, DAY_KEYS), both)
    placed = stream.select("wthr_date", "city", "id", "avg_tmpr_c", F.explode(F.array(F.lit("day"), F.lit("city"))).alias("grain"))
    placed = placed.withColumn("wthr_date", F.when(F.col("grain") == "day", F.col("wthr_date")))
    return Running(placed.groupBy("grain", *DAY_KEYS).agg(
        F.approx_count_distinct("id", rsd).alias("hotels_count"), *temperature_measures()))


def daily_results(root: str, keep: int | None = 3) -> RunningGroups:
    """Exact hotels, rows and temperature measures per (wthr_date, city), for the days with new rows."""
    return RunningGroups(root, lambda rows: hotel_groups(rows, DAY_KEYS), lambda hotels: merged_groups(hotels, DAY_KEYS),
                         lambda hotels: merged_results(hotels, DAY_KEYS), day_part(), keep)


def city_results(root: str) -> RunningGroups:
    """The same per city over all days; its state has a row per hotel, however many days there are."""
    return RunningGroups(root, lambda rows: hotel_groups(rows, CITY_KEYS), lambda hotels: merged_groups(hotels, CITY_KEYS),
                         lambda hotels: merged_results(hotels, CITY_KEYS))


def running_late_rows_by_drop(stream: DataFrame) -> DataFrame:
    """Rows and late rows per arriving partition day, kept current."""
    return stream.groupBy(partition_day_key().alias("drop_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(is_late(), F.lit(1))).alias("late_rows")
    )


def running_hotel_coverage(stream: DataFrame) -> Running:
    """Per hotel id: rows, distinct days reported, first and last yyyy-MM-dd day.

    Every hotel-day is in the state store; :func:`hotel_days` keeps them in files instead.
    """
    return Running(count_hotel_days(stream), coverage_of_days)


def count_hotel_days(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("id").isNotNull()).groupBy("id", "wthr_date").agg(F.count(F.lit(1)).alias("rows"))


def merge_hotel_days(days: DataFrame) -> DataFrame:
    return days.groupBy("id", "wthr_date").agg(F.sum("rows").alias("rows"))


def coverage_of_days(days: DataFrame) -> DataFrame:
    """Coverage per hotel from one row for each hotel-day."""
    iso_day = F.when(is_iso_date("wthr_date"), F.col("wthr_date"))
    return days.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.count("wthr_date").alias("days"),
        F.min(iso_day).alias("first_date"), F.max(iso_day).alias("last_date"),
    )


def hotel_days(root: str) -> RunningGroups:
    """Rows per hotel and day, of which a micro-batch touches only the days it has rows of."""
    return RunningGroups(root, count_hotel_days, merge_hotel_days, part=day_part())


def running_monthly_retention(stream: DataFrame) -> Running:
    """Per city and month: exact hotels, those of the month before, and those in both."""
    months = stream.filter(is_month()).groupBy("wthr_year", "wthr_month", "city", "id").agg(F.count(F.lit(1)).alias("rows"))
    return Running(months, retention_by_month)


def temperature_outliers(root: str, min_others: int = 5, threshold: float = 3.0, margin: float = 1e-6) -> RunningGroups:
    """Hotel-days whose temperature stands apart from the other hotels of the city that day.

    Every hotel of a day with new rows is compared anew, so a hotel-day leaves the list when
    later rows bring it back to the others. Deviations below ``margin`` count as none. Rows
    without a day, a city, an id or a finite temperature are left out.
    """
    known = F.col("wthr_date").isNotNull() & F.col("city").isNotNull() & (F.col("id") != "") & ordinary_temperature()

    def outliers(hotels: DataFrame) -> DataFrame:
        hotel_days = hotels.select(*DAY_KEYS, "id", (F.col("t_sum") / F.col("t_count")).alias("temperature"))
        distance = F.abs(F.col("temperature") - F.col("others_mean"))
        far = (F.col("others_stddev") >= margin) & (distance > threshold * F.col("others_stddev") + margin)
        return apart_from_others(hotel_days, min_others).filter(far).select(
            *DAY_KEYS, "id", F.col("temperature").alias("average_temperature"), "others_count",
            F.col("others_mean").alias("others_average"), F.col("others_stddev").alias("others_deviation"))

    return RunningGroups(root, lambda rows: hotel_groups(rows.filter(known), DAY_KEYS),
                         lambda hotels: merged_groups(hotels, DAY_KEYS), outliers, day_part())
