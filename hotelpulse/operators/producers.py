"""Comparing and combining the two producers' feeds."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.measures import is_iso_date
from hotelpulse.operators.daily import daily_results


def _hotel_day_values(observations: DataFrame, prefix: str) -> DataFrame:
    """Per (id, wthr_date): distinct temperatures and cities, and whether NULL occurs."""
    t = F.col("avg_tmpr_c")
    keyed = observations.filter(
        F.col("id").isNotNull() & (F.col("id") != "") & F.col("wthr_date").isNotNull()
    )
    return keyed.groupBy("id", "wthr_date").agg(
        F.array_sort(F.array_distinct(F.collect_set(t))).alias(f"{prefix}_temperatures"),
        F.max(t.isNull()).alias(f"{prefix}_null_t"),
        F.array_sort(F.collect_set("city")).alias(f"{prefix}_cities"),
        F.max(F.col("city").isNull()).alias(f"{prefix}_null_c"),
    )


def producer_disagreements(main: DataFrame, drift: DataFrame) -> DataFrame:
    """Hotel-days reported by both producers whose temperatures or cities differ.

    Each feed is reduced to one row per hotel-day before the join, so the join
    shuffles at most one row per key and side. NULL and NaN count as values when
    comparing; the listed arrays leave NULLs out and sort NaN last.
    """
    a = _hotel_day_values(main, "main")
    b = _hotel_day_values(drift, "drift")
    joined = a.join(b, ["id", "wthr_date"], "inner")
    differs = (
        (F.col("main_temperatures") != F.col("drift_temperatures"))
        | (F.col("main_null_t") != F.col("drift_null_t"))
        | (F.col("main_cities") != F.col("drift_cities"))
        | (F.col("main_null_c") != F.col("drift_null_c"))
    )
    return joined.filter(differs).select(
        "id", "wthr_date", "main_temperatures", "drift_temperatures", "main_cities", "drift_cities"
    )


def combined_daily_temperatures(main: DataFrame, drift: DataFrame) -> DataFrame:
    """Daily results over both producers' rows together (a union, repeats kept)."""
    return daily_results(main.unionByName(drift), exact=True)


def feed_arrival_lag(drift_rows: DataFrame) -> DataFrame:
    """How late the second producer's observations arrive, per UTC arrival day.

    The arrival day is computed from the instant itself (days since the epoch),
    so the result does not depend on the session time zone.
    """
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    observed = F.try_to_date(F.concat_ws("-", "wthr_year", "wthr_month", "wthr_day"), "yyyy-M-d")
    has_parts = F.col("wthr_year").isNotNull() & F.col("wthr_month").isNotNull() & F.col("wthr_day").isNotNull()
    lagged = drift_rows.select(
        F.date_format(arrival, "yyyy-MM-dd").alias("arrival_day"),
        F.when(has_parts, F.datediff(arrival, observed)).alias("lag"),
        "source_file",
    )
    return lagged.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") >= 1, F.lit(1))).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_distinct("source_file").alias("files"),
    )


def _composed_names_udf():
    """City names in composed Unicode without white space at their ends; empty ones as NULL."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: (normalize("NFC", n).strip() or None) if n is not None else None)

    return composed


def repaired_day() -> Column:
    """The observation day as yyyy-MM-dd, from its parts where wthr_date isn't a real date; else NULL."""
    parts = F.concat_ws("-", "wthr_year", "wthr_month", "wthr_day")
    real = [F.when(is_iso_date(day) & day.try_cast("date").isNotNull(), day) for day in (F.col("wthr_date"), parts)]
    return F.coalesce(*real)


def fits_nowhere() -> Column:
    """True for rows without a hotel or a day."""
    return F.col("id").isNull() | (F.col("id") == "") | repaired_day().isNull()


def common_city_names(observations: DataFrame) -> DataFrame:
    """Each ``city`` as stored with the ``common`` spelling: the one that most hotels have.

    Names are cleaned once per distinct spelling, not per row.
    """
    hotels = observations.filter("city is not null").select("city", F.when(F.col("id") != "", F.col("id")).alias("id")).distinct()
    names = hotels.select("city").distinct().withColumn("spelled", _composed_names_udf()("city"))
    votes = hotels.join(names, "city").groupBy("spelled").agg(F.count_distinct("id").alias("n")).filter("spelled is not null")
    chosen = votes.groupBy(F.lower("spelled").alias("same")).agg(F.min(F.struct(-F.col("n"), "spelled"))["spelled"].alias("common"))
    return names.join(chosen, F.lower("spelled") == F.col("same")).select("city", "common")


def clean_hotel_days(main: DataFrame, second: DataFrame) -> DataFrame:
    """One row per hotel and day from both producers, the main one's values first.

    The temperature is the mean of the distinct finite ones, so repeated rows don't weigh more.
    """
    columns = ["id", "wthr_date", "wthr_year", "wthr_month", "wthr_day", "city", "avg_tmpr_c"]
    rows = main.select(*columns, F.lit(True).alias("main")).unionByName(second.select(*columns, F.lit(False).alias("main")))
    t = F.col("avg_tmpr_c")
    finite = F.when(~F.isnan(t) & (F.abs(t) < float("inf")), t)
    placed = (rows.filter(~fits_nowhere()).join(common_city_names(rows), "city", "left")
              .select("id", repaired_day().alias("wthr_date"), F.col("common").alias("city"), finite.alias("t"), "main"))
    mean = lambda values: F.aggregate(F.array_sort(values), F.lit(0.0), lambda a, b: a + b) / F.size(values)
    days = placed.groupBy("id", "wthr_date").agg(
        F.coalesce(F.min(F.when(F.col("main"), F.col("city"))), F.min("city")).alias("city"),
        F.collect_set(F.when(F.col("main"), F.col("t"))).alias("own"), F.collect_set(F.when(~F.col("main"), F.col("t"))).alias("other"))
    return days.select(
        "id", "wthr_date", "city",
        F.when(F.size("own") > 0, mean(F.col("own"))).when(F.size("other") > 0, mean(F.col("other"))).alias("avg_tmpr_c"),
        F.when(F.size("own") > 0, "hotel_weather").when(F.size("other") > 0, "hotel_weather_drift").alias("temperature_source"))
