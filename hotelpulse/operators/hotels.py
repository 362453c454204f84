"""Results per hotel and per city name: coverage, conflicts, namesakes, spellings."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.functions.measures import is_iso_date


def hotel_coverage(observations: DataFrame) -> DataFrame:
    """For every hotel id: rows, days reported, first and last day, and cities."""
    iso_day = F.when(is_iso_date("wthr_date"), F.col("wthr_date"))
    return (
        observations.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("wthr_date").alias("days"),
            F.min(iso_day).alias("first_date"),
            F.max(iso_day).alias("last_date"),
            F.count_distinct("city").alias("cities"),
        )
    )


def hotel_days_per_city(observations: DataFrame) -> DataFrame:
    """Per city: rows against distinct hotel-days, hotels and rows without an id.

    A hotel-day is (id, wthr_date) with a NULL date counting as one value, so the
    pair is counted as a struct (a struct is never NULL itself).
    """
    hotel_day = F.when(F.col("id").isNotNull(), F.struct("id", "wthr_date"))
    return observations.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(hotel_day).alias("hotel_days"),
        F.count_distinct("id").alias("hotels"),
        F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("null_id_rows"),
    )


def namesake_cities(observations: DataFrame) -> DataFrame:
    """City names used in more than one country, with those countries sorted."""
    placed = observations.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
    return (
        placed.groupBy("city")
        .agg(
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.count_distinct("id").alias("hotels"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.size("countries") >= 2)
    )


def _normal_city_names_udf():
    """A vectorised normaliser that carries its own code to the Python workers."""
    def normal_names(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda n: None if n is None else ud.normalize("NFC", n).strip().lower())

    return F.pandas_udf(normal_names, T.StringType())


def city_name_counts(observations: DataFrame) -> DataFrame:
    """Rows per non-NULL raw city name (the input of :func:`variants_of_names`)."""
    return observations.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))


def city_name_variants(observations: DataFrame) -> DataFrame:
    """Raw city spellings that share a normal form (case, blanks, Unicode composition).

    Spark has no Unicode normaliser, so the normal form comes from a vectorised
    Python function; it runs once per distinct raw name, after the rows have been
    reduced to one count per name, never once per row.
    """
    return variants_of_names(city_name_counts(observations))


def variants_of_names(per_name: DataFrame) -> DataFrame:
    """Group per-name row counts (city, _rows) by the names' normal form."""
    return (
        per_name.withColumn("normal_city", _normal_city_names_udf()("city"))
        .groupBy("normal_city")
        .agg(F.array_sort(F.collect_list("city")).alias("variants"), F.sum("_rows").alias("rows"))
        .filter(F.size("variants") >= 2)
        .select("normal_city", "variants", F.col("rows").cast("bigint").alias("rows"))
    )


def hotel_attribute_conflicts(observations: DataFrame) -> DataFrame:
    """Hotel ids seen with more than one name, city or country."""
    iso_day = F.when(is_iso_date("wthr_date"), F.col("wthr_date"))
    keyed = observations.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    return (
        keyed.groupBy("id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("city")).alias("cities"),
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.min(iso_day).alias("first_date"),
            F.max(iso_day).alias("last_date"),
        )
        .filter((F.size("names") >= 2) | (F.size("cities") >= 2) | (F.size("countries") >= 2))
    )


def hotel_rename_history(observations: DataFrame) -> DataFrame:
    """For hotels seen under two or more names: each name with its first and last day.

    Rows are reduced to one per (id, name) before the per-hotel count of names,
    so the window over a hotel holds one row per name.
    """
    iso_day = F.when(is_iso_date("wthr_date"), F.col("wthr_date"))
    named = (
        observations.filter(F.col("id").isNotNull() & (F.col("id") != "") & F.col("name").isNotNull())
        .groupBy("id", "name")
        .agg(F.min(iso_day).alias("first_date"), F.max(iso_day).alias("last_date"),
             F.count(F.lit(1)).alias("rows"))
    )
    names_per_hotel = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return named.withColumn("_names", names_per_hotel).filter(F.col("_names") >= 2).drop("_names")


def hotel_gap_days(observations: DataFrame) -> DataFrame:
    """Per hotel, each run of consecutive days it did not report between two reports.

    Days are the hotel's distinct yyyy-MM-dd wthr_date values; a gap is the run
    strictly between two consecutive reported days that are more than one day
    apart. The per-hotel window holds one row per reported day.
    """
    days = (
        observations.filter(F.col("id").isNotNull() & is_iso_date("wthr_date"))
        .select("id", F.try_to_date("wthr_date", "yyyy-MM-dd").alias("_day"))
        .filter(F.col("_day").isNotNull())
        .distinct()
    )
    previous = F.lag("_day").over(Window.partitionBy("id").orderBy("_day"))
    stepped = days.withColumn("_prev", previous)
    gap = F.datediff(F.col("_day"), F.col("_prev")) - 1
    return stepped.filter(gap > 0).select(
        "id",
        F.date_format(F.date_add(F.col("_prev"), 1), "yyyy-MM-dd").alias("gap_start"),
        F.date_format(F.date_sub(F.col("_day"), 1), "yyyy-MM-dd").alias("gap_end"),
        gap.cast("int").alias("missing_days"),
    )


def is_month() -> Column:
    """True where wthr_year and wthr_month name a calendar month."""
    return F.col("wthr_year").rlike(r"^[0-9]{4}\z") & F.col("wthr_month").rlike(r"^(0[1-9]|1[0-2])\z")


def retention_by_month(seen: DataFrame) -> DataFrame:
    """Per city and month: exact hotels, those of the month before, and those in both.

    ``seen`` has each (wthr_year, wthr_month, city, id) once. A hotel's months and a
    city's months are compared with the ones before by two windows, which hold no more
    rows than there are months. NULL is a city of its own and no hotel.
    """
    month = F.col("wthr_year").cast("int") * 12 + F.col("wthr_month").cast("int")
    hotel, city = Window.partitionBy("city", "id").orderBy("_month"), Window.partitionBy("city").orderBy("_month")
    stayed = F.lag("_month").over(hotel) == F.col("_month") - 1
    months = seen.withColumn("_month", month).withColumn("_stayed", stayed).groupBy("wthr_year", "wthr_month", "city", "_month").agg(
        F.count("id").alias("hotels_count"), F.count(F.when(F.col("_stayed"), F.col("id"))).alias("retained_hotels_count"))
    before = F.when(F.lag("_month").over(city) == F.col("_month") - 1, F.lag("hotels_count").over(city))
    return months.select("wthr_year", "wthr_month", "city", "hotels_count",
                         F.coalesce(before, F.lit(0)).alias("previous_hotels_count"), "retained_hotels_count")


def monthly_hotel_retention(observations: DataFrame) -> DataFrame:
    """Per city and month: hotels, hotels of the month before, and those in both.

    The month is wthr_year-wthr_month (rows where these name no month are left out);
    cities as stored, NULL a group. The observations are read and shuffled once.
    """
    seen = observations.filter(is_month() & F.col("id").isNotNull()).select("wthr_year", "wthr_month", "city", "id").distinct()
    return retention_by_month(seen).select(
        "city", F.concat_ws("-", "wthr_year", "wthr_month").alias("month"), F.col("hotels_count").alias("hotels"),
        F.col("previous_hotels_count").alias("previous_hotels"), F.col("retained_hotels_count").alias("retained_hotels"))


def hotel_registry(observations: DataFrame) -> DataFrame:
    """The master record of every hotel, each detail at its latest known value.

    Name, address, city and country are each taken from the newest day that has one, and
    the position with its geohash from the newest row that has both coordinates. Of
    several values of a day the smallest is taken. Rows without a yyyy-MM-dd day count
    as the oldest, and rows without an id are left out.
    """
    iso_day = F.when(is_iso_date("wthr_date"), F.col("wthr_date"))
    age = F.coalesce(-F.regexp_replace(iso_day, "-", "").cast("int"), F.lit(1)).alias("age")  # newest first

    def latest(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct(age, F.col(column).alias("value"))))["value"].alias(column)

    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    place = F.struct(age, "latitude", "longitude", F.col("geoHash").isNull().alias("unnamed"), "geoHash")
    details = ["name", "address", "city", "country"]
    return observations.filter(F.col("id") != "").groupBy("id").agg(
        *[latest(c) for c in details], F.min(F.when(located, place)).alias("place"),
        F.min(iso_day).alias("first_date"), F.max(iso_day).alias("last_date"),
    ).select("id", *details, "place.latitude", "place.longitude", "place.geoHash", "first_date", "last_date")

