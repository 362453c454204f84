"""Results per city and observation day, and their rankings.

A city is its name exactly as stored and a hotel is its ``id``; NULL keys form
their own groups and no row is filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.measures import DEFAULT_RSD, allowed_error, hotel_count, temperature_measures
from hotelpulse.operators.ranking import hotels_first_order, top_k, top_k_per_group, with_global_position
from hotelpulse.schema import DAY_KEYS


def daily_hotel_counts(observations: DataFrame, exact: bool = False, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Distinct hotels per (wthr_date, city), largest first.

    The default is the HyperLogLog++ estimate; ``exact=True`` counts exactly.
    """
    return (
        observations.groupBy(*DAY_KEYS)
        .agg(hotel_count(exact, rsd))
        .orderBy(*hotels_first_order(DAY_KEYS))
    )


def daily_temperatures(observations: DataFrame) -> DataFrame:
    """Mean, highest and lowest avg_tmpr_c per (wthr_date, city); unordered."""
    return observations.groupBy(*DAY_KEYS).agg(*temperature_measures())


def daily_results(observations: DataFrame, exact: bool = True) -> DataFrame:
    """Hotel count, rows and temperature measures per (wthr_date, city) in one pass."""
    return observations.groupBy(*DAY_KEYS).agg(
        hotel_count(exact), F.count(F.lit(1)).alias("rows"), *temperature_measures()
    )


def sort_by_hotels(observations: DataFrame) -> DataFrame:
    """Every city-day with its 1-based position by exact hotel count, largest first."""
    counts = observations.groupBy(*DAY_KEYS).agg(hotel_count(exact=True))
    return with_global_position(counts, hotels_first_order(DAY_KEYS), "position")


def top_k_city_days(observations: DataFrame, k: int = 20) -> DataFrame:
    """The k city-days with the most distinct hotels, ranked 1..k."""
    counts = observations.groupBy(*DAY_KEYS).agg(hotel_count(exact=True))
    return top_k(counts, hotels_first_order(DAY_KEYS), k, "rank")


def top_cities_per_day(observations: DataFrame, k: int = 3) -> DataFrame:
    """For each observation day, its k cities with the most distinct hotels."""
    counts = observations.groupBy(*DAY_KEYS).agg(hotel_count(exact=True))
    ranked = top_k_per_group(counts, ["wthr_date"], hotels_first_order(["city"]), k)
    return ranked.select("wthr_date", "rank", "city", "hotels_count")


def _ranked_city_days_by_mean(observations: DataFrame, hottest: bool, k: int) -> DataFrame:
    means = (
        observations.groupBy(*DAY_KEYS)
        .agg(F.avg("avg_tmpr_c").alias("average_temperature"))
        .filter(F.col("average_temperature").isNotNull() & ~F.isnan("average_temperature"))
    )
    lead = F.col("average_temperature").desc() if hottest else F.col("average_temperature").asc()
    order = [lead, F.col("wthr_date").asc_nulls_last(), F.col("city").asc_nulls_last()]
    return top_k(means, order, k, "rank")


def hottest_city_days(observations: DataFrame, k: int = 10) -> DataFrame:
    """The k city-days with the highest mean temperature (NULL and NaN means left out)."""
    return _ranked_city_days_by_mean(observations, True, k)


def coldest_city_days(observations: DataFrame, k: int = 10) -> DataFrame:
    """The k city-days with the lowest mean temperature (NULL and NaN means left out)."""
    return _ranked_city_days_by_mean(observations, False, k)


def approx_hotel_count_check(observations: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated against exact daily hotel counts, flagging estimates out of tolerance.

    Both counts come from the same scan. Repeated hotels are dropped before the groups are
    counted, so that there is one sketch for a group and not one for each of its hotels.
    """
    both = observations.select(*DAY_KEYS, "id").distinct().groupBy(*DAY_KEYS).agg(
        F.count("id").alias("exact_count"),
        F.approx_count_distinct("id", rsd).alias("estimate"),
    )
    return both.select(
        *DAY_KEYS,
        "exact_count",
        "estimate",
        allowed_error(F.col("exact_count")).alias("allowed_error"),
    ).withColumn("within", F.abs(F.col("estimate") - F.col("exact_count")) <= F.col("allowed_error"))


def daily_overview(observations: DataFrame) -> DataFrame:
    """One line per observation day: rows, cities, hotels and the mean temperature."""
    return observations.groupBy("wthr_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("id").alias("hotels"),
        F.avg("avg_tmpr_c").alias("average_temperature"),
    )


def monthly_city_temperatures(observations: DataFrame) -> DataFrame:
    """Temperatures and exact distinct hotels per (wthr_year, wthr_month, city)."""
    return observations.groupBy("wthr_year", "wthr_month", "city").agg(
        hotel_count(exact=True), *temperature_measures()
    )


def daily_hotel_sketches(observations: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One mergeable HyperLogLog sketch of hotel ids per (observation day, city).

    Columns: day (date), city, sketch (binary), rows. The table can be stored and
    extended day by day; any coarser grain is a union of its sketches, so it never
    needs the observations again. Rows with a NULL date part are left out.
    """
    day = F.try_to_date(F.concat_ws("-", "wthr_year", "wthr_month", "wthr_day"), "yyyy-M-d")
    dated = observations.filter(
        F.col("wthr_year").isNotNull() & F.col("wthr_month").isNotNull() & F.col("wthr_day").isNotNull()
    ).withColumn("day", day)
    # DataSketches ignores empty strings, so sketch a 64-bit hash of the id
    # instead: the empty-string hotel then counts like any other.
    hashed = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    return dated.groupBy("day", "city").agg(
        F.hll_sketch_agg(hashed, lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("rows")
    )


def weekly_from_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct hotels and exact rows per (ISO week, city) from daily sketches."""
    week = F.date_format(F.date_trunc("week", F.col("day")), "yyyy-MM-dd")
    return (
        sketches.withColumn("week_start", week)
        .groupBy("week_start", "city")
        .agg(F.hll_union_agg("sketch").alias("_sketch"), F.sum("rows").alias("rows"))
        .select(
            "week_start",
            "city",
            F.hll_sketch_estimate("_sketch").alias("hotels_count"),
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def weekly_hotel_counts_approx(observations: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct hotels per (ISO week, city), merged from daily sketches.

    Each city-day keeps a mergeable HyperLogLog sketch; weeks are unions of their
    days' sketches, so a new day only adds sketches and never forces a rescan of
    earlier days. Rows with a NULL date part are left out.
    """
    return weekly_from_daily_sketches(daily_hotel_sketches(observations, lg_config_k))


def country_daily_summary(observations: DataFrame) -> DataFrame:
    """Per (wthr_date, country): cities, hotels, rows and temperature measures.

    A regional grain that does not depend on how city names are spelled; NULL
    countries and dates form their own groups.
    """
    return observations.groupBy("wthr_date", "country").agg(
        F.count_distinct("city").alias("cities"),
        hotel_count(exact=True),
        F.count(F.lit(1)).alias("rows"),
        *temperature_measures(),
    )


def geohash_daily_temperatures(observations: DataFrame) -> DataFrame:
    """Per (wthr_date, geoHash cell): hotels, rows and temperature measures.

    Rows without a cell (no coordinates) are left out: they cannot be placed.
    """
    return (
        observations.filter(F.col("geoHash").isNotNull())
        .groupBy("wthr_date", "geoHash")
        .agg(hotel_count(exact=True), F.count(F.lit(1)).alias("rows"), *temperature_measures())
    )


def daily_row_counts(observations: DataFrame) -> DataFrame:
    """Rows delivered per (wthr_date, city), repeats included: the daily grouping itself."""
    return observations.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def daily_measure(observations: DataFrame, measure: str) -> DataFrame:
    """One temperature measure per (wthr_date, city): 'average', 'max' or 'min'."""
    names = ["average", "max", "min"]
    if measure not in names:
        raise ValueError(f"measure must be one of {names}, not {measure!r}")
    return observations.groupBy(*DAY_KEYS).agg(temperature_measures()[names.index(measure)])


def busiest_city_days(observations: DataFrame, k: int = 10) -> DataFrame:
    """The k city-days with the most delivered rows, ranked 1..k (ties by keys)."""
    rows = daily_row_counts(observations)
    order = [F.col("rows").desc(), F.col("wthr_date").asc_nulls_last(), F.col("city").asc_nulls_last()]
    return top_k(rows, order, k, "rank")
