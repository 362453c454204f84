"""Results per city over all days, and the two-grain roll-up.

"Biggest" means most distinct hotels over all days, which is neither the sum nor
the maximum of daily counts; the all-time mean weights every row equally and is
not the mean of daily means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.functions.measures import DEFAULT_RSD, hotel_count, is_iso_date, temperature_measures
from hotelpulse.operators.ranking import hotels_first_order, top_k
from hotelpulse.schema import CITY_KEYS, DAY_KEYS


def city_summary(observations: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Distinct hotels and all-time temperature measures per city, in one aggregation."""
    return observations.groupBy(*CITY_KEYS).agg(hotel_count(exact, rsd), *temperature_measures())


def approx_distinct_hotels(observations: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct hotels per city over all days (fixed-size state per city)."""
    return observations.groupBy(*CITY_KEYS).agg(hotel_count(False, rsd))


def top_cities(observations: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
    """The k cities with the most distinct hotels, with all-time temperatures.

    The estimate is the default; ``exact=True`` counts exactly and adds a rank.
    Ties break on the city name ascending, NULL last.
    """
    summary = city_summary(observations, exact=exact)
    return top_k(summary, hotels_first_order(CITY_KEYS), k, "rank" if exact else None)


def top_city_daily_series(observations: DataFrame, k: int = 10) -> DataFrame:
    """Daily hotel counts and temperatures for each of the k biggest cities.

    The k chosen cities are a table of at most k rows, so they are broadcast to a
    null-safe semi join with the daily results: a selected NULL city keeps its
    rows and no other city appears.
    """
    chosen = top_cities(observations, k, exact=True).select("city")
    daily = observations.groupBy(*DAY_KEYS).agg(hotel_count(exact=True), *temperature_measures())
    return daily.join(F.broadcast(chosen), daily["city"].eqNullSafe(chosen["city"]), "left_semi")


def city_rollup(observations: DataFrame) -> DataFrame:
    """Per (wthr_date, city) and per city over all days, from one aggregation.

    Grouping sets expand each row to both grains before a single partial and
    final aggregate; the ``grain`` column tells a NULL-date day row from a city
    row.
    """
    rolled = observations.groupingSets([["wthr_date", "city"], ["city"]], "wthr_date", "city").agg(
        F.grouping_id().alias("_gid"),
        hotel_count(exact=True),
        F.count(F.lit(1)).alias("rows"),
        *temperature_measures(),
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, F.lit("day")).otherwise(F.lit("city")).alias("grain"),
        "wthr_date",
        "city",
        "hotels_count",
        "rows",
        "average_temperature",
        "max_temperature",
        "min_temperature",
    )


def city_temperature_range(observations: DataFrame) -> DataFrame:
    """Highest, lowest and spread of ordinary temperatures per city, and its days."""
    t = F.col("avg_tmpr_c")
    ordinary = F.when(~F.isnan(t), t)
    return (
        observations.groupBy("city")
        .agg(
            F.max(ordinary).alias("max_temperature"),
            F.min(ordinary).alias("min_temperature"),
            F.count_distinct("wthr_date").alias("days"),
        )
        .select(
            "city",
            "max_temperature",
            "min_temperature",
            (F.col("max_temperature") - F.col("min_temperature")).alias("temperature_range"),
            "days",
        )
    )


def city_extreme_days(observations: DataFrame) -> DataFrame:
    """Each city's warmest and coldest observation day by daily mean temperature.

    Daily means first, then one aggregation per city picks the extremes with the
    earliest date on ties (a struct minimum), so no per-city sort is needed.
    """
    means = (
        observations.filter(F.col("wthr_date").isNotNull())
        .groupBy(*DAY_KEYS)
        .agg(F.avg("avg_tmpr_c").alias("m"))
        .filter(F.col("m").isNotNull() & ~F.isnan("m"))
    )
    warm = F.min(F.struct((-F.col("m")).alias("k"), F.col("wthr_date").alias("d"), F.col("m").alias("v")))
    cold = F.min(F.struct(F.col("m").alias("k"), F.col("wthr_date").alias("d"), F.col("m").alias("v")))
    return means.groupBy("city").agg(warm.alias("w"), cold.alias("c")).select(
        "city",
        F.col("w.d").alias("warmest_date"),
        F.col("w.v").alias("warmest_average"),
        F.col("c.d").alias("coldest_date"),
        F.col("c.v").alias("coldest_average"),
    )


def city_row_counts(observations: DataFrame) -> DataFrame:
    """Rows delivered per city over all days: the all-time grouping itself."""
    return observations.groupBy(*CITY_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def city_week_over_week(observations: DataFrame) -> DataFrame:
    """Per city and ISO week: exact hotels and mean temperature against the week before.

    The week is that of wthr_year-wthr_month-wthr_day (rows with a NULL part are
    left out). The previous values are those of the calendar week seven days
    earlier, NULL when the city has no rows that week. The window over a city
    holds one row per week.
    """
    day = F.try_to_date(F.concat_ws("-", "wthr_year", "wthr_month", "wthr_day"), "yyyy-M-d")
    dated = observations.filter(
        F.col("wthr_year").isNotNull() & F.col("wthr_month").isNotNull() & F.col("wthr_day").isNotNull()
    ).withColumn("_week", F.to_date(F.date_trunc("week", day)))
    weekly = dated.groupBy("city", "_week").agg(
        hotel_count(exact=True), F.avg("avg_tmpr_c").alias("average_temperature")
    )
    w = Window.partitionBy("city").orderBy("_week")
    adjacent = F.lag("_week").over(w) == F.date_sub(F.col("_week"), 7)
    prev_hotels = F.when(adjacent, F.lag("hotels_count").over(w))
    prev_mean = F.when(adjacent, F.lag("average_temperature").over(w))
    return weekly.select(
        "city",
        F.date_format("_week", "yyyy-MM-dd").alias("week_start"),
        "hotels_count",
        "average_temperature",
        prev_hotels.alias("previous_hotels_count"),
        prev_mean.alias("previous_average_temperature"),
        (F.col("hotels_count") - prev_hotels).alias("hotels_change"),
        (F.col("average_temperature") - prev_mean).alias("temperature_change"),
    )


def spread(variance: Column, mean: Column) -> Column:
    """The standard deviation; zero where it is no more than the rounding error of means that are really equal."""
    return F.when(variance > F.pow(1e-12 * (F.abs(mean) + 1), 2), F.sqrt(variance)).otherwise(0.0)


def city_temperature_anomalies(observations: DataFrame, half_width_days: int = 15, min_days: int = 7,
                               threshold: float = 3.0) -> DataFrame:
    """City-days whose mean temperature is far from the city's neighbouring days.

    Daily means use the finite avg_tmpr_c of a city's rows
    with a yyyy-MM-dd wthr_date. A day's baseline is every other day of the same
    city within ``half_width_days`` either side; with at least ``min_days`` such
    days and a positive sample standard deviation, the day is listed when its
    mean lies more than ``threshold`` deviations from the baseline mean. The
    window over a city holds one row per day.
    """
    t = F.col("avg_tmpr_c")
    ordinary = observations.filter(ordinary_temperature() & is_iso_date("wthr_date"))
    means = ordinary.groupBy("city", "wthr_date").agg(F.avg(t).alias("average_temperature")).withColumn(
        "_day", F.unix_date(F.try_to_date("wthr_date", "yyyy-MM-dd"))
    ).filter(F.col("_day").isNotNull())
    near = Window.partitionBy("city").orderBy("_day").rangeBetween(-half_width_days, half_width_days)
    m = F.col("average_temperature")
    # at most one value for each day of the window; the running mean and squares lose no digits beside a very wrong day
    days = means.select("*", F.collect_list(F.struct("_day", m.alias("_mean"))).over(near).alias("_near")).withColumn("_others", F.expr("""
        aggregate(filter(_near, d -> d._day <> _day), struct(0L as n, 0D as mean, 0D as squares), (a, d) -> struct(
            a.n + 1 as n, a.mean + (d._mean - a.mean) / (a.n + 1) as mean,
            a.squares + (d._mean - a.mean) * (d._mean - a.mean) * a.n / (a.n + 1) as squares))"""))
    n, mean = F.col("_others.n"), F.col("_others.mean")
    scored = days.filter(n >= min_days).select(
        "city", "wthr_date", "average_temperature", mean.alias("baseline_mean"),
        spread(F.try_divide("_others.squares", n - 1), mean).alias("baseline_stddev"))
    z = (F.col("average_temperature") - F.col("baseline_mean")) / F.col("baseline_stddev")
    return scored.filter(F.col("baseline_stddev") > 0).withColumn("z_score", z).filter(
        F.abs(F.col("z_score")) > threshold
    )


def ordinary_temperature() -> Column:
    """True for a temperature that is a finite number."""
    return F.coalesce(F.abs("avg_tmpr_c") < float("inf"), F.lit(False))


def apart_from_others(hotel_days: DataFrame, min_others: int) -> DataFrame:
    """Beside each hotel-day's ``temperature``, the other hotels of its city that day.

    Adds their number, mean and sample standard deviation (``others_count``,
    ``others_mean``, ``others_stddev``) and leaves out hotel-days with fewer than
    ``min_others``. Sums come from partial aggregates, not a window, so a city-day with
    very many hotels never sits in one task. They are kept apart by how far values lie from
    the middle one, each doubling of the distance for itself. So a hotel can be taken out of
    its own sum, and a very wrong station doesn't wipe out the digits of the others.
    """
    keys = ["wthr_date", "city"]
    middle = hotel_days.groupBy(*keys).agg(F.percentile_approx("temperature", 0.5).alias("_middle"))
    placed = _beside(hotel_days, middle, keys).withColumn("_d", F.col("temperature") - F.col("_middle")).withColumn(
        "_far", F.coalesce(F.log2(F.abs("_d")).cast("int"), F.lit(-10_000)))
    d = F.col("_d")
    levels = placed.groupBy(*keys, "_far").agg(F.count(F.lit(1)).alias("n"), F.sum(d).alias("s1"), F.sum(d * d).alias("s2"))
    sums = levels.groupBy(*keys).agg(F.collect_list(F.struct("_far", "n", "s1", "s2")).alias("_levels"))
    compared = _beside(placed, sums, keys).withColumn("_others", F.expr("""
        aggregate(_levels, struct(0L as n, 0D as s1, 0D as s2), (a, l) -> struct(
            a.n + l.n - if(l._far = _far, 1L, 0L) as n,
            a.s1 + if(l._far = _far, if(l.n = 1, 0D, l.s1 - _d), l.s1) as s1,
            a.s2 + if(l._far = _far, if(l.n = 1, 0D, l.s2 - _d * _d), l.s2) as s2))"""))
    n, s1, s2 = (F.col(f"_others.{c}") for c in ("n", "s1", "s2"))
    mean = F.col("_middle") + F.try_divide(s1, n)
    return compared.filter(n >= min_others).select(
        *keys, "id", "temperature", n.alias("others_count"), mean.alias("others_mean"),
        spread(F.try_divide(s2 - F.try_divide(s1 * s1, n), n - 1), mean).alias("others_stddev"),
    )


def _beside(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join what ``groups`` says of each group, NULL keys included."""
    renamed = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in groups.columns if c not in keys])
    on = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(renamed, on).drop(*[f"_{k}" for k in keys])


def hotel_temperature_outliers(observations: DataFrame, min_others: int = 5, threshold: float = 3.0) -> DataFrame:
    """Hotel-days whose temperature is far from the other hotels of the city that day.

    A hotel-day's temperature is the mean of its finite values. Each is compared with the other hotels of the same (wthr_date, city):
    with at least ``min_others`` of them and a positive sample standard deviation,
    it is listed when it lies more than ``threshold`` deviations from their mean.
    """
    hotel_days = (
        observations.filter(F.col("id").isNotNull() & ordinary_temperature())
        .groupBy("wthr_date", "city", "id")
        .agg(F.avg("avg_tmpr_c").alias("temperature"))
    )
    scored = apart_from_others(hotel_days, min_others).drop("others_count").filter(F.col("others_stddev") > 0)
    z = (F.col("temperature") - F.col("others_mean")) / F.col("others_stddev")
    return scored.withColumn("z_score", z).filter(F.abs(F.col("z_score")) > threshold)


def city_heat_waves(observations: DataFrame, hot_share: float = 0.1, min_days: int = 3) -> DataFrame:
    """Every run of at least ``min_days`` hot days of a city, to set beside hotel demand.

    A day is hot if at most ``hot_share`` of the city's days, itself included, have a
    daily mean as high or higher, so each city is measured by its own climate. A day
    without a finite temperature ends a run. Windows over a city hold one row per day.
    """
    t = F.col("avg_tmpr_c")
    day = F.unix_date(F.try_to_date("wthr_date", "yyyy-MM-dd"))
    rows = observations.filter(F.col("city").isNotNull() & is_iso_date("wthr_date") & ordinary_temperature())
    days = rows.groupBy("city", "wthr_date").agg(
        F.sum(t).alias("t_sum"), F.count(t).alias("t_count"), F.max(t).alias("t_max")
    ).withColumn("day", day).filter(F.col("day").isNotNull()).withColumn("mean", F.round(F.col("t_sum") / F.col("t_count"), 6))
    city = Window.partitionBy("city")
    as_hot = F.count(F.lit(1)).over(city.orderBy(F.desc("mean")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    hot = days.withColumn("as_hot", as_hot).withColumn("all_days", F.count(F.lit(1)).over(city)).filter(
        F.col("as_hot") <= F.col("all_days") * F.lit(hot_share))
    # consecutive days keep the same distance to their position among the hot days
    run = F.col("day") - F.row_number().over(city.orderBy("day"))
    return hot.withColumn("run", run).groupBy("city", "run").agg(
        F.min("wthr_date").alias("first_date"), F.max("wthr_date").alias("last_date"), F.count(F.lit(1)).alias("days"),
        (F.sum("t_sum") / F.sum("t_count")).alias("average_temperature"), F.max("t_max").alias("max_temperature"),
    ).filter(F.col("days") >= min_days).drop("run")
