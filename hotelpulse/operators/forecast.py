"""Forecasts of a city's daily mean temperature from its own recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.functions.measures import is_iso_date
from hotelpulse.operators.city import ordinary_temperature

#: Added to the spread of the days, so that a few days alone don't make a steep trend.
STEADINESS = 50.0
#: Means beyond this are held to it, so that their sums stay finite.
LIMIT = 1e150


def city_temperature_forecast(observations: DataFrame, horizon: int = 7, half_life: float = 14.0) -> DataFrame:
    """Forecast each city's daily means for ``horizon`` days, and for the last known ones as a trial.

    A straight line is fitted to a city's daily means, in which a day counts half as much
    as one ``half_life`` days later. Means far outside the city's usual range are held to
    its edge, so one faulty day doesn't bend the line. The trial forecasts the last
    ``horizon`` days from earlier ones alone, and shows beside ``average_temperature`` what
    the forecast is worth. Cities without earlier days have no trial.

    Rows count that have a city, a real yyyy-MM-dd wthr_date and a finite avg_tmpr_c. All
    steps after the daily means handle one row per city and day.
    """
    day = F.unix_date(F.try_to_date("wthr_date", "yyyy-MM-dd"))
    dated = observations.filter(F.col("city").isNotNull() & is_iso_date("wthr_date") & ordinary_temperature()).select(
        "city", day.alias("day"), "avg_tmpr_c").filter("day is not null")
    means = dated.groupBy("city", "day").agg(F.avg("avg_tmpr_c").alias("average_temperature"))
    latest = dated.agg(F.max("day")).scalar()

    known = means.withColumn("until", F.explode(F.array(latest - horizon, latest))).filter("day <= until")
    fit = Window.partitionBy("city", "until")
    held = known.withColumn("t", F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "average_temperature"))).select(
        "city", "until", "day", "t", F.max("day").over(fit).alias("last"), F.percentile("t", [0.25, 0.75]).over(fit).alias("usual"))
    low, high = F.col("usual")[0], F.col("usual")[1]
    t = F.greatest(low - 3 * (high - low), F.least(high + 3 * (high - low), "t"))
    x = F.col("day") - F.col("last")
    sums = held.select("city", "until", "last", x.alias("x"), t.alias("t"), F.pow(F.lit(2.0), x / half_life).alias("w")).groupBy("city", "until", "last").agg(
        F.sum("w").alias("w"), F.sum(F.expr("w * x")).alias("wx"), F.sum(F.expr("w * t")).alias("wt"),
        F.sum(F.expr("w * x * x")).alias("wxx"), F.sum(F.expr("w * x * t")).alias("wxt"))
    slope = F.expr("wxt - wx * wt / w") / (F.expr("wxx - wx * wx / w") + STEADINESS)
    ahead = sums.select("city", "last", F.expr("wx / w").alias("middle"), F.expr("wt / w").alias("level"), slope.alias("slope"),
                        F.explode(F.sequence(F.col("until") + 1, F.col("until") + horizon)).alias("day"))
    # the trend of a city that stopped reporting doesn't go on for ever
    steps = F.least(F.col("day") - F.col("last"), F.lit(2 * horizon)) - F.col("middle")
    return ahead.join(means, ["city", "day"], "left").select(
        "city", F.date_format(F.date_from_unix_date("day"), "yyyy-MM-dd").alias("wthr_date"), "average_temperature",
        (F.col("level") + F.col("slope") * steps).alias("forecast_temperature"))
