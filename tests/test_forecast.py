"""Temperature forecasts on made-up rows and against repeating the last known mean."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from hotelpulse.operators.forecast import city_temperature_forecast
from hotelpulse.plans import batch

FIRST = date(2024, 7, 1)


def observations(spark, series):
    rows = [(c, d if isinstance(d, str) else str(FIRST + timedelta(d)), float(t)) for c, d, t in series]
    return spark.createDataFrame(rows, "city string, wthr_date string, avg_tmpr_c double")


def forecasts(rows):
    return {(r["city"], r["wthr_date"]): (r["average_temperature"], r["forecast_temperature"]) for r in rows.collect()}


def test_dates_of_each_city_and_odd_rows(spark):
    series = [("Old", d, 20 + d * 0.1) for d in range(60)] + [("Old", 30, 1e10), ("Old", "2025-02-30", 5), ("Old", "soon", 5), ("Old", 70, math.nan)]
    series += [("New", 58, 12), ("Gone", 0, 7), ("Vast", 10, 1.7e308), ("Vast", 10, 1.7e308), (None, 90, 3)]
    found = forecasts(city_temperature_forecast(observations(spark, series)))
    day = lambda n: str(FIRST + timedelta(n))
    assert {d for c, d in found if c == "Old"} == {day(n) for n in range(53, 67)}
    assert {d for c, d in found if c == "New"} == {day(n) for n in range(60, 67)}
    assert all(math.isfinite(f) for _, f in found.values())
    assert found["Gone", day(66)] == (None, 7.0)
    for n in range(53, 67):  # the trend goes on, in spite of the faulty day
        mean, forecast = found["Old", day(n)]
        assert abs(forecast - (20 + n * 0.1)) < 0.5
        assert mean is None if n > 59 else abs(mean - (20 + n * 0.1)) < 1e-9


def test_no_rows(spark):
    assert city_temperature_forecast(observations(spark, [("Vell", "soon", 3)])).count() == 0


def test_better_than_the_last_mean_and_blind_to_the_last_week(spark, data_root):
    rows = batch.observations(spark, f"{data_root}/sf0.01")
    found = forecasts(city_temperature_forecast(rows))
    tried = {k: v for k, v in found.items() if v[0] is not None}
    begin = min(d for _, d in found)
    means = rows.filter(F.col("wthr_date").rlike("^\\d{4}-\\d\\d-\\d\\d$") & (F.col("wthr_date") < begin) & F.col("city").isNotNull()
                        & (F.abs("avg_tmpr_c") < float("inf"))).groupBy("city", "wthr_date").agg(F.avg("avg_tmpr_c").alias("t"))
    last = {r["city"]: r["t"] for r in means.groupBy("city").agg(F.max_by("t", "wthr_date").alias("t")).collect()}
    known = {k: v for k, v in tried.items() if k[0] in last}
    assert len(known) > 500
    assert sum(abs(a - f) for a, f in known.values()) < 0.95 * sum(abs(a - last[c]) for (c, _), (a, _) in known.items())

    changed = rows.withColumn("avg_tmpr_c", F.when(F.col("wthr_date") >= begin, F.col("avg_tmpr_c") + 40).otherwise(F.col("avg_tmpr_c")))
    again = forecasts(city_temperature_forecast(changed))
    assert all(abs(again[k][1] - f) < 1e-9 for k, (_, f) in tried.items())
