"""The temperature checks on small hand-built rows (all values made up)."""

from __future__ import annotations

import random
import statistics

import pytest

from hotelpulse.operators.city import apart_from_others, city_temperature_anomalies, hotel_temperature_outliers
from hotelpulse.plans.streams import stream_temperature_outliers
from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS
from hotelpulse.sources.landing import append_landing


def _rows(spark, rows):
    out = []
    for date, city, hid, temp in rows:
        values = dict.fromkeys(OBSERVATION_COLUMNS)
        values.update(wthr_date=date, city=city, id=hid, avg_tmpr_c=temp, year="2024", month="07", day="01")
        out.append(tuple(values[c] for c in OBSERVATION_COLUMNS))
    return spark.createDataFrame(out, DECLARED_SCHEMA)


def test_a_spike_day_is_an_anomaly_and_quiet_days_are_not(spark):
    days = [f"2024-07-{d:02d}" for d in range(1, 21)]
    rows = [(d, "Vell", "1", 20.0 + (i % 3) * 0.5) for i, d in enumerate(days)]
    rows[10] = (days[10], "Vell", "1", 35.0)
    rows += [(d, "Short", "2", 20.0 if d != days[3] else 40.0) for d in days[:5]]
    flagged = {(r["city"], r["wthr_date"]) for r in city_temperature_anomalies(_rows(spark, rows)).collect()}
    assert flagged == {("Vell", days[10])}


def test_one_faulty_hotel_among_its_city_is_an_outlier(spark):
    base = [("2024-07-01", "Vell", str(i), 20.0 + (i % 3) * 0.4) for i in range(8)]
    faulty = [("2024-07-01", "Vell", "99", 31.0), ("2024-07-01", "Vell", "99", 31.0)]
    few = [("2024-07-01", "Short", str(i), 20.0) for i in range(3)] + [("2024-07-01", "Short", "9", 40.0)]
    found = hotel_temperature_outliers(_rows(spark, base + faulty + few)).collect()
    assert [(r["city"], r["id"]) for r in found] == [("Vell", "99")]
    assert found[0]["temperature"] == 31.0 and found[0]["z_score"] > 3


def test_equal_comparison_values_never_list_a_row(spark):
    levels = [0.1 * i for i in range(-150, 400, 11)]
    days = [f"2024-07-{d:02d}" for d in range(1, 21)]
    rows = [(d, f"City {t:.1f}", "1", t + 5 if d == days[9] else t) for t in levels for d in days]
    assert not [r for r in city_temperature_anomalies(_rows(spark, rows)).collect() if r["wthr_date"] == days[9]]
    rows = [("2024-07-01", f"City {t:.1f}", str(i), t + 5 if i == 0 else t) for t in levels for i in range(9)]
    assert not [r for r in hotel_temperature_outliers(_rows(spark, rows)).collect() if r["id"] == "0"]


def faulty_stations(spark):
    """One city for each kind of fault, nine or more ordinary hotels beside it."""
    kinds = {"infinite": float("inf"), "huge": 1e10, "narrow": 25.0, "minus": -1e10}
    near = {"narrow": 1e-5}
    return _rows(spark, [("2024-07-01", city, f"{city} {i}", 20.0 + near.get(city, 0.5) * (i % 3)) for city in kinds for i in range(9)]
                 + [("2024-07-01", city, f"{city} bad", t) for city, t in kinds.items()])


def test_very_wrong_stations_are_listed_and_no_others(spark, scratch):
    expected = {"huge bad", "narrow bad", "minus bad"}  # an infinite value is no temperature
    assert {r["id"] for r in hotel_temperature_outliers(faulty_stations(spark)).collect()} == expected
    append_landing(faulty_stations(spark), f"{scratch}/landing")
    streamed = stream_temperature_outliers(spark, f"{scratch}/landing", scratch)
    assert {r["id"] for r in streamed.collect()} == expected


def test_an_infinite_day_makes_no_other_day_an_anomaly(spark):
    rows = [(f"2024-07-{d:02d}", "Vell", "1", float("inf") if d == 9 else 1e9 if d == 5 else 20.0 + d % 3) for d in range(1, 21)]
    assert [r["wthr_date"] for r in city_temperature_anomalies(_rows(spark, rows)).collect()] == ["2024-07-05"]


def test_others_equal_a_calculation_in_two_passes(spark):
    rng = random.Random(3)
    cities = {f"c{c}": [rng.choice([20, 20, 20, 1e3, -1e7, 1e12]) + rng.gauss(0, 10 ** rng.randrange(-5, 2)) for _ in range(rng.randrange(6, 30))] for c in range(60)}
    rows = spark.createDataFrame([("d", c, str(i), t) for c, ts in cities.items() for i, t in enumerate(ts)], "wthr_date string, city string, id string, temperature double")
    for r in apart_from_others(rows, 5).collect():
        others = [t for i, t in enumerate(cities[r["city"]]) if str(i) != r["id"]]
        assert r["others_count"] == len(others)
        assert r["others_mean"] == pytest.approx(statistics.fmean(others), rel=1e-9, abs=1e-9)
        assert r["others_stddev"] == pytest.approx(statistics.stdev(others), rel=1e-6)
