"""The nearest located city against a comparison with every place; all hotels are made up."""

from __future__ import annotations

import math
import random

import pytest

from hotelpulse.operators import locate
from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS


def km(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("spread", [0.01, 180])
def test_nearest_cities_equal_brute_force(spark, spread):
    rng = random.Random(5)

    def points(n):
        near = [(48 + rng.uniform(-1, 1) * min(spread, 40), 2 + rng.uniform(-1, 1) * min(spread, 170)) for _ in range(n)]
        return near + [(90.0, 0.0), (-90.0, 17.0), (0.0, 180.0), (0.0, -180.0), (-48.0, -178.0)]

    places = [(f"c{i % 40}", *p) for i, p in enumerate(points(150))] + [("a tie", 0.0, 180.0)]
    wanted = [(str(i % 50), *p) for i, p in enumerate(points(90))]
    found = locate.nearest_cities(spark.createDataFrame(wanted, "id string, latitude double, longitude double"),
                                  spark.createDataFrame(places, "city string, latitude double, longitude double")).collect()
    assert len(found) == 50
    for r in found:
        distances = [(km(w[1:], p[1:]), p[0]) for w in wanted if w[0] == r["id"] for p in places]
        least = min(distances)[0]
        assert r["distance_km"] == pytest.approx(least, abs=1e-6)
        assert r["city"] == min(c for d, c in distances if d <= least + 1e-6)


def test_cities_come_from_the_hotel_itself_first_and_the_rest_stays(spark):
    def row(**values):
        return tuple((dict.fromkeys(OBSERVATION_COLUMNS) | {"year": "2024", "month": "07", "day": "01"} | values)[c] for c in OBSERVATION_COLUMNS)

    rows = spark.createDataFrame(
        [row(id="1", city="B"), row(id="1", city="A"), row(id="1"), row(id="1"), row(id="2", latitude=10.0, longitude=10.0),
         row(id="3"), row(id="3"), row(id="", latitude=1.0, longitude=1.0), row(), row(id="4", city="Z", latitude=11.0, longitude=10.0),
         row(id="5", latitude=99.0, longitude=10.0)], DECLARED_SCHEMA)
    found = locate.missing_cities(rows)
    assert {tuple(r)[:4] for r in found.collect()} == {("1", 2, "A", "hotel"), ("2", 1, "Z", "nearest"), ("3", 2, None, None), ("5", 1, None, None)}
    filled = locate.with_cities(rows, found)
    assert filled.columns == rows.columns and filled.drop("city").exceptAll(rows.drop("city")).isEmpty()
    assert filled.filter("city is null").count() == 5 and filled.count() == rows.count()
