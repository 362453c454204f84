"""Small hand-built observations with the edge cases the results must handle.

All names, ids and temperatures are made up for the tests. Three drops: a
repeated row, one city name in two countries, a negative and a NULL
temperature, a NULL id, a NULL city, and a late row in the last drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS

# (drop, wthr_date, city, country, id, avg_tmpr_c)
EDGE_DROPS = [
    (1, "2024-01-01", "Paris", "FR", "h1", 10.0),
    (1, "2024-01-01", "Paris", "FR", "h1", 10.0),
    (1, "2024-01-01", "Paris", "FR", "h2", 16.0),
    (1, "2024-01-01", "London", "GB", "h3", -2.0),
    (2, "2024-01-02", "Paris", "FR", "h1", 14.0),
    (2, "2024-01-02", "Paris", "US", "h4", 30.0),
    (2, "2024-01-02", "London", "GB", "h3", None),
    (2, "2024-01-02", "Milan", "IT", None, 8.0),
    (2, "2024-01-02", None, "NL", "h5", 5.0),
    (3, "2024-01-01", "London", "GB", "h6", 4.0),
]

DAILY_AFTER_ALL = {
    ("2024-01-01", "London"): (2, 1.0, 4.0, -2.0),
    ("2024-01-01", "Paris"): (2, 12.0, 16.0, 10.0),
    ("2024-01-02", "Paris"): (2, 22.0, 30.0, 14.0),
    ("2024-01-02", "London"): (1, None, None, None),
    ("2024-01-02", None): (1, 5.0, 5.0, 5.0),
    ("2024-01-02", "Milan"): (0, 8.0, 8.0, 8.0),
}
DAILY_ORDER = [
    ("2024-01-01", "London"), ("2024-01-01", "Paris"), ("2024-01-02", "Paris"),
    ("2024-01-02", "London"), ("2024-01-02", None), ("2024-01-02", "Milan"),
]
CITY_AFTER_ALL = [
    ("Paris", 3, 16.0, 30.0, 10.0),
    ("London", 2, 1.0, 4.0, -2.0),
    (None, 1, 5.0, 5.0, 5.0),
    ("Milan", 0, 8.0, 8.0, 8.0),
]


def edge_observations(spark: SparkSession, drops: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The edge rows of the given drops under the declared schema."""
    rows = []
    for drop, date, city, country, hid, temp in EDGE_DROPS:
        if drop not in drops:
            continue
        values = dict.fromkeys(OBSERVATION_COLUMNS)
        values.update(wthr_date=date, city=city, country=country, id=hid, avg_tmpr_c=temp,
                      wthr_year=date[:4], wthr_month=date[5:7], wthr_day=date[8:],
                      year="2024", month="01", day=f"{drop:02d}")
        rows.append(tuple(values[c] for c in OBSERVATION_COLUMNS))
    return spark.createDataFrame(rows, DECLARED_SCHEMA)
