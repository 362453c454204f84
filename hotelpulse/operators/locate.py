"""Finding the city of hotels that are delivered without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.session import checkpoint_root

EARTH_KM = 6371.0
TIE_KM = 1e-6
#: The globe's cube is cut into 4 parts a side, and each part again, down to cells of about 3 km.
LEVELS = 6
SIDE = 4


def is_position() -> Column:
    return F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))


def on_sphere(points: DataFrame) -> DataFrame:
    """Add ``xyz``, the point on a sphere of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumn("xyz", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def cell(level: int) -> Column:
    """The cell of ``xyz`` among SIDE to the power ``level`` a side, as three numbers."""
    parts = SIDE ** level
    return F.transform("xyz", lambda c: F.least(F.floor((c + 1) / 2 * parts), F.lit(parts - 1)).cast("int"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance, precise for near and far points."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), 2)
    return 2 * EARTH_KM * F.atan2(F.sqrt(half), F.sqrt(F.greatest(1 - half, F.lit(0.0))))


def nearest_cities(wanted: DataFrame, places: DataFrame) -> DataFrame:
    """``id``, ``city`` and ``distance_km`` of the nearest of ``places`` to any position of an id.

    ``wanted`` has ``id``, ``latitude`` and ``longitude``, ``places`` has ``city`` and a position.
    The search goes down from large cells to small ones. Every cell that holds a place gives a
    least and a greatest distance to it, and an id keeps only those cells that may hold its
    nearest place. So it meets few cells at each level and few places at the end, however
    many there are and however far the nearest lies. Places at most a millimetre farther than
    the nearest tie, and the smallest city wins.
    """
    checkpoint_root(places.sparkSession)
    places = on_sphere(places.distinct()).checkpoint()
    near = on_sphere(wanted.distinct()).select("id", "latitude", "longitude", "xyz", F.array(*[F.lit(0)] * 3).alias("cell"))
    for level in range(1, LEVELS + 1):
        width = 2 / SIDE ** level
        cells = places.select(cell(level).alias("inner")).distinct().withColumn(
            "cell", F.transform("inner", lambda c: F.floor(c / SIDE).cast("int")))
        # from the point to the cell's nearest and farthest corner, axis by axis
        start = F.transform("inner", lambda c: c * width - 1)
        least = F.zip_with("xyz", start, lambda p, s: F.greatest(s - p, p - s - width, F.lit(0.0)))
        most = F.zip_with("xyz", start, lambda p, s: F.greatest(p - s, s + width - p))
        length = [F.sqrt(F.aggregate(side, F.lit(0.0), lambda a, d: a + d * d)) for side in (least, most)]
        met = near.join(cells, "cell").select("id", "latitude", "longitude", "xyz", F.col("inner").alias("cell"),
                                              length[0].alias("least"), length[1].alias("most"))
        within = F.min("most").over(Window.partitionBy("id"))  # some place of the id lies no farther
        near = met.withColumn("within", within).filter(F.col("least") <= F.col("within") + 1e-9).drop("least", "most", "within").checkpoint()
    there = places.select("city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), cell(LEVELS).alias("cell"))
    pairs = near.join(there, "cell").select(
        "id", "city", distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("km"))
    cities = pairs.groupBy("id", "city").agg(F.min("km").alias("km")).withColumn("nearest", F.min("km").over(Window.partitionBy("id")))
    return cities.filter(F.col("km") <= F.col("nearest") + TIE_KM).groupBy("id").agg(
        F.min("city").alias("city"), F.min("nearest").alias("distance_km"))


def missing_cities(observations: DataFrame) -> DataFrame:
    """The city of every hotel id with rows that lack one.

    It is the one on most of the id's other rows (``source`` 'hotel'), or else that of the nearest
    row with a city and a position ('nearest', with ``distance_km``), or else unknown.
    """
    named = observations.filter(F.col("id") != "")
    lacking = named.groupBy("id").agg(F.count(F.when(F.col("city").isNull(), 1)).alias("rows_without_city"),
                                      F.max(F.col("city").isNotNull()).alias("known")).filter("rows_without_city > 0")
    counts = named.filter("city is not null").groupBy("id", "city").agg(F.count("*").alias("n"))
    usual = counts.groupBy("id").agg(F.min(F.struct(-F.col("n"), "city"))["city"].alias("city"))
    own = lacking.filter("known").join(usual, "id").select(
        "id", "rows_without_city", "city", F.lit("hotel").alias("source"), F.lit(None).cast("double").alias("distance_km"))
    lost = lacking.filter("not known").select("id", "rows_without_city")
    wanted = named.filter(is_position()).select("id", "latitude", "longitude").join(lost.select("id"), "id", "left_semi")
    places = observations.filter(is_position() & F.col("city").isNotNull()).select("city", "latitude", "longitude")
    found = nearest_cities(wanted, places).withColumn("source", F.lit("nearest"))
    return own.unionByName(lost.join(found, "id", "left").select(*own.columns))


def with_cities(observations: DataFrame, found: DataFrame) -> DataFrame:
    """The observations with the cities that ``found`` (from :func:`missing_cities`) has for their ids filled in."""
    filled = observations.join(found.select("id", F.col("city").alias("_found")), "id", "left")
    return filled.withColumn("city", F.coalesce("city", "_found")).select(*observations.columns)
