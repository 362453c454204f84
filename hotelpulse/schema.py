"""The declared observation schema and the column groups built on it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 declared columns of an observation, in their declared order.
DECLARED_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("geoHash", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("wthr_year", T.StringType()),
        T.StructField("wthr_month", T.StringType()),
        T.StructField("wthr_day", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in DECLARED_SCHEMA.fields]

# Archive partition columns: the day a row was delivered, zero-padded strings.
PARTITION_COLUMNS = ["year", "month", "day"]

# Keys of the daily and the all-time city results.
DAY_KEYS = ["wthr_date", "city"]
CITY_KEYS = ["city"]
