"""Hotel-days that one producer delivered while the other still owes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.functions.measures import is_iso_date, partition_day_key
from hotelpulse.schema import DECLARED_SCHEMA
from hotelpulse.streaming.source import read_landing_stream
from hotelpulse.streaming.versions import RunningGroups, day_part

#: What the second producer adds to the declared columns.
SECOND_SCHEMA = T.StructType([*DECLARED_SCHEMA.fields, T.StructField("ingested_at", T.TimestampType())])
HOTEL_DAY = ["id", "wthr_date"]


def both_feeds(spark: SparkSession, first_landing: str, second_landing: str) -> DataFrame:
    """Both producers' files as one stream: ``delivered``, the first one's partition day, or else ``ingested_at``."""
    first = read_landing_stream(spark, first_landing).select(
        *HOTEL_DAY, partition_day_key().alias("delivered"), F.lit(None).cast("timestamp").alias("ingested_at"))
    second = spark.readStream.schema(SECOND_SCHEMA).parquet(second_landing).select(
        *HOTEL_DAY, F.lit(None).cast("string").alias("delivered"), "ingested_at")
    return first.withColumn("second", F.lit(False)).unionByName(second.withColumn("second", F.lit(True)))


class MissingDeliveries:
    """A ``foreachBatch`` sink that keeps, per hotel-day, when each producer first delivered it.

    A hotel-day is missing if the second producer has it and the first didn't deliver it within
    ``days`` days, a time that has passed once the first producer's newest partition day lies
    beyond it. Which stream runs ahead thus makes no difference. A micro-batch touches only the
    observation days that it has rows of.
    """

    def __init__(self, root: str, days: int = 7):
        deadline = F.date_format(F.date_add(F.to_date("wthr_date"), days), "yyyy-MM-dd")
        real_date = F.coalesce(is_iso_date("wthr_date") & F.try_to_date("wthr_date", "yyyy-MM-dd").isNotNull(), F.lit(False))
        firsts = [F.min("delivered").alias("delivered"), F.min("ingested_at").alias("ingested_at"), F.max("second").alias("second")]

        def first_deliveries(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*HOTEL_DAY).agg(*firsts)

        def owed(hotel_days: DataFrame) -> DataFrame:
            late = F.col("delivered").isNull() | (F.col("delivered") > F.col("deadline"))
            return hotel_days.filter("second").withColumn("deadline", deadline).filter(late).select(
                *HOTEL_DAY, F.col("ingested_at").alias("first_ingested_at"), "deadline")

        def newest(rows: DataFrame) -> DataFrame:
            return rows.agg(F.max("delivered").alias("delivered"))

        self.hotel_days = RunningGroups(f"{root}/hotel-days", lambda rows: first_deliveries(rows.filter((F.col("id") != "") & real_date)),
                                        first_deliveries, owed, day_part())
        self.newest_day = RunningGroups(f"{root}/newest-day", newest, newest, newest)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()  # the new files are read once
        try:
            self.hotel_days(rows, batch_id)
            self.newest_day(rows, batch_id)
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        newest = self.newest_day.read(spark).first()["delivered"]
        return self.hotel_days.read(spark).filter(F.col("deadline") < F.lit(newest)).drop("deadline")
