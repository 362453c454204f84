"""Named measures over observations.

All measures are built-in Spark expressions, so they run inside whole-stage
code generation and split into partial and final aggregates. NULL semantics
follow Spark's aggregates: NULL inputs are skipped, a NaN makes ``avg`` and
``max`` NaN (NaN sorts above every number) and leaves ``min`` at the smallest
ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation asked of the hotel-count estimate. Estimates must
# stay within max(2, ceil(0.15 n)) of the exact count in every group. Spark's
# default of 0.05 (512 registers, about 4.6% standard error) puts that bound at
# about 3 standard errors, which some of several hundred large groups would
# miss; 0.03 (2048 registers, about 2.3%) puts it beyond 6, at 1.5 KB of state
# per group.
DEFAULT_RSD = 0.03


def hotel_count(exact: bool = False, rsd: float = DEFAULT_RSD, column: str = "id") -> Column:
    """Distinct non-NULL hotel ids; the empty string is a hotel.

    The estimate is HyperLogLog++ (a fixed-size state per group, mergeable across
    partitions); the exact form is a distinct count, which Spark plans as a
    shuffle on (group, id) followed by a partial count, so a hot city is spread
    over many tasks.
    """
    if exact:
        return F.count_distinct(F.col(column)).alias("hotels_count")
    return F.approx_count_distinct(F.col(column), rsd).alias("hotels_count")


def temperature_measures(column: str = "avg_tmpr_c") -> list[Column]:
    """Mean, highest and lowest of the daily mean temperature, unrounded."""
    t = F.col(column)
    return [
        F.avg(t).alias("average_temperature"),
        F.max(t).alias("max_temperature"),
        F.min(t).alias("min_temperature"),
    ]


def allowed_error(exact_count: Column) -> Column:
    """Tolerance of a hotel-count estimate: max(2, ceil(0.15 * n))."""
    return F.greatest(F.lit(2).cast("bigint"), F.ceil(exact_count * F.lit(0.15)).cast("bigint"))


def is_iso_date(column: str | Column = "wthr_date") -> Column:
    """True when the value is a ``yyyy-MM-dd`` string of digits (NULL stays NULL)."""
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def partition_day_key() -> Column:
    """The archive partition day, ``year-month-day``."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def observation_day() -> Column:
    """``wthr_year-wthr_month-wthr_day``; NULL when any part is NULL."""
    return F.concat(F.col("wthr_year"), F.lit("-"), F.col("wthr_month"), F.lit("-"), F.col("wthr_day"))


def is_late(drop_key: Column | None = None) -> Column:
    """A row is late when its observation day precedes the day it was delivered."""
    key = partition_day_key() if drop_key is None else drop_key
    obs = observation_day()
    return obs.isNotNull() & (obs < key)
