"""Column expressions shared by the batch and streaming results."""

from hotelpulse.functions.measures import (
    allowed_error,
    hotel_count,
    is_iso_date,
    is_late,
    observation_day,
    partition_day_key,
    temperature_measures,
)

__all__ = [
    "allowed_error",
    "hotel_count",
    "is_iso_date",
    "is_late",
    "observation_day",
    "partition_day_key",
    "temperature_measures",
]
