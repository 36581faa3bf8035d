"""Column expressions: cleaning, distances, local calendar fields and split hashing.

Everything here returns a pyspark ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call into Python.
"""

from stopcast.functions.clean import clean_text, clean_to, epoch_seconds_to_timestamp
from stopcast.functions.geo import EARTH_RADIUS_M, haversine_m
from stopcast.functions.localtime import (
    FEED_UTC_OFFSET_SECONDS,
    local_date,
    local_hour,
    local_wall_time_to_timestamp,
    local_weekday,
)

__all__ = [
    "clean_text", "clean_to", "epoch_seconds_to_timestamp", "EARTH_RADIUS_M", "haversine_m",
    "FEED_UTC_OFFSET_SECONDS", "local_date", "local_hour", "local_weekday",
    "local_wall_time_to_timestamp",
]
