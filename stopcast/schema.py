"""Schemas of the raw feed tables and the clean types they are coerced to.

Raw vehicle reports and stop lists arrive as text. Every reader in this package
reads them with an explicit all-text schema, so no sampling pass is needed to
infer types and a stray extra column in one file never changes the result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a vehicle report (one GTFS-Realtime vehicle position).
PING_COLUMNS = [
    "id", "system_time", "trip_id", "stop_id", "route_id", "start_date", "start_time",
    "vehicle_id", "label", "latitude", "longitude", "bearing", "current_status",
    "schedule_relationship", "vehicle_timestamp",
]

# Column order of a route stop list row.
STOP_COLUMNS = ["route_id", "stop_id", "sequence", "stop_lat", "stop_lon", "stop_name"]

# Column order of a timetable row: one planned stop of a trip on a service day.
TIMETABLE_COLUMNS = ["trip_id", "start_date", "route_id", "sequence", "stop_id", "arrival_time", "departure_time"]


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_PING_SCHEMA = all_text_schema(PING_COLUMNS)
RAW_STOP_SCHEMA = all_text_schema(STOP_COLUMNS)
RAW_TIMETABLE_SCHEMA = all_text_schema(TIMETABLE_COLUMNS)

# Clean type of each ping column. vehicle_timestamp is epoch seconds that become
# a timestamp, handled separately by the standardizer.
PING_TYPES: dict[str, T.DataType] = {
    "id": T.StringType(),
    "system_time": T.StringType(),
    "trip_id": T.IntegerType(),
    "stop_id": T.IntegerType(),
    "route_id": T.IntegerType(),
    "start_date": T.IntegerType(),
    "start_time": T.StringType(),
    "vehicle_id": T.IntegerType(),
    "label": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "bearing": T.DoubleType(),
    "current_status": T.StringType(),
    "schedule_relationship": T.StringType(),
    "vehicle_timestamp": T.TimestampType(),
}

STOP_TYPES: dict[str, T.DataType] = {
    "route_id": T.IntegerType(),
    "stop_id": T.IntegerType(),
    "sequence": T.IntegerType(),
    "stop_lat": T.DoubleType(),
    "stop_lon": T.DoubleType(),
    "stop_name": T.StringType(),
}

TIMETABLE_TYPES: dict[str, T.DataType] = {
    c: T.StringType() if c.endswith("_time") else T.IntegerType() for c in TIMETABLE_COLUMNS
}

CLEAN_PING_SCHEMA = T.StructType([T.StructField(c, PING_TYPES[c], True) for c in PING_COLUMNS])
CLEAN_STOP_SCHEMA = T.StructType([T.StructField(c, STOP_TYPES[c], True) for c in STOP_COLUMNS])

# Stop columns carried onto a snapped ping, in output order.
STOP_PAYLOAD = ["stop_id", "sequence", "stop_lat", "stop_lon", "stop_name"]

# Ping columns of a snapped row: the ping without its own (untrusted) stop_id.
SNAPPED_PING_COLUMNS = [c for c in PING_COLUMNS if c != "stop_id"]

# Columns of an arrival row.
ARRIVAL_COLUMNS = [
    "trip_id", "route_id", "sequence", "stop_id", "stop_name", "stop_lat", "stop_lon",
    "distance_to_stop", "arrival_time",
]

# Columns of a link (stop-to-stop hop) row.
LINK_COLUMNS = [
    "trip_id", "route_id", "arrival_time", "distance_to_stop", "from_sequence",
    "to_sequence", "sequence_gap", "link_travel_time",
]

LINK_KEY = ["route_id", "from_sequence", "to_sequence"]

HISTORY_STATS = [
    "avg_travel_time", "std_travel_time", "min_travel_time", "max_travel_time", "sample_count",
]

# The twelve predictors of the travel-time model, in feature-vector order.
PREDICTORS = [
    "route_id", "from_sequence", "to_sequence", "hour", "weekday", "is_weekend",
    "distance_to_stop", "avg_travel_time", "std_travel_time", "min_travel_time",
    "max_travel_time", "sample_count",
]

LABEL = "link_travel_time"

FEATURE_COLUMNS = ["trip_id", *PREDICTORS, LABEL]
