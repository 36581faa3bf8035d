"""Loading the feed tables of a folder, raw or cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.standardize import standardize, standardize_pings, standardize_stops
from stopcast.schema import RAW_TIMETABLE_SCHEMA, TIMETABLE_TYPES
from stopcast.sources.readers import read_pings, read_stops, table_path

PINGS = "vehicle_positions"
STOPS = "route_stops"
UPDATES = "position_updates"
TIMETABLE = "stop_times"


def raw_pings(spark: SparkSession, folder: str, name: str = PINGS) -> DataFrame:
    return read_pings(spark, table_path(folder, name))


def raw_stops(spark: SparkSession, folder: str) -> DataFrame:
    return read_stops(spark, table_path(folder, STOPS))


def clean_pings(spark: SparkSession, folder: str, name: str = PINGS) -> DataFrame:
    return standardize_pings(raw_pings(spark, folder, name))


def clean_stops(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_stops(raw_stops(spark, folder))


def raw_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RAW_TIMETABLE_SCHEMA).parquet(table_path(folder, TIMETABLE))


def clean_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(raw_timetable(spark, folder), TIMETABLE_TYPES)
