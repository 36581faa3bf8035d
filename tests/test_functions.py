"""Column functions: cleaning, distance, local calendar fields, split hash."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopcast.functions import (
    clean_to,
    haversine_m,
    local_date,
    local_hour,
    local_wall_time_to_timestamp,
    local_weekday,
)
from stopcast.operators.standardize import standardize_pings, standardize_stops
from stopcast.schema import RAW_PING_SCHEMA


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,expected", [
    (' "42" ', 42), ("42", 42), ("", None), ('""', None), ("  ", None), (None, None),
    ("abc", None), ("12.0", None), ("3000000000", None), ("-7", -7),
])
def test_clean_to_int(spark, raw, expected):
    assert one(spark, lambda c: clean_to(c, T.IntegerType()), raw) == expected


def test_clean_text_keeps_tabs_and_inner_spaces(spark):
    assert one(spark, lambda c: clean_to(c, T.StringType()), 'a"b') == "ab"
    assert one(spark, lambda c: clean_to(c, T.StringType()), "\tx  y ") == "\tx  y"
    assert one(spark, lambda c: clean_to(c, T.StringType()), " z ") == " z "


def test_raise_mode_fails_on_junk(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(clean_to(F.col("v"), T.IntegerType(), on_error="raise")).collect()


def test_epoch_seconds_and_millis(spark):
    ts = one(spark, lambda c: clean_to(c, T.TimestampType()), '"1704067200"')
    assert ts == dt.datetime(2024, 1, 1, 0, 0)
    assert one(spark, lambda c: clean_to(c, T.TimestampType()), "1748826473000") is None
    assert one(spark, lambda c: clean_to(c, T.TimestampType()), "1748826473.5") is None


def test_timestamp_is_the_instant_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("1730615400",)], "v string")
        r = df.select(F.unix_seconds(clean_to(F.col("v"), T.TimestampType())).alias("s"),
                      local_hour(clean_to(F.col("v"), T.TimestampType())).alias("h")).first()
        assert r.s == 1730615400
        assert r.h == (1730615400 + 19800) % 86400 // 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0), (12.9, 77.5, 12.9, 77.5),
                                (None, 77.5, 12.9, 77.5)], "a double, b double, c double, d double")
    got = [r.m for r in df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    assert got[0] == pytest.approx(111194.927, abs=1e-3)
    assert got[1] == pytest.approx(20015086.796, abs=1e-3)
    assert got[2] == 0.0
    assert got[3] is None


def test_local_calendar_fields(spark):
    # 1704528000 is Saturday 2024-01-06 08:00 UTC, 13:30 on the feed's UTC+05:30 clock.
    df = spark.createDataFrame([(1704528000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    r = df.select(local_hour(F.col("t")).alias("h"), local_weekday(F.col("t")).alias("w"),
                  local_date(F.col("t")).alias("d")).first()
    assert (r.h, r.w, r.d) == (13, 7, dt.date(2024, 1, 6))
    # 18:40 UTC on a Saturday is already Sunday 00:10 locally.
    late = spark.createDataFrame([(1704566400 + 2400,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    r = late.select(local_weekday(F.col("t")).alias("w"), local_date(F.col("t")).alias("d")).first()
    assert (r.w, r.d) == (1, dt.date(2024, 1, 7))


def test_local_wall_time_parse(spark):
    df = spark.createDataFrame([("2025-06-02 06:38:01",), ("junk",), (None,)], "v string")
    got = [r.s for r in df.select(F.unix_seconds(local_wall_time_to_timestamp(F.col("v"))).alias("s")).collect()]
    assert got[0] == int(dt.datetime(2025, 6, 2, 1, 8, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got[1] is None and got[2] is None


def test_standardize_is_idempotent_and_keeps_unknown_columns(spark):
    # Made-up raw rows for the test.
    raw = spark.createDataFrame(
        [("1", "2025-06-02 06:38:01", ' "5" ', "", "7", "20250602", "06:00:00", "12.0", " L ",
          "19.8", '"75.3"', "", '"SCHEDULED"', "IN_TRANSIT_TO", "1748826473")],
        RAW_PING_SCHEMA,
    ).withColumn("extra", F.lit("kept"))
    once = standardize_pings(raw)
    twice = standardize_pings(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.trip_id, r.stop_id, r.vehicle_id, r.label, r.longitude, r.extra) == (5, None, None, "L", 75.3, "kept")
    with pytest.raises(ValueError):
        standardize_pings(raw.drop("vehicle_timestamp"))


def test_standardize_stops_skips_missing_columns(spark):
    raw = spark.createDataFrame([(" 3 ", '"A "B""')], "route_id string, stop_name string")
    r = standardize_stops(raw).first()
    assert (r.route_id, r.stop_name) == (3, "A B")
