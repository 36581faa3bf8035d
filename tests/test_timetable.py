"""Observed running against the timetable, on made-up runs worked out by hand."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from stopcast.operators import backtest, timetable
from stopcast.plans import punctuality
from stopcast.schema import TIMETABLE_COLUMNS


def at(column: str):
    return F.timestamp_seconds(column)


def test_planned_time(spark):
    # 2025-06-02 00:00 at UTC+05:30 is 1748802600.
    rows = [("8:05:00", 20250602, 1748802600 + 29100), ("25:10:30", 20250602, 1748802600 + 90630),
            ("8:5:00", 20250602, None), ("08:61:00", 20250602, None), (None, 20250602, None), ("08:00:00", 20251340, None), ("08:00:00", None, None)]
    df = spark.createDataFrame(rows, "t string, d int, expected long")
    got = df.select("expected", F.unix_seconds(timetable.planned_time(F.col("d"), F.col("t"))).alias("got")).collect()
    assert all(r.got == r.expected for r in got)


def test_unreadable_rows(spark):
    rows = [("1", "20250602", "5", "1", "9", "08:00:00", None), ("1", "20250602", "5", "2", "9", "", ""),
            ("x", "20250602", "5", "3", "9", "08:00:00", None), ("1", "20250602", "5", "4", "9", "soon", None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TIMETABLE_COLUMNS))
    assert {(r.sequence, r.reason) for r in timetable.unreadable_rows(raw).collect()} == {("3", "unreadable trip_id"), ("4", "unreadable arrival_time")}


def test_excess_wait(spark):
    # Observed at 0, 300 and 1200 s: headways 300 and 900 give a wait of 375. Planned every 600 s: 300.
    start = 1748802600
    seen = spark.createDataFrame([(1, 20250602, 1, t, start + s) for t, s in ((1, 0), (2, 300), (3, 1200))],
                                 "route_id int, start_date int, sequence int, trip_id int, s long").withColumn("arrival_time", at("s"))
    plan = spark.createDataFrame([(t, 20250602, 1, 1, 9, f"00:{m}:00", None) for t, m in ((1, "00"), (2, "10"), (3, "20"))],
                                 "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time string, departure_time string")
    assert tuple(timetable.excess_wait_time(seen, plan).first()) == (1, 20250602, 2, 2, 375.0, 300.0, 75.0)


def test_link_time_shift(spark):
    day = 86400
    rows = [(1, 1, 2, 20 * day, 200.0), (1, 1, 2, 20 * day, 220.0), (1, 1, 2, 13 * day, 100.0), (1, 1, 2, day, 120.0), (1, 2, 3, day, 50.0)]
    links = spark.createDataFrame(rows, "route_id int, from_sequence int, to_sequence int, s long, link_travel_time double").withColumn("arrival_time", at("s"))
    got = {r.from_sequence: r for r in timetable.link_time_shift(links).collect()}
    assert (got[1].recent_trips, got[1].earlier_trips, got[1].change) == (2, 2, 100.0) and got[1].t_value == pytest.approx(7.0711, abs=1e-4)
    assert (got[2].recent_trips, got[2].earlier_trips, got[2].recent_mean, got[2].t_value) == (0, 1, None, None)


def test_running_time_review(spark):
    # Four runs planned at 1000 s that took 900, 1000, 1200 and 1500 s.
    start = 1748802600
    rows = [(t, 20250602, s, 1, start + s * 1000, start + s * took) for t, took in enumerate((900, 1000, 1200, 1500)) for s in (0, 1)]
    delays = spark.createDataFrame(rows, "trip_id int, start_date int, sequence int, route_id int, p long, o long").select(
        "trip_id", "start_date", "sequence", "route_id", at("p").alias("scheduled_time"), at("o").alias("arrival_time"))
    assert tuple(timetable.running_time_review(delays).first()) == (1, 0, 4, 1000.0, 1150.0, 1.0, 1.5)


def test_ride_errors_equal_brute_force(spark):
    # Run 1 on the first day, runs 2 and 3 on the next; run 3 has a break after its first link.
    rows = [(1, 1, 1, 2, 60.0), (1, 1, 2, 3, 80.0), (2, 2, 1, 2, 70.0), (2, 2, 2, 3, 100.0), (2, 2, 3, 5, 40.0), (3, 2, 1, 2, 50.0), (3, 2, 3, 5, 45.0)]
    links = spark.createDataFrame(rows, "trip_id int, start_date int, from_sequence int, to_sequence int, link_travel_time double").withColumns(
        {"route_id": F.lit(1), "sequence_gap": F.col("to_sequence") - F.col("from_sequence")})
    expected: dict = {}
    for a, b in itertools.product(range(len(rows)), repeat=2):
        ride = rows[a : b + 1]
        if not ride or any(x[0] != y[0] or x[3] != y[2] for x, y in zip(ride, ride[1:])):
            continue
        error = 0.0
        for _, day, start, end, time in ride:
            known = [r[4] for r in rows if r[1] < day and r[2:4] == (start, end)]
            error = None if error is None or not known else error + (sum(known) / len(known) - time) * (end - start)
        expected.setdefault(ride[-1][3] - ride[0][2], []).append(error)
    got = {r.stops_ahead: r for r in backtest.ride_errors(links, backtest.earlier_link_means(links)).collect()}
    assert got.keys() == expected.keys()
    for ahead, errors in expected.items():
        known = [e for e in errors if e is not None]
        assert (got[ahead].rides, got[ahead].estimated_rides) == (len(errors), len(known))
        assert got[ahead].bias == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_punctuality_laws(spark, tables, request):
    folder = request.getfixturevalue(tables)
    report = punctuality.punctuality_job(spark, folder)
    assert report.count() > 0
    assert report.where("early + on_time + late <> observed_stops or observed_stops > planned_stops or run_trips > planned_trips").count() == 0
    delays = punctuality.stop_arrival_delay(spark, folder)
    assert delays.count() == delays.select("trip_id", "start_date", "sequence").distinct().count() > 0
    assert punctuality.eta_backtest_job(spark, folder).count() > 0
    stops = punctuality.stop_location_check(spark, folder)
    assert stops.where("fixes > 0 and observed_lat is null").count() == 0
    assert stops.where("fixes > 0").agg(F.median("offset_metres")).first()[0] < 50
