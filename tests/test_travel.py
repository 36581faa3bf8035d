"""Grid search, trip assignment, reachability and rolling percentiles against brute force on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stopcast.operators import assignment
from stopcast.operators.day_summaries import rolling_percentiles, summarize_days
from stopcast.operators.nearby import near_stops, nearest_stops
from stopcast.operators.reach import earliest_arrivals
from stopcast.operators.revision import as_timetable, revise_timetable
from stopcast.plans import operations, renewal
from stopcast.plans.punctuality import run_links

MIDNIGHT = 1748802600  # 2025-06-02 00:00 at UTC+05:30


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def test_stops_near_points(spark):
    """Near cell borders, the date line and a pole as well."""
    rng = random.Random(1)
    centres = [(12.9, 77.5), (0.0, 0.0), (-60.0, 179.9999), (10.0, -180.0), (89.9995, 20.0)]
    place = lambda c: (min(90.0, c[0] + rng.uniform(-0.004, 0.004)), (c[1] + rng.uniform(-0.004, 0.004) * (50 if c[0] > 80 else 1) + 180) % 360 - 180)
    points = [place(c) for c in centres for _ in range(40)]
    stops = [(n, *place(c)) for n, c in enumerate(c for c in centres for _ in range(30))] + [(900, None, 1.0), (901, math.nan, 1.0)]
    spots = spark.createDataFrame(points + [(None, 1.0), (math.nan, 1.0)], "latitude double, longitude double")
    listed = spark.createDataFrame(stops, "stop_id int, stop_lat double, stop_lon double")
    apart = {(p, s[0]): metres(p, s[1:]) for p in points for s in stops[:-2]}
    found = near_stops(spots, listed, 200).select("latitude", "longitude", "stop_id").collect()
    assert sorted(((r[0], r[1]), r[2]) for r in found) == sorted(k for k, m in apart.items() if m <= 200)
    far = [(40.0, 100.0), (-45.0, -100.0)]
    nearest = nearest_stops(spots.union(spark.createDataFrame(far, spots.schema)), listed).collect()
    assert {r[:2] for r in nearest} == {*points, *far} and len(nearest) == len({*points, *far})
    for r in nearest:
        assert r.distance_to_stop == pytest.approx(min(metres(r[:2], s[1:]) for s in stops[:-2]), abs=1e-3)


def test_trip_assignment(spark):
    """Trips that vehicles do not report are found by place and time; one vehicle fits no run."""
    stops = spark.createDataFrame([(1, 100 + s, s, 10.0, 10 + s / 100, "x") for s in range(5)], "route_id int, stop_id int, sequence int, stop_lat double, stop_lon double, stop_name string")
    clock = lambda seconds: f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
    # Runs every 20 minutes; trip 4 equals trip 3.
    starts = {1: 28800, 2: 30000, 3: 31200, 4: 31200}
    plan = spark.createDataFrame([(t, 20250602, 1, s, 100 + s, clock(start + 120 * s), None) for t, start in starts.items() for s in range(5)],
                                 "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time string, departure_time string")
    rides = {50: 28800 + 90, 51: 30000 - 200, 52: 31200 + 30, 53: 50000}
    rows = [(None, None, 1, v, MIDNIGHT + start + 120 * s, 10.0, 10 + s / 100) for v, start in rides.items() for s in range(5)]
    rows += [(2, 20250602, 1, 50, MIDNIGHT + 30000 + 120 * s, 10.0, 10 + s / 100) for s in range(5)]
    rows += [(1, 20250602, None, 50, MIDNIGHT + 28800, 10.0, 10.0), (1, 20250602, 1, 50, MIDNIGHT + 28800, 11.0, 10.0)]
    pings = spark.createDataFrame(rows, "trip_id int, start_date int, route_id int, vehicle_id int, t long, latitude double, longitude double").withColumn("vehicle_timestamp", F.timestamp_seconds("t"))
    reports = assignment.journeys(pings, stops)
    assigned = assignment.assign_trips(reports, plan)
    found = {(r.vehicle_id, r.t - MIDNIGHT): (r.reports, r.trip_id, r.error_seconds) for r in assigned.withColumn("t", F.unix_seconds("first_report")).collect()}
    # The vehicle with two rides 720 seconds apart is on one journey, and each run fits half of it.
    assert found == {(50, 28890): (10, 2, 555.0), (51, 29800): (5, 2, 200.0), (52, 31230): (5, 3, 30.0), (53, 50000): (5, None, None)}
    assert tuple(assignment.assignment_share(reports, assigned).first()) == (1, 1.0)


def test_one_report_of_a_vehicle_counts_at_a_time(spark):
    # Made-up reports of one bus at one place: id, time of polling, trip, label and vehicle time; the trip named "won" is kept.
    won, lost = 1, 2
    rows = [("b", "1", lost, "a", 1), ("a", "2", won, "b", 1), (None, "1", lost, "a", 2), ("z", None, won, "b", 2), ("a", None, lost, "a", 3), ("a", "1", won, "b", 3),
            ("a", "1", lost, "a", 4), ("a", "1", won, "b", 4), ("a", "1", won, "b", 4), ("a", "1", None, "a", 5), ("a", "1", won, "b", 5)]
    pings = spark.createDataFrame(rows, "id string, system_time string, trip_id int, label string, t long").selectExpr(
        "*", "7 route_id", "8 vehicle_id", "20250602 start_date", "10.0D latitude", "10.0D longitude", "timestamp_seconds(t) vehicle_timestamp")
    stops = spark.createDataFrame([(7, 1, 1, 10.0, 10.0, "x")], "route_id int, stop_id int, sequence int, stop_lat double, stop_lon double, stop_name string")
    assert [r.trip_id for r in assignment.journeys(pings, stops).collect()] == [won] * 5


def test_likely_routes(spark):
    stops = spark.createDataFrame([(1, 10.0, 10.0), (1, 10.0, 10.01), (2, 10.0, 10.01), (2, 10.0, 10.0101), (3, 50.0, 50.0), (None, 10.0, 10.0)], "route_id int, stop_lat double, stop_lon double")
    rows = [(7, 1, 99, t, 10.0, 10.0) for t in (1, 1, 2)] + [(7, 1, None, 3, 10.0, 10.01), (7, 1, 99, 4, 0.0, 0.0), (8, 1, 99, 1, 10.0, 10.0), (8, 1, 2, 2, 10.0, 10.0), (9, 1, None, 1, 30.0, 30.0)]
    pings = spark.createDataFrame(rows, "trip_id int, start_date int, route_id int, t long, latitude double, longitude double").withColumn("vehicle_timestamp", F.timestamp_seconds("t"))
    fixes = assignment.unlisted_run_fixes(pings, stops)
    assert sorted(map(tuple, assignment.likely_routes(fixes, stops).collect())) == [(7, 1, 1, 3, 3, 1), (7, 1, 2, 3, 1, 2)]
    assert {r.trip_id for r in fixes.collect()} == {7, 9}


def test_revised_timetable(spark):
    # Made-up plan: the first stop has no time, sequence 5 follows 3, and a run without times stays out.
    clocks = {1: None, 2: "8:00:00", 3: "8:02:00", 5: None, 6: "8:09:00"}
    plan = spark.createDataFrame(
        [(7, 20250602, 1, s, 10 + s, c, None) for s, c in clocks.items()] + [(7, 20250602, 1, None, 9, "8:00:00", None), (8, 20250602, 1, 1, 11, None, None)],
        "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time string, departure_time string")
    hour = lambda h: MIDNIGHT + 3600 * h + 60
    # At 8 o'clock 2 to 3 takes 100 or 120 seconds; 3 to 5 was only seen at 9; 5 to 6 never.
    times = [(1, 2, 3, hour(8), 100.0), (1, 2, 3, hour(8), 120.0), (1, 2, 3, hour(9), 900.0), (1, 3, 5, hour(9), 50.0), (2, 5, 6, hour(8), 1.0)]
    links = spark.createDataFrame(times, "route_id int, from_sequence int, to_sequence int, t long, link_travel_time double").withColumn("arrival_time", F.timestamp_seconds("t"))
    revised = revise_timetable(plan, links)
    assert sorted(map(tuple, revised.drop("start").collect())) == [
        (7, 20250602, 1, 2, 0, 0.0), (7, 20250602, 1, 3, 120, 110.0), (7, 20250602, 1, 5, None, 210.0), (7, 20250602, 1, 6, 540, 320.0)]
    assert [tuple(r)[3:] for r in as_timetable(revised, plan).orderBy("sequence").collect()] == [
        (2, 12, "08:00:00", "08:00:00"), (3, 13, "08:02:00", "08:02:00"), (5, 15, "08:04:00", "08:04:00"), (6, 16, "08:05:00", "08:05:00")]


def plain_arrivals(rows: list, walks: dict, hub: int, start: int) -> dict:
    """Earliest arrival and fewest rides per stop, by trying every journey ride by ride."""
    best = {hub: (start, 0)}
    ridden = {hub: start}
    for stop, seconds in walks[hub].items():
        best[stop] = (start + seconds, 0)
    for ride in range(1, 30):
        at = {stop: time for stop, (time, _) in best.items()}
        for trip, sequence, stop, arrives, departs in rows:
            for trip2, sequence2, stop2, arrives2, _ in rows:
                if trip == trip2 and sequence2 > sequence and None not in (departs, arrives2) and at.get(stop, math.inf) <= departs <= arrives2:
                    ridden[stop2] = min(ridden.get(stop2, math.inf), arrives2)
        for stop, time in list(ridden.items()):
            for to, seconds in [(stop, 0), *walks[stop].items()]:
                if time + seconds < best.get(to, (math.inf,))[0]:
                    best[to] = (time + seconds, ride)
    return best


def test_earliest_arrivals_equal_brute_force(spark):
    rng = random.Random(4)
    spots = {s: (10 + rng.uniform(0, 0.02), 10 + rng.uniform(0, 0.02)) for s in range(40)}
    lines = {r: rng.sample(range(40), 6) for r in range(9)}
    lines[0][0] = lines[1][0] = lines[2][0] = lines[3][0] = lines[4][0] = 5
    lines = {r: list(dict.fromkeys(line)) for r, line in lines.items()}
    listed = [(r, s, *spots[s]) for r, line in lines.items() for s in line] + [(1, None, 10.0, 10.0), (1, 77, None, None)]
    clock = lambda seconds: None if seconds is None else f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
    rows = []
    for trip in range(40):
        time = 28800 - 1200 + 120 * rng.randrange(60)
        for n, stop in enumerate(lines[trip % 9]):
            time += rng.randrange(60, 400)
            rows.append((trip, n, stop, None if rng.random() < 0.1 else time, None if rng.random() < 0.1 else time + rng.choice([0, 30])))
    # A bus that runs past midnight, and one that reaches its stop before it leaves.
    rows += [(90, 0, 5, 86000, 86000), (90, 1, 99, 87000, 87000), (91, 0, 5, 30000, 30000), (91, 1, 98, 29000, 29000)]
    table = [(t, d, 1, q, s, clock(a), clock(b)) for d in (20250602, 20250603) for t, q, s, a, b in rows] + [(1, 20259999, 1, 0, 5, "08:00:00", "08:00:00")]
    plan = spark.createDataFrame(table + table[:9], "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time string, departure_time string")
    served = defaultdict(set)
    for r, s, *_ in listed:
        if s is not None:
            served[s].add(r)
    hub = min(served, key=lambda s: (-len(served[s]), s))
    known = {s for line in lines.values() for s in line}
    walks = defaultdict(dict, {a: {b: math.ceil(metres(spots[a], spots[b])) for b in known if a != b and metres(spots[a], spots[b]) <= 300} for a in known})
    expected = plain_arrivals(rows, walks, hub, 28800)
    stops = spark.createDataFrame(listed, "route_id int, stop_id int, stop_lat double, stop_lon double")
    found = earliest_arrivals(plan, stops).withColumn("arrival_time", F.unix_seconds("arrival_time") - MIDNIGHT).collect()
    days = {20250602: 0, 20250603: 86400}
    assert {tuple(r) for r in found} == {(d, s, t + days[d], rides) for d in days for s, (t, rides) in expected.items()}
    assert len(found) == 2 * len(expected) and max(rides for _, rides in expected.values()) > 1


def test_rolling_percentiles(spark):
    rng = random.Random(6)
    times = {(d, n): float(rng.randrange(1000)) for d, count in ((1, 3), (2, 5000), (4, 1), (8, 700), (9, 20), (20, 2)) for n in range(count)}
    rows = [(1, 1, 2, 20250600 + d, t) for (d, _), t in times.items()] + [(1, 2, 3, 20250601, 5.0), (1, 1, 2, 20251399, 5.0), (1, 1, 2, None, 5.0)]
    links = spark.createDataFrame(rows, "route_id int, from_sequence int, to_sequence int, start_date int, link_travel_time double")
    found = {r.start_date - 20250600: r for r in rolling_percentiles(summarize_days(links)).where("from_sequence = 1").collect()}
    assert found.keys() == {d for d, _ in times}
    for day, r in found.items():
        values = sorted(t for (d, _), t in times.items() if day - 7 < d <= day)
        assert r.samples == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            allowed, position = max(1, 0.01 * len(values)), math.ceil(q * len(values))
            assert any(v == value and abs(n - position) <= allowed for n, v in enumerate(values, 1))


def test_percentiles_read_new_days_only(spark, sf_small, scratch_dir, monkeypatch):
    spark.read.parquet(f"{sf_small}/route_stops.parquet").write.parquet(f"{scratch_dir}/route_stops.parquet")
    reports = spark.read.parquet(f"{sf_small}/vehicle_positions.parquet").withColumn("day", F.regexp_extract("start_date", r"\d{8}", 0))
    days = sorted(r.day for r in reports.select("day").distinct().collect() if r.day)
    read = []
    original = renewal.read_pings
    monkeypatch.setattr(renewal, "read_pings", lambda spark, *paths: read.append(len(paths)) or original(spark, *paths))

    def deliver(condition) -> list:
        reports.where(condition).drop("day").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/vehicle_positions.parquet")
        return sorted(operations.travel_time_quantiles_job(spark, scratch_dir).collect())

    deliver(F.col("day") <= days[2])
    deliver(F.col("day") == days[3])
    assert read == [1, 1]
    # More reports of the first day: its earlier file is read again, the other is not.
    last = deliver((F.col("day") > days[3]) | (F.col("day") == days[0]))
    assert read == [1, 1, 2]
    assert sorted(operations.travel_time_quantiles_job(spark, scratch_dir).collect()) == last and len(read) == 3
    whole = summarize_days(run_links(spark, sf_small))
    assert last == sorted(rolling_percentiles(whole).select(*operations.travel_time_quantiles_job(spark, scratch_dir).columns).collect())


def test_jobs_on_odd_rows(spark, odd_dir):
    assert operations.trip_assignment_job(spark, odd_dir).where("trip_id is not null").count() > 0
    ranks = operations.unknown_route_job(spark, odd_dir)
    assert ranks.select("trip_id", "start_date").distinct().count() == ranks.where("match_rank = 1").select("trip_id", "start_date").distinct().count()
    revised = operations.timetable_revision_job(spark, odd_dir)
    assert revised.count() == revised.dropDuplicates(["trip_id", "start_date", "route_id", "sequence"]).count() > 0
    assert operations.earliest_arrival_job(spark, odd_dir).where("rides > 0").count() > 0
    assert operations.bus_bunching(spark, odd_dir).where("stops < 3 or mean_gap_seconds > 120").count() == 0
