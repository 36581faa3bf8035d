"""Stop order, bunching and forest tuning on made-up runs, against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopcast.operators.bunching import bunches
from stopcast.operators.progress import ordered_arrivals, ordered_match, run_progress


def test_ordered_match_equals_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(200):
        distances = rng.integers(0, 4, (rng.integers(1, 6), rng.integers(1, 5))).astype(float)
        rows = range(len(distances))
        matches = [m for m in itertools.product(range(distances.shape[1]), repeat=len(distances)) if list(m) == sorted(m)]
        sums = [sum(distances[r, m[r]] for r in rows) for m in matches]
        best = [m for m, s in zip(matches, sums) if s == min(sums)]
        assert tuple(ordered_match(distances)) == tuple(min(m[r] for m in best) for r in rows)


def test_loop_route(spark):
    """A bus that ends where it started arrives at the first and at the last stop."""
    place = [(10.0, 10.0), (10.0, 10.01), (10.01, 10.01), (10.01, 10.0), (10.0, 10.0)]
    stops = [(1, n + 1, *p) for n, p in enumerate(place)] + [(1, 3, None, None), (1, None, 10.0, 10.0), (2, 1, 10.0, 10.0)]
    pings = [(7, 20250602, 1, 60 * n, p[0] + 0.0001, p[1]) for n, p in enumerate(place)]
    # A repeated report, one without a fix, one without a position, and a run of an unlisted route.
    pings += [pings[2], (7, 20250602, 1, 90, 0.0, 0.0), (7, 20250602, 1, 95, None, 10.0), (8, 20250602, 9, 0, 10.0, 10.0), (None, 20250602, 1, 0, 10.0, 10.0)]
    reports = spark.createDataFrame(pings, "trip_id int, start_date int, route_id int, t long, latitude double, longitude double").withColumn("vehicle_timestamp", F.timestamp_seconds("t"))
    listed = spark.createDataFrame(stops, "route_id int, sequence int, stop_lat double, stop_lon double")
    found = ordered_arrivals(run_progress(reports, listed)).orderBy("sequence").select("trip_id", "sequence", F.unix_seconds("arrival_time"), "distance_to_stop").collect()
    assert [tuple(r)[:3] for r in found] == [(7, n + 1, 60 * n) for n in range(5)]
    assert all(r.distance_to_stop == pytest.approx(11.12, abs=0.01) for r in found)


def test_bunches_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for trip in range(14):
        start = rng.randrange(0, 1500)
        rows += [(1 + trip % 2, trip, 20250602 + trip % 3 // 2, s, start + 100 * s + rng.choice([0, 0, 40, 200])) for s in range(12) if rng.random() < 0.9]
    # Three buses together, two of them to the second.
    rows += [(5, trip, 20250602, s, 60 * s + extra) for trip, extra in ((50, 0), (51, 0), (52, 120)) for s in range(3)]
    rows.append((5, 53, 20250602, None, 0))
    expected = set()
    at = {(r, (d, t), s): x for r, t, d, s, x in rows if s is not None}
    runs = sorted({(r, run) for r, run, _ in at})
    for (route, a), (other, b) in itertools.combinations(runs, 2):
        if route != other:
            continue
        meetings = [(s, at[route, a, s], at[route, b, s]) for s in range(12) if (route, a, s) in at and (route, b, s) in at]
        for close, series in itertools.groupby(meetings, lambda m: abs(m[1] - m[2]) <= 120):
            series = list(series)
            if close and len(series) >= 3:
                lead, follow = (a, b) if series[0][1] <= series[0][2] else (b, a)
                gap = sum(abs(m[1] - m[2]) for m in series) / len(series)
                expected.add((route, *lead[::-1], *follow[::-1], series[0][0], series[-1][0], len(series), min(series[0][1:]), round(gap, 6)))
    arrivals = spark.createDataFrame(rows, "route_id int, trip_id int, start_date int, sequence int, t long").withColumn("arrival_time", F.timestamp_seconds("t"))
    found = bunches(arrivals).withColumns({"start_time": F.unix_seconds("start_time"), "mean_gap_seconds": F.round("mean_gap_seconds", 6)}).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5
