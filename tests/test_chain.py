"""The arrival chain on a small hand-worked example (all rows made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopcast.operators.features import feature_table, join_history, temporal_features
from stopcast.operators.snapping import candidate_stops, nearest_candidates, nearest_first, snap_to_stops
from stopcast.operators.standardize import standardize_pings, standardize_stops
from stopcast.operators.trips import extract_arrivals, link_history, link_travel_times
from stopcast.schema import RAW_PING_SCHEMA, RAW_STOP_SCHEMA

T0 = 1704528000  # Saturday 2024-01-06 08:00 UTC


def ping(i, trip, t, lat, lon="77.5", route="1"):
    return (f"p{i}", None, str(trip), "9", route, "20240106", None, "500", None, lat, lon, None,
            None, "SCHEDULED", str(T0 + t))


@pytest.fixture()
def stops(spark):
    rows = [("1", str(100 + s), str(s), f"12.9{s - 1}", "77.5", f"Stop {s}") for s in range(1, 5)]
    return standardize_stops(spark.createDataFrame(rows, RAW_STOP_SCHEMA))


@pytest.fixture()
def pings(spark):
    rows = [
        ping(1, 1, 0, "12.9005"), ping(2, 1, 30, "12.9000"), ping(3, 1, 150, "12.9100"),
        ping(4, 1, 170, "12.9100"), ping(5, 1, 260, "12.9218"), ping(6, 1, 450, "12.9317"),
        ping(7, 2, 1000, "12.9000"), ping(8, 2, 1180, "12.9100"), ping(9, 2, 1100, "12.9200"),
        ping(10, 2, 1400, "12.9300"),
    ]
    return standardize_pings(spark.createDataFrame(rows, RAW_PING_SCHEMA))


def test_arrivals_links_history(pings, stops):
    snapped = snap_to_stops(pings, stops)
    assert snapped.count() == 10
    arr = {(r.trip_id, r.sequence): (r.arrival_time.timestamp() - T0, round(r.distance_to_stop, 3))
           for r in extract_arrivals(snapped).collect()}
    assert arr == {
        (1, 1): (30, 0.0), (1, 2): (150, 0.0), (1, 4): (450, 189.031),
        (2, 1): (1000, 0.0), (2, 2): (1180, 0.0), (2, 3): (1100, 0.0), (2, 4): (1400, 0.0),
    }
    links = link_travel_times(extract_arrivals(snapped))
    got = sorted((r.trip_id, r.from_sequence, r.to_sequence, r.sequence_gap, r.link_travel_time) for r in links.collect())
    assert got == [(1, 1, 2, 1, 120.0), (1, 2, 4, 2, 150.0), (2, 1, 2, 1, 180.0), (2, 3, 4, 1, 300.0)]
    hist = {(r.from_sequence, r.to_sequence): r for r in link_history(links).collect()}
    assert hist[(1, 2)].avg_travel_time == 150 and hist[(1, 2)].std_travel_time == pytest.approx(42.4264, abs=1e-4)
    assert hist[(1, 2)].sample_count == 2
    assert hist[(2, 4)].std_travel_time is None and hist[(3, 4)].max_travel_time == 300


def test_null_positions_and_ties(spark, stops):
    rows = [
        ping(1, 7, 0, None), ping(2, 7, 10, "12.9000"),  # a report with no position is ignored
        ping(3, 8, 0, "12.9000"), ping(4, 8, 60, "12.9000"),  # equal distances: the earlier report wins
    ]
    pings = standardize_pings(spark.createDataFrame(rows, RAW_PING_SCHEMA))
    arr = extract_arrivals(snap_to_stops(pings, stops)).collect()
    assert sorted((r.trip_id, r.sequence, r.arrival_time.timestamp() - T0) for r in arr) == [(7, 1, 10), (8, 1, 0)]


def test_equal_stops_lower_sequence_wins(spark):
    # A loop route lists its first stop again as the last.
    stops = standardize_stops(spark.createDataFrame(
        [("1", "101", "1", "12.90", "77.5", "A"), ("1", "102", "2", "12.91", "77.5", "B"),
         ("1", "101", "3", "12.90", "77.5", "A")], RAW_STOP_SCHEMA))
    pings = standardize_pings(spark.createDataFrame([ping(1, 1, 0, "12.9000")], RAW_PING_SCHEMA))
    assert snap_to_stops(pings, stops).first().sequence == 1


def test_each_report_keeps_one_candidate(spark):
    stops = standardize_stops(spark.createDataFrame(
        [("1", "101", "2", "12.90", "77.5", "A"), ("1", "102", None, "12.90", "77.5", "B"), ("1", "103", "2", "12.90", "77.5", None),
         ("1", "104", "3", "12.91", "77.5", "C"), ("1", "104", "3", "12.91", "77.5", "C"), ("1", "105", "4", None, "77.5", "D"),
         ("2", "106", "1", "12.92", None, "E"), ("3", "107", None, "12.93", "77.5", None)], RAW_STOP_SCHEMA))
    pings = standardize_pings(spark.createDataFrame(
        [ping(1, 1, 0, "12.9001"), ping(2, 1, 0, "12.9099"), ping(3, 1, 60, "12.905"), ping(4, 2, 0, None),
         ping(6, 3, 0, "12.92", route="2"), ping(7, 4, 0, "12.92", route="3"), ping(8, 4, 0, "12.92", route="9")], RAW_PING_SCHEMA))
    best = Window.partitionBy("id").orderBy(*nearest_first(pings.withColumn("distance_to_stop", F.lit(0)), ("id",)))
    pairs = candidate_stops(pings, stops).where("distance_to_stop is not null")
    expected = pairs.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").drop("_rank")
    kept = nearest_candidates(pings, stops)
    assert sorted(r.id for r in kept.collect()) == ["p1", "p2", "p3", "p7"]
    assert kept.columns == expected.columns and kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()
