"""Joins with tables that grow are planned so that no task, nor the driver, holds such a table whole."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from stopcast.operators.assignment import assign_trips, journeys
from stopcast.operators.ingest import latest_by_id
from stopcast.operators.revision import as_timetable, revise_timetable
from stopcast.operators.snapping import candidate_stops
from stopcast.operators.standardize import standardize_pings
from stopcast.operators.timetable import arrival_delays, punctuality
from stopcast.plans import core
from stopcast.schema import CLEAN_PING_SCHEMA, CLEAN_STOP_SCHEMA, RAW_PING_SCHEMA
from stopcast.streaming.sessions import session_arrivals


def merges(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


@pytest.fixture()
def stored(spark, scratch_dir):
    """Writes an empty table, which as a file looks small enough to be sent to every task."""

    def write(name: str, columns: str) -> DataFrame:
        spark.createDataFrame([], columns).write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    return write


@pytest.fixture()
def plan(stored):
    return stored("plan", "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time string, departure_time string")


def test_revision_merges_the_timetable(plan, stored):
    links = stored("links", "route_id int, from_sequence int, to_sequence int, arrival_time timestamp, link_travel_time double")
    assert merges(revise_timetable(plan, links)) == 3
    revised = stored("revised", "trip_id int, start_date int, route_id int, sequence int, start timestamp, proposed_seconds double")
    assert merges(as_timetable(revised, plan)) == 1


def test_assignment_merges_the_timetable(plan, stored):
    reports = stored("reports", "vehicle_id int, route_id int, first_report timestamp, vehicle_timestamp timestamp, sequence int, trip_id int, start_date int")
    assert merges(assign_trips(reports, plan)) == 3


def test_journeys_shuffle_only_columns_that_matter(stored):
    found = journeys(stored("reports", CLEAN_PING_SCHEMA), stored("stops", CLEAN_STOP_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "system_time" in plan and "schedule_relationship" not in plan


def test_delays_merge_the_timetable(plan, stored):
    arrivals = stored("arrivals", "trip_id int, start_date int, route_id int, sequence int, stop_id int, arrival_time timestamp")
    delays = arrival_delays(arrivals, plan)
    assert merges(delays) == 1
    runs = stored("runs", "trip_id int, start_date int")
    known = stored("delays", "trip_id int, start_date int, sequence int, delay_seconds long")
    assert merges(punctuality(plan, runs, known)) == 2


def test_reports_are_cleaned_once_for_all_stops(stored):
    reports = standardize_pings(stored("reports", RAW_PING_SCHEMA))
    stops = stored("stops", "route_id int, stop_id int, sequence int, stop_lat double, stop_lon double, stop_name string")
    before_join = candidate_stops(reports, stops)._jdf.queryExecution().executedPlan().toString().split("Join", 1)[1]
    # Rows are made in full between cleaning and the join.
    assert "Generate inline" in before_join.split("trim(", 1)[0]


def test_reports_are_sorted_once_to_find_the_latest_of_each_id(stored):
    latest = latest_by_id(stored("reports", CLEAN_PING_SCHEMA), stored("updates", CLEAN_PING_SCHEMA))
    ranked, brought_together = latest._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in ranked and "Sort" not in brought_together


def test_copies_are_looked_for_only_once_brought_together(spark, stored, scratch_dir):
    stored("vehicle_positions.parquet", RAW_PING_SCHEMA)
    distinct = core.dedup_pings(spark, str(scratch_dir))
    compared, brought_together = distinct._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Aggregate" in compared and "Aggregate" not in brought_together


def test_fixes_of_sessions_are_shuffled_once_and_stops_sent_to_them(spark):
    fix = "struct<vehicle_timestamp: timestamp, route_id: int, latitude: double, longitude: double, id: string>"
    sessions = spark.createDataFrame([], f"trip_id int, session_start timestamp, session_end timestamp, fixes array<{fix}>")
    plan = session_arrivals(sessions, spark.createDataFrame([], CLEAN_STOP_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
