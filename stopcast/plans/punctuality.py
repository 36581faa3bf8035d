"""Queries and jobs that hold observed running against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast import storage
from stopcast.operators import backtest, timetable
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.timetable import RUN
from stopcast.operators.trips import ARRIVAL_RADIUS_M, extract_arrivals, link_travel_times
from stopcast.plans.chain import ARRIVAL_INPUT
from stopcast.plans.inputs import clean_pings, clean_stops, clean_timetable, raw_timetable


def arrivals_per_run(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop arrivals per run, so that a trip id used on two service days is told apart."""
    reports = pings.select(*ARRIVAL_INPUT, "start_date")
    near = snap_to_stops(reports, stops, trip_keys=tuple(RUN), max_distance_m=ARRIVAL_RADIUS_M)
    return extract_arrivals(near, trip_keys=tuple(RUN))


def run_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals_per_run(clean_pings(spark, folder), clean_stops(spark, folder))


def run_links(spark: SparkSession, folder: str) -> DataFrame:
    return link_travel_times(run_arrivals(spark, folder), trip_keys=tuple(RUN))


def stop_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Observed minus planned arrival of every run at every stop, in seconds."""
    return timetable.arrival_delays(run_arrivals(spark, folder), clean_timetable(spark, folder))


def excess_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """How much longer passengers wait than the timetable implies, per route and service day."""
    return timetable.excess_wait_time(run_arrivals(spark, folder), clean_timetable(spark, folder))


def running_time_review(spark: SparkSession, folder: str) -> DataFrame:
    """Where the timetable is too tight or too slack, per route and hour."""
    return timetable.running_time_review(stop_arrival_delay(spark, folder))


def link_time_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose travel time has changed in the last week of data."""
    return timetable.link_time_shift(storage.checkpointed(run_links(spark, folder)))


def stop_location_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listed position of each stop against where buses stand."""
    return timetable.stop_locations(clean_pings(spark, folder), clean_stops(spark, folder))


def punctuality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily punctuality report per route, from raw reports and the timetable.

    Also writes the delay of every observed stop by service day, the planned runs without
    any report, and the timetable rows with unreadable values. A rerun replaces all four.
    """
    planned = clean_timetable(spark, folder)
    storage.saved(timetable.unreadable_rows(raw_timetable(spark, folder)), folder, "timetable_quarantine")
    delays = storage.saved(stop_arrival_delay(spark, folder), folder, "stop_delays", ["start_date"])
    reported = storage.saved(clean_pings(spark, folder).select(*RUN).dropna().distinct(), folder, "reported_runs")
    runs = planned.select(*RUN, "route_id").dropna(subset=RUN).distinct()
    storage.saved(runs.join(reported.hint("merge"), RUN, "left_anti"), folder, "missing_runs")
    return storage.saved(timetable.punctuality(planned, reported, delays), folder, "punctuality")


def eta_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of arrival estimates by stops ahead, each made from earlier days only.

    The link means used for each service day are written beside the accuracy table.
    """
    links = storage.saved(run_links(spark, folder), folder, "run_links")
    means = storage.saved(backtest.earlier_link_means(links), folder, "earlier_link_means")
    return storage.saved(backtest.ride_errors(links, means), folder, "eta_accuracy")
