"""Queries and jobs about how buses really ran: order of stops, bunching, unnamed trips, travel times, journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast import storage
from stopcast.operators import assignment
from stopcast.operators.bunching import bunches
from stopcast.operators.day_summaries import rolling_percentiles, summarize_days
from stopcast.operators.nearby import nearest_stops
from stopcast.operators.progress import ordered_arrivals, run_progress
from stopcast.operators.reach import earliest_arrivals
from stopcast.operators.revision import as_timetable, revise_timetable
from stopcast.operators.timetable import RUN
from stopcast.operators.trips import link_travel_times
from stopcast.plans.inputs import STOPS, clean_pings, clean_stops, clean_timetable
from stopcast.plans.punctuality import arrivals_per_run, run_arrivals, run_links
from stopcast.plans.renewal import changed_groups
from stopcast.sources.readers import table_path


def ordered_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals in the order of each route's stops; the stop given to every fix is written beside them."""
    progress = storage.saved(run_progress(clean_pings(spark, folder), clean_stops(spark, folder)), folder, "run_progress")
    return storage.saved(ordered_arrivals(progress), folder, "ordered_arrivals")


def bus_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of buses of one route that run close behind each other over several stops."""
    return bunches(storage.checkpointed(run_arrivals(spark, folder)))


def trip_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The timetable run behind each journey of a vehicle, from route, place and time alone.

    How often that is the trip that the vehicle reports is written beside it.
    """
    reports = storage.checkpointed(assignment.journeys(clean_pings(spark, folder), clean_stops(spark, folder)))
    assigned = storage.saved(assignment.assign_trips(reports, clean_timetable(spark, folder)), folder, "assigned_trips")
    storage.saved(assignment.assignment_share(reports, assigned), folder, "assignment_share")
    return assigned.select(*assignment.JOURNEY, "last_report", "reports", *RUN, "error_seconds")


def unknown_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routes that buses without a known route may be driving, by how many of their fixes lie near them.

    Also writes the nearest stop of any route for each of these fixes, and the runs near no route.
    """
    stops = clean_stops(spark, folder)
    fixes = storage.saved(assignment.unlisted_run_fixes(clean_pings(spark, folder), stops), folder, "unlisted_fixes")
    storage.saved(fixes.join(nearest_stops(fixes, stops), ["latitude", "longitude"], "left"), folder, "unlisted_nearest_stops")
    routes = storage.saved(assignment.likely_routes(fixes, stops), folder, "likely_routes")
    storage.saved(fixes.select(*RUN).distinct().join(routes, RUN, "left_anti"), folder, "runs_near_no_route")
    return routes


def timetable_revision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Planned trips with the travel times that buses need at that hour; also written in the form of the timetable."""
    planned = clean_timetable(spark, folder)
    revised = storage.saved(revise_timetable(planned, storage.checkpointed(run_links(spark, folder))), folder, "revised_times")
    storage.saved(as_timetable(revised, planned), folder, "revised_timetable")
    return revised.drop("start")


def earliest_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    """How soon each stop can be reached from the main hub in the morning, for every service day of the timetable."""
    return storage.saved(earliest_arrivals(clean_timetable(spark, folder), clean_stops(spark, folder)), folder, "earliest_arrivals")


def travel_time_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Travel-time percentiles of each link over the last seven days, for every service day.

    One summary per link and service day is kept. A run reads only files that are new or changed and
    those that share a service day with them, and renews the summaries of these days.
    """
    stops_version = storage.input_version(spark, table_path(folder, STOPS))
    state = storage.dataset_location(spark, folder, "state", f"link_days-{stops_version}")
    summaries = f"{state}/summaries"
    days, reports, held = changed_groups(spark, folder, f"{state}/files", "start_date")
    if not days.isEmpty():
        links = link_travel_times(arrivals_per_run(reports, clean_stops(spark, folder)), trip_keys=tuple(RUN))
        renewed = storage.checkpointed(summarize_days(links))
        if storage.path_exists(spark, summaries):
            storage.replace_partitions(summaries, days, renewed, "start_date")
        else:
            storage.write_table(renewed, summaries, ["start_date"])
        storage.write_table(held, f"{state}/files")
    return storage.saved(rolling_percentiles(spark.read.parquet(summaries)), folder, "travel_time_percentiles")
