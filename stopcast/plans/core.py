"""Queries over the cleaned feed and the arrival chain.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame over the
whole tables of ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast import storage
from stopcast.operators import diagnostics as diag
from stopcast.operators import filters, quality, snapping, trips
from stopcast.operators import features as feat
from stopcast.plans import chain
from stopcast.plans.inputs import clean_pings, clean_stops, raw_pings


# Reading and cleaning -------------------------------------------------------

def scan_pings_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vehicle reports, 15 text columns, byte for byte."""
    return raw_pings(spark, folder)


def standardize_pings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_pings(spark, folder)


def standardize_stops(spark: SparkSession, folder: str) -> DataFrame:
    return clean_stops(spark, folder)


def filter_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_schedule(clean_pings(spark, folder))


def filter_valid_routes(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_valid_routes(clean_pings(spark, folder), clean_stops(spark, folder))


def dedup_pings(spark: SparkSession, folder: str) -> DataFrame:
    # Copies meet in the shuffle. Looking for them in each piece of a file first would hold nearly all its reports in memory.
    return filters.dedup_pings(clean_pings(spark, folder).repartition("id", "vehicle_timestamp"))


# Profiles of the cleaned reports -----------------------------------------------

def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(clean_pings(spark, folder))


def row_and_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_and_distinct_counts(clean_pings(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(clean_pings(spark, folder))


def route_stop_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.route_stop_checks(clean_stops(spark, folder))


def unknown_route_pings(spark: SparkSession, folder: str) -> DataFrame:
    return diag.unknown_route_pings(clean_pings(spark, folder), clean_stops(spark, folder))


def trip_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return diag.trip_id_reuse(clean_pings(spark, folder))


def off_route_pings(spark: SparkSession, folder: str) -> DataFrame:
    return diag.off_route_pings(clean_pings(spark, folder), clean_stops(spark, folder))


def gps_jump_pings(spark: SparkSession, folder: str) -> DataFrame:
    return diag.gps_jump_pings(clean_pings(spark, folder))


def feed_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return diag.feed_latency_profile(clean_pings(spark, folder))


def trip_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return diag.trip_report_gaps(clean_pings(spark, folder))


def schedule_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return diag.schedule_status_counts(clean_pings(spark, folder))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return diag.vehicle_daily_distance(clean_pings(spark, folder))


def route_stop_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return diag.route_stop_geometry(clean_stops(spark, folder))


def route_distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return diag.route_distinct_vehicles_approx(clean_pings(spark, folder))


# Snapping and the arrival chain -------------------------------------------------

def candidate_stops(spark: SparkSession, folder: str) -> DataFrame:
    return snapping.candidate_stops(clean_pings(spark, folder), clean_stops(spark, folder))


def snap_to_stops(spark: SparkSession, folder: str) -> DataFrame:
    return chain.snapped(spark, folder)


def clean_and_snap(spark: SparkSession, folder: str) -> DataFrame:
    return chain.snapped(spark, folder, exploration_filters=True)


def extract_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return chain.arrivals(spark, folder)


def link_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    return chain.links(spark, folder)


def link_history(spark: SparkSession, folder: str) -> DataFrame:
    return chain.history(spark, folder)


def ordered_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` arrivals in (trip, sequence) order: a top-n, which Spark
    plans as a per-partition top-n merged on one node, never a global sort."""
    a = chain.arrivals(spark, folder)
    return a.select("trip_id", "route_id", "sequence", "stop_id", "stop_name", "arrival_time").orderBy(
        "trip_id", "sequence"
    ).limit(n)


def trip_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_travel_times(chain.arrivals(spark, folder))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    return trips.stop_headways(chain.arrivals(spark, folder))


def link_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return trips.link_reliability(storage.checkpointed(chain.links(spark, folder)))


def trip_stop_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_stop_coverage(chain.arrivals(spark, folder), clean_stops(spark, folder))


def stop_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return trips.stop_dwell_times(chain.snapped(spark, folder))


def route_daily_links(spark: SparkSession, folder: str) -> DataFrame:
    return trips.route_daily_links(chain.links(spark, folder))


def link_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trips.link_hourly_profile(feat.temporal_features(chain.links(spark, folder)))


def link_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return trips.link_time_quantiles(chain.links(spark, folder))


def snap_distance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return trips.snap_distance_quantiles(chain.snapped(spark, folder))
