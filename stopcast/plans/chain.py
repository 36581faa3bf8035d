"""The arrival chain over a folder: clean -> snap -> arrivals -> links -> history.

``exploration_filters`` applies the schedule filter, the known-route filter and
whole-row dedup before snapping (the exploration path); without it cleaned
reports are snapped directly (the model-training path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.filters import dedup_pings, filter_schedule, filter_valid_routes
from pyspark.sql import functions as F

from stopcast.operators.snapping import partition_by_trip, snap_to_stops
from stopcast.operators.trips import ARRIVAL_RADIUS_M, extract_arrivals, link_history, link_travel_times
from stopcast.plans.inputs import clean_pings, clean_stops


#: What arrivals are made from; every other report column stays out of the shuffle.
ARRIVAL_INPUT = ["trip_id", "route_id", "vehicle_timestamp", "latitude", "longitude"]


def prepared_pings(spark: SparkSession, folder: str, exploration_filters: bool = False,
                   schedule_only: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Cleaned reports, hash-partitioned by trip, with the requested filters.

    With the exploration filters, whole-row dedup runs after the trip
    repartition: its clustering (all columns) is implied by the trip
    partitioning, so filters, dedup, snapping and every later window share one
    shuffle. Reports without a trip or fix time cannot be snapped and are
    dropped before the shuffle. With ``columns``, only those are kept and
    copies stay, for results that repeated reports cannot change.
    """
    pings = clean_pings(spark, folder)
    if exploration_filters or schedule_only:
        pings = filter_schedule(pings)
    if exploration_filters:
        pings = filter_valid_routes(pings, clean_stops(spark, folder))
    pings = pings.where(F.col("trip_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
    pings = partition_by_trip(pings.select(*columns) if columns else pings)
    if exploration_filters and not columns:
        pings = dedup_pings(pings)
    return pings


def snapped(spark: SparkSession, folder: str, exploration_filters: bool = False,
            schedule_only: bool = False, max_distance_m: float | None = None) -> DataFrame:
    pings = prepared_pings(spark, folder, exploration_filters, schedule_only)
    return snap_to_stops(pings, clean_stops(spark, folder), max_distance_m=max_distance_m, partitioned=True)


def arrivals(spark: SparkSession, folder: str, exploration_filters: bool = False,
             schedule_only: bool = False) -> DataFrame:
    """Arrivals; candidates beyond the arrival radius are pruned before ranking,
    which cannot change any arrival (a report whose nearest stop is farther
    than the radius never yields one) but keeps the ranking sort small."""
    pings = prepared_pings(spark, folder, exploration_filters, schedule_only, ARRIVAL_INPUT)
    near = snap_to_stops(pings, clean_stops(spark, folder), max_distance_m=ARRIVAL_RADIUS_M, partitioned=True)
    return extract_arrivals(near)


def links(spark: SparkSession, folder: str, exploration_filters: bool = False,
          schedule_only: bool = False) -> DataFrame:
    return link_travel_times(arrivals(spark, folder, exploration_filters, schedule_only))


def history(spark: SparkSession, folder: str, exploration_filters: bool = False,
            schedule_only: bool = False) -> DataFrame:
    return link_history(links(spark, folder, exploration_filters, schedule_only))
