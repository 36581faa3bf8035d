"""Feed diagnostics: unknown routes, reused trip ids, off-route and jumping fixes,
polling latency, reporting gaps, vehicle mileage and stop-list geometry.

Per-trip and per-vehicle sequences are computed with one hash repartition on
the entity key followed by windows and aggregates that reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.geo import haversine_m
from stopcast.functions.localtime import FEED_UTC_OFFSET_SECONDS, local_wall_time_to_timestamp


def _has_fix(lat: str = "latitude", lon: str = "longitude"):
    """Both coordinates present and not the 0.0, 0.0 'no fix' position."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~((F.col(lat) == 0) & (F.col(lon) == 0))


def unknown_route_pings(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Reports whose route is NULL or absent from the stop list, per route id."""
    routes = stops.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    unknown = pings.join(routes, "route_id", "left_anti")
    return unknown.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("vehicle_timestamp").alias("first_seen"),
        F.max("vehicle_timestamp").alias("last_seen"),
    )


def trip_id_reuse(pings: DataFrame) -> DataFrame:
    """Trip ids seen on more than one service day (``start_date``)."""
    keyed = pings.where(F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
    return (
        keyed.groupBy("trip_id")
        .agg(
            F.count_distinct("start_date").alias("service_days"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("service_days") > 1)
    )


def off_route_pings(pings: DataFrame, stops: DataFrame, threshold_m: float = 500.0) -> DataFrame:
    """Distinct reports farther than ``threshold_m`` from every located stop of their route.

    The whole-row dedup shuffles by all report columns; the per-report minimum
    after the broadcast join groups by the same columns, so it reuses that
    partitioning and the candidate fan-out is reduced inside each task.
    """
    located = pings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).dropDuplicates()
    stop_side = stops.where(
        F.col("route_id").isNotNull() & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
    ).select("route_id", "stop_lat", "stop_lon")
    cand = located.join(stop_side, "route_id", "inner").withColumn(
        "_d", haversine_m(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon"))
    )
    nearest = cand.groupBy(*located.columns).agg(F.min("_d").alias("min_distance"))
    return nearest.where(F.col("min_distance") > F.lit(float(threshold_m))).select(
        "id", "trip_id", "route_id", "vehicle_timestamp", "latitude", "longitude", "min_distance"
    )


def _single_position_points(pings: DataFrame, entity: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct fixes per (entity, time); a time with more than one position is dropped.

    Expects ``pings`` hash-partitioned by ``entity``: the per-(entity, time)
    window and the distinct both reuse that partitioning, so no further shuffle.
    """
    cond = F.col(entity).isNotNull() & F.col("vehicle_timestamp").isNotNull() & _has_fix()
    for k in extra_keys:
        cond = cond & F.col(k).isNotNull()
    pts = pings.where(cond).select(entity, *extra_keys, "vehicle_timestamp", "latitude", "longitude")
    w = Window.partitionBy(entity, "vehicle_timestamp")
    one_position = (F.min("latitude").over(w) == F.max("latitude").over(w)) & (
        F.min("longitude").over(w) == F.max("longitude").over(w)
    )
    return pts.withColumn("_one", one_position).where("_one").drop("_one").dropDuplicates()


def gps_jump_pings(pings: DataFrame, max_speed_kmh: float = 120.0) -> DataFrame:
    """Fixes implying a speed above ``max_speed_kmh`` from the trip's previous fix."""
    by_trip = pings.repartition("trip_id")
    pts = _single_position_points(by_trip, "trip_id")
    w = Window.partitionBy("trip_id").orderBy("vehicle_timestamp")
    prev = pts.select(
        "trip_id", "vehicle_timestamp", "latitude", "longitude",
        F.lag("vehicle_timestamp").over(w).alias("_pt"),
        F.lag("latitude").over(w).alias("_plat"),
        F.lag("longitude").over(w).alias("_plon"),
    ).where(F.col("_pt").isNotNull())
    gap = F.unix_seconds("vehicle_timestamp") - F.unix_seconds("_pt")
    metres = haversine_m(F.col("_plat"), F.col("_plon"), F.col("latitude"), F.col("longitude"))
    out = prev.select(
        "trip_id", "vehicle_timestamp", "latitude", "longitude",
        gap.alias("gap_seconds"), metres.alias("metres"),
    ).withColumn("speed_mps", F.col("metres") / F.col("gap_seconds"))
    return out.where(F.col("speed_mps") > F.lit(max_speed_kmh / 3.6))


def vehicle_daily_distance(pings: DataFrame) -> DataFrame:
    """Kilometres each vehicle covered per service day from consecutive fixes."""
    by_vehicle = pings.repartition("vehicle_id")
    pts = _single_position_points(by_vehicle, "vehicle_id", extra_keys=("start_date",))
    w = Window.partitionBy("vehicle_id", "start_date").orderBy("vehicle_timestamp")
    step = haversine_m(
        F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")
    )
    steps = pts.withColumn("_m", step)
    return steps.groupBy("vehicle_id", "start_date").agg(
        (F.coalesce(F.sum("_m"), F.lit(0.0)) / 1000.0).alias("km"),
        F.count(F.lit(1)).alias("fixes"),
        F.min("vehicle_timestamp").alias("first_fix"),
        F.max("vehicle_timestamp").alias("last_fix"),
    )


def report_lag_seconds(offset_seconds: int = FEED_UTC_OFFSET_SECONDS):
    """Whole seconds from the GPS fix to the poll (local wall-clock ``system_time``)."""
    polled = local_wall_time_to_timestamp(F.col("system_time"), offset_seconds)
    return F.unix_seconds(polled) - F.unix_seconds(F.col("vehicle_timestamp"))


def feed_latency_profile(pings: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per route: reports with a readable lag, late ones, mean and max lag."""
    lagged = pings.dropDuplicates().withColumn("_lag", report_lag_seconds()).where(F.col("_lag").isNotNull())
    return lagged.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > late_after_s).alias("late_rows"),
        F.avg("_lag").alias("mean_lag"),
        F.max("_lag").alias("max_lag"),
    )


def trip_report_gaps(pings: DataFrame, min_gap_s: int = 300) -> DataFrame:
    """Stretches of more than ``min_gap_s`` seconds without a fix during a trip."""
    ts = (
        pings.where(F.col("trip_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
        .select("trip_id", "vehicle_timestamp")
        .repartition("trip_id")
        .dropDuplicates()
    )
    w = Window.partitionBy("trip_id").orderBy("vehicle_timestamp")
    nxt = ts.select(
        "trip_id", F.col("vehicle_timestamp").alias("gap_start"),
        F.lead("vehicle_timestamp").over(w).alias("gap_end"),
    ).where(F.col("gap_end").isNotNull())
    gap = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return nxt.select("trip_id", "gap_start", "gap_end", gap.alias("gap_seconds")).where(
        F.col("gap_seconds") > min_gap_s
    )


def schedule_status_counts(pings: DataFrame) -> DataFrame:
    """Reports and distinct trips per service day and trip kind, before any filter."""
    return pings.groupBy("start_date", "schedule_relationship").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("trips")
    )


def route_distinct_vehicles_approx(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles and trips per route and service day.

    HyperLogLog++ sketches of bounded size per group, merged across the shuffle.
    """
    keyed = pings.where(F.col("route_id").isNotNull() & F.col("start_date").isNotNull())
    return keyed.groupBy("route_id", "start_date").agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
    )


def route_stop_geometry(stops: DataFrame) -> DataFrame:
    """Distance between consecutive stop rows of each route along the stop list."""
    located = stops.where(
        F.col("route_id").isNotNull() & F.col("stop_id").isNotNull() & F.col("sequence").isNotNull()
        & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
    ).dropDuplicates()
    w = Window.partitionBy("route_id").orderBy("sequence", "stop_id", "stop_lat", "stop_lon", "stop_name")
    nxt = located.select(
        "route_id", "sequence", "stop_id", "stop_lat", "stop_lon",
        F.lead("sequence").over(w).alias("to_sequence"),
        F.lead("stop_id").over(w).alias("to_stop_id"),
        F.lead("stop_lat").over(w).alias("_lat2"),
        F.lead("stop_lon").over(w).alias("_lon2"),
    ).where(F.col("to_sequence").isNotNull())
    return nxt.select(
        "route_id", F.col("sequence").alias("from_sequence"), "to_sequence",
        F.col("stop_id").alias("from_stop_id"), "to_stop_id",
        haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.col("_lat2"), F.col("_lon2")).alias("metres"),
    )


__all__ = [
    "unknown_route_pings", "trip_id_reuse", "off_route_pings", "gps_jump_pings",
    "vehicle_daily_distance", "report_lag_seconds", "feed_latency_profile", "trip_report_gaps",
    "schedule_status_counts", "route_distinct_vehicles_approx", "route_stop_geometry",
]
