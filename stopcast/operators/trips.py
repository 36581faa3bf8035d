"""Stop arrivals, stop-to-stop links and per-link travel-time statistics.

All windows here are keyed by trip first, so after ``snap_to_stops`` has
partitioned reports by trip they run without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.localtime import FEED_UTC_OFFSET_SECONDS, local_date
from stopcast.schema import ARRIVAL_COLUMNS, LINK_COLUMNS, LINK_KEY

# A report counts as an arrival at a stop when it is at most this far away.
ARRIVAL_RADIUS_M = 200.0


def extract_arrivals(
    snapped: DataFrame,
    radius_m: float = ARRIVAL_RADIUS_M,
    trip_keys: tuple[str, ...] = ("trip_id",),
    time_col: str = "vehicle_timestamp",
) -> DataFrame:
    """One arrival per (trip, stop sequence): the closest snapped report.

    Among a trip's reports snapped to a sequence, the one of least distance wins,
    the earliest on a tie; it is kept when its distance is at most ``radius_m``.
    This is the closest approach, not the first entry into the radius. The
    radius filter runs before the window, since a row beyond the radius can
    never be the kept winner.
    """
    near = snapped.where(F.col("distance_to_stop") <= F.lit(float(radius_m)))
    w = Window.partitionBy(*trip_keys, "sequence").orderBy(
        F.col("distance_to_stop").asc(), F.col(time_col).asc()
    )
    extra = [k for k in trip_keys if k not in ARRIVAL_COLUMNS]
    return (
        near.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .withColumnRenamed(time_col, "arrival_time")
        .select(*ARRIVAL_COLUMNS, *extra)
    )


def link_travel_times(arrivals: DataFrame, trip_keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Pair each arrival with the trip's next one by stop sequence.

    ``link_travel_time`` is whole seconds between the two arrival times divided
    by the sequence gap (seconds per hop); a missed stop gives one link with gap
    2, not two links. Pairs with a negative duration are dropped after pairing,
    so neighbours are not re-paired; zero is kept. ``route_id``,
    ``arrival_time`` and ``distance_to_stop`` are the from-stop's. An arrival at
    a stop listed without a sequence number has no place in the stop order and
    forms no link.
    """
    w = Window.partitionBy(*trip_keys).orderBy("sequence")
    paired = arrivals.where(F.col("sequence").isNotNull()).select(
        *arrivals.columns,
        F.lead("sequence").over(w).alias("to_sequence"),
        F.lead("arrival_time").over(w).alias("_next_time"),
    )
    total = F.unix_seconds("_next_time") - F.unix_seconds("arrival_time")
    gap = F.col("to_sequence") - F.col("sequence")
    extra = [k for k in trip_keys if k not in LINK_COLUMNS]
    return (
        paired.where(F.col("to_sequence").isNotNull())
        .withColumn("_total", total)
        .where(F.col("_total") >= 0)
        .select(
            "trip_id", "route_id", "arrival_time", "distance_to_stop",
            F.col("sequence").alias("from_sequence"),
            "to_sequence",
            gap.cast("int").alias("sequence_gap"),
            (F.col("_total").cast("double") / gap).alias("link_travel_time"),
            *extra,
        )
    )


def link_stats(links: DataFrame, keys: list[str], count_name: str = "sample_count") -> DataFrame:
    """Mean, sample standard deviation (NULL for one sample), min, max and count
    of ``link_travel_time`` per ``keys``; partial aggregation happens map-side."""
    t = F.col("link_travel_time")
    return links.groupBy(*keys).agg(
        F.avg(t).alias("avg_travel_time"),
        F.stddev_samp(t).alias("std_travel_time"),
        F.min(t).alias("min_travel_time"),
        F.max(t).alias("max_travel_time"),
        F.count(F.lit(1)).alias(count_name),
    )


def link_history(links: DataFrame) -> DataFrame:
    """Travel-time statistics per (route, from sequence, to sequence); a skipped-stop
    link such as 2->4 is its own key. No time-of-day split."""
    return link_stats(links, LINK_KEY)


def trip_travel_times(arrivals: DataFrame) -> DataFrame:
    """First and last stop arrival of each (trip, route) and the running time.

    ``min_by``/``max_by`` keep a fixed-size buffer per group (hash aggregation
    with a map-side partial step) instead of sorting each trip.
    """
    agg = arrivals.groupBy("trip_id", "route_id").agg(
        F.min("sequence").alias("first_sequence"),
        F.max("sequence").alias("last_sequence"),
        F.min_by("arrival_time", "sequence").alias("first_arrival"),
        F.max_by("arrival_time", "sequence").alias("last_arrival"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    return agg.select(
        "trip_id", "route_id", "first_sequence", "last_sequence", "first_arrival", "last_arrival", "arrivals",
        (F.unix_seconds("last_arrival") - F.unix_seconds("first_arrival")).alias("running_seconds"),
    )


def stop_headways(arrivals: DataFrame) -> DataFrame:
    """Time between successive trips arriving at the same stop of a route.

    Per (route, sequence), arrivals ordered by time then trip; each arrival with
    a predecessor gives its headway in whole seconds. Arrivals are ordered within each
    local date, and the last one of a date is carried to the next date with arrivals,
    so no task holds all that ever happened at a stop.
    """
    stop = ["route_id", "sequence"]
    dated = arrivals.select(*stop, "trip_id", "arrival_time", local_date(F.col("arrival_time")).alias("_date"))
    earlier_days = Window.partitionBy(*stop).orderBy("_date")
    last = F.max(F.struct("arrival_time", "trip_id")).alias("_last")
    carried = dated.groupBy(*stop, "_date").agg(last).withColumn("_carried", F.lag("_last").over(earlier_days)).drop("_last")
    days = carried.select(*[F.col(c).alias(f"_{c}") for c in stop], F.col("_date").alias("_day"), "_carried")
    same = F.col("_date") == F.col("_day")
    for c in stop:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    w = Window.partitionBy(*stop, "_date").orderBy("arrival_time", "trip_id")
    before = F.coalesce(F.lag(F.struct("arrival_time", "trip_id")).over(w), F.col("_carried"))
    return dated.join(days, same).withColumn("_before", before).where(F.col("_before").isNotNull()).select(
        *stop, "trip_id", "arrival_time", F.col("_before.trip_id").alias("prev_trip_id"),
        (F.unix_seconds("arrival_time") - F.unix_seconds("_before.arrival_time")).alias("headway_seconds"),
    )


def link_reliability(links: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Share of each link's trips within ``tolerance`` of its median hop time, least reliable first in rank.

    The rank is one more than the number of links with a smaller share.
    """
    time = F.col("link_travel_time").cast("double")
    medians = links.groupBy(*LINK_KEY).agg(F.median(time).alias("median_travel_time"))
    near = F.abs(time - F.col("median_travel_time")) <= F.col("median_travel_time") * tolerance + 1e-9
    shares = links.join(medians, LINK_KEY).groupBy(*LINK_KEY, "median_travel_time").agg(
        F.count("*").alias("trips"), (F.count_if(near) / F.count("*")).alias("reliable_share")
    )
    # Ranks come from the distinct shares, which are few, not from a sort of all links.
    below = Window.orderBy("reliable_share").rowsBetween(Window.unboundedPreceding, -1)
    ranks = shares.groupBy("reliable_share").count().select(
        "reliable_share", (1 + F.coalesce(F.sum("count").over(below), F.lit(0))).alias("unreliability_rank")
    )
    return shares.join(ranks, "reliable_share").select(
        *LINK_KEY, "trips", "median_travel_time", "reliable_share", "unreliability_rank"
    )


def trip_stop_coverage(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Share of its route's distinct stop sequences at which each trip arrived."""
    route_size = (
        stops.where(F.col("route_id").isNotNull() & F.col("sequence").isNotNull())
        .groupBy("route_id")
        .agg(F.count_distinct("sequence").alias("route_stops"))
    )
    per_trip = arrivals.groupBy("trip_id", "route_id").agg(F.count(F.lit(1)).alias("arrivals"))
    joined = per_trip.join(route_size, "route_id", "left")
    return joined.select(
        "trip_id", "route_id", "arrivals",
        F.coalesce(F.col("route_stops"), F.lit(0)).cast("bigint").alias("route_stops"),
        F.try_divide(F.col("arrivals").cast("double"), F.col("route_stops").cast("double")).alias("coverage"),
    )


def stop_dwell_times(snapped: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """How long each trip stayed at each stop, from snapped reports within ``radius_m``."""
    near = snapped.where(F.col("distance_to_stop") <= F.lit(float(radius_m)))
    agg = near.groupBy("trip_id", "sequence").agg(
        F.min_by("route_id", "vehicle_timestamp").alias("route_id"),
        F.min_by("stop_id", "vehicle_timestamp").alias("stop_id"),
        F.min("vehicle_timestamp").alias("first_seen"),
        F.max("vehicle_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("pings"),
    )
    return agg.select(
        "trip_id", "sequence", "route_id", "stop_id", "first_seen", "last_seen", "pings",
        (F.unix_seconds("last_seen") - F.unix_seconds("first_seen")).alias("dwell_seconds"),
    )


def route_daily_links(links: DataFrame, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> DataFrame:
    """Per route and local service day: trips, links, mean and max seconds per hop."""
    day = local_date(F.col("arrival_time"), offset_seconds).alias("service_day")
    return (
        links.select("route_id", "trip_id", "link_travel_time", day)
        .groupBy("route_id", "service_day")
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.count(F.lit(1)).alias("links"),
            F.avg("link_travel_time").alias("mean_link_time"),
            F.max("link_travel_time").alias("max_link_time"),
        )
    )


def link_hourly_profile(timed_links: DataFrame) -> DataFrame:
    """Travel-time statistics per link and local hour of day."""
    stats = link_stats(timed_links, [*LINK_KEY, "hour"], count_name="samples")
    return stats.select(
        *LINK_KEY, "hour", "samples", "avg_travel_time", "std_travel_time",
        "min_travel_time", "max_travel_time",
    )


def link_time_quantiles(links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 95th percentile seconds per hop for each link.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches across the shuffle, so a hot link never holds all its
    values in one task. Each returned value is an observed travel time.
    """
    q = F.percentile_approx("link_travel_time", [0.5, 0.9, 0.95], accuracy)
    return (
        links.groupBy(*LINK_KEY)
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select(*LINK_KEY, "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p95"))
    )


def snap_distance_quantiles(snapped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile snapping distance per route."""
    q = F.percentile_approx("distance_to_stop", [0.5, 0.95, 0.99], accuracy)
    return (
        snapped.groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("snapped"), q.alias("_q"))
        .select("route_id", "snapped", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


__all__ = [
    "ARRIVAL_RADIUS_M", "extract_arrivals", "link_travel_times", "link_stats", "link_history",
    "trip_travel_times", "stop_headways", "trip_stop_coverage", "stop_dwell_times",
    "route_daily_links", "link_hourly_profile", "link_time_quantiles", "snap_distance_quantiles",
]
