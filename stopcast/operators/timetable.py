"""Observed running against the timetable: delays, waits and running times.

A run is one trip on one service day. A planned time counts from midnight of its
service day on the feed's local clock and may lie past 24 hours.

Timetables and delays grow with the service, but as compressed files they look small enough to be
sent whole to every task. Joins with them therefore ask for a merge of sorted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.clean import clean_text
from stopcast.functions.geo import haversine_m
from stopcast.functions.localtime import FEED_UTC_OFFSET_SECONDS, local_hour, service_date
from stopcast.operators.standardize import standardize
from stopcast.schema import LINK_KEY, TIMETABLE_TYPES

RUN = ["trip_id", "start_date"]
#: A stop is served on time from 60 seconds early to 300 seconds late.
EARLY_SECONDS, LATE_SECONDS = -60, 300
RECENT_SECONDS = 7 * 24 * 3600


def planned_time(start_date: Column, clock: Column, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> Column:
    """Instant of an ``H:MM:SS`` or ``HH:MM:SS`` time on a ``YYYYMMDD`` service day; NULL if either is unreadable."""
    part = lambda n: F.regexp_extract(clock, r"^(\d{1,2}):([0-5]\d):([0-5]\d)$", n).try_cast("long")
    return F.timestamp_seconds(F.unix_date(service_date(start_date)).cast("long") * 86400 + part(1) * 3600 + part(2) * 60 + part(3) - offset_seconds)


def with_planned_times(timetable: DataFrame) -> DataFrame:
    """Add ``scheduled_time``, the planned arrival, to the cleaned timetable."""
    return timetable.withColumn("scheduled_time", planned_time(F.col("start_date"), F.col("arrival_time")))


def unreadable_rows(raw: DataFrame) -> DataFrame:
    """Raw timetable rows that hold a value which cannot be read, with the ``reason``. Blank values are no fault."""
    read = with_planned_times(standardize(raw.select("*", F.struct("*").alias("_raw")), TIMETABLE_TYPES))
    reason = F.lit(None).cast("string")
    for column in reversed(TIMETABLE_TYPES):
        bad = clean_text(F.col(f"_raw.{column}")).isNotNull() & F.col(column).isNull()
        if column == "arrival_time":
            bad = F.col(column).isNotNull() & F.col("start_date").isNotNull() & F.col("scheduled_time").isNull()
        reason = F.when(bad, f"unreadable {column}").otherwise(reason)
    return read.withColumn("reason", reason).where("reason is not null").select("_raw.*", "reason")


def planned_stops(timetable: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Earliest usable planned time per run and stop sequence, kept apart by ``keys`` as well."""
    usable = with_planned_times(timetable).dropna(subset=[*RUN, "sequence", "scheduled_time"])
    return usable.groupBy(*keys, *RUN, "sequence").agg(F.min("scheduled_time").alias("scheduled_time"))


def arrival_delays(arrivals: DataFrame, timetable: DataFrame) -> DataFrame:
    """Seconds from planned to observed arrival for every arrival that the timetable plans; negative when early."""
    return arrivals.join(planned_stops(timetable).hint("merge"), [*RUN, "sequence"]).select(
        *RUN, "sequence", "route_id", "stop_id", "scheduled_time", "arrival_time",
        (F.unix_seconds("arrival_time") - F.unix_seconds("scheduled_time")).alias("delay_seconds"),
    )


def _waits(times: DataFrame, kind: str) -> DataFrame:
    """Headways of ``times(route_id, start_date, sequence, at)`` and the mean wait they give, per route and day."""
    stop = Window.partitionBy("route_id", "start_date", "sequence").orderBy("at")
    headway = F.unix_seconds("at") - F.lag(F.unix_seconds("at")).over(stop)
    gaps = times.select("route_id", "start_date", headway.cast("double").alias("gap")).where("gap is not null")
    return gaps.groupBy("route_id", "start_date").agg(
        F.count("*").alias(f"{kind}_headways"), F.try_divide(F.sum(F.col("gap") * F.col("gap")), 2 * F.sum("gap")).alias(f"{kind}_wait")
    )


def excess_wait_time(arrivals: DataFrame, timetable: DataFrame) -> DataFrame:
    """Mean wait of passengers who come at any time, as observed and as planned, per route and service day.

    Long gaps weigh more, since more passengers come during them: the mean wait is the sum
    of squared headways over twice their sum.
    """
    planned = planned_stops(timetable.where("route_id is not null"), ("route_id",))
    observed = _waits(arrivals.where("route_id is not null").withColumnRenamed("arrival_time", "at"), "observed")
    both = observed.join(_waits(planned.withColumnRenamed("scheduled_time", "at"), "planned"), ["route_id", "start_date"], "full")
    return both.fillna(0, ["observed_headways", "planned_headways"]).select(
        "route_id", "start_date", "observed_headways", "planned_headways", "observed_wait", "planned_wait",
        (F.col("observed_wait") - F.col("planned_wait")).alias("excess_wait"),
    )


def running_time_review(delays: DataFrame) -> DataFrame:
    """Observed against planned running times per route and local hour of departure.

    A ratio above 1 says that buses need longer than planned. The quantiles are exact
    observed ratios.
    """
    ends = delays.groupBy(*RUN, "route_id").agg(
        F.min_by(F.struct("scheduled_time", "arrival_time"), "sequence").alias("first"),
        F.max_by(F.struct("scheduled_time", "arrival_time"), "sequence").alias("last"),
        F.min("sequence").alias("from"), F.max("sequence").alias("to"),
    )
    seconds = lambda name: (F.unix_seconds(f"last.{name}") - F.unix_seconds(f"first.{name}"))
    runs = ends.where(F.col("from") < F.col("to")).select(
        "route_id", local_hour(F.col("first.scheduled_time")).alias("hour"), seconds("scheduled_time").alias("planned"), seconds("arrival_time").alias("observed")
    ).where("planned > 0 and observed >= 0").withColumn("ratio", F.col("observed") / F.col("planned"))
    # percentile_disc returns the value at position ceil(q * n).
    return runs.groupBy("route_id", "hour").agg(
        F.count("*").alias("runs"), F.avg("planned").alias("planned_seconds"), F.avg("observed").alias("observed_seconds"),
        F.expr("percentile_disc(0.5) within group (order by ratio)").alias("p50_ratio"),
        F.expr("percentile_disc(0.85) within group (order by ratio)").alias("p85_ratio"),
    )


def link_time_shift(links: DataFrame) -> DataFrame:
    """Mean hop time of each link in the last seven days against all earlier ones, with a t value of the change."""
    newest = links.agg(F.max("arrival_time").alias("newest"))
    recent = F.unix_micros("arrival_time") > F.unix_micros("newest") - RECENT_SECONDS * 1_000_000
    dated = links.withColumn("newest", newest.scalar()).select(*LINK_KEY, recent.alias("recent"), F.col("link_travel_time").alias("t"))
    of = lambda side: F.when(F.col("recent") if side == "recent" else ~F.col("recent"), F.col("t"))
    sides = ("recent", "earlier")
    stats = dated.groupBy(*LINK_KEY).agg(
        *[F.count(of(s)).alias(f"{s}_trips") for s in sides],
        *[F.avg(of(s)).alias(f"{s}_mean") for s in sides],
        *[F.var_samp(of(s)).alias(f"{s}_variance") for s in sides],
    ).withColumn("change", F.col("recent_mean") - F.col("earlier_mean"))
    error = F.sqrt(F.col("recent_variance") / F.col("recent_trips") + F.col("earlier_variance") / F.col("earlier_trips"))
    return stats.select(
        *LINK_KEY, "recent_trips", "earlier_trips", "recent_mean", "earlier_mean", "change", F.try_divide("change", error).alias("t_value")
    )


def punctuality(timetable: DataFrame, reported_runs: DataFrame, delays: DataFrame) -> DataFrame:
    """Trips run and stops served early, on time or late, per route and service day of the timetable.

    ``reported_runs`` has one row for each run with a vehicle report.
    """
    day = ["route_id", "start_date"]
    listed = timetable.where("route_id is not null and start_date is not null")
    trips = listed.select(*day, "trip_id").distinct().join(reported_runs.select(*RUN, F.lit(True).alias("ran")).hint("merge"), RUN, "left")
    by_trip = trips.groupBy(*day).agg(F.count("trip_id").alias("planned_trips"), F.count("ran").alias("run_trips"))
    delay = F.col("delay_seconds")
    stops = planned_stops(listed, ("route_id",)).join(delays.select(*RUN, "sequence", "delay_seconds").hint("merge"), [*RUN, "sequence"], "left")
    by_stop = stops.groupBy(*day).agg(
        F.count("*").alias("planned_stops"), F.count(delay).alias("observed_stops"),
        F.count_if(delay < EARLY_SECONDS).alias("early"), F.count_if(delay.between(EARLY_SECONDS, LATE_SECONDS)).alias("on_time"),
        F.count_if(delay > LATE_SECONDS).alias("late"), F.avg(delay).alias("mean_delay"),
    )
    counts = ["planned_stops", "observed_stops", "early", "on_time", "late"]
    return by_trip.join(by_stop, day, "left").fillna(0, counts).select(*day, "planned_trips", "run_trips", *counts, "mean_delay")


def stop_locations(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Listed position of every stop beside the median position of vehicles that report standing there."""
    place = ["latitude", "longitude"]
    standing = pings.where("current_status = 'STOPPED_AT' and stop_id is not null and latitude is not null and longitude is not null")
    fixes = standing.where("not (latitude = 0 and longitude = 0)").select("stop_id", "trip_id", "vehicle_timestamp", *place).distinct()
    # Coordinates have few decimals, so a stop has few different ones however many fixes.
    seen = fixes.groupBy("stop_id").agg(
        F.count("*").alias("fixes"), F.median("latitude").alias("observed_lat"), F.median("longitude").alias("observed_lon")
    )
    listed = stops.where("stop_id is not null").select("stop_id", "stop_lat", "stop_lon").distinct()
    offset = haversine_m(*map(F.col, ("stop_lat", "stop_lon", "observed_lat", "observed_lon")))
    return listed.join(seen, "stop_id", "left").fillna(0, ["fixes"]).select("*", offset.alias("offset_metres"))
