"""What buses that do not say so are running: the timetable run behind a journey, the route behind a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.operators.nearby import near_stops
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.timetable import RUN, planned_stops
from stopcast.operators.trips import ARRIVAL_RADIUS_M

VEHICLE = ["vehicle_id", "route_id"]
JOURNEY = [*VEHICLE, "first_report"]
#: A longer silence of a vehicle ends its journey.
JOURNEY_GAP_SECONDS = 30 * 60
#: Mean distance in time up to which a timetable run explains a journey.
MOST_ERROR_SECONDS = 1800


def journeys(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Reports near a stop of their route, by vehicle and route alone, with the ``first_report`` of their journey."""
    # Of reports at one time, id, time of polling and run decide which counts; columns behind them change nothing here.
    deciding = ("id", "system_time", *RUN, *VEHICLE, "vehicle_timestamp", "latitude", "longitude")
    slim = pings.select(*[c for c in pings.columns if c in deciding])
    snapped = snap_to_stops(slim, stops, trip_keys=tuple(VEHICLE), max_distance_m=ARRIVAL_RADIUS_M).where("sequence is not null")
    in_time = Window.partitionBy(*VEHICLE).orderBy("vehicle_timestamp")
    silence = F.unix_seconds("vehicle_timestamp") - F.lag(F.unix_seconds("vehicle_timestamp")).over(in_time)
    starts = F.when(F.coalesce(silence > JOURNEY_GAP_SECONDS, F.lit(True)), F.col("vehicle_timestamp"))
    return snapped.withColumn("_starts", starts).withColumn("first_report", F.max("_starts").over(in_time)).select(
        *JOURNEY, "vehicle_timestamp", "sequence", *RUN
    )


def assign_trips(reports: DataFrame, timetable: DataFrame) -> DataFrame:
    """The timetable run that fits each journey best, with the mean distance in seconds between its times and the reports.

    A run that fits has at least one planned time within the allowed error of a report, so
    only runs that share such a time slot at a stop are held against a journey. The planned times are
    joined by merging sorted rows, as they are far larger in memory than their compressed files suggest.
    """
    planned = planned_stops(timetable.where("route_id is not null"), ("route_id",)).select(
        "route_id", *RUN, "sequence", F.unix_seconds("scheduled_time").alias("planned")
    )
    at_stop = reports.groupBy(*JOURNEY, "sequence").agg(F.collect_list(F.unix_seconds("vehicle_timestamp")).alias("times"))
    slot = lambda seconds: F.floor(seconds / MOST_ERROR_SECONDS)
    near = F.array_distinct(F.flatten(F.transform("times", lambda t: F.array(slot(t) - 1, slot(t), slot(t) + 1))))
    slots = at_stop.select(*JOURNEY, "sequence", F.explode(near).alias("slot"))
    candidates = slots.join(planned.withColumn("slot", slot(F.col("planned"))).hint("merge"), ["route_id", "sequence", "slot"]).select(*JOURNEY, *RUN).distinct()
    apart = F.aggregate("times", F.lit(0).cast("long"), lambda total, t: total + F.abs(t - F.col("planned")))
    errors = (
        candidates.join(planned.hint("merge"), ["route_id", *RUN]).join(at_stop, [*JOURNEY, "sequence"])
        .groupBy(*JOURNEY, *RUN).agg((F.sum(apart) / F.sum(F.size("times"))).alias("error_seconds"))
    )
    best = errors.where(F.col("error_seconds") <= MOST_ERROR_SECONDS).groupBy(*JOURNEY).agg(F.min(F.struct("error_seconds", "start_date", "trip_id")).alias("run"))
    spans = reports.groupBy(*JOURNEY).agg(F.max("vehicle_timestamp").alias("last_report"), F.count("*").alias("reports"))
    return spans.join(best, JOURNEY, "left").select(*JOURNEY, "last_report", "reports", "run.trip_id", "run.start_date", "run.error_seconds")


def assignment_share(reports: DataFrame, assigned: DataFrame) -> DataFrame:
    """How many journeys report a trip themselves, and for what share of them that trip was found.

    A journey's reported trip is the one that most of its reports name.
    """
    named = reports.dropna(subset=RUN).groupBy(*JOURNEY, *RUN).count()
    own = named.groupBy(*JOURNEY).agg(F.max(F.struct("count", "trip_id", "start_date")).alias("own"))
    right = (F.col("trip_id") == F.col("own.trip_id")) & (F.col("start_date") == F.col("own.start_date"))
    return own.join(assigned, JOURNEY).agg(F.count("*").alias("journeys"), F.avg(F.coalesce(right, F.lit(False)).cast("int")).alias("found_share"))


def unlisted_run_fixes(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct positions of the runs of which no report names a route with stops."""
    listed = stops.select("route_id").dropna().distinct().withColumn("listed", F.lit(True))
    own = pings.dropna(subset=RUN)
    routes = own.select(*RUN, "route_id").distinct().join(listed, "route_id", "left")
    lost = routes.groupBy(*RUN).agg(F.count("listed").alias("listed")).where("listed = 0").select(*RUN)
    fix = ["vehicle_timestamp", "latitude", "longitude"]
    return own.select(*RUN, *fix).dropna().where("not (latitude = 0 and longitude = 0)").join(lost, RUN, "left_semi").distinct()


def likely_routes(fixes: DataFrame, stops: DataFrame, radius_m: float = ARRIVAL_RADIUS_M) -> DataFrame:
    """Every route that each run came near, ranked by at how many of its fixes; equal routes share a rank."""
    near = near_stops(fixes, stops.dropna(subset=["route_id"]), radius_m).select(*fixes.columns, "route_id").distinct()
    counted = near.groupBy(*RUN, "route_id").agg(F.count("*").alias("near_fixes"))
    totals = fixes.groupBy(*RUN).agg(F.count("*").alias("fixes"))
    rank = F.rank().over(Window.partitionBy(*RUN).orderBy(F.desc("near_fixes"))).cast("long")
    return counted.join(totals, RUN).select(*RUN, "route_id", "fixes", "near_fixes", rank.alias("match_rank"))
