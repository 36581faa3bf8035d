"""A timetable with the travel times that buses really need.

The timetable is joined with its own parts by merging sorted rows: as a compressed file it looks small
enough to be sent whole to every task, which it is not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.localtime import local_hour
from stopcast.operators.timetable import RUN, planned_stops, planned_time
from stopcast.schema import LINK_KEY

TRIP = [*RUN, "route_id"]


def usual_times(links: DataFrame, keys: list[str], name: str) -> DataFrame:
    return links.groupBy(*keys).agg(F.median("link_travel_time").alias(name))


def revise_timetable(timetable: DataFrame, links: DataFrame) -> DataFrame:
    """Planned and proposed seconds from the start of each planned trip to each of its stops.

    A trip starts at its first stop with a planned time. Each step then takes the median hop time of the
    link at the hour of the start, as often as sequences lie between its stops. Where no bus was seen on the link at that
    hour, the median over all hours stands in, then that of the route, then that of all links.
    """
    listed = timetable.dropna(subset=[*TRIP, "sequence"])
    stops = listed.select(*TRIP, "sequence").distinct().join(planned_stops(listed, ("route_id",)).hint("merge"), [*TRIP, "sequence"], "left")
    starts = stops.dropna(subset=["scheduled_time"]).groupBy(*TRIP).agg(
        F.min_by("scheduled_time", "sequence").alias("start"), F.min("sequence").alias("first_sequence")
    )
    along = Window.partitionBy(*TRIP).orderBy("sequence")
    steps = stops.join(starts.hint("merge"), TRIP).where("sequence >= first_sequence").select(
        *TRIP, "start", "scheduled_time", local_hour(F.col("start")).alias("hour"),
        F.lag("sequence").over(along).alias("from_sequence"), F.col("sequence").alias("to_sequence"),
    )
    timed = links.withColumn("hour", local_hour(F.col("arrival_time")))
    overall = links.agg(F.median("link_travel_time").alias("overall"))
    known = (
        steps.join(usual_times(timed, [*LINK_KEY, "hour"], "at_hour"), [*LINK_KEY, "hour"], "left")
        .join(usual_times(timed, LINK_KEY, "any_hour"), LINK_KEY, "left")
        .join(usual_times(timed, ["route_id"], "on_route"), "route_id", "left")
    )
    hop = F.coalesce("at_hour", "any_hour", "on_route", overall.scalar())
    step = F.when(F.col("from_sequence").isNull(), 0.0).otherwise(hop * (F.col("to_sequence") - F.col("from_sequence")))
    so_far = Window.partitionBy(*TRIP).orderBy("to_sequence").rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumn("step", step).select(
        *TRIP, F.col("to_sequence").alias("sequence"), "start",
        (F.unix_seconds("scheduled_time") - F.unix_seconds("start")).alias("planned_seconds"), F.sum("step").over(so_far).alias("proposed_seconds"),
    )


def as_timetable(revised: DataFrame, timetable: DataFrame) -> DataFrame:
    """The proposal in the columns of the timetable, every time rounded to a whole minute."""
    minutes = F.round((F.unix_seconds("start") + F.col("proposed_seconds") - F.unix_seconds(planned_time(F.col("start_date"), F.lit("00:00:00")))) / 60).cast("long")
    clock = F.format_string("%02d:%02d:00", F.floor(minutes / 60), minutes % 60)
    stop = timetable.groupBy(*TRIP, "sequence").agg(F.min("stop_id").alias("stop_id"))
    return revised.join(stop.hint("merge"), [*TRIP, "sequence"], "left").select(*TRIP, "sequence", "stop_id", clock.alias("arrival_time"), clock.alias("departure_time"))
