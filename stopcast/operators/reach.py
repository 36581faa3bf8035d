"""How soon stops can be reached by bus and on foot, from the timetable.

Computed in rounds: the first finds what one ride reaches, the next what two do, and so on until no
stop is reached sooner. A round is a join, a window along each trip and an aggregation over all
service days at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopcast.operators.nearby import near_stops
from stopcast.operators.timetable import RUN, planned_time
from stopcast.storage import checkpointed

START_CLOCK = "08:00:00"
WALK_METRES = 300.0
PLACE = ["start_date", "stop_id"]


def main_hub(stops: DataFrame) -> Column:
    """The stop that most routes serve, the lowest id on a tie."""
    served = stops.dropna(subset=["stop_id"]).groupBy("stop_id").agg(F.count_distinct("route_id").alias("routes"))
    return served.orderBy(F.desc("routes"), "stop_id").limit(1).select("stop_id").scalar()


def walks(stops: DataFrame, metres: float = WALK_METRES) -> DataFrame:
    """``(from_stop, stop_id, walk)``: seconds on foot between stops at most ``metres`` apart, one for each metre."""
    listed = stops.select("stop_id", "stop_lat", "stop_lon").dropna().distinct()
    here = listed.select(F.col("stop_id").alias("from_stop"), F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude"))
    pairs = near_stops(here, listed, metres).where("from_stop <> stop_id")
    return pairs.groupBy("from_stop", "stop_id").agg(F.ceil(F.min("distance_to_stop")).alias("walk"))


def earliest_arrivals(timetable: DataFrame, stops: DataFrame, start_clock: str = START_CLOCK) -> DataFrame:
    """``(start_date, stop_id, arrival_time, rides)`` of every stop reached from the main hub, the hub included.

    A ride is boarded at a departure not before the passenger is there, and left at a later stop whose arrival is
    not before that departure. Never two walks follow each other. ``rides`` is the
    fewest with which the earliest arrival can be had.
    """
    clock = lambda name: F.unix_seconds(planned_time(F.col("start_date"), F.col(name)))
    rows = timetable.dropna(subset=[*RUN, "sequence", "stop_id"]).select(
        *RUN, "sequence", "stop_id", clock("arrival_time").alias("arrives"), clock("departure_time").alias("departs")
    )
    rows = checkpointed(rows.where("arrives is not null or departs is not null").distinct().repartition(*RUN))
    on_foot = checkpointed(walks(stops))
    start = F.unix_seconds(planned_time(F.col("start_date"), F.lit(start_clock)))
    days = timetable.select("start_date").distinct().withColumn("at", start).where("at is not null")
    # ``ridden`` is the earliest arrival by bus, from which one may walk on; ``at`` the earliest of any kind.
    hub = days.withColumn("stop_id", main_hub(stops)).dropna().select(*PLACE, "at", F.lit(0).alias("rides"), F.col("at").alias("ridden"))
    reached = checkpointed(_with_walks(hub, on_foot, 0))
    before = Window.partitionBy(*RUN).orderBy("sequence").rangeBetween(Window.unboundedPreceding, -1)
    ride = 0
    while True:
        ride += 1
        there = reached.select(*PLACE, "at")
        boarded = rows.join(there, PLACE, "left").withColumn("boards", F.when(F.col("at") <= F.col("departs"), F.col("departs")))
        left = boarded.withColumn("boarded", F.min("boards").over(before)).where("boarded <= arrives")
        arrived = left.groupBy(*PLACE).agg(F.min("arrives").alias("ridden")).select(*PLACE, F.lit(None).cast("long").alias("at"), F.lit(None).cast("int").alias("rides"), "ridden")
        following = checkpointed(_with_walks(reached.unionByName(arrived), on_foot, ride))
        if following.where(F.col("rides") == ride).isEmpty():
            break
        reached = following
    return reached.select(*PLACE, F.timestamp_seconds("at").alias("arrival_time"), "rides")


def _with_walks(arrivals: DataFrame, on_foot: DataFrame, ride: int) -> DataFrame:
    """One row per place, walks from where buses stop included; a place reached sooner than before took ``ride`` rides."""
    least = [F.min(name).alias(name) for name in ("at", "rides", "ridden")]
    by_bus = arrivals.groupBy(*PLACE).agg(*least).withColumn("sooner", F.col("ridden"))
    walked = by_bus.dropna(subset=["ridden"]).withColumnRenamed("stop_id", "from_stop").join(on_foot, "from_stop").select(
        *PLACE, *[F.lit(None).cast(kind).alias(name) for name, kind in (("at", "long"), ("rides", "int"), ("ridden", "long"))], (F.col("ridden") + F.col("walk")).alias("sooner")
    )
    every = by_bus.unionByName(walked).groupBy(*PLACE).agg(*least, F.min("sooner").alias("sooner"))
    better = F.col("at").isNull() | (F.col("sooner") < F.col("at"))
    return every.select(*PLACE, F.least("at", "sooner").alias("at"), F.when(better, F.lit(ride)).otherwise(F.col("rides")).alias("rides"), "ridden")
