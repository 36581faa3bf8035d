"""Arrival estimates for running trips: where a trip was last seen plus the usual time of each step ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.operators.snapping import nearest_first
from stopcast.schema import LINK_KEY

WINDOW = "5 minutes"
POSITION = ["window_start", "trip_id"]


def elapsed_along_route(stops: DataFrame, links: DataFrame) -> DataFrame:
    """``(route_id, sequence, elapsed)``: usual seconds from each route's first listed stop to every other.

    A step between neighbouring sequences takes its link's mean hop time; where no trip was seen on
    the link, the mean over all links of the route, and failing that of all routes.
    """
    listed = stops.dropna(subset=["route_id", "sequence"]).select("route_id", "sequence").distinct()
    along = Window.partitionBy("route_id").orderBy("sequence")
    steps = listed.select("route_id", F.lag("sequence").over(along).alias("from_sequence"), F.col("sequence").alias("to_sequence"))
    time = F.avg("link_travel_time")
    by_link = links.groupBy(*LINK_KEY).agg(time.alias("link_mean"))
    by_route = links.groupBy("route_id").agg(time.alias("route_mean"))
    overall = links.agg(time.alias("mean"))
    hop = F.coalesce("link_mean", "route_mean", overall.scalar())
    timed = steps.join(by_link, LINK_KEY, "left").join(by_route, "route_id", "left").select(
        "route_id", F.col("to_sequence").alias("sequence"),
        F.when(F.col("from_sequence").isNull(), 0.0).otherwise(hop * (F.col("to_sequence") - F.col("from_sequence"))).alias("step"),
    )
    return timed.select("route_id", "sequence", F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("elapsed"))


def with_window(snapped: DataFrame) -> DataFrame:
    return snapped.withColumn("window_start", F.window("vehicle_timestamp", WINDOW)["start"])


def last_positions(snapped: DataFrame) -> DataFrame:
    """The snapped report with the greatest fix time of each trip and window.

    Reports of one fix time are told apart as in snapping, so taking the last positions of
    several sets and then the last of those equals taking them of all reports at once.
    """
    newest = Window.partitionBy(*POSITION).orderBy(F.desc("vehicle_timestamp"), *nearest_first(snapped, ("trip_id", "vehicle_timestamp")))
    return snapped.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def arrival_board(positions: DataFrame, elapsed: DataFrame) -> DataFrame:
    """When each trip reaches every stop ahead of it, as estimated in each window.

    A position at a stop without a sequence has nothing ahead of it.
    """
    seen = positions.select(*POSITION, "route_id", F.col("vehicle_timestamp").alias("last_report"), F.col("sequence").alias("at_sequence"))
    here = elapsed.select("route_id", F.col("sequence").alias("at_sequence"), F.col("elapsed").alias("so_far"))
    ahead = seen.join(here, ["route_id", "at_sequence"]).join(elapsed, "route_id").where("sequence > at_sequence")
    seconds = F.col("elapsed") - F.col("so_far")
    return ahead.select(
        *POSITION, "sequence", "route_id", "last_report", "at_sequence", seconds.alias("seconds_ahead"),
        F.timestamp_seconds(F.unix_seconds("last_report") + F.round(seconds)).alias("estimated_arrival"),
    )
