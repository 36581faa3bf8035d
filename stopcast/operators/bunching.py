"""Buses of one route that run close behind each other over several stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSE_SECONDS = 120
LEAST_STOPS = 3


def bunches(arrivals: DataFrame, close_seconds: int = CLOSE_SECONDS, least_stops: int = LEAST_STOPS) -> DataFrame:
    """One row per unbroken series of at least ``least_stops`` stops that two runs of a route reach within ``close_seconds``.

    ``arrivals`` has one row per run ``(trip_id, start_date)`` and sequence. Runs that are ever close are
    found through time slots as long as the allowed gap: only arrivals of the same or a
    neighbouring slot are compared. All stops that such a pair shares then
    show where a series breaks. The run that reaches the first stop first leads.
    """
    timed = arrivals.dropna(subset=["route_id", "sequence"]).select(
        "route_id", "sequence", F.struct("start_date", "trip_id").alias("run"), "arrival_time", F.unix_micros("arrival_time").alias("at")
    )
    width = close_seconds * 1_000_000
    slot = F.floor(F.col("at") / max(width, 1))
    one = timed.select("route_id", "sequence", slot.alias("slot"), F.col("run").alias("a"), F.col("at").alias("a_at"))
    other = timed.select("route_id", "sequence", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"), F.col("run").alias("b"), F.col("at").alias("b_at"))
    close = one.join(other, ["route_id", "sequence", "slot"]).where((F.col("a") < F.col("b")) & (F.abs(F.col("a_at") - F.col("b_at")) <= width))
    pair = ["route_id", "a", "b"]
    pairs = close.groupBy(*pair).count().where(F.col("count") >= least_stops).select(*pair)

    side = lambda name: timed.select("route_id", F.col("run").alias(name), "sequence", F.col("at").alias(f"{name}_at"), F.col("arrival_time").alias(f"{name}_time"))
    meetings = pairs.join(side("a"), ["route_id", "a"]).join(side("b"), ["route_id", "b", "sequence"]).withColumn("gap", F.abs(F.col("a_at") - F.col("b_at")))
    in_order = Window.partitionBy(*pair).orderBy("sequence")
    series = meetings.withColumn("breaks", F.count_if(F.col("gap") > width).over(in_order)).where(F.col("gap") <= width)
    first = F.min_by(F.struct("a_at", "b_at", "a_time", "b_time"), "sequence")
    found = series.groupBy(*pair, "breaks").agg(
        F.min("sequence").alias("from_sequence"), F.max("sequence").alias("to_sequence"), F.count("*").alias("stops"),
        first.alias("first"), (F.avg("gap") / 1_000_000).alias("mean_gap_seconds"),
    ).where(F.col("stops") >= least_stops)
    # Of two that arrive together, the run of the earlier day and lower trip leads, which is ``a``.
    leads = F.col("first.a_at") <= F.col("first.b_at")
    lead, follow = F.when(leads, F.col("a")).otherwise(F.col("b")), F.when(leads, F.col("b")).otherwise(F.col("a"))
    return found.select(
        "route_id", lead["trip_id"].alias("lead_trip_id"), lead["start_date"].alias("lead_start_date"),
        follow["trip_id"].alias("follow_trip_id"), follow["start_date"].alias("follow_start_date"),
        "from_sequence", "to_sequence", "stops", F.least("first.a_time", "first.b_time").alias("start_time"), "mean_gap_seconds",
    )
