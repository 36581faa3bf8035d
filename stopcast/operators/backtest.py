"""Backtest of arrival estimates: each day's rides estimated from earlier days only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.schema import LINK_KEY

_BEFORE = (Window.unboundedPreceding, -1)


def earlier_link_means(links: DataFrame) -> DataFrame:
    """``known_mean`` per link and service day: the mean hop time of all days before it, NULL on the first."""
    days = links.groupBy(*LINK_KEY, "start_date").agg(F.sum("link_travel_time").alias("total"), F.count("*").alias("count"))
    earlier = Window.partitionBy(*LINK_KEY).orderBy("start_date").rowsBetween(*_BEFORE)
    return days.select(*LINK_KEY, "start_date", (F.sum("total").over(earlier) / F.sum("count").over(earlier)).alias("known_mean"))


def ride_errors(links: DataFrame, means: DataFrame) -> DataFrame:
    """Errors of the estimated ride times in seconds, by the number of stops ahead.

    A ride is any stretch of links of one run without a break; it has an estimate if each
    of its links has a mean. Running sums give every ride's times, and a run has no more
    links than its route has stops.
    """
    run = ["trip_id", "start_date"]
    in_order = Window.partitionBy(*run).orderBy("from_sequence")
    gap = F.col("sequence_gap")
    timed = links.join(means, [*LINK_KEY, "start_date"]).select(
        *run, "from_sequence", "to_sequence", (F.col("link_travel_time") * gap).alias("actual"), (F.col("known_mean") * gap).alias("estimate"),
        F.coalesce(F.lag("to_sequence").over(in_order) != F.col("from_sequence"), F.lit(True)).cast("int").alias("breaks"),
    )
    stretches = timed.withColumn("stretch", F.sum("breaks").over(in_order))
    so_far = Window.partitionBy(*run, "stretch").orderBy("from_sequence").rowsBetween(Window.unboundedPreceding, 0)
    sums = {"actual": F.sum("actual"), "estimate": F.sum(F.coalesce("estimate", F.lit(0.0))), "unknown": F.count_if(F.col("estimate").isNull())}
    summed = stretches.select(
        *run, "stretch", "from_sequence", "to_sequence", *[total.over(so_far).alias(f"{name}_to") for name, total in sums.items()],
        F.col("actual"), F.coalesce("estimate", F.lit(0.0)).alias("estimate"), F.col("estimate").isNull().cast("int").alias("unknown"),
    )
    start = F.struct("from_sequence", *[(F.col(f"{name}_to") - F.col(name)).alias(name) for name in sums])
    rides = summed.withColumn("start", start).withColumn("starts", F.collect_list("start").over(so_far)).withColumn("start", F.explode("starts"))
    length = lambda name: F.col(f"{name}_to") - F.col(f"start.{name}")
    error = F.when(length("unknown") == 0, length("estimate") - length("actual"))
    return rides.select((F.col("to_sequence") - F.col("start.from_sequence")).alias("stops_ahead"), error.alias("error")).groupBy("stops_ahead").agg(
        F.count("*").alias("rides"), F.count("error").alias("estimated_rides"), F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )
