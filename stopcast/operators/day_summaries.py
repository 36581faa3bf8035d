"""Travel-time percentiles over any dates, from one small summary per link and service day.

A summary keeps the sorted travel times of a day as points with weights: all of them while they are few, else
every n-th. Summaries combine by putting their points together, so percentiles of a
week need no travel times, and their error stays the share of one day that a point stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.localtime import service_date
from stopcast.schema import LINK_KEY

#: Points kept of a day. A position found is off by less than twice its inverse, as a share of all values.
POINTS = 400
DAYS = 7
PERCENTS = {"p50": 50, "p90": 90, "p95": 95}


def summarize_days(links: DataFrame, points: int = POINTS) -> DataFrame:
    """``(link, start_date, samples, points)``; a point stands for ``weight`` travel times from ``value`` on down."""
    values = F.sort_array(F.collect_list("link_travel_time"))
    days = links.where(service_date(F.col("start_date")).isNotNull()).groupBy(*LINK_KEY, "start_date").agg(values.alias("sorted"))
    sized = days.withColumns({"samples": F.size("sorted").cast("long"), "step": F.ceil(F.size("sorted") / points).cast("int")})
    last = lambda at: F.least(at + F.col("step"), F.size("sorted"))
    kept = F.transform(
        F.sequence(F.lit(0), F.size("sorted") - 1, F.col("step")),
        lambda at: F.struct(F.get("sorted", last(at) - 1).alias("value"), (last(at) - at).cast("long").alias("weight")),
    )
    return sized.select(*LINK_KEY, "start_date", "samples", kept.alias("points"))


def rolling_percentiles(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Percentiles over the ``days`` calendar days that end with each summarised day of a link."""
    link = [*LINK_KEY, "date"]
    dated = summaries.withColumn("date", service_date(F.col("start_date")))
    ahead = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("date", n))
    spread = dated.withColumn("date", F.explode(ahead)).select(*link, "samples", "points")
    wanted = spread.join(dated.select(*link, "start_date"), link)
    totals = wanted.groupBy(*LINK_KEY, "start_date").agg(F.sum("samples").alias("samples"))
    points = wanted.select(*LINK_KEY, "start_date", F.inline("points"))
    rising = Window.partitionBy(*LINK_KEY, "start_date").orderBy("value")
    placed = points.withColumn("position", F.sum("weight").over(rising)).join(totals, [*LINK_KEY, "start_date"])
    # The value at position ceil(percent * samples / 100).
    at = lambda percent: F.min(F.when(100 * F.col("position") >= percent * F.col("samples"), F.col("value")))
    return placed.groupBy(*LINK_KEY, "start_date", "samples").agg(*[at(percent).alias(name) for name, percent in PERCENTS.items()])
