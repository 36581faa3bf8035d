"""Windowed feed-health counts from the live report stream.

Windows are emitted once, when the watermark (newest fix minus the lateness
allowance) passes their end. When the available input is exhausted, windows
still open are finalised from the same input by ``close_open_windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators.diagnostics import report_lag_seconds
from stopcast.schema import PING_COLUMNS
from stopcast.streaming.feed import EVENT_TIME, accepted_reports, clean_report_stream, run_until_caught_up, settled_watermark


def _health(df: DataFrame) -> DataFrame:
    w = F.window(EVENT_TIME, "5 minutes")
    return df.groupBy("route_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.size(F.collect_set("vehicle_id")).cast("bigint").alias("vehicles"),
        F.size(F.collect_set("trip_id")).cast("bigint").alias("trips"),
    ).select("route_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("_end"),
             "reports", "vehicles", "trips")


def _late(df: DataFrame) -> DataFrame:
    w = F.window(EVENT_TIME, "1 hour")
    lag = report_lag_seconds()
    return df.withColumn("_lag", lag).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("_lag") > 600).alias("late_reports"),
        F.max("_lag").alias("max_lag"),
    ).select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("_end"),
             "reports", "late_reports", "max_lag")


def _run_windowed(spark: SparkSession, folder: str, name: str, build, keep_row) -> DataFrame:
    base = storage.dataset_location(spark, folder, "streams", name)
    stream = clean_report_stream(spark, folder, base).where(keep_row).dropDuplicates(PING_COLUMNS)
    query = (
        build(stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/table")
    )
    run_until_caught_up(query)
    emitted = spark.read.parquet(f"{base}/table")
    return close_open_windows(accepted_reports(spark, base), emitted, build, keep_row, settled_watermark(spark, query, base))


def close_open_windows(accepted: DataFrame, emitted: DataFrame, build, keep_row, watermark) -> DataFrame:
    """Emitted windows plus those the end of input left open (end after the watermark).

    The open windows are computed in batch from reports newer than the
    watermark minus one window, so only the tail of the input is re-read.
    """
    clean = accepted.where(keep_row)
    if watermark is None:
        tail = build(clean.dropDuplicates(PING_COLUMNS))
        return tail.drop("_end")
    wm = F.to_timestamp(F.lit(watermark))
    recent = clean.where(F.col(EVENT_TIME) >= wm - F.expr("INTERVAL 1 HOUR")).dropDuplicates(PING_COLUMNS)
    tail = build(recent).where(F.col("_end") > wm)
    return emitted.drop("_end").unionByName(tail.drop("_end"))


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute reports, vehicles and trips per route (copies counted once)."""
    return _run_windowed(spark, folder, "feed_health", _health, F.col("route_id").isNotNull())


def stream_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of fix time: reports, reports polled more than 10 minutes late, max lag."""
    return _run_windowed(spark, folder, "late_reports", _late, F.lit(True))
