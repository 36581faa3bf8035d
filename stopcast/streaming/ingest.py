"""Continuous ingest of report files into the clean report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.schema import CLEAN_PING_SCHEMA, PING_COLUMNS
from stopcast.streaming.feed import clean_report_stream, run_until_caught_up


def stream_ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, drop rows without trip or fix time, drop copies and rows too late
    to use, and append to the clean table.

    Copies are removed by streaming dedup on all columns; the key includes the
    event time, so dedup state is evicted once the watermark passes. The file
    sink and checkpoint make each batch land exactly once: a restart neither
    loses nor repeats rows. The number of rows dropped as late is kept for every batch,
    in the folder ``batches`` beside the table.
    """
    base = storage.dataset_location(spark, folder, "streams", "ping_ingest")
    clean = clean_report_stream(spark, folder, base).where(F.col("trip_id").isNotNull())
    deduped = clean.dropDuplicates(PING_COLUMNS)
    query = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/table")
    )
    run_until_caught_up(query)
    return spark.read.schema(CLEAN_PING_SCHEMA).parquet(f"{base}/table").select(*PING_COLUMNS)
