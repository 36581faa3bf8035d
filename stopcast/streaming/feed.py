"""The live report feed as a Structured Streaming source, and run helpers.

Reports land as Parquet files, in the report table's own folder or beside it. A first
stream cleans them and leaves out the ones that come too late: those whose fix time is
more than ``LATENESS`` older than the greatest fix time of any earlier row. That depends
on the order of the rows alone, not on how they are split into files or batches. The
jobs then stream the accepted reports, from which their watermark never drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopcast import storage
from stopcast.operators.standardize import standardize_pings
from stopcast.schema import CLEAN_PING_SCHEMA, PING_COLUMNS, RAW_PING_SCHEMA

LATENESS_HOURS = 4
LATENESS = f"{LATENESS_HOURS} hours"
EVENT_TIME = "vehicle_timestamp"
#: Rows of a file whose order is examined together.
BLOCK_ROWS = 100_000
_ALLOWED = LATENESS_HOURS * 3600 * 1_000_000


def report_stream(spark: SparkSession, folder: str, table: str = "vehicle_positions", max_files: int = 1000) -> DataFrame:
    """Raw reports as a stream of text rows, from files ``<folder>/<table>*.parquet`` or the part files in such folders.

    ``file`` and ``row`` say where each report stands; a batch takes up to ``max_files`` files.
    """
    return spark.readStream.schema(RAW_PING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(f"{folder}/{table}*.parquet").select(
        *PING_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )


def mark_late(reports: DataFrame, newest: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``late`` and ``fix_micros`` to reports in the order of ``file`` and ``row``.

    ``newest`` is the greatest fix time of all reports before these, in microseconds.
    Greatest times are taken per block of rows and carried forward over blocks and
    files. They settle all rows of a block, unless the block raises the greatest time and
    spans more than ``LATENESS``; only the rows of such blocks are put in order.
    """
    before = (Window.unboundedPreceding, -1)
    rows = reports.withColumns({"fix_micros": F.unix_micros(EVENT_TIME), "_block": F.floor(F.col("row") / block_rows)})
    blocks = rows.groupBy("file", "_block").agg(F.max("fix_micros").alias("_newest"), F.min("fix_micros").alias("_oldest"))
    # One row per block of a batch, so this window and the copy that every task gets stay small.
    carried = F.greatest(F.max("_newest").over(Window.orderBy("file", "_block").rowsBetween(*before)), F.lit(newest).cast("long"))
    raised = F.coalesce(F.col("_newest") > F.col("_carried"), F.lit(True))
    known = blocks.withColumn("_carried", carried).select(
        "file", "_block", "_carried", (raised & (F.col("_oldest") < F.col("_newest") - _ALLOWED)).alias("_unsettled")
    )
    placed = rows.join(F.broadcast(known), ["file", "_block"])
    late = lambda greatest: F.coalesce(F.col("fix_micros") < greatest - _ALLOWED, F.lit(False))
    earlier_rows = F.max("fix_micros").over(Window.partitionBy("file", "_block").orderBy("row").rowsBetween(*before))
    ordered = placed.where("_unsettled").withColumn("late", late(F.greatest(earlier_rows, "_carried")))
    settled = placed.where("_unsettled is not true").withColumn("late", late(F.col("_carried")))
    return ordered.unionByName(settled).select(*reports.columns, "fix_micros", "late")


def accept_reports(spark: SparkSession, folder: str, base: str) -> None:
    """Clean new reports and write those in time below ``base``, each batch in a folder of its own.

    ``<base>/batches`` keeps the number of late rows of every batch. A batch repeated
    after a stop replaces what it had written.
    """
    log = f"{base}/batches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        newest = None
        if storage.path_exists(own, log):
            newest = own.read.parquet(f"{log}/*").where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        seen = Observation()
        marked = mark_late(standardize_pings(batch).where(F.col(EVENT_TIME).isNotNull()), newest)
        counted = marked.observe(seen, F.count_if("late").alias("late_rows"), F.max("fix_micros").alias("newest"))
        counted.where("not late").select(*PING_COLUMNS).write.mode("overwrite").parquet(f"{base}/reports/{batch_id:08d}")
        entry = (batch_id, seen.get["late_rows"] or 0, max(filter(None, (newest, seen.get["newest"])), default=None))
        own.createDataFrame([entry], "batch_id bigint, late_rows bigint, newest bigint").write.mode("overwrite").parquet(f"{log}/{batch_id:08d}")

    run_until_caught_up(
        report_stream(spark, folder).writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{base}/reports-checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def accepted_reports(spark: SparkSession, base: str) -> DataFrame:
    """All reports accepted so far, as a table."""
    return spark.read.schema(CLEAN_PING_SCHEMA).parquet(f"{base}/reports/*")


def clean_report_stream(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Cleaned reports in time, as a stream with a watermark on the fix time."""
    accept_reports(spark, folder, base)
    return spark.readStream.schema(CLEAN_PING_SCHEMA).parquet(f"{base}/reports/*").withWatermark(EVENT_TIME, LATENESS)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, then stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the last batch (a Python datetime string), or None."""
    progress = query.lastProgress or {}
    recent = query.recentProgress or []
    for p in [progress, *reversed(recent)]:
        wm = (p or {}).get("eventTime", {}).get("watermark")
        if wm:
            return wm
    return None


def settled_watermark(spark: SparkSession, query: StreamingQuery, base: str):
    """The watermark the stream has reached, kept beside its checkpoint.

    A run that finds no new input reports no watermark; the last recorded one
    still holds then, since watermarks never move back.
    """
    path = f"{base}/watermark"
    wm = final_watermark(query)
    if wm is not None:
        spark.createDataFrame([(wm,)], "watermark string").write.mode("overwrite").parquet(path)
        return wm
    if storage.path_exists(spark, path):
        rows = spark.read.parquet(path).collect()
        return rows[0].watermark if rows else None
    return None
