"""Live arrival board, corrected as reports come in.

The stream keeps the last position of every trip in each five-minute window. A report that
arrives late replaces its window's position if it is newer, and the window's estimates with
it. Both tables are partitioned by hour, and a batch rewrites only the hours that its
reports belong to. Merging a batch again changes nothing, so a batch that is repeated after a
stop neither loses nor doubles anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators.board import arrival_board, elapsed_along_route, last_positions, with_window
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.standardize import standardize_pings
from stopcast.plans.inputs import PINGS, STOPS, clean_stops
from stopcast.plans.punctuality import run_links
from stopcast.schema import CLEAN_PING_SCHEMA, PING_COLUMNS
from stopcast.sources.readers import table_path
from stopcast.streaming.feed import report_stream, run_until_caught_up

BOARD_COLUMNS = ["window_start", "trip_id", "sequence", "route_id", "last_report", "at_sequence", "seconds_ahead", "estimated_arrival"]
#: Partition column: hours since the epoch of the window's start.
HOUR = "window_hour"


def _by_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(HOUR, F.floor(F.unix_seconds("window_start") / 3600))


def merge_positions(reports: DataFrame, stops: DataFrame, elapsed: DataFrame, base: str, staged: str) -> None:
    """Bring the positions and the board below ``base`` up to date with cleaned ``reports``.

    The positions are replaced last: a run that stops before that does the same again.
    """
    spark = reports.sparkSession
    found = _by_hour(last_positions(with_window(snap_to_stops(reports, stops))))
    storage.write_table(found, f"{staged}/found")
    found = spark.read.schema(found.schema).parquet(f"{staged}/found")
    hours = found.select(HOUR).distinct()
    if not hours.isEmpty():
        known = f"{base}/positions"
        if storage.path_exists(spark, known):
            before = spark.read.schema(found.schema).parquet(known).join(hours, HOUR, "left_semi")
            merged = last_positions(before.select(*found.columns).unionByName(found))
        else:
            merged = found
        storage.write_table(merged, f"{staged}/merged")
        merged = spark.read.schema(found.schema).parquet(f"{staged}/merged")
        for name, content in (("board", _by_hour(arrival_board(merged, elapsed))), ("positions", merged)):
            if storage.path_exists(spark, f"{base}/{name}"):
                storage.replace_partitions(f"{base}/{name}", hours, content, HOUR)
            else:
                storage.write_table(content, f"{base}/{name}", [HOUR])
    storage.remove_own(spark, staged)


def prepare_link_times(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Usual times along each route, made anew when the input has changed; estimates made with older ones are then renewed."""
    version = storage.input_version(spark, table_path(folder, PINGS), table_path(folder, STOPS))
    path = f"{base}/link_times/{version}"
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        elapsed = storage.checkpointed(elapsed_along_route(clean_stops(spark, folder), storage.checkpointed(run_links(spark, folder))))
        if storage.path_exists(spark, f"{base}/positions"):
            storage.write_table(_by_hour(arrival_board(spark.read.parquet(f"{base}/positions"), elapsed)), f"{base}/board", [HOUR])
        storage.write_table(elapsed, path)
    return spark.read.parquet(path)


def stream_arrival_board(spark: SparkSession, folder: str, max_files_per_batch: int = 1000) -> DataFrame:
    """When each running trip reaches its remaining stops, estimated every five minutes from all reports so far."""
    base = storage.dataset_location(spark, folder, "streams", "arrival_board")
    elapsed = prepare_link_times(spark, folder, base)
    stops = clean_stops(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_positions(standardize_pings(batch.select(*PING_COLUMNS)), stops, elapsed, base, f"{base}/staging/{uuid.uuid4().hex}")

    run_until_caught_up(
        report_stream(spark, folder, max_files=max_files_per_batch).writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if not storage.path_exists(spark, f"{base}/board"):
        nothing = spark.createDataFrame([], CLEAN_PING_SCHEMA)
        return arrival_board(last_positions(with_window(snap_to_stops(nothing, stops))), elapsed).select(*BOARD_COLUMNS)
    return spark.read.parquet(f"{base}/board").select(*BOARD_COLUMNS)
