"""The live arrival board: estimates by hand, and corrections by late reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_close
from stopcast import storage
from stopcast.operators.board import arrival_board, elapsed_along_route, last_positions, with_window
from stopcast.operators.snapping import snap_to_stops
from stopcast.plans.inputs import clean_pings, clean_stops
from stopcast.plans.punctuality import run_links
from stopcast.streaming.board import BOARD_COLUMNS, stream_arrival_board


def test_estimates_by_hand(spark):
    # Made-up hop times. Route 1 lists 1, 2, 4 and 5; nobody was seen on 2 to 4. Route 2 has no links at all.
    stops = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 4), (1, 5), (1, None), (2, 7), (2, 8), (None, 1)], "route_id int, sequence int")
    links = spark.createDataFrame([(1, 1, 2, 50.0), (1, 1, 2, 70.0), (1, 4, 5, 30.0), (3, 1, 2, 90.0)], "route_id int, from_sequence int, to_sequence int, link_travel_time double")
    elapsed = elapsed_along_route(stops, links)
    assert sorted(map(tuple, elapsed.collect())) == [(1, 1, 0.0), (1, 2, 60.0), (1, 4, 160.0), (1, 5, 190.0), (2, 7, 0.0), (2, 8, 60.0)]
    seen = spark.createDataFrame([(0, 10, 1, 100, 2), (0, 11, 1, 100, None), (0, 12, 2, 7, 7), (0, 13, 1, 5, 5)], "w long, trip_id int, route_id int, t long, sequence int").select(
        F.timestamp_seconds("w").alias("window_start"), "trip_id", "route_id", F.timestamp_seconds("t").alias("vehicle_timestamp"), "sequence")
    board = arrival_board(seen, elapsed).select("trip_id", "sequence", "seconds_ahead", F.unix_seconds("estimated_arrival"))
    assert sorted(map(tuple, board.collect())) == [(10, 4, 100.0, 200), (10, 5, 130.0, 230), (12, 8, 60.0, 67)]


def test_late_reports_correct_the_board(spark, sf_small, scratch_dir):
    """Files come one by one with the reports of all times mixed, some only for a second run."""
    spark.read.parquet(f"{sf_small}/route_stops.parquet").write.parquet(f"{scratch_dir}/route_stops.parquet")
    reports = spark.read.parquet(f"{sf_small}/vehicle_positions.parquet").withColumn("part", F.crc32("vehicle_timestamp") % 4)

    def deliver(*parts: int) -> None:
        for part in parts:
            reports.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "vehicle_positions.parquet"))

    def expected() -> list:
        stops = clean_stops(spark, scratch_dir)
        positions = last_positions(with_window(snap_to_stops(clean_pings(spark, scratch_dir), stops)))
        return sorted(arrival_board(positions, elapsed_along_route(stops, run_links(spark, scratch_dir))).select(*BOARD_COLUMNS).collect())

    deliver(0, 1)
    first = sorted(stream_arrival_board(spark, scratch_dir, max_files_per_batch=1).collect())
    assert rows_close(first, expected())
    deliver(2, 3)
    second = sorted(stream_arrival_board(spark, scratch_dir, max_files_per_batch=1).collect())
    assert rows_close(second, expected())
    keys = [(r.window_start, r.trip_id, r.sequence) for r in second]
    last = {(r.window_start, r.trip_id): r.last_report for r in first}
    assert len(keys) == len(set(keys)) and any(last.get((r.window_start, r.trip_id), r.last_report) < r.last_report for r in second)
    # Nothing new, nothing changed; and a batch that comes again repeats nothing.
    assert sorted(stream_arrival_board(spark, scratch_dir).collect()) == second
    base = storage.dataset_location(spark, scratch_dir, "streams", "arrival_board")
    os.rename(f"{base.removeprefix('file:')}/checkpoint", f"{base.removeprefix('file:')}/old-checkpoint")
    assert sorted(stream_arrival_board(spark, scratch_dir).collect()) == second
