"""Reports too late to use, judged by the order of the rows alone."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.plans.inputs import clean_pings
from stopcast.streaming import health, ingest
from stopcast.streaming.feed import mark_late


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_greatest_time_is_carried_over_blocks_and_files(spark, block_rows):
    # Made-up fix times in hours: file, row, time, and whether it is over 4 hours behind an earlier one.
    rows = [("a", 0, 10, False), ("a", 1, 5, True), ("a", 2, 6, False), ("a", 3, 12, False), ("a", 4, 7, True),
            ("b", 0, 8, False), ("b", 1, 7, True), ("b", 2, 20, False), ("c", 0, 15, True), ("c", 1, 16, False)]
    reports = spark.createDataFrame(rows, "file string, row long, hour int, expected boolean").withColumn(
        "vehicle_timestamp", F.timestamp_seconds(F.col("hour") * 3600))
    got = mark_late(reports, block_rows=block_rows)
    assert got.count() == len(rows) and got.where("late <> expected").count() == 0
    assert mark_late(reports, newest=30 * 3_600_000_000, block_rows=block_rows).where("not late").count() == 0


def test_rows_without_fix_time_and_old_files_are_judged_by_row_order(spark):
    hour, rows = 3_600_000_000, [("a", 0, None), ("a", 1, 10), ("b", 0, 2), ("b", 1, None), ("b", 2, 9), ("b", 2, 9), ("c", 0, None)]
    reports = spark.createDataFrame(rows, "file string, row long, hour int").withColumn("vehicle_timestamp", F.timestamp_seconds(F.col("hour") * 3600))
    for block_rows in (1, 1000):
        got = mark_late(reports, block_rows=block_rows)
        assert sorted((r["file"], r["row"]) for r in got.where("late").collect()) == [("b", 0)]
        assert got.count() == len(rows)
        assert mark_late(reports, newest=14 * hour, block_rows=block_rows).where("late").count() == 3


def test_reports_are_not_shuffled_to_meet_the_greatest_time_before_them(spark):
    reports = spark.createDataFrame([], "file string, row long, vehicle_timestamp timestamp, label string")
    plan = mark_late(reports)._jdf.queryExecution().executedPlan().toString()
    # Only blocks whose rows must be put in order are brought together.
    assert "SortMergeJoin" not in plan and plan.count("Window [max(fix_micros") == 1


def test_streams_drop_late_rows(spark, odd_dir):
    path = f"{odd_dir}/vehicle_positions.parquet"
    greatest, kept, late = None, set(), 0
    for raw in pq.read_table(path, columns=["vehicle_timestamp"]).column(0).to_pylist():
        text = (raw or "").replace('"', "").strip(" ")
        if not text.lstrip("-").isdigit() or not -62135596800 <= int(text) <= 253402300799:
            continue
        fix = int(text)
        if greatest is not None and fix < greatest - 4 * 3600:
            late += 1
            continue
        greatest = fix if greatest is None else max(greatest, fix)
        kept.add(fix)
    streamed = ingest.stream_ping_ingest(spark, odd_dir)
    found = {r[0] for r in streamed.select(F.unix_seconds("vehicle_timestamp")).distinct().collect()}
    assert found <= kept and streamed.count() == streamed.distinct().count()
    log = storage.dataset_location(spark, odd_dir, "streams", "ping_ingest", "batches")
    assert spark.read.parquet(f"{log}/*").agg(F.sum("late_rows")).first()[0] == late > 0
    assert streamed.count() < clean_pings(spark, odd_dir).distinct().count()
    hours = {r[0] for r in health.stream_late_reports(spark, odd_dir).select(F.unix_seconds("hour_start")).collect()}
    assert hours == {fix // 3600 * 3600 for fix in kept}
