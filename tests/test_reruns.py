"""Jobs run again on changed input, and tables stored as a folder of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_close
from stopcast import storage
from stopcast.operators.standardize import standardize_pings
from stopcast.operators.trips import link_reliability, stop_headways
from stopcast.plans import core, jobs, modeling
from stopcast.plans.inputs import clean_pings
from stopcast.schema import CLEAN_PING_SCHEMA
from stopcast.sources import discovery
from stopcast.streaming import health, ingest, sessions


@pytest.fixture()
def feed(spark, sf_small, scratch_dir):
    """A copy of the feed whose report table is a folder of part files; call it to change the reports."""

    def write(keep: str) -> str:
        for table in ("vehicle_positions", "route_stops", "position_updates"):
            rows = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
            rows = rows.where(keep) if table == "vehicle_positions" else rows
            # In polling order, as the feed delivers them.
            rows = rows.orderBy("system_time") if "id" in rows.columns else rows.repartition(3)
            rows.write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{table}.parquet"))
        return scratch_dir

    return write


def test_streams_and_discovery_read_part_files(spark, sf_small, feed):
    folder = feed("true")
    assert discovery.incremental_file_discovery(spark, folder).count() == clean_pings(spark, folder).count()
    assert discovery.incremental_file_discovery(spark, folder).count() == 0
    assert sorted(ingest.stream_ping_ingest(spark, folder).collect()) == sorted(ingest.stream_ping_ingest(spark, sf_small).collect())
    assert sorted(health.stream_feed_health(spark, folder).collect()) == sorted(health.stream_feed_health(spark, sf_small).collect())
    assert sorted(health.stream_late_reports(spark, folder).collect()) == sorted(health.stream_late_reports(spark, sf_small).collect())


def test_rerun_after_rows_were_removed(spark, feed):
    jobs.arrivals_job(spark, feed("true"))
    jobs.ping_ingest_job(spark, feed("true"))
    full = jobs.link_history_incremental(spark, feed("true")).count()
    folder = feed("crc32(trip_id) % 3 = 0")
    assert jobs.arrivals_job(spark, folder).count() == core.extract_arrivals(spark, folder).join(
        jobs.arrivals_job(spark, folder), ["trip_id", "sequence"], "left_semi").count()
    days = {r.start_date for r in jobs.ping_ingest_job(spark, folder).select("start_date").distinct().collect()}
    assert days <= {r.start_date for r in clean_pings(spark, folder).select("start_date").distinct().collect()}
    fewer = jobs.link_history_incremental(spark, folder)
    expected = core.link_history(spark, folder)
    assert fewer.count() == expected.count() < full
    assert fewer.agg(F.sum("sample_count")).first() == expected.agg(F.sum("sample_count")).first()
    # Late reports for days already summarised count as well.
    assert jobs.link_history_incremental(spark, feed("true")).count() == full


def test_correction_moves_a_report_to_another_day(spark, feed):
    folder = feed("true")
    before = jobs.position_updates_merge(spark, folder)
    moved = before.where("start_date is not null").orderBy("id").first()
    # A made-up delivery: one report corrected to a service day of its own.
    correction = spark.createDataFrame([moved], before.schema).withColumns(
        {"start_date": F.lit(20300101), "system_time": F.lit("2030-01-01 00:00:00"), "vehicle_timestamp": F.unix_seconds("vehicle_timestamp")})
    correction.select([F.col(c).cast("string") for c in correction.columns]).write.mode("overwrite").parquet(f"{folder}/position_updates.parquet")
    count = before.count()
    after = jobs.position_updates_merge(spark, folder)
    assert after.count() == count
    assert [r.start_date for r in after.where(F.col("id") == moved.id).collect()] == [20300101]


def test_new_report_files_keep_earlier_deliveries(spark, sf_small, feed):
    """A correction merged before stays when the feed grows and the delivery is no longer there."""
    folder = feed("crc32(id) % 2 = 0")
    first = jobs.position_updates_merge(spark, folder)
    merged = {r.id for r in clean_pings(spark, folder, "position_updates").select("id").collect()}
    assert merged <= {r.id for r in first.select("id").collect()}
    columns = spark.read.parquet(f"{folder}/position_updates.parquet")
    columns.limit(0).write.mode("overwrite").parquet(f"{folder}/position_updates.parquet")
    more = spark.read.parquet(f"{sf_small}/vehicle_positions.parquet").where("crc32(id) % 2 = 1")
    more.write.mode("append").parquet(f"{folder}/vehicle_positions.parquet")
    # What the old deliveries and all report files give together.
    assert sorted(jobs.position_updates_merge(spark, folder).collect(), key=repr) == sorted(jobs.position_updates_merge(spark, sf_small).collect(), key=repr)


def test_link_history_computes_changed_trips_only(spark, sf_small, feed, monkeypatch):
    # The same trip is written with and without quotes.
    part = "crc32(regexp_extract(trip_id, '[0-9]+', 0)) % 4"
    folder = feed(f"{part} > 0")
    jobs.link_history_incremental(spark, folder)
    seen = []
    original = jobs.snap_to_stops
    monkeypatch.setattr(jobs, "snap_to_stops", lambda reports, *rest, **more: seen.append(reports) or original(reports, *rest, **more))
    jobs.link_history_incremental(spark, folder)
    assert not seen
    late = spark.read.parquet(f"{sf_small}/vehicle_positions.parquet").where(f"{part} = 0")
    late.write.mode("append").parquet(f"{folder}/vehicle_positions.parquet")
    found = jobs.link_history_incremental(spark, folder)
    assert rows_close(sorted(found.collect()), sorted(core.link_history(spark, folder).select(*found.columns).collect()))
    trips = {r.trip_id for r in seen[0].select("trip_id").distinct().collect()}
    delivered = {r.trip_id for r in standardize_pings(late).select("trip_id").dropna().collect()}
    assert trips == delivered < {r.trip_id for r in clean_pings(spark, folder).select("trip_id").collect()}


def test_emptied_partition_goes(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    storage.write_table(spark.createDataFrame([("a", 1), ("b", 2)], "id string, day int"), path, ["day"])
    moved = spark.createDataFrame([("a", 3)], "id string, day int")
    storage.replace_partitions(path, spark.createDataFrame([(1,), (3,)], "day int"), moved, "day")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "day").collect()) == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_failed_rewrite_leaves_the_table(spark, scratch_dir, partition_by):
    path = f"{scratch_dir}/table"
    old = spark.createDataFrame([(n, n % 3) for n in range(20)], "id int, day int")
    storage.write_table(old, path, partition_by)
    failing = old.repartition(4).withColumn("id", F.when(F.col("id") == 13, F.raise_error(F.lit("made to fail")).cast("int")).otherwise(-1))
    with pytest.raises(Exception, match="made to fail"):
        storage.write_table(failing, path, partition_by)
    assert sorted(spark.read.parquet(path).select("id", "day").collect()) == sorted(old.collect())
    # A table may also be rewritten from its own content.
    storage.write_table(spark.read.parquet(path).where("day > 0"), path, partition_by)
    assert spark.read.parquet(path).where("day = 0").count() == 0 < spark.read.parquet(path).count()


def test_forest_location_follows_the_input(spark, feed):
    before = modeling.model_location(spark, feed("true"))
    assert modeling.model_location(spark, feed("id LIKE '%1'")) != before


def test_quality_report_is_written(spark, sf_small):
    report = modeling.feature_quality_report(spark, sf_small)
    path = storage.dataset_location(spark, sf_small, "tables", "feature_quality_report")
    assert report.count() == spark.read.parquet(path).count() > 0


def test_session_gap(spark):
    # Made-up fixes of two trips: gaps of exactly 1800 s and of 1801 s.
    rows = [(1, 0), (1, 1800), (2, 0), (2, 1801)]
    fixes = spark.createDataFrame(rows, "trip_id int, s long").select(
        "trip_id", F.timestamp_seconds("s").alias("vehicle_timestamp"), F.lit(1).alias("route_id"),
        F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"), F.lit("x").alias("id"))
    counts = {r.trip_id: r["count"] for r in sessions._sessions(fixes).groupBy("trip_id").count().collect()}
    assert counts == {1: 1, 2: 2}


def test_link_reliability_by_hand(spark):
    # Made-up hop times. Median 115: 100, 110 and 120 lie within 23 of it, 200 does not.
    rows = [(1, 1, 2, t) for t in (100.0, 110.0, 120.0, 200.0)] + [(1, 2, 3, 50.0), (1, 3, 4, 80.0), (1, 3, 4, 120.0)]
    links = spark.createDataFrame(rows, "route_id int, from_sequence int, to_sequence int, link_travel_time double")
    got = {r.from_sequence: tuple(r)[3:] for r in link_reliability(links).collect()}
    assert got == {1: (4, 115.0, 0.75, 1), 2: (1, 50.0, 1.0, 2), 3: (2, 100.0, 1.0, 2)}


def test_headway_across_midnight(spark):
    # Made-up arrivals around local midnight (18:30 UTC) and after a day without any.
    times = [(1, "2025-06-02 18:20:00"), (2, "2025-06-02 18:40:00"), (3, "2025-06-04 18:40:00")]
    arrivals = spark.createDataFrame(times, "trip_id int, t string").select(
        F.lit(1).alias("route_id"), F.lit(5).alias("sequence"), "trip_id", F.col("t").cast("timestamp").alias("arrival_time"))
    got = sorted((r.trip_id, r.prev_trip_id, r.headway_seconds) for r in stop_headways(arrivals).collect())
    assert got == [(2, 1, 1200), (3, 2, 172800)]


def test_changes_name_what_they_replace_without_another_look_at_the_table(spark, scratch_dir):
    # Made-up reports: one unchanged, one that moves to another trip and day, one without a trip before, one new and twice.
    columns = "id string, system_time string, trip_id int, start_date int"
    held = [("a", "1", 1, 20250101), ("b", "1", 2, 20250101), ("c", "1", None, None), ("d", "1", 4, 20250102)]
    delivered = [("a", "1", 1, 20250101), ("b", "2", 3, 20250103), ("c", "2", 3, 20250103), ("e", "2", 5, None), ("e", "2", 5, None), (None, "2", 6, None)]
    full = lambda rows: spark.createDataFrame(rows, columns).select(
        *[(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in CLEAN_PING_SCHEMA])
    full(held).write.parquet(f"{scratch_dir}/held")
    changed = jobs.changed_reports(spark.read.parquet(f"{scratch_dir}/held"), full(delivered))
    assert changed.inputFiles() == []
    found = changed.select("id", "trip_id", "known", "old_trip_id", "old_start_date").orderBy("id").collect()
    assert [tuple(r) for r in found] == [("b", 3, True, 2, 20250101), ("c", 3, True, None, None), ("e", 5, False, None, None)]
