"""Laws of the jobs, incremental and streaming paths, the model and the plans,
checked on the smallest tables against a brute-force or full recomputation."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_close
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.trips import extract_arrivals, link_history
from stopcast.plans import chain, core, jobs, modeling
from stopcast.plans.inputs import clean_pings, clean_stops
from stopcast.schema import ARRIVAL_COLUMNS, LINK_KEY, PING_COLUMNS
from stopcast.sources import discovery
from stopcast.sources.readers import read_stops_csv, sample_feed_files, write_stops_csv
from stopcast.streaming import health, ingest, sessions


def test_chain_laws(spark, sf_small):
    arrivals = chain.arrivals(spark, sf_small)
    assert arrivals.where(F.col("distance_to_stop") > 200).count() == 0
    assert arrivals.groupBy("trip_id", "sequence").count().where("count > 1").count() == 0
    links = chain.links(spark, sf_small)
    assert links.where((F.col("sequence_gap") < 1) | (F.col("link_travel_time") < 0)).count() == 0
    total = core.link_history(spark, sf_small).agg(F.sum("sample_count")).first()[0]
    assert total == links.count()


def test_history_does_not_depend_on_partitioning(spark, sf_small):
    before = sorted(core.link_history(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(core.link_history(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows_close(before, after)


def test_split_is_disjoint_and_complete(spark, sf_small):
    split = modeling.split_by_trip(spark, sf_small)
    trips = modeling.feature_table(spark, sf_small).select("trip_id").where("trip_id IS NOT NULL").distinct()
    assert split.count() == trips.count()
    assert split.groupBy("trip_id").count().where("count > 1").count() == 0


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    # Made-up stop names with embedded quotes, outer spaces, a non-breaking space and non-Latin letters.
    rows = [("1", "10", "1", "12.9", "77.5", ' "Main" St  '), ("1", "11", "2", "12.91", "77.5", "Ĉafé Stop"),
            ("2", "12", "1", "", "77.5", "नगर"), ("2", "12", "1", "", "77.5", "नगर")]
    df = spark.createDataFrame(rows, "route_id string, stop_id string, sequence string, stop_lat string, "
                                     "stop_lon string, stop_name string")
    path = os.path.join(scratch_dir, "stops_csv")
    write_stops_csv(df, path)
    back = read_stops_csv(spark, path)
    def norm(rs):
        return sorted(tuple("" if v is None else v for v in r) for r in rs)

    assert norm(back.collect()) == norm(rows)
    assert norm(read_stops_csv(spark, path).collect()) == norm(back.collect())


def test_file_sample_picks_smallest_hash(spark, sf_small, scratch_dir):
    pings = clean_pings(spark, sf_small).select(*PING_COLUMNS).limit(50)
    names = [f"positions_{d}.parquet" for d in range(4)]
    for i, name in enumerate(names):
        pings.where(F.pmod(F.crc32("id"), F.lit(4)) == i).select(
            *[F.col(c).cast("string") for c in PING_COLUMNS]
        ).coalesce(1).write.parquet(os.path.join(scratch_dir, "tmp", name))
        part = [f for f in os.listdir(os.path.join(scratch_dir, "tmp", name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(scratch_dir, "tmp", name, part), os.path.join(scratch_dir, name))
    expected = min(names, key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest())
    got = sample_feed_files(spark, scratch_dir, k=1, seed=42)
    assert {r.source_file for r in got.select("source_file").distinct().collect()} == {expected}


def test_file_sample_takes_folders_of_parts_as_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many feeds")
    names = [f"positions_{d}.parquet" for d in range(4)]
    for i, name in enumerate(names):
        rows = spark.range(i * 10, i * 10 + 10, 1, 3).select(*[F.col("id").cast("string").alias(c) for c in PING_COLUMNS])
        rows.write.parquet(os.path.join(folder, name))
    expected = sorted(range(4), key=lambda i: hashlib.md5(f"42:{names[i]}".encode()).hexdigest())[:2]
    got = sample_feed_files(spark, folder, k=2, seed=42).select("id", "source_file").collect()
    assert sorted(map(tuple, got)) == sorted((str(n), names[i]) for i in expected for n in range(i * 10, i * 10 + 10))


def test_ping_ingest_accounts_for_every_row(spark, sf_small):
    clean = jobs.ping_ingest_job(spark, sf_small)
    quarantine = spark.read.parquet(jobs._out(spark, sf_small, "tables", "ping_quarantine"))
    triaged_valid = clean_pings(spark, sf_small).count() - quarantine.count()
    n = clean.count()
    assert n == clean.distinct().count()
    assert n <= triaged_valid
    assert quarantine.where("reason IS NULL").count() == 0
    assert jobs.ping_ingest_job(spark, sf_small).count() == n


def test_stop_ingest_is_keyed(spark, sf_small):
    stops = jobs.stop_ingest_job(spark, sf_small)
    assert stops.groupBy("route_id", "sequence").count().where("count > 1").count() == 0


def test_merge_is_idempotent_and_keyed(spark, sf_small):
    merged = jobs.position_updates_merge(spark, sf_small)
    assert merged.groupBy("id").count().where("count > 1").count() == 0
    ids = clean_pings(spark, sf_small).select("id").union(clean_pings(spark, sf_small, "position_updates").select("id"))
    assert merged.select("id").distinct().count() == ids.where("id IS NOT NULL").distinct().count()
    first, files = sorted(merged.collect()), set(merged.inputFiles())
    again = jobs.position_updates_merge(spark, sf_small)
    assert sorted(again.collect()) == first and set(again.inputFiles()) == files
    log = spark.read.parquet(jobs._out(spark, sf_small, "tables", "merge_log")).orderBy("merged_at").collect()
    assert log[0].inserted > 0 and log[0].updated > 0
    assert (log[-1].inserted, log[-1].updated) == (0, 0) and log[-1].unchanged == sum(log[0][:3])


def test_incremental_refresh_equals_full_recompute(spark, sf_small):
    refreshed = jobs.arrivals_incremental_refresh(spark, sf_small)
    merged = jobs.position_updates_merge(spark, sf_small)
    full = extract_arrivals(snap_to_stops(merged, clean_stops(spark, sf_small))).select(*ARRIVAL_COLUMNS)
    assert rows_close(sorted(refreshed.collect()), sorted(full.collect()))
    files = set(refreshed.inputFiles())
    assert set(jobs.arrivals_incremental_refresh(spark, sf_small).inputFiles()) == files


def test_incremental_history_equals_full(spark, sf_small):
    inc = jobs.link_history_incremental(spark, sf_small)
    full = core.link_history(spark, sf_small)
    assert rows_close(sorted(inc.collect()), sorted(full.collect()))
    again = jobs.link_history_incremental(spark, sf_small)
    assert rows_close(sorted(again.collect()), sorted(full.collect()))


def test_stream_ingest_equals_batch_dedup(spark, sf_small):
    streamed = ingest.stream_ping_ingest(spark, sf_small)
    batch = clean_pings(spark, sf_small).where("trip_id IS NOT NULL AND vehicle_timestamp IS NOT NULL").distinct()
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert ingest.stream_ping_ingest(spark, sf_small).count() == streamed.count()


def test_stream_sessions_match_batch(spark, sf_small):
    streamed = sessions.stream_trip_arrivals(spark, sf_small)
    assert streamed.groupBy("trip_id", "session_start", "sequence").count().where("count > 1").count() == 0
    clean = clean_pings(spark, sf_small).where("schedule_relationship IN ('SCHEDULED', 'ADDED')")
    clean = clean.where("trip_id IS NOT NULL AND vehicle_timestamp IS NOT NULL")
    batch = sessions.session_arrivals(sessions._sessions(clean), clean_stops(spark, sf_small))
    assert rows_close(sorted(streamed.collect()), sorted(batch.collect()))
    hist = sessions.stream_link_history(spark, sf_small)
    expected = link_history(sessions.session_links(batch))
    assert rows_close(sorted(hist.collect()), sorted(expected.collect()))


def test_feed_health_matches_batch(spark, sf_small):
    streamed = health.stream_feed_health(spark, sf_small)
    clean = clean_pings(spark, sf_small).where("route_id IS NOT NULL AND vehicle_timestamp IS NOT NULL").distinct()
    batch = health._health(clean).drop("_end")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_file_discovery_reads_each_file_once(spark, sf_small):
    first = discovery.incremental_file_discovery(spark, sf_small).count()
    second = discovery.incremental_file_discovery(spark, sf_small).count()
    assert first == clean_pings(spark, sf_small).count() and second == 0


def test_approximate_quantiles_are_observed_values(spark, sf_small):
    q = core.link_time_quantiles_approx(spark, sf_small)
    exact = core.link_history(spark, sf_small).select(*LINK_KEY, "sample_count")
    joined = q.join(exact, LINK_KEY)
    assert joined.where("samples != sample_count").count() == 0
    assert joined.where("p50 > p90 OR p90 > p95").count() == 0


def test_forest_laws(spark, sf_small):
    summary = modeling.train_forest(spark, sf_small).first()
    assert summary.num_trees == 100 and summary.max_depth <= 10
    assert summary.train_rmse < summary.mean_rmse
    imp = modeling.forest_feature_importances(spark, sf_small).collect()
    assert len(imp) == 12 and all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    train = modeling.training_rows(spark, sf_small)
    lo, hi = train.agg(F.min("link_travel_time"), F.max("link_travel_time")).first()
    pred = modeling.predict_travel_time(spark, sf_small)
    assert pred.where((F.col("prediction") < lo - 1e-9) | (F.col("prediction") > hi + 1e-9)).count() == 0
    scored = jobs.model_scoring_job(spark, sf_small)
    assert scored.count() == modeling.feature_table(spark, sf_small).count()


def test_arrival_estimates_never_decrease(spark, sf_small):
    est = modeling.trip_arrival_estimates(spark, sf_small).collect()
    by_trip: dict = {}
    for r in sorted(est, key=lambda r: (r.trip_id, r.to_sequence)):
        by_trip.setdefault(r.trip_id, []).append(r.predicted_arrival)
    assert all(a <= b for times in by_trip.values() for a, b in zip(times, times[1:]))


def test_arrival_chain_has_one_report_shuffle_and_no_python(spark, data_dir):
    # With fewer reports than stops, Spark would rightly send the reports to the stops.
    folder = os.path.join(data_dir, "sf0.1")
    plan = chain.links(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" in plan
    for name in ("link_history", "clean_and_snap", "stop_headways", "gps_jump_pings", "off_route_pings"):
        p = getattr(core, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_link_history_reads_only_what_it_uses(spark, data_dir):
    plan = core.link_history(spark, os.path.join(data_dir, "sf0.1"))._jdf.queryExecution().executedPlan().toString()
    reads = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema" in line and "vehicle_timestamp" in line]
    assert reads and all("label" not in r and "bearing" not in r for r in reads)
