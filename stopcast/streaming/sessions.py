"""Stop arrivals and link statistics per trip session from the report stream.

A trip session groups a trip's reports so that a gap of more than 30 minutes
between consecutive fixes starts a new session; a trip id reused on another
day therefore gives another session. Sessions come from a streaming
``session_window`` aggregation that collects each session's slim fixes (time,
route, position, id) and emits the session once, when the watermark passes its
end. Each micro-batch of closed sessions is snapped and turned into arrivals in
``foreachBatch`` with the batch operators (which may rank rows, unlike
streaming operators). The same batch also folds the sessions' links into the
running link statistics. Output folders are named by batch id and the
statistics log records merged batch ids, so a replayed batch after a restart
rewrites the same files and is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators.filters import filter_schedule
from stopcast.operators.incremental import link_state, merge_link_state, state_to_history
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.trips import ARRIVAL_RADIUS_M, extract_arrivals, link_travel_times
from stopcast.plans.inputs import clean_stops
from stopcast.schema import ARRIVAL_COLUMNS
from stopcast.streaming.feed import EVENT_TIME, accepted_reports, clean_report_stream, run_until_caught_up, settled_watermark

# A gap of more than 1800 s opens a new session. Windows that only touch, as at
# exactly 1800 s, are merged.
SESSION_GAP = "1800 seconds"
SESSION_KEYS = ("trip_id", "session_start")
FIX_FIELDS = [EVENT_TIME, "route_id", "latitude", "longitude", "id"]


def _sessions(reports: DataFrame) -> DataFrame:
    w = F.session_window(EVENT_TIME, SESSION_GAP)
    return reports.groupBy("trip_id", w.alias("s")).agg(
        F.collect_list(F.struct(*FIX_FIELDS)).alias("fixes")
    ).select("trip_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "fixes")


def session_arrivals(sessions: DataFrame, stops: DataFrame) -> DataFrame:
    """Arrivals of each (trip, session) from its collected fixes, as extract_arrivals does per trip."""
    fixes = sessions.select("trip_id", "session_start", F.explode("fixes").alias("f")).select(
        "trip_id", "session_start", *[F.col(f"f.{c}").alias(c) for c in FIX_FIELDS]
    )
    # How many fixes a micro-batch holds is not known when it is planned; the stop list is always the small side.
    snapped = snap_to_stops(fixes, F.broadcast(stops), trip_keys=SESSION_KEYS, max_distance_m=ARRIVAL_RADIUS_M)
    return extract_arrivals(snapped, trip_keys=SESSION_KEYS).select(*ARRIVAL_COLUMNS, "session_start")


def session_links(arrivals: DataFrame) -> DataFrame:
    return link_travel_times(arrivals, trip_keys=SESSION_KEYS)


def _stream_reports(spark: SparkSession, folder: str, base: str) -> DataFrame:
    return filter_schedule(clean_report_stream(spark, folder, base)).where(F.col("trip_id").isNotNull())


def run_session_job(spark: SparkSession, folder: str) -> dict:
    """Run the session stream over all available input; return its output locations."""
    base = storage.dataset_location(spark, folder, "streams", "trip_sessions")
    stops_path = f"{base}/stops"
    storage.write_table(clean_stops(spark, folder), stops_path)
    arrivals_root = f"{base}/arrivals"
    state_root = f"{base}/link_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stops = spark.read.parquet(stops_path)
        arrivals = session_arrivals(batch, stops)
        path = f"{arrivals_root}/batch_id={batch_id}"
        storage.write_table(arrivals, path)
        _merge_links(spark, state_root, session_links(spark.read.parquet(path)), batch_id)

    query = (
        _sessions(_stream_reports(spark, folder, base)).writeStream
        .foreachBatch(handle)
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return {"arrivals": arrivals_root, "state": state_root, "stops": stops_path, "reports": accepted_reports(spark, base),
            "watermark": settled_watermark(spark, query, base)}


def _latest_state(spark: SparkSession, log_path: str):
    """Batch id and location of the newest link statistics, or None. Batches are merged in order."""
    if not storage.path_exists(spark, log_path):
        return None
    return spark.read.parquet(log_path).agg(F.max(F.struct("batch_id", "state_path"))).first()[0]


def _merge_links(spark: SparkSession, state_root: str, links: DataFrame, batch_id: int) -> None:
    log_path = f"{state_root}/merged_batches"
    latest = _latest_state(spark, log_path)
    if latest is not None and latest.batch_id >= batch_id:
        return
    day_state = link_state(links)
    state = day_state if latest is None else merge_link_state(spark.read.parquet(latest.state_path), day_state)
    path = f"{state_root}/v{batch_id:08d}"
    storage.write_table(state, path)
    spark.createDataFrame([(batch_id, path)], "batch_id bigint, state_path string").write.mode("append").parquet(log_path)


def _open_sessions(reports: DataFrame, watermark) -> DataFrame:
    """Sessions the end of input left open (ending after the final watermark),
    computed in batch from the trips that reported near the end."""
    clean = filter_schedule(reports).where(F.col("trip_id").isNotNull())
    if watermark is None:
        return _sessions(clean)
    wm = F.to_timestamp(F.lit(watermark))
    recent_trips = clean.where(F.col(EVENT_TIME) >= wm - F.expr(f"INTERVAL {SESSION_GAP}")).select("trip_id").distinct()
    tail = clean.join(recent_trips, "trip_id", "left_semi")
    return _sessions(tail).where(F.col("session_end") > wm)


def _emitted_arrivals(spark: SparkSession, root: str) -> DataFrame | None:
    if not storage.path_exists(spark, root):
        return None
    return spark.read.parquet(root).select(*ARRIVAL_COLUMNS, "session_start")


def stream_trip_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per (trip, session, stop): emitted sessions plus those still open
    when the available input ran out."""
    out = run_session_job(spark, folder)
    stops = spark.read.parquet(out["stops"])
    tail = session_arrivals(_open_sessions(out["reports"], out["watermark"]), stops)
    emitted = _emitted_arrivals(spark, out["arrivals"])
    return tail if emitted is None else emitted.unionByName(tail)


def stream_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-link statistics over the links of all sessions: the state merged batch
    by batch, combined with the links of sessions still open at the end of input."""
    out = run_session_job(spark, folder)
    stops = spark.read.parquet(out["stops"])
    tail_state = link_state(session_links(session_arrivals(_open_sessions(out["reports"], out["watermark"]), stops)))
    latest = _latest_state(spark, f"{out['state']}/merged_batches")
    if latest is None:
        return state_to_history(tail_state)
    return state_to_history(merge_link_state(spark.read.parquet(latest.state_path), tail_state))
