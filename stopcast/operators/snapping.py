"""Nearest-stop matching of vehicle reports within their route.

Plan shape (per ``snap_to_stops``):

1. Reports with a NULL trip key or timestamp are dropped; they would otherwise
   form one hot pseudo-trip.
2. Reports are hash-partitioned once by trip key. Every later window in the
   arrival chain (per trip and fix time, per trip and stop, per trip) is
   satisfied by that partitioning, so from cleaned reports to links there is a
   single shuffle of report rows.
3. The stop list, a fixed-size dimension (a few thousand rows), is broadcast
   after a size check, so a popular route causes no skew.
4. Each report meets the stops of its route as one list and keeps the nearest, so
   the sort that ranks the reports of one (trip, fix time) holds every report once, not
   once for each stop. Within a radius few stops are left, and these are ranked as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.geo import haversine_m, haversine_term, metres_of
from stopcast.schema import SNAPPED_PING_COLUMNS, STOP_PAYLOAD

DISTANCE = "distance_to_stop"


def _stop_side(stops: DataFrame) -> DataFrame:
    return stops.select("route_id", *STOP_PAYLOAD).where(F.col("route_id").isNotNull())


def candidate_stops(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Pair every report with every stop of its route, with the distance in metres.

    The report's own ``stop_id`` is dropped and the stop's columns follow the
    report's. Reports of unknown or NULL routes give no rows. The distance is
    NULL when any coordinate is NULL.
    """
    # A generated row is made once; as plain columns the reports would be cleaned again for every stop they meet.
    made = pings.select(F.inline(F.array(F.struct(*[c for c in pings.columns if c != "stop_id"]))))
    return _with_stops(made, stops)


def _with_stops(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """``candidate_stops`` of reports that come from a shuffle, where unused columns can still be left out."""
    ping_cols = [c for c in pings.columns if c != "stop_id"]
    joined = pings.select(*ping_cols).join(_stop_side(stops), "route_id", "inner")
    return joined.select(
        *ping_cols,
        *STOP_PAYLOAD,
        haversine_m(F.col("latitude"), F.col("longitude"), F.col("stop_lat"), F.col("stop_lon")).alias(DISTANCE),
    )


def nearest_candidates(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Of the ``candidate_stops`` of each report the one that ``nearest_first`` prefers; none without a distance."""
    ping_cols = [c for c in pings.columns if c != "stop_id"]
    # Lists are sorted by their fields in turn, NULL first, so a flag puts it last.
    order = ["sequence", *[c for c in STOP_PAYLOAD if c != "sequence"]]
    stop = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    listed = _stop_side(stops).groupBy("route_id").agg(F.sort_array(F.collect_set(stop)).alias("_stops"))
    places = listed.select("route_id", F.posexplode("_stops").alias("_place", "_stop")).select(
        "route_id", (F.col("_place") + 1).alias("_place"), *[F.col(f"_stop.{c}").alias(c) for c in STOP_PAYLOAD]
    )
    positions = listed.select("route_id", F.col("_stops.stop_lat").alias("_lats"), F.col("_stops.stop_lon").alias("_lons"))
    terms = F.zip_with("_lats", "_lons", lambda lat, lon: haversine_term(F.col("latitude"), F.col("longitude"), lat, lon))
    nearest = lambda metres: F.struct(F.array_min(metres).alias(DISTANCE), F.array_position(metres, F.array_min(metres)).cast("int").alias("_place"))
    # A generated row is made once; as plain columns the distances would be worked out again for every condition on them.
    found = F.inline(F.transform(F.array(F.transform(terms, metres_of)), nearest))
    measured = pings.select(*ping_cols).join(positions, "route_id").select(*ping_cols, found)
    near = measured.where(F.col(DISTANCE).isNotNull() & ~F.isnan(DISTANCE))
    return near.join(places, ["route_id", "_place"]).select(*ping_cols, *STOP_PAYLOAD, DISTANCE)


def partition_by_trip(pings: DataFrame, trip_keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Hash-partition reports by trip key; the one shuffle of the arrival chain."""
    return pings.repartition(*trip_keys)


def nearest_first(candidates: DataFrame, keys: tuple[str, ...]) -> list[Column]:
    """The order in which candidates of the same ``keys`` are preferred, without ties between different rows."""
    tie_break = [c for c in SNAPPED_PING_COLUMNS if c in candidates.columns and c not in keys]
    return [
        F.col(DISTANCE).asc(), F.col("sequence").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_break],
        *[F.col(c).asc_nulls_last() for c in ("stop_id", "stop_lat", "stop_lon", "stop_name")],
    ]


def snap_to_stops(
    pings: DataFrame,
    stops: DataFrame,
    trip_keys: tuple[str, ...] = ("trip_id",),
    time_col: str = "vehicle_timestamp",
    max_distance_m: float | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """One row per (trip, fix time): the candidate stop of least distance.

    Ties go to the lower ``sequence`` (so a loop route's repeated first stop
    loses), then to a fixed order of the remaining report columns and of the
    stop columns, which makes the choice deterministic when different reports
    share a key or a stop list repeats a stop under another name. Candidates with
    a NULL or NaN distance are ignored. ``max_distance_m`` optionally prunes
    candidates farther than that radius (arrival extraction uses the arrival
    radius, which never changes which arrivals are found). ``partitioned``
    says the reports are already hash-partitioned by the trip keys (see
    ``partition_by_trip``), so no second shuffle is added.
    """
    keyed = pings.where(F.col(time_col).isNotNull())
    for k in trip_keys:
        keyed = keyed.where(F.col(k).isNotNull())
    if not partitioned:
        keyed = partition_by_trip(keyed, trip_keys)
    if max_distance_m is None:
        cand = nearest_candidates(keyed, stops)
    else:
        cand = _with_stops(keyed, stops).where(F.col(DISTANCE) <= F.lit(float(max_distance_m)))
    w = Window.partitionBy(*trip_keys, time_col).orderBy(*nearest_first(cand, (*trip_keys, time_col)))
    out_cols = [c for c in cand.columns]
    return cand.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*out_cols)


__all__ = ["DISTANCE", "candidate_stops", "nearest_candidates", "nearest_first", "partition_by_trip", "snap_to_stops"]
