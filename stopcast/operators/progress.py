"""Stops matched in the order in which a bus passes them.

Snapping each report to the nearest stop mixes up the passes of a stop that a route serves twice,
as on loops and out-and-back routes. Here a whole run is matched at once: its sequences
may never fall in time, and of all such matches the one with the least summed distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.geo import distances_m
from stopcast.operators.trips import ARRIVAL_RADIUS_M

RUN = ["trip_id", "start_date", "route_id"]


def ordered_match(distances: np.ndarray) -> np.ndarray:
    """For each row, the column it is matched to, so that columns never fall and the sum is least.

    Among equal sums every row gets the lowest column possible. Infinite distances
    are never chosen; each row needs a finite one that a match can reach.
    """
    sums = np.empty_like(distances)
    best = np.zeros(distances.shape[1])
    for row, own in enumerate(distances):
        sums[row] = own + best
        best = np.minimum.accumulate(sums[row])
    columns = np.empty(len(distances), np.int64)
    last = distances.shape[1]
    for row in range(len(distances) - 1, -1, -1):
        columns[row] = np.argmin(sums[row, :last])
        last = columns[row] + 1
    return columns


def _least_by(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted ``keys`` and the least row of ``values`` for each."""
    found, first = np.unique(keys, return_index=True)
    return found, np.minimum.reduceat(values, first, axis=0)


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*RUN, "time", "sequence", "distance_to_stop"]
    for batch in batches:
        for row in range(batch.num_rows):
            fixes, stops = (batch[name][row].values for name in ("fixes", "stops"))
            place = lambda part, name: part.field(name).to_numpy(zero_copy_only=False)
            metres = distances_m(*(place(fixes, n) for n in ("latitude", "longitude")), *(place(stops, n) for n in ("stop_lat", "stop_lon")))
            times, metres = _least_by(metres, place(fixes, "time"))
            sequences, metres = _least_by(metres.T, place(stops, "sequence"))
            chosen = ordered_match(metres.T)
            run = [pa.repeat(batch[name][row], len(times)) for name in RUN]
            matched = [pa.array(times), pa.array(sequences[chosen], pa.int32()), pa.array(metres[chosen, np.arange(len(times))])]
            yield pa.RecordBatch.from_arrays([*run, *matched], names)


def _real(*columns: str):
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull() & ~F.isnan(name)
    return condition


def run_progress(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """``(trip_id, start_date, route_id, vehicle_timestamp, sequence, distance_to_stop)``: where each run was at each fix time.

    Reports without a run, a fix time or a position, those at 0, 0 and those of routes without stops
    are left out. Several positions at one time count as one, the closest. A run's
    fixes and its route's stops are handled together; both are bounded by a day's ride.
    """
    fixed = pings.dropna(subset=[*RUN, "vehicle_timestamp"]).where(_real("latitude", "longitude") & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    fix = F.struct(F.unix_micros("vehicle_timestamp").alias("time"), "latitude", "longitude")
    runs = fixed.groupBy(*RUN).agg(F.sort_array(F.collect_set(fix)).alias("fixes"))
    listed = stops.dropna(subset=["route_id", "sequence"]).where(_real("stop_lat", "stop_lon"))
    lines = listed.groupBy("route_id").agg(F.sort_array(F.collect_set(F.struct("sequence", "stop_lat", "stop_lon"))).alias("stops"))
    matched = runs.join(lines, "route_id").select(*RUN, "fixes", "stops").mapInArrow(
        _match_runs, "trip_id int, start_date int, route_id int, time long, sequence int, distance_to_stop double"
    )
    return matched.select(*RUN, F.timestamp_micros("time").alias("vehicle_timestamp"), "sequence", "distance_to_stop")


def ordered_arrivals(progress: DataFrame, radius_m: float = ARRIVAL_RADIUS_M) -> DataFrame:
    """One arrival per run and sequence: the closest of the fixes matched to it, the earliest on a tie, within ``radius_m``."""
    closest = Window.partitionBy(*RUN, "sequence").orderBy("distance_to_stop", "vehicle_timestamp")
    near = progress.where(F.col("distance_to_stop") <= radius_m)
    return near.withColumn("_rank", F.row_number().over(closest)).where("_rank = 1").select(
        *RUN, "sequence", F.col("vehicle_timestamp").alias("arrival_time"), "distance_to_stop"
    )
