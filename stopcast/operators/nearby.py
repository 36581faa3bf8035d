"""Stops near points, found through a grid so that only neighbours are compared."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcast.functions.geo import EARTH_RADIUS_M, haversine_m
from stopcast.storage import checkpointed

CELL = ["cell_lat", "cell_lon"]
#: The first search radius for the nearest stop, and how much wider each further one is.
FIRST_RADIUS_M, WIDER = 200.0, 4
HALF_ROUND_M = math.pi * EARTH_RADIUS_M


def _columns(radius_m: float) -> int:
    """Cells around the globe, each at least as wide as the radius is long at the equator."""
    return max(1, math.floor(2 * HALF_ROUND_M / radius_m))


def with_cell(points: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    width = 360 / _columns(radius_m)
    return points.withColumns({CELL[0]: F.floor(F.col(lat) / width), CELL[1]: F.pmod(F.floor(F.col(lon) / width), F.lit(_columns(radius_m)))})


def in_reached_cells(places: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    """Each place once for every cell that lies within ``radius_m`` of it, on either side of the date line."""
    count = _columns(radius_m)
    width = 360 / count
    # A little more than the radius, so that rounding loses nothing.
    reach = radius_m / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12
    north = math.degrees(reach)
    phi = F.radians(lat)
    # Near a pole the circle holds all longitudes.
    east = F.when(F.abs(F.col(lat)) + north < 90, F.degrees(F.asin(F.least(F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(phi), F.lit(1.0))))).otherwise(180.0)

    def cells(column: str, half: Column | float) -> Column:
        return F.sequence(F.floor((F.col(column) - half) / width), F.floor((F.col(column) + half) / width))

    lons = F.array_distinct(F.transform(cells(lon, east), lambda cell: F.pmod(cell, F.lit(count))))
    return places.withColumn(CELL[0], F.explode(cells(lat, north))).withColumn(CELL[1], F.explode(lons))


def near_stops(points: DataFrame, stops: DataFrame, radius_m: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Every pair of a point and a stop at most ``radius_m`` apart, with ``distance_to_stop``.

    Points and stops without a position have no pairs.
    """
    located = stops.where("not isnan(stop_lat) and not isnan(stop_lon)")
    pairs = with_cell(points, lat, lon, radius_m).join(in_reached_cells(located, "stop_lat", "stop_lon", radius_m), CELL).drop(*CELL)
    metres = haversine_m(F.col(lat), F.col(lon), F.col("stop_lat"), F.col("stop_lon"))
    return pairs.withColumn("distance_to_stop", metres).where(F.col("distance_to_stop") <= radius_m)


def nearest_stops(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Each distinct point ``(latitude, longitude)`` with its nearest stop, however far; of equals the lowest ``stop_id``.

    The search starts close by and widens for the points that are left, which soon are few.
    """
    place = ["latitude", "longitude"]
    left = checkpointed(points.select(*place).where("not isnan(latitude) and not isnan(longitude)").distinct())
    listed = checkpointed(stops.select("stop_id", "stop_lat", "stop_lon").dropna().distinct())
    found, radius = None, FIRST_RADIUS_M
    while not left.isEmpty() and not listed.isEmpty():
        nearest = F.min(F.struct("distance_to_stop", "stop_id")).alias("stop")
        reached = near_stops(left, listed, min(radius, HALF_ROUND_M)).groupBy(*place).agg(nearest)
        reached = checkpointed(reached.select(*place, "stop.stop_id", "stop.distance_to_stop"))
        found = reached if found is None else found.unionByName(reached)
        if radius >= HALF_ROUND_M:
            break
        left = checkpointed(left.join(reached, place, "left_anti"))
        radius *= WIDER
    return found if found is not None else left.select(*place, F.lit(None).cast("int").alias("stop_id"), F.lit(None).cast("double").alias("distance_to_stop"))
