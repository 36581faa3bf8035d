"""Great-circle distance on a spherical earth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for every distance in this package.
EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi / 2) + cos(phi1) * cos(phi2) * sin^2(dlambda / 2))).
    NULL when any coordinate is NULL.
    """
    return metres_of(haversine_term(lat1, lon1, lat2, lon2))


def haversine_term(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """What stands under the root in ``haversine_m``."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlambda = F.radians(lon2 - lon1)
    return F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)


def metres_of(term: Column) -> Column:
    """Distance of a haversine term, which rounding may have brought above 1. NULL stays NULL."""
    a = F.when(term > 1, F.lit(1.0)).otherwise(term)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def distances_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Distance in metres from every first point (rows) to every second one (columns), as in ``haversine_m``."""
    phi1, lambda1, phi2, lambda2 = map(np.radians, (lat1[:, None], lon1[:, None], lat2, lon2))
    a = np.sin((phi2 - phi1) / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin((lambda2 - lambda1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))
