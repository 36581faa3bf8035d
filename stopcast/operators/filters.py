"""Row filters and deduplication of cleaned vehicle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Trip kinds whose reports describe a real, running trip.
RUNNING_TRIP_KINDS = ("SCHEDULED", "ADDED")


def filter_schedule(df: DataFrame, kinds: tuple[str, ...] = RUNNING_TRIP_KINDS) -> DataFrame:
    """Keep reports whose cleaned ``schedule_relationship`` is one of ``kinds``.

    Case-sensitive; NULL never matches. A plain comparison on a cleaned column,
    so it runs in the scan's code-generated stage.
    """
    return df.where(F.col("schedule_relationship").isin(*kinds))


def filter_valid_routes(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep reports whose ``route_id`` has at least one stop row; NULL never matches.

    A left semi join: each ping is kept once however many stops its route has.
    The distinct route ids are tiny (one row per route) and broadcast when their
    size is confirmed small.
    """
    routes = stops.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    return pings.join(routes, "route_id", "left_semi").select(*pings.columns)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NULL equals NULL).

    A hash aggregate on all columns with a map-side partial step, so exact
    copies collapse before the shuffle.
    """
    return df.dropDuplicates()


def dedup_pings(df: DataFrame) -> DataFrame:
    """Remove exact copies of cleaned reports; re-polls with a new id stay."""
    return dedup_rows(df)


__all__ = ["RUNNING_TRIP_KINDS", "filter_schedule", "filter_valid_routes", "dedup_rows", "dedup_pings"]
