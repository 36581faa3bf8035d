"""Ingest rules: validity checks with quarantine reasons, stop-list conflicts,
and the id-keyed upsert of late report deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopcast.functions.clean import clean_to
from stopcast.schema import PING_COLUMNS, PING_TYPES, STOP_COLUMNS


def ping_rules() -> list[tuple[str, F.Column]]:
    """Validity rules of a cleaned report, checked in this order; the first
    failing rule is the quarantine reason."""
    return [
        ("missing_trip_id", F.col("trip_id").isNotNull()),
        ("missing_route_id", F.col("route_id").isNotNull()),
        ("missing_vehicle_timestamp", F.col("vehicle_timestamp").isNotNull()),
        ("missing_latitude", F.col("latitude").isNotNull()),
        ("missing_longitude", F.col("longitude").isNotNull()),
        ("latitude_out_of_range", F.col("latitude").between(-90.0, 90.0)),
        ("longitude_out_of_range", F.col("longitude").between(-180.0, 180.0)),
        ("no_fix_position", ~((F.col("latitude") == 0) & (F.col("longitude") == 0))),
    ]


def stop_rules() -> list[tuple[str, F.Column]]:
    """Validity rules of a cleaned stop row."""
    return [
        ("missing_route_id", F.col("route_id").isNotNull()),
        ("missing_stop_id", F.col("stop_id").isNotNull()),
        ("missing_sequence", F.col("sequence").isNotNull()),
        ("missing_stop_lat", F.col("stop_lat").isNotNull()),
        ("missing_stop_lon", F.col("stop_lon").isNotNull()),
    ]


def first_failed_rule(rules) -> F.Column:
    """Name of the first rule that is not true (NULL counts as failed), else NULL."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def triage_pings(raw: DataFrame) -> DataFrame:
    """Cleaned report columns, the raw text as ``raw_<column>``, and ``reason``.

    One projection keeps raw and cleaned values side by side, so quarantined
    rows keep their raw text and valid rows need no second read.
    """
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in PING_COLUMNS]
    cleaned = [clean_to(F.col(c), PING_TYPES[c]).alias(c) for c in PING_COLUMNS]
    return raw.select(*cleaned, *raw_cols).withColumn("reason", first_failed_rule(ping_rules()))


def valid_pings(triaged: DataFrame) -> DataFrame:
    """Distinct valid cleaned reports (equal in all 15 columns count once)."""
    return triaged.where(F.col("reason").isNull()).select(*PING_COLUMNS).dropDuplicates()


def quarantined_pings(triaged: DataFrame) -> DataFrame:
    """Invalid reports with their raw values and the first failed rule."""
    return triaged.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in PING_COLUMNS], "reason"
    )


def stop_ingest(clean_stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid stop rows keyed by route and sequence, quarantined rows with reason).

    Exact duplicate rows count once. A (route, sequence) held by more than one
    distinct valid row is conflicting and all its rows are quarantined.
    """
    distinct = clean_stops.dropDuplicates()
    triaged = distinct.withColumn("reason", first_failed_rule(stop_rules()))
    w = Window.partitionBy("route_id", "sequence")
    valid = triaged.where(F.col("reason").isNull()).withColumn("_versions", F.count(F.lit(1)).over(w))
    keep = valid.where(F.col("_versions") == 1).select(*STOP_COLUMNS)
    conflicts = valid.where(F.col("_versions") > 1).select(*STOP_COLUMNS, F.lit("conflicting_sequence").alias("reason"))
    bad = triaged.where(F.col("reason").isNotNull()).select(*STOP_COLUMNS, "reason")
    return keep, bad.unionByName(conflicts)


def latest_by_id(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per non-NULL id over both tables: the greatest ``system_time``
    ('yyyy-MM-dd HH:mm:ss' text sorts in time order; NULL is oldest), the
    update on equal times, then a fixed order of the other columns."""
    both = base.select(*PING_COLUMNS, F.lit(0).alias("_src")).unionByName(
        updates.select(*PING_COLUMNS, F.lit(1).alias("_src"))
    ).where(F.col("id").isNotNull())
    # Ids seldom repeat, so ranking reports before they are brought together would only sort them once more.
    both = both.repartition("id")
    w = Window.partitionBy("id").orderBy(
        F.col("system_time").desc_nulls_last(), F.col("_src").desc(),
        *[F.col(c).asc_nulls_last() for c in PING_COLUMNS if c not in ("id", "system_time")],
    )
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*PING_COLUMNS)
