"""Data-quality profiles returned as small DataFrames.

Each profile is one pass of aggregates (plus, where needed, one whole-row
distinct), never a driver-side loop over columns or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: tuple[str, ...] = ("trip_id", "vehicle_timestamp")) -> DataFrame:
    """Key values carried by more than one row, with their row count (NULL is a value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def row_and_distinct_counts(df: DataFrame, route_col: str | None = "route_id") -> DataFrame:
    """Total rows, distinct whole rows (NULL equals NULL), duplicates and distinct routes.

    Rows are counted per distinct value map-side first, so exact copies collapse
    before the shuffle; the totals then come from one small aggregate.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_row.agg(
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.count_distinct(F.col(route_col)) if route_col else F.lit(None).cast("bigint")).alias("distinct_routes"),
    )
    return totals.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.col("distinct_routes").cast("bigint").alias("distinct_routes"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type name, NULL count (NaN is not NULL), position.

    All NULL counts come from a single aggregate over the table, unpivoted into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    stack = F.explode(
        F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_{i}").cast("bigint").alias("null_count"),
                F.lit(i + 1).alias("position"),
            )
            for i, f in enumerate(df.schema.fields)
        ])
    )
    return counts.select(stack.alias("r")).select("r.*")


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count of non-NULL values, mean, sample deviation, min and max of each column,
    all from one aggregate; one row per column (``subject``)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).cast("double").alias(f"lo{i}"), F.max(x).cast("double").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("subject"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]))
    return one.select(rows.alias("r")).select("r.*")


def value_distribution(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL its own value), whole distribution."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def route_stop_checks(stops: DataFrame) -> DataFrame:
    """Per route: rows, exact duplicates, distinct and conflicting sequences, sequence
    range and holes, rows missing coordinates and stops listed at several sequences.

    Three aggregations over the stop list (a fixed-size dimension) joined by route.
    """
    base = stops.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stop_rows"),
        F.count_distinct(F.col("sequence")).alias("distinct_sequences"),
        F.min("sequence").alias("min_sequence"),
        F.max("sequence").alias("max_sequence"),
        F.count_if(F.col("stop_lat").isNull() | F.col("stop_lon").isNull()).alias("null_coordinate_rows"),
    )
    distinct_rows = stops.groupBy(*stops.columns).agg(F.lit(1).alias("_one"))
    dup = distinct_rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    seq_versions = (
        distinct_rows.where(F.col("sequence").isNotNull())
        .groupBy("route_id", "sequence")
        .agg(F.count_distinct(F.struct("stop_id", "stop_lat", "stop_lon", "stop_name")).alias("_versions"))
    )
    conflicts = seq_versions.groupBy("route_id").agg(F.count_if(F.col("_versions") > 1).alias("conflicting_sequences"))
    stop_seqs = (
        stops.where(F.col("stop_id").isNotNull() & F.col("sequence").isNotNull())
        .groupBy("route_id", "stop_id")
        .agg(F.count_distinct("sequence").alias("_seqs"))
        .groupBy("route_id")
        .agg(F.count_if(F.col("_seqs") > 1).alias("repeated_stops"))
    )
    out = base
    for part in (dup, conflicts, stop_seqs):
        part = part.withColumnRenamed("route_id", "_route")
        out = out.join(part, out.route_id.eqNullSafe(part._route), "left").drop("_route")
    return out.select(
        "route_id",
        F.col("stop_rows").cast("bigint").alias("stop_rows"),
        (F.col("stop_rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_duplicate_rows"),
        F.col("distinct_sequences").cast("bigint").alias("distinct_sequences"),
        F.coalesce("conflicting_sequences", F.lit(0)).cast("bigint").alias("conflicting_sequences"),
        "min_sequence", "max_sequence",
        (F.col("max_sequence").cast("bigint") - F.col("min_sequence") + 1 - F.col("distinct_sequences")).alias(
            "missing_sequences"
        ),
        F.col("null_coordinate_rows").cast("bigint").alias("null_coordinate_rows"),
        F.coalesce("repeated_stops", F.lit(0)).cast("bigint").alias("repeated_stops"),
    )


__all__ = [
    "duplicate_keys", "row_and_distinct_counts", "null_profile", "numeric_summary",
    "value_distribution", "route_stop_checks",
]
