"""The feature-table quality report as one long table.

Rows are (check, subject, metric, value): the schema, the row count, NULL counts
per column, whole-row duplicates, summaries of the label and of the snapping
distance, and the distribution of history sample counts. The report has no
pass or fail rule. Every part is an aggregate; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcast.operators.quality import null_profile, numeric_summary, row_and_distinct_counts, value_distribution


def _long(df: DataFrame, check: str, subject, metric, value) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        F.lit(subject).cast("string").alias("subject") if isinstance(subject, str) else subject.cast("string").alias("subject"),
        F.lit(metric).alias("metric") if isinstance(metric, str) else metric.alias("metric"),
        value.cast("double").alias("value"),
    )


def feature_quality_report(features: DataFrame, label: str = "link_travel_time",
                           distance: str = "distance_to_stop") -> DataFrame:
    nulls = null_profile(features)
    schema_rows = _long(nulls, "schema", F.col("column_name"), F.col("data_type"), F.col("position"))
    null_rows = _long(nulls, "nulls", F.col("column_name"), "null_count", F.col("null_count"))
    counts = row_and_distinct_counts(features, route_col=None)
    rows = _long(counts, "rows", "all", "count", F.col("total_rows"))
    dups = counts.select(
        F.explode(F.array(
            F.struct(F.lit("total").alias("m"), F.col("total_rows").cast("double").alias("v")),
            F.struct(F.lit("distinct").alias("m"), F.col("distinct_rows").cast("double").alias("v")),
            F.struct(F.lit("duplicates").alias("m"), F.col("duplicate_rows").cast("double").alias("v")),
        )).alias("r")
    ).select("r.*")
    dup_rows = _long(dups, "duplicates", "all", F.col("m"), F.col("v"))
    summary = numeric_summary(features, [label, distance])
    stats = summary.select(
        F.when(F.col("subject") == label, F.lit("target")).otherwise(F.lit("distance")).alias("c"),
        "subject",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v"))
            for m in ("count", "mean", "stddev", "min", "max")
        ])).alias("r"),
    ).select(F.col("c").alias("check"), "subject", F.col("r.m").alias("metric"), F.col("r.v").alias("value"))
    dist = value_distribution(features, "sample_count")
    dist_rows = _long(dist, "sample_count", F.col("sample_count"), "rows", F.col("rows"))
    return (
        schema_rows.unionByName(rows).unionByName(null_rows).unionByName(dup_rows)
        .unionByName(stats).unionByName(dist_rows)
    )
