"""Readers, profiles and the model job on made-up rows and by their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators.quality import null_profile
from stopcast.operators.quality_report import feature_quality_report
from stopcast.plans import core, jobs
from stopcast.schema import LABEL, PING_COLUMNS


def test_reports_are_read_as_text(spark, scratch_dir):
    """An extra column in a file changes nothing, and no value is touched."""
    # Made-up values with quotes, padding, a non-breaking space and a number that is no id.
    values = ['"7" ', " 7", "", '""', "12.0", "Ĉ ", None, "007", "1e3", "\t", "NULL", "a,b", "'", "-0", "\\N"]
    rows = [tuple(values[n:] + values[:n]) for n in range(len(values))]
    schema = ", ".join(f"{c} string" for c in PING_COLUMNS)
    spark.createDataFrame([(1.5, *r) for r in rows], f"extra double, {schema}").write.parquet(f"{scratch_dir}/vehicle_positions.parquet")
    read = core.scan_pings_parquet(spark, scratch_dir)
    assert read.dtypes == [(c, "string") for c in PING_COLUMNS]
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(rows, key=repr)


def test_null_profile(spark):
    rows = [(1, None, float("nan")), (None, None, 1.0), (3, "", None), (None, None, 2.0)]
    profile = null_profile(spark.createDataFrame(rows, "a int, b string, c double"))
    assert [tuple(r) for r in profile.orderBy("position").collect()] == [("a", "int", 2, 1), ("b", "string", 3, 2), ("c", "double", 1, 3)]


def test_feature_quality_report(spark):
    rows = [(1, 10.0, 5.0, 2), (1, 10.0, 5.0, 2), (2, 30.0, None, 2), (3, 20.0, 7.0, None)]
    features = spark.createDataFrame(rows, f"trip_id int, {LABEL} double, distance_to_stop double, sample_count long")
    expected = {
        ("schema", "trip_id", "int", 1), ("schema", LABEL, "double", 2), ("schema", "distance_to_stop", "double", 3), ("schema", "sample_count", "bigint", 4),
        ("rows", "all", "count", 4),
        ("nulls", "trip_id", "null_count", 0), ("nulls", LABEL, "null_count", 0), ("nulls", "distance_to_stop", "null_count", 1), ("nulls", "sample_count", "null_count", 1),
        ("duplicates", "all", "total", 4), ("duplicates", "all", "distinct", 3), ("duplicates", "all", "duplicates", 1),
        ("target", LABEL, "count", 4), ("target", LABEL, "mean", 17.5), ("target", LABEL, "stddev", 9.5743), ("target", LABEL, "min", 10), ("target", LABEL, "max", 30),
        ("distance", "distance_to_stop", "count", 3), ("distance", "distance_to_stop", "mean", 5.6667), ("distance", "distance_to_stop", "stddev", 1.1547),
        ("distance", "distance_to_stop", "min", 5), ("distance", "distance_to_stop", "max", 7),
        ("sample_count", "2", "rows", 3), ("sample_count", None, "rows", 1),
    }
    report = feature_quality_report(features).collect()
    assert {(r.check, r.subject, r.metric, round(r.value, 4)) for r in report} == expected and len(report) == len(expected)


@pytest.mark.parametrize("scope", ["all links", "training links"])
def test_travel_time_model(spark, sf_small, scope):
    job, suffix = (jobs.travel_time_training_job, "") if scope == "all links" else (jobs.travel_time_training_train_scope, "_train_scope")
    metrics = job(spark, sf_small).first()
    table = lambda name: spark.read.parquet(storage.dataset_location(spark, sf_small, "tables", f"{name}{suffix}"))
    features, predictions = table("features"), table("test_predictions")
    assert metrics.train_rows + metrics.test_rows == features.drop("is_train").distinct().count()
    assert metrics.test_rows == predictions.count() > 0
    # Trips of training and test share none: a trip's rows are all predicted or none is.
    keys = [c for c in predictions.columns if c != "prediction"]
    tested = features.join(predictions.select(keys).distinct(), keys, "left_semi").select("trip_id").distinct()
    assert tested.count() < features.select("trip_id").distinct().count()
    assert features.join(tested, "trip_id").drop("is_train").distinct().count() == metrics.test_rows
    assert 0 < metrics.mae <= metrics.rmse
    if scope == "all links":
        # Better than the mean; few trips are too little for that where history leaves out the tested ones.
        assert metrics.rmse < predictions.agg(F.stddev_pop(LABEL)).first()[0] and metrics.r2 > 0
