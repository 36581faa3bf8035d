"""Which groups of reports have changed since the last run, told from the report files alone.

Jobs that keep results per service day or per trip record which files held each group. A run reads
files that are new or changed, and of the others only those that share a group with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators.standardize import standardize_pings
from stopcast.plans.inputs import PINGS, clean_pings
from stopcast.sources.readers import read_pings, table_path

FILE = ["file", "changed"]


def report_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``(file, changed)``: path and time of last change of every report file, no column being read."""
    return spark.read.parquet(*paths).select(*_file_columns()).distinct()


def _file_columns() -> list:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed")]


def recorded(spark: SparkSession, path: str, *extra: str) -> DataFrame:
    """What earlier runs recorded at ``path``; nothing before the first run."""
    columns = ", ".join(["file string", "changed timestamp", *extra])
    return spark.read.schema(columns).parquet(path) if storage.path_exists(spark, path) else spark.createDataFrame([], columns)


def changed_groups(spark: SparkSession, folder: str, record: str, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Values of the whole-number column ``key`` whose reports may have changed, all their cleaned reports, and the new record.

    Files that are gone change their groups too. The record is to be written to ``record`` once the groups' results are.
    """
    files = storage.checkpointed(report_files(spark, table_path(folder, PINGS)))
    known = recorded(spark, record, f"{key} int")
    fresh = [row["file"] for row in files.join(known, FILE, "left_anti").select("file").collect()]
    parts = [known.join(files, FILE, "left_semi")]
    if fresh:
        parts.append(standardize_pings(spark.read.parquet(*fresh).select("*", *_file_columns())).select(*FILE, key).distinct())
    held = storage.checkpointed(reduce(DataFrame.unionByName, parts))
    touched = known.join(files, FILE, "left_anti").select(key).union(held.where(F.col("file").isin(fresh)).select(key))
    groups = storage.checkpointed(touched.dropna().distinct())
    needed = [row["file"] for row in held.join(groups, key, "left_semi").select("file").distinct().collect()]
    reports = standardize_pings(read_pings(spark, *needed)) if needed else clean_pings(spark, folder).limit(0)
    return groups, reports.join(groups, key, "left_semi"), held
