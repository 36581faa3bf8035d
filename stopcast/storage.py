"""Where jobs write their tables and models.

Everything a job writes goes under the cluster's shared folder, the one named by
``spark.checkpoint.dir``, so written tables survive executor loss and can cut
long lineages. The setting is read from the session; only when it is unset (a
local session, a test) is a folder under the SQL warehouse chosen and set.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMESPACE = "stopcast"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set it when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors and the driver share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_shared"
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def dataset_tag(folder: str) -> str:
    """Stable short name of an input folder, used to keep each dataset's outputs apart."""
    absolute = folder if "://" in folder else os.path.abspath(folder)
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    base = absolute.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{base}-{digest}"


def location(spark: SparkSession, *parts: str) -> str:
    """``<shared folder>/stopcast/<parts...>``."""
    return "/".join([shared_root(spark), NAMESPACE, *parts])


def dataset_location(spark: SparkSession, folder: str, *parts: str) -> str:
    """Output location of ``parts`` for the dataset in ``folder``."""
    return location(spark, dataset_tag(folder), *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` by ``df``, which may read that table.

    The new content is written beside the table and takes its place only when complete, so
    a run that fails leaves the old table readable. The old content stays there, in a
    folder that readers skip, until the next write overwrites it. Rows are grouped by partition before
    they are written, with large partitions split, so the number of files does not grow
    with tasks x partitions.
    """
    spare = _beside(path, "spare")
    grouped = df.hint("rebalance", *partition_by) if partition_by else df
    grouped.write.mode("overwrite").parquet(spare, partitionBy=partition_by)
    _swap(df.sparkSession, spare, path)


def saved(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of the dataset in ``folder`` and read it back."""
    path = dataset_location(df.sparkSession, folder, "tables", name)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _beside(path: str, name: str) -> str:
    parent, own = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{own}-{name}"


def _swap(spark: SparkSession, spare: str, path: str) -> None:
    """Let two folders change places by renaming; a missing ``path`` only takes the other's."""
    aside = _beside(path, uuid.uuid4().hex)
    had_table = path_exists(spark, path)
    if had_table:
        _rename(spark, path, aside)
    try:
        _rename(spark, spare, path)
    except Exception:
        if had_table:
            _rename(spark, aside, path)
        raise
    if had_table:
        _rename(spark, aside, spare)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not rename {source} to {target}")
    spark.catalog.refreshByPath(source)
    spark.catalog.refreshByPath(target)


def replace_partitions(path: str, touched: DataFrame, fresh: DataFrame, column: str) -> None:
    """Replace the partitions named in ``touched`` of the table at ``path`` by the rows of ``fresh``.

    ``fresh`` must not read the table itself. Other partitions are not rewritten, unless
    a touched one ends up empty: then the table is written anew without it.
    """
    left = fresh.select(F.col(column).alias("_left")).distinct()
    emptied = touched.join(left, F.col(column).eqNullSafe(F.col("_left")), "left_anti")
    if emptied.isEmpty():
        grouped = fresh.hint("rebalance", column)
        grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
        return
    current = fresh.sparkSession.read.schema(fresh.schema).parquet(path)
    named = touched.select(F.col(column).alias("_touched")).distinct()
    others = current.join(named, F.col(column).eqNullSafe(F.col("_touched")), "left_anti")
    write_table(others.select(*fresh.columns).unionByName(fresh), path, [column])


def input_version(spark: SparkSession, *paths: str) -> str:
    """Short name of the present state of input tables: it changes with any file's name, size or time."""
    digest = hashlib.sha1()
    for path in paths:
        files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        digest.update(repr(tuple(state)).encode("utf-8"))
    return digest.hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never an input or a setting)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row results side by side (an equi-join on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches (an aggregate and a join
    of the same links, or the checks of a report), so the upstream work runs
    once and a lost executor recomputes from the checkpoint, not from raw files.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
