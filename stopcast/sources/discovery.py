"""Incremental discovery of newly landed feed files.

Spark's file stream source already keeps a durable log of the files it has
processed in its checkpoint. Running it with an ``availableNow`` trigger turns
it into an incremental batch reader: each run reads exactly the files that
arrived since the previous run, then stops. Each run's rows are written under
their batch id and every file read is recorded in a processed-files table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.schema import PING_COLUMNS, RAW_PING_SCHEMA


def read_new_files(spark: SparkSession, source_folder: str, state_folder: str,
                   glob: str = "*.parquet", max_files_per_batch: int = 100) -> DataFrame:
    """Rows (raw text plus ``source_file``) of the files that landed since the last run.

    ``glob`` names files of the source folder, or folders of part files in it.
    """
    landed = f"{state_folder}/landed"
    processed = f"{state_folder}/processed_files"
    batches: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{landed}/batch_id={batch_id}"
        storage.write_table(batch, path)
        files = spark.read.parquet(path).select("source_file").distinct()
        # Under its batch id: a batch repeated after a stop replaces its own entry.
        storage.write_table(files.withColumn("processed_at", F.current_timestamp()), f"{processed}/batch_id={batch_id}")
        batches.append(batch_id)

    stream = (
        spark.readStream.schema(RAW_PING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(f"{source_folder}/{glob}")
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"file discovery failed: {query.exception()}")
    if not batches:
        columns = ", ".join(f"`{c}` string" for c in [*PING_COLUMNS, "source_file"])
        return spark.createDataFrame([], columns)
    paths = [f"{landed}/batch_id={b}" for b in batches]
    return spark.read.parquet(*paths).select(*PING_COLUMNS, "source_file")


def incremental_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report files of ``folder`` not read by an earlier run, read now and recorded."""
    state = storage.dataset_location(spark, folder, "discovery", "vehicle_positions")
    return read_new_files(spark, folder, state, glob="vehicle_positions*.parquet")
