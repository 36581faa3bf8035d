"""Raw readers.

Every reader applies an explicit all-text schema: files are never sampled for
type inference, values reach the cleaner byte for byte, and a file holding an
extra column still yields exactly the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopcast.schema import RAW_PING_SCHEMA, RAW_STOP_SCHEMA, STOP_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_pings(spark: SparkSession, *paths: str) -> DataFrame:
    """Vehicle reports from Parquet file(s) or folder(s), all 15 columns as text."""
    return spark.read.schema(RAW_PING_SCHEMA).parquet(*paths)


def read_stops(spark: SparkSession, *paths: str) -> DataFrame:
    """Route stop list from Parquet file(s), all six columns as text."""
    return spark.read.schema(RAW_STOP_SCHEMA).parquet(*paths)


# CSV dialect of stop lists: header line, RFC 4180 quoting (a double quote inside
# a quoted value is written twice), values kept with their outer spaces.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_stops_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stop list from CSV file(s) with a header; every value stays text.

    No type inference. Column names come from the header line; the six stop
    columns are selected by name, so column order in the file does not matter.
    An empty field reads as NULL.
    """
    df = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").option(
        "enforceSchema", "false"
    ).csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in STOP_COLUMNS])


def write_stops_csv(df: DataFrame, path: str) -> None:
    """Write a stop list as CSV with a header in the dialect ``read_stops_csv`` reads."""
    (
        df.select(*STOP_COLUMNS)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )


def sample_feed_files(
    spark: SparkSession, folder: str, k: int = 1, seed: int = 42, glob: str = "*.parquet"
) -> DataFrame:
    """Read every row of a seeded sample of ``k`` files from a folder of report files.

    The files chosen are the ``k`` whose bare file name gives the smallest
    md5('<seed>:<name>') as lower-case hex text, so the choice depends neither on
    listing order nor on partitioning. A file may be a Parquet folder, as Spark
    writes them: its parts are one file with the folder's name. Listing reads only file
    metadata. Only the ``k`` chosen names come back to the driver; the rows are then read
    as a normal distributed scan with ``source_file`` naming each row's file.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(path_of(folder))
    # What follows the folder in a path, up to the next slash, is the file's name.
    file_name = lambda path: F.regexp_extract(path, rf"\Q{root.toUri().getPath()}\E/([^/]+)", 1)
    chosen = []
    if len(fs.globStatus(path_of(root, glob))):
        names = spark.read.format("binaryFile").load(f"{root.toString()}/{glob}").select(file_name("path").alias("name")).distinct()
        chosen = [r["name"] for r in names.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), "name")), "name").limit(k).collect()]
    if not chosen:
        schema = T.StructType([*RAW_PING_SCHEMA.fields, T.StructField("source_file", T.StringType())])
        return spark.createDataFrame([], schema)
    # Here paths are percent-encoded, and a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return read_pings(spark, *[f"{root.toString()}/{name}" for name in chosen]).withColumn("source_file", file_name(path))


__all__ = [
    "table_path", "read_pings", "read_stops", "read_stops_csv",
    "write_stops_csv", "sample_feed_files",
]
