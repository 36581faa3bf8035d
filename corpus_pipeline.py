"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, of exact and near copies one stays, secrets are masked in the
texts, and what remains is packed into token sequences. Every stage works on all that
the one before it kept; its result is written to the shared folder and read again.
Within a stage, rows are told apart by their place in the files and not by ``doc_id``,
which may be null or repeated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm import exact_duplicates, near_duplicates, packing, secret_scan, toxicity
from stopcast.llm.common import documents, settled, text_or_empty, tokenizer_file, written


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of its own for each row that stays the same however often it is read.

    It is made of the row's file and place in it, so documents that are not plain files are written first.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = written(docs, "documents")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    names = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    row = F.shiftleft("_number", 40) + F.col("_at")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, row.alias("_row"))


def by_row(rows: DataFrame) -> DataFrame:
    """The documents with their row number as ``doc_id``, for operators that name rows by it."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def all_but_one(rows: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """``_row`` of all members of each group in ``groups(_row, group)`` but the one that comes first in ``order``."""
    members = groups.join(rows.select("_row", "doc_id"), "_row").select("_row", "group", order.alias("order"))
    first = members.groupBy("group").agg(F.min(F.struct("order", "_row"))["_row"].alias("_row"))
    return members.join(first, "_row", "left_anti").select("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    rows = numbered(docs)
    scored = toxicity.score_toxicity(by_row(rows), toxicity.train_on_labels(spark, folder))
    toxic = written(scored.where(F.col("score") >= toxicity.THRESHOLD).select(F.col("doc_id").alias("_row")), "toxic")
    return rows.join(toxic, "_row", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    rows = numbered(docs)
    found = exact_duplicates.exact_duplicates(by_row(rows)).where("group_size > 1")
    groups = found.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    copies = written(all_but_one(rows, groups, F.struct(F.col("doc_id").isNull(), -F.col("doc_id"))), "copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    rows = numbered(docs)
    found = near_duplicates.near_duplicates(by_row(rows), near_duplicates.SHINGLE_WORDS, near_duplicates.MAX_BITS)
    groups = written(found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")), "near-groups")
    copies = written(all_but_one(rows, groups, F.struct(F.col("doc_id").isNull(), "doc_id")), "near-copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with every secret in their texts replaced by a mask."""
    rows = numbered(docs)
    found = secret_scan.find_secrets(by_row(rows)).select(F.col("doc_id").alias("_row"), F.concat("known", "random").alias("_spans"))
    changed = written(found.where(F.size("_spans") > 0), "secrets")
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secret_scan.mask_spans(text_or_empty(), F.col("_spans")))
    joined = rows.join(changed, "_row", "left").withColumn("text", masked)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return joined.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Only the results of the stages stay in the shared folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
