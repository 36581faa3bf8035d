"""Exact duplicate documents by an extendible-hash index on shared files.

The index has one entry per distinct text hash; copies are counted before anything is
shuffled. A directory over the leading bits of the hash says which bucket holds an entry.
It starts with one bucket and doubles: each bucket that would hold too many entries is
split by one more bit. Buckets are written as files in the shared folder, and each is read
by the tasks that own its range of keys. Texts with the same hash are chained, and only
their bytes decide which are equal, so a collision of hashes never merges two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, text_or_empty, written

#: Most entries of a bucket before it splits.
BUCKET_ENTRIES = 20_000
#: Most leading bits of the hash that the directory uses, so it has 4096 slots at most.
MAX_DEPTH = 12


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(slot, bucket, depth)`` for each used slot of the leading ``MAX_DEPTH`` bits of ``key``.

    A bucket's depth is the smallest number of leading bits that leaves it with
    ``bucket_entries`` entries or fewer.
    """
    slots = entries.groupBy(_slot(F.col("key")).alias("slot")).count()
    tried = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")).withColumn(
        "bucket", F.expr(f"slot - slot % shiftleft(1, {MAX_DEPTH} - depth)")
    )
    loads = tried.groupBy("depth", "bucket").agg(F.sum("count").alias("entries"))
    fits = (F.col("entries") <= bucket_entries) | (F.col("depth") == MAX_DEPTH)
    return (
        tried.join(loads.where(fits), ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "bucket")).alias("home"))
        .select("slot", "home.bucket", "home.depth")
    )


def exact_duplicates(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, hashed=text_hash) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Equal texts form a group, of which the largest doc_id stays. A null text counts as
    empty. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    ``hashed`` maps the text column to the 64-bit key of the index.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", hashed(F.col("text")))
    marked = written(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")

    entries = marked.groupBy("key").agg(F.count("*").alias("copies"), F.max("doc_id").alias("last_id"))
    directory = bucket_directory(entries, bucket_entries)
    slotted = entries.withColumn("slot", _slot(F.col("key")))
    placed = slotted.join(F.broadcast(directory), "slot").select("bucket", "key", "copies", "last_id")
    index = written(placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "text-index")

    # Chains of two or more documents: compare the bytes, copies first within each task.
    # Their keys grow with the corpus, so they are never broadcast.
    chained = texts.join(index.where("copies > 1").select("key").hint("shuffle_hash"), "key", "left_semi")
    equal = chained.groupBy("key", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    groups = written(equal.select("key", "group_size", "keep_id"), "text-groups")
    mixed = groups.groupBy("key").count().where("count > 1").select("key")

    single = index.where("copies = 1").select("key", F.col("copies").alias("group_size"), F.col("last_id").alias("keep_id"))
    simple = marked.join(single.union(groups.join(mixed, "key", "left_anti")), "key")
    columns = ["doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"]
    if mixed.isEmpty():
        return simple.select(*columns)
    # Different texts share a hash: find each document's group by its text.
    clashing = texts.join(mixed, "key", "left_semi")
    by_text = clashing.groupBy("key", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    told_apart = clashing.join(by_text, ["key", "text"]).withColumn("text_sha256", F.sha2("text", 256))
    return simple.select(*columns).union(told_apart.select(*columns))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy group of every document, with the row that stays."""
    return exact_duplicates(documents(spark, folder))
