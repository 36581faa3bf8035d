"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; a bit is set when over half of the hashes of the
document's word shingles have it set. Documents link when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form groups.

How links are found: fingerprints that differ in few bits agree on whole blocks of
bits, so only fingerprints that share enough blocks meet. For these the Hamming
distances to sixteen reference fingerprints are computed once. By the triangle
inequality two fingerprints cannot link if their distances to any reference differ by
more than ``max_bits``; pairs that pass are verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, written
from stopcast.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingle hashes turned into bits at a time, so a very long text needs little memory.
HASH_BLOCK = 1 << 16
#: Fingerprints compared in one piece of work; larger groups are split.
GROUP_ROWS = 4096
#: Reference fingerprints, spread evenly by a multiplicative sequence.
PIVOTS = np.array([(i * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF for i in range(1, 17)], dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words. ASCII case and white space are ignored."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[at : at + HASH_BLOCK].tolist(), ends[at : at + HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a null text counts as having no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return typed.mapInArrow(compute, "doc_id long, fingerprint long")


def block_keys(value: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints share at least one if they differ in ``max_bits`` bits or fewer.

    The bits are cut into ``max_bits + 2`` blocks. That many differing bits leave two
    blocks untouched, so each pair of blocks gives a key.
    """
    count = max_bits + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[
        F.struct(F.lit(k).alias("table"), value.bitwiseAND(F.lit(signed(x | y)).cast("long")).alias("bits"))
        for k, (x, y) in enumerate(combinations(masks, 2))
    ])


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints into groups as all links within ``max_bits`` would.

    A fingerprint that has been reached leaves the waiting ones, so a dense group
    costs about one comparison per member and never yields all its pairs.
    """
    distances = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    waiting, left, right = np.arange(len(values)), [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            close = np.abs(distances[waiting] - distances[at]).max(axis=1) <= max_bits
            close[close] = np.bitwise_count(values[waiting[close]] ^ values[at]) <= max_bits
            found, waiting = waiting[close], waiting[~close]
            left.append(np.full(len(found), at))
            right.append(found)
            reached.extend(found)
    if not left:
        return values[:0], values[:0]
    return values[np.concatenate(left)], values[np.concatenate(right)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` pairs of close fingerprints that connect every group of them.

    ``distinct`` has one row per ``fingerprint``. Groups over ``GROUP_ROWS`` are cut
    into parts, and every two parts meet in a piece of work of their own.
    """
    keyed = distinct.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / GROUP_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = (
        keyed.join(crowded, "key", "left")
        .select("key", "fingerprint", parts.alias("parts"))
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.uint64),) * 2]
            for members in batch["members"]:
                found.append(spanning_links(members.values.to_numpy().view(np.uint64), max_bits))
            sides = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)]
            yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest doc_id that the document reaches over links, its own
    included. Documents without words (null, empty or blank text) have fingerprint 0
    and link like any other. Other columns of ``docs`` are ignored; an empty table
    gives an empty result; a repeated doc_id gives a row each time.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = (
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, the fingerprint written as 16 hex digits."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
