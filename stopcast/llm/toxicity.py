"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A document is the set of its hashed features: words, word beginnings (so that unseen
endings of a known stem still count), pairs of neighbouring words, and pairs with
one word skipped. Every coordinate has its own learning rate, and the L1 penalty keeps
at zero the weights of features that do not tell toxic texts apart, so the model that is
broadcast holds only the few that do.

Training reads a bounded sample of labelled documents, dealt out to shards. Each shard is
learned in its own task, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, fold, labels, written

#: Labelled documents that training reads at most.
TRAINING_ROWS = 24_000
SHARD_ROWS = 6_000
PASSES = 5
#: Features are hashed to this many coordinates.
COORDINATES = 1 << 20
ALPHA, BETA, L2 = 1.0, 1.0, 0.1
#: The L1 penalty grows with the examples of a shard. It is never so small that a feature
#: seen in one document alone could get a weight.
LEAST_L1, L1_PER_EXAMPLE = 5.0, 0.002
THRESHOLD = 0.7
#: Lengths in bytes of the word beginnings used as features.
STEMS = (4, 6)
#: Words turned into features at a time, so a very long text needs little memory.
WORD_BLOCK = 1 << 18
#: ASCII characters that are neither letters nor digits part words.
_PARTING = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class WordTable(dict):
    """Rows of words seen so far: a hash and the coordinates of the word and its beginnings."""

    SIZE = 1 << 19

    def __init__(self) -> None:
        self.hashes = np.zeros(self.SIZE, np.uint64)
        self.coordinates = np.zeros((self.SIZE, 1 + len(STEMS)), np.int32)

    def __missing__(self, word: bytes) -> int:
        row, digest = len(self), xxhash.xxh32_intdigest
        self.hashes[row] = digest(word)
        self.coordinates[row] = [digest(word) % COORDINATES, *(digest(word[:n], n) % COORDINATES for n in STEMS)]
        self[word] = row
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) + len(words) > self.SIZE:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def features(text: str | None, table: WordTable) -> Iterator[np.ndarray]:
    """Coordinates of a text's features, block by block, with repeats."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_PARTING).split()
    for at in range(0, len(words), WORD_BLOCK):
        # Two more words, so that pairs across the border are seen.
        rows = table.rows(words[at : at + WORD_BLOCK + 2])
        one = table.hashes[rows]
        yield table.coordinates[rows].ravel()
        for gap in (1, 2):
            pairs = (one[:-gap] * np.uint64(0x9E3779B1) + one[gap:] * np.uint64(2 * gap + 1)) * np.uint64(0x9E3779B97F4A7C15)
            yield (pairs >> np.uint64(44)).astype(np.int32)


def learn(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after FTRL-proximal passes over ``(distinct coordinates, label)`` pairs; coordinate 0 is the bias."""
    z, n, penalty = np.zeros(COORDINATES), np.zeros(COORDINATES), max(LEAST_L1, L1_PER_EXAMPLE * len(examples))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) <= penalty, 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for at, label in examples:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    return weights(slice(None))


def train(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights of the model learned from ``docs`` as ``labelled(doc_id, toxic)`` marks them.

    Reads at most ``rows`` labels, the same ones on every run. Rows with a null
    label are left out. Without any rows the model is empty and gives every text the
    score 0.5.
    """
    chosen = written(
        labelled.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows), "chosen-labels"
    )
    shards = max(1, -(-chosen.count() // SHARD_ROWS))

    def shard_weights(group: pd.DataFrame) -> pd.DataFrame:
        group = group.iloc[np.argsort([xxhash.xxh32_intdigest(str(i), 1) for i in group["doc_id"]], kind="stable")]
        examples, table = [], WordTable()
        for text, toxic in zip(group["text"], group["toxic"]):
            found = [np.unique(block) for block in features(text, table)]
            examples.append((np.unique(np.concatenate([np.zeros(1, np.int32), *found])), int(toxic)))
        w = learn(examples)
        at = np.flatnonzero(w)
        return pd.DataFrame({"coordinate": at.astype(np.int32), "weight": w[at]})

    learned = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInPandas(shard_weights, "coordinate int, weight double")
        .groupBy("coordinate")
        .agg((F.sum("weight") / shards).alias("weight"))
        .toPandas()
    )
    return learned["coordinate"].to_numpy(np.int32), learned["weight"].to_numpy(np.float64)


def score_text(text: str | None, weights: np.ndarray, used: np.ndarray, table: WordTable) -> float:
    """Probability that the text is toxic. ``used`` marks coordinates with a weight."""
    found = [block[used[block]] for block in features(text, table)]
    total = weights[np.unique(np.concatenate([np.zeros(1, np.int32), *found]))].sum()
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` reduced to ``(doc_id, score)``; null and empty texts get the score of the bias alone."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(COORDINATES)
        weights[sent.value[0]] = sent.value[1]
        used, table = weights != 0, WordTable()
        for batch in batches:
            found = [score_text(text.as_py(), weights, used, table) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(score, "doc_id long, score double")


def train_on_labels(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Model learned from the labelled documents outside the held-out third of ids."""
    learnable = labels(spark, folder).where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    return train(documents(spark, folder), learnable)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict for every document; a third of the ids is held out of training."""
    scored = score_toxicity(documents(spark, folder), train_on_labels(spark, folder))
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
