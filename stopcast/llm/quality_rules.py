"""Quality rules whose thresholds follow each language and source.

Every document gets counts of words, symbols, repeated lines and repeated passages. For
the share of each kind of noise, quantile sketches per language and source show what is
usual there; a document fails if it lies far beyond that. A sketch counts values in bins
whose borders grow by a fixed factor: sketches merge by adding up, in any order, and always
give the same quantiles. Each source starts from the sketch of its whole language, which
weighs less the more documents the source has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopcast.llm.common import documents, written

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Documents for which the sketch of the whole language counts in that of a source.
SHARED_WEIGHT = 200
#: A value lies at most so many percent below the border of its bin.
BIN_PERCENT = 0.25
#: A limit lies so many times the distance from median to 75th percentile above the latter.
#: Noisy documents do not move these quantiles until they are a quarter of a source.
REACH = 10.0
#: Each measure with what any document may exceed that by, as the values of even sources lie close
#: together, and its greatest limit. However noisy a source is, shares can exceed
#: theirs. Words have no greatest length, as some languages write whole lines without blanks.
MEASURES = {
    "symbol_share": ("n_symbols / n_chars", 0.05, 0.5),
    "duplicate_line_share": ("n_dup_lines / n_lines", 0.35, 0.8),
    "repeated_word_share": ("n_repeat_words / n_words", 0.25, 0.28),
    "mean_word_length": ("word_chars / n_words", 1.0, float("inf")),
}
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Bin of the value 0, below all others.
EMPTY_BIN = -1_000_000
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars"]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows that occur twice or more in ``words``, first occurrences included.

    Numbers equal words alike, then equal pairs, then equal runs of four and eight, so
    windows are compared exactly. ``window`` must be a power of two.
    """
    if len(words) <= window or len(set(words)) == len(words):
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < window:
        joined = runs[:-span] * (int(runs.max()) + 1) + runs[span:]
        counts, runs = np.unique(joined, return_inverse=True)
        if len(counts) == len(joined):
            return 0
        span *= 2
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def count_text(text: str) -> tuple[int, ...]:
    """The counts of ``_COUNTS``, in that order."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text),
    )


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each document; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count_text(text.as_py() or "") for text in batch["text"]], np.int64).reshape(-1, len(_COUNTS))
            kept = [batch["doc_id"], batch["lang"], batch["source"]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found.T)], ["doc_id", "lang", "source", *_COUNTS])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"))
    return typed.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def sketches(measured: DataFrame) -> DataFrame:
    """``(lang, source, measure, bin, weight)``: how many documents have a value in each bin; values of 0 have one of their own."""
    width = math.log1p(BIN_PERCENT / 100)
    bins = [F.struct(F.lit(m).alias("measure"), F.when(F.col(m) > 0, F.ceil(F.log(m) / width).cast("int")).otherwise(EMPTY_BIN).alias("bin")) for m in MEASURES]
    binned = measured.select("lang", "source", F.inline(F.array(*bins)))
    return binned.groupBy("lang", "source", "measure", "bin").agg(F.count("*").cast("double").alias("weight"))


def with_language(own: DataFrame) -> DataFrame:
    """The ``sketches`` of each source with that of its language added, as if it were ``SHARED_WEIGHT`` more documents."""
    sources = own.select("lang", "source").distinct()
    total = F.sum("weight").over(Window.partitionBy("lang", "measure"))
    whole = own.groupBy("lang", "measure", "bin").agg(F.sum("weight").alias("weight")).withColumn("weight", SHARED_WEIGHT * F.col("weight") / total)
    shared = sources.join(whole.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).drop("of")
    return own.unionByName(shared).groupBy("lang", "source", "measure", "bin").agg(F.sum("weight").alias("weight"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper limits ``<measure>_limit`` for each ``lang`` and ``source`` of ``measured``, from its sketches."""
    group = ["lang", "source", "measure"]
    every = Window.partitionBy(*group)
    reached = F.sum("weight").over(every.orderBy("bin")) / F.sum("weight").over(every)
    placed = with_language(written(sketches(measured), "sketches")).withColumn("reached", reached)
    value = F.when(F.col("bin") == EMPTY_BIN, 0.0).otherwise(F.pow(F.lit(1 + BIN_PERCENT / 100), "bin"))
    quantile = lambda q: F.min(F.when(F.col("reached") >= q - 1e-9, value))
    usual = placed.groupBy(*group).agg(quantile(0.5).alias("median"), quantile(0.75).alias("high"))

    def limit(measure: str, slack: float, greatest: float) -> Column:
        found = F.col("high") + REACH * (F.col("high") - F.col("median")) + slack
        return F.max(F.when(F.col("measure") == measure, F.least(F.lit(greatest), found))).alias(f"{measure}_limit")

    limits = usual.groupBy("lang", "source").agg(*[limit(m, *bounds) for m, (_, *bounds) in MEASURES.items()])
    return limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with under 20 words or over 30 percent repeated words.
    Null languages and sources form groups of their own. Repeated rows are judged alike. A null or
    empty text has no words and fails; an empty table gives an empty result.
    """
    counted = written(count_texts(docs), "text-counts")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    shares = {m: F.coalesce(F.try_divide(*map(F.col, formula.split(" / "))), F.lit(0.0)) for m, (formula, *_) in MEASURES.items()}
    measured = counted.withColumn("base_failed", base_failed).withColumns(shares)
    limits = thresholds(measured.where("not base_failed"))
    usual = [F.col(m) <= F.coalesce(F.col(f"{m}_limit"), F.lit(float("inf"))) for m in MEASURES]
    kept = ~F.col("base_failed")
    for within in usual:
        kept = kept & within
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return measured.join(limits, same, "left").withColumn("kept", kept).select("doc_id", *_COUNTS, "base_failed", "kept")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_quality_rules(documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
