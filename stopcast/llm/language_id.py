"""Language of each document by Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of four characters. Texts are read as
runs of letters with single blanks between them. The runs of four characters are counted in
each task and summed, and the models estimated from all of them are sent to the
executors as arrays sorted by the hash of each run. Their size follows the number of
different runs, so it depends on the alphabets and not on how many documents there are.
A document gets the language with the lowest cross-entropy per character. How high the
cross-entropy may usually be is taken from labelled documents that the models were not
learned from; one beyond that is marked as not recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, fold, written

ORDER = 4
DISCOUNT = 0.75
#: Different characters, as a run has sixteen bits for each.
CHARACTERS = 1 << 16
#: Characters counted or scored at a time, so a very long text needs little memory.
BLOCK = 1_000_000
UNKNOWN = "und"
#: Share of labelled documents that lie within the limit of their language.
ACCEPTED_SHARE = 0.999
#: Characters that speak for a language at most, so long texts do not all score 1.
EVIDENCE = 50
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PARTING = regex.compile(r"[^\p{L}\p{M}]+")


def character_runs(text: str) -> np.ndarray:
    """Each run of four characters of the text's letters, sixteen bits a character."""
    letters = _PARTING.sub(" ", f" {text.lower()} ")
    codes = np.minimum(np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32), 0xFFFF).astype(np.uint64)
    if len(codes) < ORDER:
        return np.empty(0, np.uint64)
    runs = codes[: len(codes) - ORDER + 1].copy()
    for i in range(1, ORDER):
        runs = runs << np.uint64(16) | codes[i : len(codes) - ORDER + 1 + i]
    return runs


def blocks(text: str) -> Iterator[str]:
    for at in range(0, len(text), BLOCK):
        yield text[at : at + BLOCK]


def count_runs(labelled: DataFrame) -> DataFrame:
    """``(lang, run, count)`` over all of ``labelled(text, lang)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            found = []
            rows = zip(batch["lang"].to_pylist(), batch["text"])
            for lang, text in rows:
                for part in blocks(text.as_py()):
                    held = waiting.setdefault(lang, [])
                    held.append(character_runs(part))
                    if sum(map(len, held)) > BLOCK:
                        found.append((lang, *np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)))
            found += [(lang, *np.unique(np.concatenate(held), return_counts=True)) for lang, held in waiting.items()]
            for lang, runs, counts in found:
                columns = [pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "count"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, run long, count long")
    return counted.groupBy("lang", "run").agg(F.sum("count").alias("count"))


def _found(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in ``sorted_values``, and which of them are there."""
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


@dataclass
class LanguageModels:
    """Log-probabilities of the last character of a run, one column per language.

    ``levels[n]`` has the runs of ``n + 1`` characters, sorted by hash, with a row for each. ``shares[n]``
    has the first ``n`` characters of those runs, with the logarithm of what is left there
    for characters never seen behind them.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray]]
    shares: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def estimate(cls, counts: pd.DataFrame) -> "LanguageModels":
        languages = sorted(counts["lang"].unique())
        masks = [np.uint64((1 << 16 * n) - 1) for n in range(ORDER + 1)]
        by_language = {}
        for lang, own in counts.groupby("lang"):
            # From counts of whole runs down to how many different characters stand before a run.
            level, levels = pd.Series(own["count"].to_numpy(np.float64), own["run"].to_numpy(np.int64).view(np.uint64)), []
            for n in range(ORDER, 0, -1):
                levels.append(level)
                level = pd.Series(1.0, level.index.to_numpy() & masks[n - 1]).groupby(level=0).sum()
            by_language[lang] = levels[::-1]
        # Below single characters, all are equally likely.
        below = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / CHARACTERS)
        levels, shares = [], []
        for n in range(1, ORDER + 1):
            every = np.unique(np.concatenate([by_language[lang][n - 1].index.to_numpy() for lang in languages]))
            contexts, context = np.unique(every >> np.uint64(16), return_inverse=True)
            left = np.ones((len(contexts), len(languages)))
            chances = np.empty((len(every), len(languages)))
            lower = below[1][np.searchsorted(below[0], every & masks[n - 1])]
            for column, lang in enumerate(languages):
                own = by_language[lang][n - 1]
                grouped = own.groupby(own.index.to_numpy() >> np.uint64(16)).agg(["sum", "size"])
                at = np.searchsorted(contexts, grouped.index.to_numpy())
                totals = np.ones(len(contexts))
                totals[at] = grouped["sum"]
                left[at, column] = DISCOUNT * grouped["size"] / grouped["sum"]
                seen = np.zeros(len(every))
                seen[np.searchsorted(every, own.index.to_numpy())] = own.to_numpy() - DISCOUNT
                chances[:, column] = seen / totals[context] + left[context, column] * lower[:, column]
            below = every, chances
            for tables, runs, values in ((levels, every, chances), (shares, contexts, left)):
                order = np.argsort(runs * _MIX)
                tables.append(((runs * _MIX)[order], np.log(values[order]).astype(np.float32)))
        return cls(languages, levels, shares)

    def log_likelihoods(self, runs: np.ndarray) -> np.ndarray:
        """Sum over ``runs`` for each language. An unseen run counts as its ending, in the share left for unseen ones."""
        total, rest = np.zeros(len(self.languages)), runs
        for n in range(ORDER, 0, -1):
            wanted = rest & np.uint64((1 << 16 * n) - 1)
            (hashes, chances), (contexts, left) = self.levels[n - 1], self.shares[n - 1]
            at, known = _found(hashes, wanted * _MIX)
            total += chances[at[known]].sum(axis=0, dtype=np.float64)
            rest = rest[~known]
            if not len(rest):
                return total
            at, known = _found(contexts, (wanted[~known] >> np.uint64(16)) * _MIX)
            total += left[at[known]].sum(axis=0, dtype=np.float64)
        return total - len(rest) * np.log(CHARACTERS)


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models of all languages in ``labelled(text, lang)``; rows with a null are left out. None without rows."""
    counts = count_runs(labelled.where("text is not null and lang is not null")).toPandas()
    return LanguageModels.estimate(counts) if len(counts) else None


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``(doc_id, lang_pred, score, cross_entropy)`` per document.

    ``score`` is the probability of the language against the others. A text that is
    null or has no letter gets ``und``, score 0 and no cross-entropy, as does every text
    without models. Of equally likely languages the first by name is taken. A very long text is
    read in blocks. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models and vars(models))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, letter = sent.value and LanguageModels(**sent.value), regex.compile(r"\p{L}")
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py()
                if own is None or not text or not letter.search(text):
                    found.append((UNKNOWN, 0.0, None))
                    continue
                totals, length = np.zeros(len(own.languages)), 0
                for part in blocks(text):
                    runs = character_runs(part)
                    totals += own.log_likelihoods(runs)
                    length += len(runs)
                entropies = -totals / max(length, 1)
                best = int(np.argmin(entropies))
                score = 1 / np.exp((entropies[best] - entropies) * min(length, EVIDENCE)).sum()
                found.append((own.languages[best], float(score), float(entropies[best])))
            languages, scores, entropies = zip(*found) if found else ([], [], [])
            columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(entropies, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "cross_entropy"])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(identify, "doc_id long, lang_pred string, score double, cross_entropy double")


def mark_recognised(identified: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``recognised``: the cross-entropy is one that ``calibration`` documents of that language have."""
    limits = calibration.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", ACCEPTED_SHARE, 10_000).alias("limit"))
    within = F.coalesce(F.col("cross_entropy") <= F.col("limit"), F.lit(False))
    return identified.join(limits, "lang_pred", "left").withColumn("recognised", within).drop("limit")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three fifths of the labelled ones and calibrated on another fifth."""
    docs = documents(spark, folder)
    part = fold("doc_id", 5)
    identified = written(identify_languages(docs, learn_languages(docs.where(part > 1))), "languages")
    marked = mark_recognised(identified, identified.where(part == 1))
    return marked.select("doc_id", (part == 0).alias("held_out"), "lang_pred", "score", "recognised")
